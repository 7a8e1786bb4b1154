"""Tests for the built-in corpus queries and the pipeline, on realistic and edge-case tables."""

import hashlib
import html
import re
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import avg, col

import corpus_pipeline
from bandwatch.llm import queries
from bandwatch.llm.byte_pairs import decode_ids
from bandwatch.llm.frames import materialize
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def table(spark, medium_data):
    return lambda name: queries.read_corpus_table(spark, medium_data, name)


@pytest.fixture(scope="module")
def texts(table):
    return dict(collect_sorted_rows(table("documents").select("doc_id", "text")))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_source_mix_approximately_preserves_word_count(spark, medium_data):
    total_words, sampled_words = (
        queries.source_mix(spark, medium_data).groupBy().sum("size", "taken").first()
    )
    assert sampled_words == pytest.approx(total_words, rel=0.02)


def test_near_duplicates_match_brute_force(spark, medium_data, texts):
    result_df = queries.near_duplicates(spark, medium_data).select(
        "doc_id", "component_id"
    )
    assert dict(collect_sorted_rows(result_df)) == brute_force.connected_components(
        texts, Fraction(85, 100)
    )


def test_repeated_passages_match_brute_force(spark, medium_data, texts):
    spans = brute_force.find_repeated_spans(texts, 100)
    cleaned = {n: brute_force.remove_spans(text, spans[n]) for n, text in texts.items()}
    assert collect_sorted_rows(queries.repeated_passages(spark, medium_data)) == [
        (
            n,
            size := len(text.encode()),
            size - len(cleaned[n]),
            len(spans[n]),
            sha256(cleaned[n]),
        )
        for n, text in texts.items()
    ]


def test_pseudonymization_replaces_pii_and_preserves_other_texts(
    spark, medium_data, texts
):
    pii_pattern = re.compile(r"\S+@\S+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+")
    for doc_id, text, n_replaced, _ in collect_sorted_rows(
        queries.pseudonymized_documents(spark, medium_data)
    ):
        assert not any(value in text for value in pii_pattern.findall(texts[doc_id]))
        assert (text == texts[doc_id]) == (n_replaced == 0)


def test_detects_documents_with_license_notice(spark, medium_data, texts):
    licensed_df = queries.document_licenses(spark, medium_data).filter(
        "size(licenses) > 0"
    )
    expected = [
        (n,)
        for n, text in texts.items()
        if re.search("(?i)license|rights reserved", text)
    ]
    assert collect_sorted_rows(licensed_df.select("doc_id")) == expected != []


def test_nearest_embeddings_have_high_recall(spark, large_data):
    embeddings_df = queries.read_corpus_table(spark, large_data, "embeddings")
    vectors = dict(collect_sorted_rows(embeddings_df.select("vec_id", "embedding")))
    query_ids = [vec_id for vec_id in vectors if vec_id % 50 == 0]
    expected = {
        (query_id, n)
        for query_id in query_ids
        for n, _ in brute_force.nearest(vectors, query_id, 5)
    }
    actual = collect_sorted_rows(
        queries.nearest_embeddings(spark, large_data).select("query_id", "vec_id")
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.98 * len(
        expected
    )


def test_page_texts_match_article_content(spark, medium_data, table):
    for page in (
        queries.page_texts(spark, medium_data).join(table("pages"), "page_id").collect()
    ):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        assert page.text == "\n".join(filter(None, lines)) and page.n_chars == len(
            page.text
        )


@pytest.mark.parametrize(
    "query", [queries.resampled_documents, queries.quality_verdicts]
)
def test_filters_agree_with_held_out_labels(spark, tmp_path, table, query):
    table("documents").write.parquet(str(tmp_path / "documents.parquet"))
    table("labels").filter("doc_id % 3 > 0").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    held_out_df = query(spark, str(tmp_path)).join(
        table("labels").filter("doc_id % 3 = 0"), "doc_id"
    )
    keep_rates = dict(
        collect_sorted_rows(
            held_out_df.groupBy("quality").agg(avg(col("kept").cast("int")))
        )
    )
    assert keep_rates[1] > 0.9 and keep_rates[0] < 0.3


def test_tokens_decode_to_original_text(spark, medium_data, texts):
    result_df = queries.token_round_trip(spark, medium_data).select(
        "doc_id", "decoded_sha256"
    )
    assert dict(collect_sorted_rows(result_df)) == {
        n: sha256(text.encode()) for n, text in texts.items()
    }


def test_every_pipeline_stage_takes_effect(spark, tmp_path):
    rng = Random(1)
    good_rows = [(n, prose(rng, 60), None, "abb"[n % 3]) for n in range(300)]
    # The email address is synthetic.
    good_rows.append((None, prose(rng, 60) + " sam@example.org", None, "a"))
    duplicate_rows = [
        good_rows[0],
        (300, apply_random_edits(rng, good_rows[1][1], 1), "en", None),
    ]
    low_quality_rows = [
        *enumerate(EDGE_CASE_TEXTS, 400),
        (500, prose(rng, 60).replace(" ", " | ")),
    ]
    labels_df = spark.range(300).selectExpr("id doc_id", "1 quality")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    results = [
        with_conflicting_columns(
            documents(spark, good_rows + duplicate_rows + low_quality_rows)
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    raw_df, filtered_df, deduplicated_df, pseudonymized_df, mixed_df, encoded_df = (
        results
    )

    assert all(df.dtypes == raw_df.dtypes for df in results[:-1])
    assert [df.count() for df in (filtered_df, deduplicated_df, pseudonymized_df)] == [
        303,
        301,
        301,
    ]
    assert [
        df.filter("text LIKE '%sam@ex%'").count()
        for df in (deduplicated_df, pseudonymized_df)
    ] == [1, 0]
    assert collect_sorted_rows(mixed_df.groupBy("source").count()) == [
        ("a", 215),
        ("b", 86),
    ]
    decoded_df = decode_ids(encoded_df, queries.load_default_vocabulary())
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        mixed_df.select("doc_id", "text")
    )


def test_pipeline_handles_empty_input(spark, tmp_path, table):
    for name in ("documents", "labels"):
        table(name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
