"""Tests for mixing sources to their target sizes."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from bandwatch.llm.mixing import (
    lowercase_ratio,
    mix_sources,
    build_mixed_corpus,
    round_robin_weights,
)
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

WEIGHTS = (5, 2, 1)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(1)
    counts = {"Z": 4, "a": 400, "b": 60, "é": 30, "\uffee": 90, "🌡": 50, None: 70}
    sources = Counter(counts).elements()
    rows = [
        (n, prose(rng, rng.randint(1, 30)), None, source)
        for n, source in enumerate(sources)
    ]
    rows += [(None, text, None, "b") for text in EDGE_CASE_TEXTS] + [
        (-1, None, None, "without words")
    ]
    rows += [(-2, "the same row", None, "repeats")] * 500 + [
        (-3, "long " * 4_000, None, "a")
    ]
    return with_conflicting_columns(documents(spark, rows))


@pytest.fixture(scope="module")
def mix(corpus):
    carry_cols = ["doc_id", "text", "source"]
    return mix_sources(
        corpus, round_robin_weights(*WEIGHTS), lowercase_ratio(), carry=carry_cols
    ).collect()


def test_targets_are_allocated_by_weight_and_met_within_half_a_document(corpus, mix):
    sizes = Counter()
    for row in mix:
        assert row.size == len(brute_force.words(row.text))
        sizes[row.source] += row.size
    assert len(mix) == corpus.count()
    targets = brute_force.compute_mix_targets(sizes, WEIGHTS)
    assert (
        1
        < sum(targets[source] == 3 * size for source, size in sizes.items())
        < len(sizes)
    )

    for source, target in targets.items():
        source_rows = [row for row in mix if row.source == source]
        assert {(row.source_size, round(row.target, 6)) for row in source_rows} == {
            (sizes[source], round(float(target), 6))
        }
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )


def test_copies_equal_full_epochs_plus_sampled_remainder(mix):
    for row in mix:
        epochs = row.target // row.source_size if row.size else 0
        assert epochs <= row.copies <= min(epochs + bool(row.size), 3)
        assert row.taken == row.copies * row.size


def test_mixed_corpus_replicates_rows_regardless_of_partitioning(corpus, mix):
    mixed_df = build_mixed_corpus(
        corpus.repartition(7), round_robin_weights(*WEIGHTS), lowercase_ratio()
    )
    assert mixed_df.columns == corpus.columns
    expected = Counter((row.doc_id, row.text) for row in mix for _ in range(row.copies))
    assert Counter(collect_sorted_rows(mixed_df.select("doc_id", "text"))) == expected


def test_sampling_is_weighted_by_quality_and_ranks_zero_or_missing_scores_last(spark):
    corpus_df = spark.range(20_000).selectExpr(
        "id doc_id", "'word' text", "'only' source"
    )
    quality = lit([1.0, 4.0, 0.0, float("nan"), None])[(col("doc_id") % 5).cast("int")]
    mixed_df = mix_sources(corpus_df, round_robin_weights(1), quality, share=0.04)
    sampled = dict(
        collect_sorted_rows(mixed_df.groupBy(col("doc_id") % 5).sum("taken"))
    )
    assert (
        3 < sampled[1] / sampled[0] < 4.6
        and sampled[0] + sampled[1] == sum(sampled.values()) == 800
    )


def test_mix_sources_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), round_robin_weights(*WEIGHTS)).isEmpty()
