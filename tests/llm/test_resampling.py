"""Tests for importance resampling: weights, sampling and selection of held-out documents."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from bandwatch.llm.resampling import select_labelled_target, importance_resample
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)


def features(text: str | None) -> list:
    words = brute_force.words((text or "").encode().lower().decode())
    return [*words, *pairwise(words)]


def test_weights_are_likelihood_ratios_and_top_keys_are_selected(spark):
    texts = ["a b a", "A c", "c c c d", "b a " * 50_000, *EDGE_CASE_TEXTS]
    n_buckets = 2**20
    raw_counts, target_counts = (
        Counter(f for t in subset for f in features(t)) for subset in (texts, texts[:2])
    )

    def compute_log_ratio(feature: object) -> float:
        smoothing = 4 / target_counts.total()
        raw_prob = (raw_counts[feature] - 1) / (raw_counts.total() - 1)
        return math.log(
            (target_counts[feature] / target_counts.total() + smoothing)
            / (raw_prob + smoothing)
        )

    corpus_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    resampled_df = importance_resample(
        corpus_df, corpus_df.filter("doc_id < 2"), 0.7, n_buckets=n_buckets
    )
    _, log_weights, keys, keep_flags = zip(
        *collect_sorted_rows(resampled_df), strict=True
    )
    assert log_weights == pytest.approx(
        [sum(map(compute_log_ratio, features(text))) for text in texts]
    )
    assert (
        [*keep_flags]
        == [key > -math.inf for key in keys]
        == [bool(features(t)) for t in texts]
    )


def test_sampling_is_proportional_to_weights(spark):
    corpus_df = spark.range(40_000).selectExpr(
        "id doc_id", "if(id % 2 = 0, 'even', 'odd') text"
    )
    target_df = corpus_df.filter("doc_id % 2 = 0 OR doc_id % 6 = 1")
    resampled_df = importance_resample(
        corpus_df, target_df, 0.02, n_buckets=64, smoothing=0.01
    ).filter("kept")
    counts = dict(collect_sorted_rows(resampled_df.groupBy(col("doc_id") % 2).count()))
    assert counts[0] + counts[1] == 800 and 2.4 < counts[0] / counts[1] < 3.6


def test_prefers_held_out_prose_to_low_quality_text(spark):
    rng = Random(1)
    texts = [
        prose(rng, 150).replace(" ", "!! " if n % 5 == 0 else " ") for n in range(1_500)
    ]
    corpus_df = documents(spark, enumerate(texts))
    resampled_df = importance_resample(
        corpus_df, corpus_df.filter("doc_id < 700 AND doc_id % 5 > 0"), 0.8
    )
    assert resampled_df.filter("doc_id >= 700 AND kept != (doc_id % 5 > 0)").count() < 8


def test_labelled_target_respects_size_limit(spark):
    corpus_df = spark.range(100).selectExpr("id doc_id", "'text' text")
    ids_df = spark.range(200).selectExpr("nullif(id % 40, 0) doc_id")
    assert [
        select_labelled_target(corpus_df, ids_df, max_docs).count()
        for max_docs in (10, 50)
    ] == [10, 39]


def test_resampling_handles_duplicate_rows_empty_target_and_empty_input(spark):
    corpus_df = documents(spark, [(None, "the same row")] * 10)
    resampled_df = importance_resample(corpus_df, corpus_df.limit(0), 0.3).select(
        F.round("log_weight", 9), "kept"
    )
    assert Counter(collect_sorted_rows(resampled_df)) == {(0, True): 3, (0, False): 7}
    assert importance_resample(corpus_df.limit(0), corpus_df, 0.5).isEmpty()
