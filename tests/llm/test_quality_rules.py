"""Tests for quality metrics against brute-force counts, and for the false rejection bound."""

import math
import re
from random import Random

import pytest
from pyspark.sql.functions import avg, col

from bandwatch.llm.quality_rules import (
    binomial_log_cdf,
    drop_low_quality,
    evaluate_quality,
)
from bandwatch.llm.text_measures import with_measures
from tests.comparing import get_executed_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id LONG, quality INT"


def make_text_with_symbols(rng: Random, n_symbols: int) -> str:
    return prose(rng, 100).replace(" ", "# ", n_symbols)


def test_base_metrics_match_brute_force_and_filter_without_labels(spark):
    rng = Random(1)
    passage = prose(rng, 15)
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \n \na\r\na\n#*$%&|<>!",
        "a " * 8,
        "a " * 9,
        prose(rng, 100_000),
    ]
    texts += [prose(rng, n) for n in (19, 20)]
    texts += [f"{passage} {prose(rng, n)}\n{passage}" for n in (69, 70)]
    texts += [
        " ".join(rng.choices(["a", "b", "A\n"], [9, 9, 1], k=60)) for _ in range(100)
    ]
    corpus_df = with_conflicting_columns(documents(spark, enumerate(texts)))
    actual = collect_sorted_rows(
        evaluate_quality(corpus_df, spark.createDataFrame([], LABEL_SCHEMA))
    )

    for text, row in zip(texts, actual, strict=True):
        n_words, *_, n_repeat_words = metrics = brute_force.compute_quality_metrics(
            text
        )
        failed = n_words < 20 or 100 * n_repeat_words > 30 * n_words
        assert row[1:8] == (*metrics, failed, not failed)
    assert not re.search(
        "Python|Arrow|Pandas",
        get_executed_plan(with_measures(corpus_df.select("text"))),
    )


def test_binomial_log_cdf_is_accurate_even_when_terms_underflow(spark):
    cases = [(0, 0), (0, 150), (1, 150), (7, 300), (300, 300), (700, 40_000)]
    result_df = spark.createDataFrame(cases, "k LONG, n LONG").select(
        "k", "n", binomial_log_cdf(col("k"), col("n"), 0.02)
    )
    for k, n, actual in collect_sorted_rows(result_df):
        scaled_sum = sum(math.comb(n, i) * 49 ** (k - i) for i in range(k + 1))
        expected = math.log(scaled_sum) + (n - k) * math.log(49) - n * math.log(50)
        assert actual == pytest.approx(expected, abs=1e-8)


def test_per_stratum_false_rejection_bound_takes_priority_over_accuracy(spark):
    # Bad documents outnumber and overlap the good ones, so fitting alone would over-reject.
    rng, rows, labels = Random(2), [], []
    symbol_ranges = {
        "plain": (range(6), range(8, 30)),
        None: (range(30), range(15, 45)),
    }
    for doc_id in range(9_000):
        lang = rng.choice([*symbol_ranges])
        is_good = rng.random() < 0.35
        rows.append(
            (
                doc_id,
                make_text_with_symbols(
                    rng, rng.choice(symbol_ranges[lang][not is_good])
                ),
                lang,
            )
        )
        labels.append((doc_id, int(is_good)))
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    calibration_df = labels.where("doc_id % 2 = 0")
    evaluated_df = evaluate_quality(
        documents(spark, rows), calibration_df, carry=["doc_id", "lang"]
    )

    held_out_groups = evaluated_df.join(
        labels.where("doc_id % 2 = 1"), "doc_id"
    ).groupBy("lang", "quality")
    keep_rates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            held_out_groups.agg(avg(col("kept").cast("int")))
        )
    }
    assert keep_rates["plain", 1] == 1 and keep_rates["plain", 0] == 0
    assert keep_rates[None, 1] >= 0.98 and keep_rates[None, 0] < 0.6


def test_calibration_ignores_duplicates_and_null_labels_and_pools_small_strata(spark):
    rng = Random(3)
    low_quality_rows = [(-1, make_text_with_symbols(rng, 60), "a")] * 2 + [
        (None, make_text_with_symbols(rng, 60), "new")
    ]
    labels = [(n, 1) for n in range(200)] * 2 + [(None, 1), (-1, None)]

    def count_retained(good_rows: list[tuple]) -> int:
        corpus_df = with_conflicting_columns(
            documents(spark, good_rows + low_quality_rows)
        )
        filtered_df = drop_low_quality(
            corpus_df, spark.createDataFrame(labels, LABEL_SCHEMA)
        )
        assert filtered_df.columns == corpus_df.columns
        return filtered_df.count()

    assert (
        count_retained([(n, prose(Random(n % 20), 50), "a") for n in range(200)]) == 203
    )
    assert (
        count_retained([(n, prose(rng, 50), "abcd"[n % 4]) for n in range(200)]) == 200
    )


def test_evaluate_quality_handles_empty_input(spark):
    assert evaluate_quality(
        documents(spark, []), spark.createDataFrame([(1, 1)], LABEL_SCHEMA)
    ).isEmpty()
