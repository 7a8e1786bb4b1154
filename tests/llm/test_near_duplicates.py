"""Tests for near-duplicate grouping against a brute-force all-pairs comparison."""

from fractions import Fraction
from random import Random

import numpy as np
import pytest

from bandwatch.llm import set_links
from bandwatch.llm.chosen_paths import ChosenPathForest, compute_minhash_tokens
from bandwatch.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)


def assert_groups_match_brute_force(spark, texts: list[str | None]) -> dict[int, int]:
    texts = dict(
        zip(Random(0).sample(range(-999, 9_999), len(texts)), texts, strict=True)
    )
    groups = brute_force.connected_components(texts, Fraction(85, 100))
    result_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, texts.items())), 0.85
    )
    assert collect_sorted_rows(result_df) == sorted(
        (
            doc_id,
            len(brute_force.shingles(text)),
            groups[doc_id],
            groups[doc_id] == doc_id,
        )
        for doc_id, text in texts.items()
    )
    return groups


def test_grouping_handles_threshold_pairs_chains_and_extreme_text_lengths(spark):
    rng = Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Two  words",
        "two\nwords",
        "words two",
        "É",
        "é",
    ]
    for n_shingles in [85, 84] * 40:
        words = prose(rng, 104).split()
        texts += " ".join(words), " ".join(words[: n_shingles + 4])
    chain_words = prose(rng, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    long_text = prose(rng, 60_000)
    assert_groups_match_brute_force(
        spark, [*texts, long_text, apply_random_edits(rng, long_text, 500)]
    )


def test_oversized_buckets_are_split_without_losing_matches(unmerged, monkeypatch):
    monkeypatch.setattr(set_links, "BLOCK_SETS", 48)
    unmerged.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(3)
    dense_base = prose(rng, 200)
    sparse_base = prose(rng, 100)
    texts = [
        apply_random_edits(rng, dense_base, rng.choice([0, 1, 1, 1, 3, 4]))
        for _ in range(500)
    ]
    # These variants are near-duplicates of the base text, but rarely of each other.
    texts += [
        sparse_base,
        *(apply_random_edits(rng, sparse_base, 1) for _ in range(200)),
    ]
    groups = assert_groups_match_brute_force(unmerged, texts)
    assert 10 < len(set(groups.values())) < 150


def test_tree_nodes_with_shared_passage_split_until_duplicates_are_found(spark):
    rng = Random(5)
    passage = prose(rng, 50)
    texts = [f"{passage} {prose(rng, 30)}" for _ in range(900)]
    groups = assert_groups_match_brute_force(
        spark, texts + [f"{text} more" for text in texts[:50]]
    )
    assert len(set(groups.values())) == 900


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    text_a, text_b, text_c = (prose(Random(seed), 60) for seed in range(3))
    rows = [
        (5, text_a),
        (5, text_a),
        (7, text_a + " more"),
        (None, text_a),
        (None, text_a),
        (1, None),
    ]
    rows += [(20, text_b), (21, text_b), (21, text_c), (22, text_c)]
    corpus_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    expected = [(None, text_a), (1, None), (5, text_a), (20, text_b)]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == expected


def test_grouping_handles_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()


def test_forest_meets_target_recall_and_separates_dissimilar_sets(spark):
    rng, rows = np.random.default_rng(4), []
    for pair_id in range(2_000):
        elements = rng.integers(2**64, size=100, dtype=np.uint64)
        for side, subset in enumerate(
            [elements, elements[: 80 if pair_id % 2 else 20]]
        ):
            rows.append(
                (
                    2 * pair_id + side,
                    len(subset),
                    compute_minhash_tokens(subset).tobytes(),
                )
            )
    sets_df = spark.createDataFrame(rows, "id LONG, size LONG, tokens BINARY")
    candidates_df = (
        ChosenPathForest(0.8, recall=0.9, strides=(12,))
        .neighborhoods(sets_df)
        .filter("id != leader")
    )
    assert (
        candidates_df.filter("id % 4 = 3").count() >= 880
        and candidates_df.filter("id % 4 = 1").isEmpty()
    )


def test_rejects_threshold_outside_unit_interval():
    with pytest.raises(ValueError, match="threshold"):
        ChosenPathForest(1.5)
