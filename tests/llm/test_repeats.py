"""Tests for suffix arrays and substring deduplication against brute-force references."""

from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from bandwatch.llm import repeats
from bandwatch.llm.suffix_arrays import build_plcp_array, build_suffix_array
from tests.comparing import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)

BYTE_FRAGMENTS = [b"\0", b"a", b"ab", b"b" * 20, b"\xff"]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=1).map(b"".join))
@example(b"a" * 700)
@example(b"abaab" * 300)
@example(bytes(Random(1).choices(b"abc", k=3_000)) * 2)
def test_suffix_and_plcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data)
    suffixes = [text[start:] for start in suffix_array]
    assert suffixes == sorted(text[start:] for start in range(len(text)))
    expected = [
        len(commonprefix(pair))
        for pair in zip([b"", *suffixes], suffixes, strict=False)
    ]
    assert build_plcp_array(data, suffix_array)[suffix_array].tolist() == expected


def test_suffix_array_handles_many_distinct_substrings():
    text = Random(2).randbytes(300_000)
    text += text[:5_000]
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8))
    prefixes = [text[start : start + 5_001] for start in suffix_array[::7]]
    assert prefixes == sorted(prefixes)


def assert_spans_match_brute_force(spark, texts: list[str | None], window: int) -> None:
    texts = dict(
        zip(Random(0).sample(range(-999, 9_999), len(texts)), texts, strict=True)
    )
    spans = brute_force.find_repeated_spans(texts, window)
    cleaned_df = repeats.remove_repeats(
        with_conflicting_columns(documents(spark, texts.items())), window
    )
    actual = {
        row.doc_id: (row.n_bytes, row.spans, row.kept) for row in cleaned_df.collect()
    }
    assert actual == {
        n: (
            len((text or "").encode()),
            spans[n],
            brute_force.remove_spans(text, spans[n]),
        )
        for n, text in texts.items()
    }


def test_remove_repeats_handles_duplicates_shared_passages_runs_and_long_texts(spark):
    rng = Random(3)
    passage = prose(rng, 60)
    long_text = prose(rng, 40_000)
    window_text = "".join(rng.choices("abcdefgh", k=100))
    texts = [
        *EDGE_CASE_TEXTS,
        window_text,
        f"<{window_text}>",
        window_text[:99],
        window_text[:50],
        window_text[50:],
        window_text + window_text,
    ]
    texts += ["a" * n for n in (100, 101, 5_000)] + [
        "xy" * 50 + "x",
        "uv" * 51,
        "🌡" * 26,
    ]
    texts += [f"{prose(rng, 30)} {passage} {prose(rng, 30)}" for _ in range(20)]
    texts += [long_text, apply_random_edits(rng, long_text, 900), passage, passage]
    assert_spans_match_brute_force(spark, texts, 100)


@pytest.mark.parametrize("window", [8, 30])
def test_skewed_anchors_are_split_further(unmerged, monkeypatch, window):
    monkeypatch.setattr(repeats, "SHARD_PIECES", 20)
    monkeypatch.setattr(repeats, "CROWDED_PIECES", 20)
    unmerged.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rng = Random(4)
    shared_line = " a line that many have "
    texts = [prose(rng, 3) + shared_line + prose(rng, 3) for _ in range(400)]
    texts += ["".join(rng.choices("ab", [6, 1], k=300)) for _ in range(30)] + [
        texts[0]
    ] * 200
    assert_spans_match_brute_force(unmerged, texts, window)


def test_duplicate_rows_count_as_one_document_and_null_ids_rank_last(spark):
    text = prose(Random(5), 30)
    other_text = prose(Random(6), 30)
    rows = [
        (None, text),
        (9, text),
        (9, text),
        (12, f"1{other_text}"),
        (12, f"2{other_text}"),
    ]
    actual = collect_sorted_rows(
        repeats.remove_repeats(documents(spark, rows)).select("doc_id", "kept")
    )
    assert actual[:3] == [(None, b""), (9, text.encode()), (9, text.encode())]
    assert sorted(len(data) for _, data in actual[3:]) == [
        1,
        1 + len(other_text.encode()),
    ]


def test_remove_repeats_handles_empty_input(spark):
    assert repeats.remove_repeats(documents(spark, [])).isEmpty()
