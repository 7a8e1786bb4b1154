"""Tests for the helpers shared by all corpus operators."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, isnull, lit, spark_partition_id, when

from bandwatch.llm.batches import rebatch_by_size, flatten_bytes, rebatch_by_key
from bandwatch.llm.frames import (
    skew_safe_join,
    carried,
    materialize,
    unpack_carried_columns,
)
from bandwatch.llm.words import hash_words
from tests.comparing import get_executed_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS


@pytest.mark.parametrize("threshold", ["10m", "100"], ids=["broadcast", "salted"])
def test_skew_safe_join_matches_null_keys_and_avoids_partition_skew(
    unmerged, threshold
):
    unmerged.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    skewed_df = unmerged.range(3_000).selectExpr(
        "if(id % 3 > 0, id % 50, null) key", "id"
    )
    lookup_df = unmerged.range(-1, 40).selectExpr(
        "nullif(id, -1) key", "string(id) label"
    )
    joined_df = skew_safe_join(skewed_df, lookup_df, "key", "id", "left")

    assert ("Broadcast" in get_executed_plan(joined_df)) == (threshold == "10m")
    expected_label = when(isnull("key"), "-1").when(
        col("key") < 40, col("key").cast("string")
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed_df.withColumn("label", expected_label)
    )
    assert (
        max(
            n
            for _, n in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 700
    )


def test_result_column_overrides_carried_column_with_same_name(spark):
    df = spark.sql("SELECT 1 AS `a.b`, 2 AS Kept").select(carried(["a.b", "Kept"]))
    assert unpack_carried_columns(df.withColumn("kept", lit(3))).first().asDict() == {
        "a.b": 1,
        "kept": 3,
    }


def test_materialize_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert (
        materialize(spark.range(3)).count() == 3 and spark.conf.getAll == original_conf
    )


def test_rebatching_respects_row_and_group_boundaries():
    texts = ["abc", None, "d" * 9, "", "e", "f"]
    batch = pa.record_batch({"key": [1, 1, 1, 2, 3, 3], "text": texts})
    assert [len(chunk) for chunk in rebatch_by_size([batch, batch[:0]], "text", 4)] == [
        3,
        3,
    ]
    groups = rebatch_by_key(
        [batch[:1], batch[1:4], batch[:0], batch[4:]], ["key"], least_rows=2
    )
    assert [group["key"].to_pylist() for group in groups] == [[1, 1, 1], [2, 3, 3]]
    data, offsets = flatten_bytes(batch["text"][1:5])
    assert (data.tobytes(), offsets.tolist()) == (b"d" * 9 + b"e", [0, 0, 9, 9, 10])


def test_word_hashes_are_case_insensitive_without_collisions():
    long_words = " ".join(
        f"{'x' * 8}{middle}{'y' * 20}" for middle in ("", "a", "A", "b", "\0")
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "One a\0 a\0\0 é",
        "abcdefgh12345678 12345678abcdefgh",
        long_words,
    ]
    hashes, offsets = hash_words(pa.array(texts))
    words = [
        word.encode().lower() for text in texts for word in brute_force.words(text)
    ]
    assert np.diff(offsets).tolist() == [len(brute_force.words(text)) for text in texts]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )
