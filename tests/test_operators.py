"""Test the generic operators on inputs with high-degree nodes, hot keys and long chains."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    first,
    lit,
    repeat,
    row_number,
    spark_partition_id,
)

from bandwatch.operators import components, joins, offsets, skew
from bandwatch.operators.links import Neighbors, orient_links_by_degree
from bandwatch.operators.offsets import fit_offsets
from bandwatch.operators.ordering import (
    number_rows_in_slices,
    number_rows,
    range_partition_and_sort,
)
from tests.comparing import collect_sorted_rows
from tests.graphs import reference_components, least_squares_offsets


@pytest.fixture
def skewed(unmerged):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    df = unmerged.range(3_000, numPartitions=4)
    return df.selectExpr("if(id % 3 = 0, 0, id % 101) key", "id % 7 value", "id")


def test_range_partitioning_splits_hot_key(skewed):
    sizes = (
        range_partition_and_sort(skewed, ["key", "value", "id"])
        .groupBy("slice")
        .count()
    )
    assert max(size for _, size in collect_sorted_rows(sizes)) < 1_000 * 0.7


def test_key_is_hot_only_if_it_causes_task_skew(skewed, monkeypatch):
    def find_hot_keys(*subgroup_cols: str) -> list[tuple]:
        is_hot_key = skew.HotKeys(skewed, "key", *subgroup_cols).is_listed
        return collect_sorted_rows(skewed.filter(is_hot_key).select("key").distinct())

    assert find_hot_keys() == []
    monkeypatch.setattr(skew, "HARMLESS_GROUP_ROWS", 1)
    assert (find_hot_keys(), find_hot_keys("value")) == ([(0,)], [])


@pytest.mark.parametrize(
    ("harmless_rows", "listed_keys"),
    [(5_000, 9), (100, 9), (100, 1)],
    ids=["none", "one", "all"],
)
def test_numbering_matches_row_number_regardless_of_key_splitting(
    skewed, monkeypatch, harmless_rows, listed_keys
):
    monkeypatch.setattr(skew, "HARMLESS_GROUP_ROWS", harmless_rows)
    monkeypatch.setattr(skew, "LISTED_KEYS", listed_keys)
    window = Window.partitionBy("key")
    order_cols = ["value", "id"]
    expected = skewed.select(
        "id",
        row_number().over(window.orderBy(order_cols)),
        count("*").over(window),
        first("id").over(window.orderBy(order_cols)),
    )
    numbered_df = skew.HotKeys(skewed, "key").route(
        skewed,
        lambda df: number_rows(df, ["key"], order_cols),
        lambda df: number_rows_in_slices(df, ["key"], order_cols),
    )
    first_id = col("first.id").alias("first_id")
    assert collect_sorted_rows(
        numbered_df.select("id", "position", "group_size", first_id)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_MAX_VALUES, 10], ids=["small", "large"]
)
def test_lookup_is_broadcast_only_below_threshold(skewed, monkeypatch, capsys, limit):
    monkeypatch.setattr(joins, "BROADCAST_MAX_VALUES", limit)
    monkeypatch.setattr(skew, "HARMLESS_GROUP_ROWS", 100)
    lookup_df = skewed.sparkSession.range(60).selectExpr("id key", "-id label")
    joined_df = joins.join_lookup(skewed, lookup_df, "key")
    joined_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (limit > 10)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key")
    )
    assert (
        max(
            n
            for _, n in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 1_000 * 0.7
    )


def test_as_literal_respects_row_and_byte_limits(spark):
    wide_df = spark.range(1).select(
        repeat(lit("x"), joins.LITERAL_MAX_BYTES).alias("text")
    )
    assert joins.as_literal(spark.range(joins.LITERAL_MAX_ROWS)) is not None
    assert joins.as_literal(spark.range(joins.LITERAL_MAX_ROWS + 1)) is None
    assert joins.as_literal(wide_df) is None


def test_links_are_deduplicated_and_oriented_toward_hub(spark):
    hub_links = [(0, spoke) for spoke in range(1, 20)]
    links = [*hub_links, (5, 0), (5, 5), (6, None), (0, 7)]
    oriented_links = orient_links_by_degree(
        spark.createDataFrame(links, "sensor_id LONG, neighbor_id LONG")
    )
    assert collect_sorted_rows(oriented_links) == [
        (spoke, hub) for hub, spoke in hub_links
    ]


@pytest.fixture
def hub_edges(unmerged, monkeypatch):
    """Disable auto-broadcast and AQE, and return edges of which a third connect to node 0."""
    monkeypatch.setattr(skew, "HARMLESS_GROUP_ROWS", 100)
    monkeypatch.setattr(offsets, "ARCS_PER_TASK", 100)
    unmerged.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    unmerged.conf.set("spark.sql.adaptive.enabled", "false")
    return unmerged.range(1, 6_001).selectExpr("id a", "if(id % 3 = 0, 0, id + 1) b")


def assert_partitions_balanced(df) -> None:
    sizes = [
        size
        for _, size in collect_sorted_rows(df.groupBy(spark_partition_id()).count())
    ]
    assert len(sizes) == 8 and max(sizes) < 1.5 * np.mean(sizes)


def test_solver_join_splits_hub_across_partitions(hub_edges):
    partitioned_edges = offsets.PartitionedEdges(hub_edges.toDF("node", "neighbor"))
    assert_partitions_balanced(
        partitioned_edges.join(hub_edges.selectExpr("a - 1 neighbor"))
    )


def test_neighbor_join_splits_hub_across_partitions(hub_edges):
    df = hub_edges.selectExpr("a - 1 sensor_id", "int(a < 0) minute")
    neighbors = Neighbors(hub_edges.toDF("sensor_id", "neighbor_id"))
    assert_partitions_balanced(neighbors.meet(df, df, ["minute"]))


def test_component_relabeling_handles_hub_without_skew(hub_edges):
    labels = joins.Lookup(hub_edges.selectExpr("a - 1 b", "a label"), "b")
    assert_partitions_balanced(labels.attach_to(hub_edges, "left"))
    component_sizes = (
        components.connected_components(hub_edges).groupBy("component").count()
    )
    assert [size for _, size in collect_sorted_rows(component_sizes)] == [6_001]


def test_connected_components_match_reference_across_many_small_chunks(
    unmerged, monkeypatch
):
    monkeypatch.setattr(components, "ARROW_BATCHES_PER_CHUNK", 1)
    unmerged.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    nodes = Random(5).sample(range(-(10**12), 10**12), 700)
    chain_edges = [
        (nodes[i], nodes[i + 1]) for i in range(499) if i not in (300, 302, 420)
    ]
    edges = (
        chain_edges
        + [(nodes[500], spoke) for spoke in nodes[501:]]
        + [(-(2**63), 2**63 - 1)]
    )

    labels = components.connected_components(
        unmerged.createDataFrame(edges, "a LONG, b LONG")
    )
    actual = collect_sorted_rows(labels.groupBy("component").agg(collect_list("node")))
    assert Counter(frozenset(members) for _, members in actual) == Counter(
        reference_components([], edges)
    )


def test_offsets_are_within_tolerance_on_chain_with_hub(spark):
    rng = Random(2)
    pairs = (
        [(n, n + 1) for n in range(1, 60)]
        + [(0, n) for n in range(1, 60, 3)]
        + [(70, 71)]
    )
    edges = [(a, b, rng.gauss(0, 3)) for a, b in pairs]
    edges_df = spark.createDataFrame(edges, "a LONG, b LONG, difference DOUBLE")
    fitted_offsets = np.array(
        collect_sorted_rows(fit_offsets(edges_df, penalty=2.0, tolerance=0.001))
    )
    np.testing.assert_allclose(
        fitted_offsets, least_squares_offsets(edges, 2.0), rtol=0, atol=0.001
    )
