"""Tests for the pruned graph and sharded nearest-neighbor search against exact search."""

import numpy as np
import pytest

from bandwatch.llm.neighbors import build_index, search_index
from bandwatch.llm.pruned_graph import NO_NODE, GraphParams, build_graph, robust_prune
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import with_conflicting_columns

VECTOR_SCHEMA = "vec_id LONG, embedding ARRAY<FLOAT>"


def test_pruning_keeps_diverse_edges_and_relaxation_keeps_long_edges():
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3], [10, 0]], np.float32)

    def prune_neighbors(relaxation: float) -> list[int]:
        candidates = np.array([[4, 0, 2, NO_NODE, 1, 3, 1]])
        params = GraphParams(degree=4, relaxation=relaxation)
        return robust_prune(points, np.array([0]), candidates, params)[0].tolist()

    assert (prune_neighbors(1.0), prune_neighbors(1.2)) == (
        [1, 3, NO_NODE, NO_NODE],
        [1, 3, 4, NO_NODE],
    )


def test_all_nodes_are_reachable_in_tight_clusters():
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(6, 32)), 100, axis=0)
    points = (points + rng.normal(size=points.shape) / 1_000).astype(np.float32)
    graph = build_graph(points, GraphParams(degree=4, build_beam=8))
    assert sorted(graph.search(points[:1], len(points))[0]) == list(range(len(points)))


def test_recall_on_random_clustered_and_heavily_duplicated_vectors(spark):
    rng = np.random.default_rng(2)
    clusters = np.repeat(rng.normal(size=(5, 48)), 200, axis=0)
    clusters += rng.normal(size=clusters.shape) / 20
    points = np.vstack([rng.normal(size=(5_000, 48)), clusters, np.ones((3_000, 48))])
    vectors = dict(enumerate(rng.permutation(points).astype(np.float32).tolist()))
    vectors_df = spark.createDataFrame(vectors.items(), VECTOR_SCHEMA)
    index_df = build_index(vectors_df)
    actual = collect_sorted_rows(
        search_index(index_df, vectors_df.filter("vec_id % 100 = 0"), 5, block_rows=40)
    )

    assert index_df.selectExpr("sum(size(vec_ids))").first()[0] == len(vectors)
    expected = {
        query_id: dict(brute_force.nearest(vectors, query_id, 5))
        for query_id in range(0, 9_000, 100)
    }
    hits = [
        abs(expected[query_id].get(vec_id, 9) - score) < 1e-12
        for query_id, _, vec_id, score in actual
    ]
    assert len(hits) == 5 * len(expected) and np.mean(hits) >= 0.97


def test_search_handles_ties_duplicates_and_invalid_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (4, [1.0, 0.0]),
        (4, [1.0, 0.0]),
        (3, [2.0, 0.0]),
        (-1, [1.0, 0.0]),
        (5, [-3.0, 4.0]),
    ]
    rows += enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0], [1.0]], start=10
    )
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*rows, (None, [1.0, 0.0])], VECTOR_SCHEMA)
    )
    result_df = search_index(
        build_index(vectors_df), vectors_df.filter("vec_id >= 4"), k=5
    )
    expected = [(4, 1, -1, 1.0), (4, 2, 3, 1.0), (4, 3, 5, -0.6)]
    expected += [(5, 1, -1, -0.6), (5, 2, 3, -0.6), (5, 3, 4, -0.6)]
    assert_same_rows(collect_sorted_rows(result_df), expected)


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["no rows", "only the query"])
def test_search_returns_no_neighbors_without_other_vectors(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert search_index(build_index(vectors_df), vectors_df, k=5).isEmpty()
