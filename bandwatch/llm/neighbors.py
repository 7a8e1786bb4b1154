"""Approximate nearest neighbor search by cosine similarity, over a sharded Vamana graph index.

Rows are hash-partitioned by id, so dense regions and frequent vectors cannot skew the shards.
Each shard builds its own graph. Blocks of queries are searched against every shard, then the
per-shard results are rescored exactly and merged into a global top k.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    size,
)

from bandwatch.llm.arrays import lengths_to_offsets, concat_ranges, runs
from bandwatch.llm.batches import list_array
from bandwatch.llm.frames import (
    all_partition_ids,
    skew_safe_join,
    hash_partition_id,
    materialize,
)
from bandwatch.llm.pruned_graph import NO_NODE, Graph, GraphParams, build_graph

MIN_SHARDS = 4

_SHARD_KEY = ("dimension", "shard")
_INDEX_SCHEMA = (
    "dimension INT, shard LONG, node INT, vec_ids ARRAY<LONG>, vector ARRAY<DOUBLE>, "
    "neighbors ARRAY<INT>, is_entry BOOLEAN"
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 128


def build_index(
    vectors: DataFrame, params: GraphParams = GraphParams(), *, shard_rows: int = 8_192
) -> DataFrame:
    """Index ``vectors`` (``vec_id``, ``embedding``) in shards of up to roughly ``shard_rows`` rows.

    Returns one row per graph node; write it out to persist the index. Identical vectors within a
    shard share a node. Rows with a null id are dropped, as are vectors that are null, empty, zero
    or have a null or non-finite component. Rows are deduplicated and other columns are ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    n_shards = greatest(ceil(count("*") / shard_rows), lit(MIN_SHARDS))
    shard_counts = valid_df.groupBy("dimension").agg(n_shards.alias("n_shards"))
    valid_df = skew_safe_join(valid_df, shard_counts, "dimension", "vec_id")
    shards = valid_df.withColumn(
        "shard", hash_partition_id("n_shards", "vec_id")
    ).groupBy(*_SHARD_KEY)
    return materialize(
        shards.applyInArrow(lambda shard: _index_shard(shard, params), _INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    beam_width: int = 96,
    block_rows: int = 8_192,
) -> DataFrame:
    """Find ``k`` approximate nearest neighbors for each of ``queries`` (``vec_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine
    similarity of the original vectors. Ties go to the smaller id, and self-matches are excluded.
    A larger ``beam_width`` improves recall. Queries are validated like indexed rows and compared
    only with vectors of the same dimension. An id with several vectors gets its highest score.
    Empty inputs produce an empty result.
    """
    queries = _filter_valid_vectors(queries)
    shard_counts = index.groupBy("dimension").agg(
        (F.max("shard") + 1).alias("n_shards")
    )
    block_counts = queries.groupBy("dimension").agg(
        ceil(count("*") / block_rows).alias("n_blocks")
    )
    partition_counts = shard_counts.join(block_counts, "dimension")
    replicated_queries = skew_safe_join(
        queries, partition_counts, "dimension", "vec_id"
    ).withColumns(
        {
            "block": hash_partition_id("n_blocks", "vec_id"),
            "shard": explode(all_partition_ids("n_shards")),
        }
    )
    replicated_index = skew_safe_join(index, partition_counts, "dimension", "vec_ids")
    replicated_index = replicated_index.withColumn(
        "block", explode(all_partition_ids("n_blocks"))
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, max(beam_width, k + 1))

    cogrouped = replicated_queries.groupBy(*_SHARD_KEY, "block").cogroup(
        replicated_index.groupBy(*_SHARD_KEY, "block")
    )
    candidates = cogrouped.applyInArrow(
        search, "query_id LONG, vec_id LONG, score DOUBLE"
    )
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    typed_df = vectors.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )
    # A null component makes the sum null, and Spark orders NaN above infinity.
    squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + x * x)
    is_valid = (
        col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < float("inf"))
    )
    return typed_df.filter(is_valid).withColumn("dimension", size("vector"))


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / _l2_norms(vectors)[:, None]).astype(np.float32)


def _index_shard(rows: pa.Table, params: GraphParams) -> pa.Table:
    vectors, row_nodes = np.unique(
        _lists_to_matrix(rows["vector"]), axis=0, return_inverse=True
    )
    row_nodes, vec_ids = np.unique(
        np.column_stack([row_nodes, rows["vec_id"].to_numpy()]), axis=0
    ).T
    graph = build_graph(_normalize_vectors(vectors), params)
    node_ids = np.arange(len(vectors), dtype=np.int32)
    return pa.table(
        {
            "dimension": rows["dimension"][: len(vectors)],
            "shard": rows["shard"][: len(vectors)],
            "node": node_ids,
            "vec_ids": list_array(
                np.ascontiguousarray(vec_ids),
                lengths_to_offsets(np.bincount(row_nodes)),
            ),
            "vector": _matrix_to_lists(vectors),
            "neighbors": _matrix_to_lists(graph.neighbors),
            "is_entry": np.isin(node_ids, graph.entries),
        }
    )


def _search_shard(
    queries: pa.Table, nodes: pa.Table, k: int, beam_width: int
) -> pa.Table:
    if not len(queries) or not len(nodes):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _lists_to_matrix(nodes["vector"])
    id_lists = nodes["vec_ids"].combine_chunks()
    norms = _l2_norms(vectors)
    id_offsets = id_lists.offsets.to_numpy()
    entry_points = np.flatnonzero(nodes["is_entry"])
    graph = Graph(
        _normalize_vectors(vectors), _lists_to_matrix(nodes["neighbors"]), entry_points
    )

    results = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries[start : start + _QUERY_BATCH_SIZE]
        query_vectors = _lists_to_matrix(batch["vector"])
        beams = graph.search(_normalize_vectors(query_vectors), beam_width)
        query_indices = (beams != NO_NODE).nonzero()[0]
        candidates = beams[beams != NO_NODE]
        dot_products = (query_vectors[query_indices] * vectors[candidates]).sum(axis=1)
        scores = dot_products / (
            _l2_norms(query_vectors)[query_indices] * norms[candidates]
        )

        # A node's ids share a score, so keep only the k smallest, plus one in case of a self-match.
        n_ids = np.minimum(np.diff(id_offsets)[candidates], k + 1)
        vec_ids = id_lists.values.to_numpy()[
            concat_ranges(id_offsets[candidates], n_ids)
        ]
        query_ids = np.repeat(batch["vec_id"].to_numpy()[query_indices], n_ids)
        results.append(_select_top_k(query_ids, vec_ids, np.repeat(scores, n_ids), k))
    return pa.concat_tables(results)


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return the ``k`` highest-scoring distinct ids per query, excluding self-matches."""
    order = np.lexsort((-scores, vec_ids, query_ids))
    order = order[runs(query_ids[order], vec_ids[order])[0]]
    order = order[query_ids[order] != vec_ids[order]]
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    order = order[concat_ranges(0, runs(query_ids[order])[1]) < k]
    return pa.table(
        [query_ids[order], vec_ids[order], scores[order]], schema=_SEARCH_RESULT_SCHEMA
    )
