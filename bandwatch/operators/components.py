"""Connected components by iterative graph contraction.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", ICDE 2020), which needs a logarithmic number of passes regardless of graph diameter. Each
pass merges all nodes connected within a bounded chunk of edges, not only direct neighbors, so a
graph whose adjacent nodes have nearby ids converges in one or two passes.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from bandwatch.operators.joins import Lookup
from bandwatch.sources.folders import snapshot

ARROW_BATCHES_PER_CHUNK = 100

# 2**64 divided by the golden ratio. It is odd, so multiplying by it permutes 64-bit integers.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected edges ``(a BIGINT, b BIGINT)`` with its ``component``.

    The label is the id of one of the component's nodes. Hubs and giant components are spread across
    tasks: range partitioning can split a node's edges, and relabeling uses skew-aware joins.
    """
    labels_by_pass = []
    edges = snapshot(edges)
    while True:
        labels = Lookup(
            _label_within_chunks(edges, seed=len(labels_by_pass) + 1), "old"
        )
        labels_by_pass.append(labels)
        contracted = _relabel(_relabel(edges, "a", labels), "b", labels)
        edges = snapshot(contracted.filter(col("a") != col("b")).distinct())
        if edges.isEmpty():
            break

    for prev_labels in reversed(labels_by_pass[:-1]):
        composed = _relabel(
            prev_labels.table.toDF("node", "component"), "component", labels
        )
        labels = Lookup(composed.toDF("old", "new"), "old")
    return labels.table.toDF("node", "component")


def _relabel(rows: DataFrame, column: str, labels: Lookup) -> DataFrame:
    joined = labels.attach_to(rows.withColumnRenamed(column, "old"), "left")
    return joined.withColumn(column, coalesce("new", "old")).select(rows.columns)


def _label_within_chunks(edges: DataFrame, seed: int) -> DataFrame:
    multiplier = np.uint64(pow(_HASH_MULTIPLIER, seed, 2**64))
    batches_per_chunk = ARROW_BATCHES_PER_CHUNK

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_per_chunk)):
            ids = np.concatenate(
                [c.to_numpy() for c in pa.Table.from_batches(chunk).columns]
            )
            hashed_ids = ids.view(np.uint64) * multiplier
            _, first_indices, endpoints = np.unique(
                hashed_ids, return_index=True, return_inverse=True
            )
            nodes, (a, b) = ids[first_indices], endpoints.reshape(2, -1)

            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root != root[root]).any():
                    root = root[root]

            sources = np.unique(a)
            yield pa.RecordBatch.from_pydict(
                {"node": nodes[sources], "component": nodes[root[sources]]}
            )

    bidirectional_edges = edges.select("a", "b").union(edges.select("b", "a"))
    labels = bidirectional_edges.orderBy("a", "b").mapInArrow(
        label_partition, "node BIGINT, component BIGINT"
    )
    return labels.groupBy("node").agg(F.min("component")).toDF("old", "new")
