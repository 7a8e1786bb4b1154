"""Exact Jaccard similarity verification for candidate neighborhoods of any size.

A neighborhood that fits in one comparison cell gets an all-pairs comparison by matrix product. A
larger one, such as thousands of near duplicates, is partitioned into blocks, with a few seed members
replicated to every block. Members connected to the main seed component within their block
(``is_insider``) need not be compared with each other. The unmatched members are then compared with
every block. This yields the same connected components as an all-pairs comparison.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from bandwatch.llm.arrays import runs
from bandwatch.llm.batches import Batches, flatten_bytes, rebatch_by_key
from bandwatch.llm.frames import (
    all_partition_ids,
    skew_safe_join,
    hash_partition_id,
    materialize,
)

BLOCK_SETS = 512
BLOCK_ELEMENTS = 2**19

_MEMBERS_PER_SEED = 32
_COLUMN_BATCH_SIZE = 4_096


def build_similarity_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build edges ``(a, b)`` spanning the components of each neighborhood's similarity graph.

    ``members`` has ``leader``, ``id`` and ``size``; ``sets`` has ``id`` and ``elements`` (packed
    64-bit hashes). Both should be materialized. Each cell emits at most one edge per member.
    """
    block_counts = members.groupBy("leader").agg(
        _required_block_count().alias("n_blocks")
    )
    members = skew_safe_join(members, block_counts, "leader", "id")
    members = materialize(
        members.withColumn("block", hash_partition_id("n_blocks", "leader", "id"))
    )

    is_sampled = pmod(xxhash64("id"), col("n_blocks") * _MEMBERS_PER_SEED) == 0
    is_seed = (col("n_blocks") > 1) & (is_sampled | (col("id") == col("leader")))
    assigned_blocks = when(is_seed, all_partition_ids("n_blocks")).otherwise(
        array("block")
    )
    seeded = members.withColumns({"is_seed": is_seed, "row": lit(0).cast("long")})
    components = _run_comparisons(
        seeded.withColumn("block", explode(assigned_blocks)), sets, threshold
    )

    multi_block = members.filter(col("n_blocks") > 1)
    if not multi_block.isEmpty():
        unmatched = materialize(
            multi_block.join(components.filter("is_insider"), ["leader", "id"], "anti")
        )
        if not unmatched.isEmpty():
            components = components.union(
                _run_comparisons(
                    _build_comparison_cells(multi_block, unmatched), sets, threshold
                )
            )
    return (
        components.filter(col("id") != col("root")).select("id", "root").toDF("a", "b")
    )


def _required_block_count() -> Column:
    return ceil(greatest(count("*") / BLOCK_SETS, F.sum("size") / BLOCK_ELEMENTS))


def _build_comparison_cells(members: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Build a grid of cells pairing each partition of ``unmatched`` with each block of ``members``."""
    grid_row_counts = unmatched.groupBy("leader").agg(
        _required_block_count().alias("n_rows")
    )
    replicated_unmatched = skew_safe_join(
        unmatched, grid_row_counts, "leader", "id"
    ).select(
        "leader",
        "id",
        hash_partition_id("n_rows", "id").alias("row"),
        explode(all_partition_ids("n_blocks")).alias("block"),
    )
    replicated_members = skew_safe_join(
        members, grid_row_counts, "leader", "id"
    ).select("leader", "id", explode(all_partition_ids("n_rows")).alias("row"), "block")
    return replicated_unmatched.union(replicated_members).withColumn(
        "is_seed", lit(False)
    )


def _run_comparisons(
    cells: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    cell_keys = ["leader", "row", "block"]
    cell_sets = (
        cells.select(*cell_keys, "id", "is_seed")
        .join(sets.hint("merge"), "id")
        .repartition(*cell_keys)
    )
    compare = partial(_compare_cells, cell=cell_keys, threshold=threshold)
    schema = "leader LONG, id LONG, root LONG, is_insider BOOLEAN"
    return materialize(
        cell_sets.sortWithinPartitions(*cell_keys, "id").mapInArrow(compare, schema)
    )


def _compare_cells(batches: Batches, cell: list[str], threshold: Fraction) -> Batches:
    """Set each member's ``root`` to the smallest id in its connected component within the cell."""
    for batch in rebatch_by_key(batches, cell, least_rows=64):
        data, bounds = flatten_bytes(batch["elements"])
        elements = data.view(np.uint64)
        bounds = bounds // 8
        is_seed = batch["is_seed"].to_numpy(zero_copy_only=False)
        roots = np.empty(len(batch), np.int64)
        in_seed_component = np.zeros(len(batch), bool)
        for start, n_sets in zip(
            *runs(*(batch[key].to_numpy() for key in cell)), strict=True
        ):
            end = start + n_sets
            sizes = np.diff(bounds[start : end + 1])
            adjacency = _find_similar_pairs(
                elements[bounds[start] : bounds[end]], sizes, threshold
            )
            roots[start:end] = start + _find_component_roots(adjacency)
            if len(seeds := np.flatnonzero(is_seed[start:end])):
                # Pick the largest component using only the seeds, so all blocks choose the same root.
                seed_root = seeds[
                    np.bincount(
                        _find_component_roots(adjacency[np.ix_(seeds, seeds)])
                    ).argmax()
                ]
                in_seed_component[start:end] = (
                    roots[start:end] == roots[start + seed_root]
                )
        columns = [
            batch["leader"],
            batch["id"],
            batch["id"].take(roots),
            in_seed_component,
        ]
        yield pa.record_batch(columns, ["leader", "id", "root", "is_insider"])


def _find_similar_pairs(
    elements: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of which pairs of the concatenated sets meet the Jaccard threshold."""
    order = np.argsort(elements)
    _, frequencies = runs(elements[order])
    is_shared = frequencies > 1
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[
        order[np.repeat(is_shared, frequencies)]
    ]
    n_columns = int(is_shared.sum())
    columns = np.repeat(np.arange(n_columns), frequencies[is_shared])

    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, n_columns, _COLUMN_BATCH_SIZE):
        chunk = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(sizes), min(_COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersection, sizes)
    union = sizes[:, None] + sizes - intersection
    return intersection * threshold.denominator >= union * threshold.numerator


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest node index in each node's connected component.

    The adjacency matrix must be symmetric and reflexive.
    """
    roots = adjacency.argmax(axis=1)
    while True:
        min_roots = np.where(adjacency, roots, len(roots)).min(axis=1)
        if (min_roots == roots).all():
            return roots
        roots = min_roots[min_roots]
