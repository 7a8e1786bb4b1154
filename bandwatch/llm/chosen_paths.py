"""Chosen Path trees for candidate generation in a set similarity join.

This follows Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (ICDE 2018).
Each set is represented by its MinHash tokens. Every node samples 1 / threshold token positions on
average, seeded by a hash of its path, and routes each set to one child per sampled position, keyed
by the set's token at that position. Two sets at the threshold therefore share one child on average
and stay together along some path, while less similar sets separate quickly. Near-duplicates would
keep being replicated without separating, so nodes made up of them stop branching, as in the paper.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    count,
    isnull,
    lit,
    min_by,
    sequence,
)

from bandwatch.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges
from bandwatch.llm.batches import Batches, rebatch_by_size, flatten_bytes
from bandwatch.llm.frames import skew_safe_join, materialize

N_TOKENS = 128

_PERMUTATIONS = (
    mix64(np.arange(1, N_TOKENS + 1, dtype=np.uint64)).astype(np.uint32)[:, None] | 1
)
_ELEMENT_BATCH_SIZE = 2_048
_PATH_BATCH_SIZE = 50_000
_MEMBER_SCHEMA = "node LONG, bits LONG, id LONG, size LONG"

# A 64-bit sketch is noisy, so a set only counts as dissimilar if its estimated similarity is
# more than this margin below the threshold.
_SKETCH_SLACK = 0.2


def compute_minhash_tokens(elements: np.ndarray) -> np.ndarray:
    """Return a non-empty set's 16-bit MinHash token for each of ``N_TOKENS`` permutations."""
    hashes = elements.astype(np.uint32) | 1
    chunks = (
        hashes[start : start + _ELEMENT_BATCH_SIZE]
        for start in range(0, len(hashes), _ELEMENT_BATCH_SIZE)
    )
    min_hashes = reduce(
        np.minimum, ((_PERMUTATIONS * chunk).min(axis=1) for chunk in chunks)
    )
    return (min_hashes >> 1).astype(np.uint16)


@dataclass(frozen=True)
class ChosenPathForest:
    """A forest sized so that a pair at ``threshold`` shares a leaf with probability ``recall``.

    Each entry in ``strides`` is the number of levels to descend before checking node sizes. A node
    is a leaf if at most ``leaf_size`` of its sets are dissimilar to the one with the minimum id.

    The recall calculation assumes full depth and independent trees. In practice the trees share
    tokens, so with the defaults a pair exactly at the threshold is missed 4 times in a million if
    it reaches its leaves after the first stride, and 0.7% of the time in the worst case.
    """

    threshold: float
    recall: float = 0.999
    leaf_size: int = 64
    strides: tuple[int, ...] = (4, 4, 4)

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )

    @property
    def n_trees(self) -> int:
        """Number of trees needed, modelling a pair's shared paths as a branching process."""
        base_fan_out, extra_child_prob = divmod(1 / self.threshold, 1)
        miss_prob = 0.0
        for _ in range(sum(self.strides)):
            child_miss_prob = 1 - self.threshold * (1 - miss_prob)
            miss_prob = child_miss_prob**base_fan_out * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        return math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1

    def neighborhoods(self, sets_df: DataFrame) -> DataFrame:
        """Group ``sets_df`` (``id``, ``size``, ``tokens``) so that each leaf lies within one group.

        Leaves with the same minimum id are merged under that ``leader``, because most trees find
        the same candidates. Returns ``leader``, ``id`` and ``size`` for sets that share a leaf.
        """
        leaf_dfs = []
        frontier_df = sets_df.withColumn(
            "nodes", sequence(lit(1), lit(self.n_trees).cast("long"))
        )
        for step, levels in enumerate(self.strides, start=1):
            descend = partial(_descend, levels=levels, fan_out=1 / self.threshold)
            members_df = _filter_shared_nodes(
                frontier_df.mapInArrow(descend, _MEMBER_SCHEMA)
            )
            if (
                step == len(self.strides)
                or (inner_nodes_df := self._inner_nodes(members_df)).isEmpty()
            ):
                break
            members_df = skew_safe_join(
                members_df, inner_nodes_df, "node", "id", "left"
            )
            leaf_dfs.append(
                members_df.filter(isnull("n_strangers")).drop("n_strangers")
            )
            inner_members_by_id = members_df.dropna(subset="n_strangers").groupBy("id")
            nodes_df = inner_members_by_id.agg(collect_set("node").alias("nodes"))
            frontier_df = materialize(
                frontier_df.drop("nodes").join(nodes_df.hint("merge"), "id")
            )
        return (
            reduce(DataFrame.union, leaf_dfs, members_df)
            .select("leader", "id", "size")
            .distinct()
        )

    def _inner_nodes(self, members_df: DataFrame) -> DataFrame:
        # Bits from different tokens match by chance half the time, so divide by 32 rather than 64.
        similarity = 1 - bit_count(col("bits").bitwiseXOR(col("leader_bits"))) / 32
        dissimilar_df = members_df.filter(similarity < self.threshold - _SKETCH_SLACK)
        nodes_df = dissimilar_df.groupBy("node").agg(count("*").alias("n_strangers"))
        return materialize(nodes_df.filter(col("n_strangers") > self.leaf_size))


def _filter_shared_nodes(members_df: DataFrame) -> DataFrame:
    members_df = materialize(members_df)
    nodes_df = members_df.groupBy("node").agg(
        (count("*") > 1).alias("is_shared"),
        F.min("id").alias("leader"),
        min_by("bits", "id").alias("leader_bits"),
    )
    return materialize(
        skew_safe_join(
            members_df, nodes_df.filter("is_shared").drop("is_shared"), "node", "id"
        )
    )


def _descend(batches: Batches, levels: int, fan_out: float) -> Batches:
    """Route each set ``levels`` levels down from its ``nodes``, with one row per node reached."""
    for batch in rebatch_by_size(batches, "nodes", _PATH_BATCH_SIZE):
        tokens = flatten_bytes(batch["tokens"])[0].view(np.uint16).reshape(-1, N_TOKENS)
        nodes = batch["nodes"].flatten().to_numpy().view(np.uint64)
        row_indices = np.repeat(np.arange(len(batch)), batch["nodes"].value_lengths())
        for _ in range(levels):
            seeds = mix64(nodes)
            n_children = (fan_out + (seeds >> 11) / 2**53).astype(np.int64)
            child_hashes = mix64(
                np.repeat(seeds, n_children)
                + concat_ranges(1, n_children).view(np.uint64) * GOLDEN_GAMMA
            )
            row_indices = np.repeat(row_indices, n_children)
            nodes = mix64(child_hashes + tokens[row_indices, child_hashes % N_TOKENS])
        sketch_bits = np.packbits(tokens[:, :64] & 1).view(np.int64)
        sets = batch.select(["id", "size"]).add_column(0, "bits", sketch_bits)
        yield sets.take(row_indices).add_column(0, "node", nodes.view(np.int64))
