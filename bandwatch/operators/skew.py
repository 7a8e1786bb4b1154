"""Hot key detection, so that only skewed keys are split across tasks."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, pmod, shiftleft

HARMLESS_GROUP_ROWS = 100_000
LISTED_KEYS = 1_000
ROWS_PER_TASK = 300_000

Transform = Callable[[DataFrame], DataFrame]


def shuffle_tasks(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(rows: DataFrame, n_rows: int) -> int:
    """Estimate the partitions needed to cap tasks near ``ROWS_PER_TASK`` and keep the cores busy.

    By default, Spark sizes partitions by compressed bytes. That gives each task millions of narrow
    rows, which every sort and aggregation in the task then holds uncompressed.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(n_rows / ROWS_PER_TASK), min(cores, shuffle_tasks(rows)))


class HotKeys:
    """The values of ``key`` that have a skewed group when grouped by ``key`` and ``group_cols``.

    A group is skewed if it exceeds both ``HARMLESS_GROUP_ROWS`` and half the rows of an average
    task. A frequent-items sketch finds the ``LISTED_KEYS`` largest groups in one pass, without
    shuffling input rows. Keys are tracked by hash, so collisions can cause false positives.
    """

    def __init__(self, rows: DataFrame, key: str, *group_cols: Column | str) -> None:
        key_hash = F.hash(col(key).cast(rows.schema[key].dataType))
        group_hash = pmod(F.hash(lit(0), *group_cols), lit(2**32))
        group_id = shiftleft(key_hash.cast("long"), 32) + group_hash
        max_tracked = lit(
            min(max(64 * shuffle_tasks(rows), 10 * LISTED_KEYS), 1_000_000)
        )
        sketch = call_function("approx_top_k", group_id, lit(LISTED_KEYS), max_tracked)
        top_groups, n_rows = rows.dropna(subset=key).select(sketch, count("*")).first()

        threshold = max(HARMLESS_GROUP_ROWS, n_rows / shuffle_tasks(rows) / 2)
        self._hashes = [
            group_id >> 32 for group_id, size in top_groups if size > threshold
        ]
        self.is_listed = col(key).isNotNull() & key_hash.isin(sorted(set(self._hashes)))
        self._n_rows = n_rows

    def __bool__(self) -> bool:
        return bool(self._hashes)

    def shuffle(self, rows: DataFrame, *keys: Column | str) -> DataFrame:
        """Repartition ``rows`` by ``keys``, with a partition count sized for the sketched input."""
        return rows.repartition(estimate_num_partitions(rows, self._n_rows), *keys)

    def route(
        self, rows: DataFrame, default_fn: Transform, skew_fn: Transform
    ) -> DataFrame:
        """Route the rows of each non-null key to one of two equivalent transforms.

        ``default_fn`` may process a whole group in one task. ``skew_fn`` must not, and handles all
        keys if there are too many hot keys to track.
        """
        if not self:
            return default_fn(rows)
        if len(self._hashes) == LISTED_KEYS:
            return skew_fn(rows)
        return default_fn(rows.filter(~self.is_listed)).unionByName(
            skew_fn(rows.filter(self.is_listed))
        )
