"""Order-dependent operations on groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    count,
    count_if,
    first,
    lag,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from bandwatch.sources.folders import snapshot
from bandwatch.sources.stored import MergeFunction


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the latest row per key according to ``order_by``, using map-side aggregation."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *other_cols)).alias("winner")
    )
    return latest_df.select(*keys, "winner.*").select(df.columns)


def keep_latest(keys: Sequence[str], order_by: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps the latest row per key across stored and incoming data."""
    return lambda stored, incoming: latest(stored.unionByName(incoming), keys, order_by)


def equals_previous(column: str, window_spec: WindowSpec) -> Column:
    """Check null-safe equality with the previous row, a cheap duplicate check on sorted data."""
    return lag(column).over(window_spec).eqNullSafe(col(column))


def assign_run_ids(
    df: DataFrame, window_spec: WindowSpec, continues_run: Column
) -> DataFrame:
    """Add ``starts_stretch``, true unless ``continues_run``, and its running count ``stretch``."""
    flagged = df.withColumn("starts_stretch", ~continues_run.eqNullSafe(True))
    running_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return flagged.withColumn(
        "stretch", count_if("starts_stretch").over(running_window)
    )


def range_partition_and_sort(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows into range partitions of roughly equal size, splitting large groups.

    Adds ``slice``, the partition id, and ``serial``, a row id that is consecutive within each
    partition. The result is materialized because Spark resamples range boundaries on every sort.
    """
    id_cols = {"slice": spark_partition_id(), "serial": monotonically_increasing_id()}
    return snapshot(df.orderBy(*order_by).withColumns(id_cols))


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group, the ``group_size`` and the ``first`` row.

    ``first`` is a struct of the ``order_by`` columns. Each group is sorted in a single task.
    """
    window_spec = Window.partitionBy(*keys).orderBy(*order_by)
    group_window = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        "position": row_number().over(window_spec).cast("long"),
        "group_size": count("*").over(group_window),
        "first": first(struct(*order_by)).over(group_window),
    }
    return df.withColumns(window_cols)


def number_rows_in_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like :func:`number_rows` for non-null keys, without shuffling a whole group to one task.

    Rows are numbered within range partitions, then offset using one summary per group and
    partition. Tied rows share a partition, so ``order_by`` should end with a tiebreaker column.
    """
    partitioned = range_partition_and_sort(df, [*keys, *order_by])
    partition_stats = partitioned.groupBy(*keys, "slice").agg(
        count("*").alias("n"),
        F.max("serial").alias("last_serial"),
        F.min(struct(*order_by)).alias("first"),
    )
    group_window = Window.partitionBy(*keys)
    offsets = partition_stats.select(
        *keys,
        "slice",
        (F.sum("n").over(group_window.orderBy("slice")) - col("last_serial")).alias(
            "offset"
        ),
        F.sum("n").over(group_window).alias("group_size"),
        F.min("first").over(group_window).alias("first"),
    )
    position = (col("serial") + col("offset")).alias("position")
    numbered = partitioned.join(offsets, [*keys, "slice"])
    return numbered.select(*df.columns, position, "group_size", "first")


def running_sums(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Replace ``columns`` with their cumulative sums within each group, including the current row.

    Each range partition starts from the totals of the preceding partitions, which avoids shuffling
    a whole group to one task.
    """
    partitioned = range_partition_and_sort(df, [*keys, *order_by])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_totals = partitioned.groupBy(*keys, "slice").agg(
        *(F.sum(F.sum(name)).over(preceding_window).alias(name) for name in columns)
    )
    running_window = (
        Window.partitionBy(*keys, "slice")
        .orderBy(asc_nulls_first("serial"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.unionByName(preceding_totals, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in columns})
        .filter(col("serial").isNotNull())
        .select(df.columns)
    )


def percentile_position(size: Column, percent: int) -> Column:
    """Return the 1-based nearest-rank position of a percentile among ``size`` values."""
    return ceil(size * percent / 100)
