"""Select rows in sort order up to a per-group budget, for groups of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
)

from bandwatch.operators.ordering import running_sums


def unique_sort_key(key: Column, tie_break: Column) -> Column:
    """Build the ``turn`` column, a unique sort key that orders rows by ``key``.

    Rows that tie on both arguments are ordered by physical position. That component is
    nondeterministic, so the rows must be materialized before the sort key is used.
    """
    row_id = monotonically_increasing_id().alias("serial")
    return struct(key.alias("key"), tie_break.alias("tie_break"), row_id).alias("turn")


def compute_budget_cutoffs(df: DataFrame, group_col: str) -> DataFrame:
    """Return each group's cutoff ``last_turn``, where cumulative ``size`` is closest to ``budget``.

    Groups with no selected rows are omitted. Running sums are computed over range partitions.
    """
    sizes_df = df.select(
        group_col, "turn", "size", "budget", col("size").alias("spent")
    )
    totals_df = running_sums(
        sizes_df.filter(col("budget") > 0), [group_col], ["turn"], ["spent"]
    )
    selected_df = totals_df.filter(col("spent") - col("size") / 2 <= col("budget"))
    return selected_df.groupBy(group_col).agg(F.max("turn").alias("last_turn"))


def is_within_budget() -> Column:
    return coalesce(col("turn") <= col("last_turn"), lit(False))
