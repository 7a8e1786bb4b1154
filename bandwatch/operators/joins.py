"""Size-aware joins that inline or broadcast a small table and otherwise use a shuffle join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    from_json,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, NumericType, TimestampType

from bandwatch.operators.skew import HotKeys, shuffle_tasks
from bandwatch.sources.folders import snapshot

LITERAL_MAX_ROWS = 1_000
LITERAL_MAX_BYTES = 4 * 2**20
BROADCAST_MAX_VALUES = 8_000_000
BROADCAST_MAX_BYTES = 64 * 2**20
NUM_SALTS = 64


def as_literal(table: DataFrame) -> Column | None:
    """Return a table as a literal array of structs, or None if it exceeds the row or byte limit.

    Data exceeding either limit is never collected to the driver.
    """
    json_rows = table.limit(LITERAL_MAX_ROWS + 1).select(
        to_json(struct("*")).alias("row")
    )
    within_limits = (count("*") <= LITERAL_MAX_ROWS) & (
        _total_bytes(col("row")) <= LITERAL_MAX_BYTES
    )
    ((text,),) = json_rows.select(
        when(within_limits, concat_ws(",", collect_list("row")))
    ).collect()
    return (
        None if text is None else from_json(lit(f"[{text}]"), ArrayType(table.schema))
    )


def _total_bytes(text: Column) -> Column:
    return zeroifnull(F.sum(octet_length(text)))


def can_broadcast(table: DataFrame) -> bool:
    """Check that broadcast joins are enabled and a materialized table is within the size limit."""
    if table.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith(
        "-"
    ):
        return False
    if all(isinstance(f.dataType, NumericType | TimestampType) for f in table.schema):
        return table.count() * len(table.columns) <= BROADCAST_MAX_VALUES
    return (
        table.select(_total_bytes(to_json(struct("*")))).first()[0]
        <= BROADCAST_MAX_BYTES
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    num_salts: Column | int = NUM_SALTS,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left shuffle join, splitting each key's ``rows`` into ``num_salts`` buckets.

    ``num_salts`` may vary by join key. The salt is a hash of the row, so partitioning stays
    deterministic across task retries.
    """
    salted = rows.withColumn("salt", pmod(F.hash(*rows.columns), lit(num_salts)))
    replicated = table.withColumn("salt", explode(sequence(lit(0), lit(num_salts) - 1)))
    return salted.join(replicated.hint("merge"), [*on, "salt"], how).drop("salt")


def salt_count(hot_keys: HotKeys, rows: DataFrame) -> Column:
    """Return a salt count that spreads a hot key evenly across all tasks, or 1 for other keys."""
    return when(hot_keys.is_listed, max(4 * shuffle_tasks(rows), NUM_SALTS)).otherwise(
        1
    )


def skew_join(
    hot_keys: HotKeys,
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``table`` to ``rows``, salting only the ``hot_keys``."""
    if not hot_keys:
        return rows.join(table, list(on), how)
    return salted_join(rows, table, on, salt_count(hot_keys, rows), how)


def join_low_cardinality(
    rows: DataFrame, table: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Inner join on low-cardinality keys or none, broadcasting a small ``table`` or else salting."""
    if not can_broadcast(table):
        return salted_join(rows, table, on)
    return rows.join(broadcast(table), list(on) or None)


def cross_join(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Cross join ``rows`` with ``table``. Use only when the full Cartesian product is needed."""
    literal = as_literal(table)
    if literal is None:
        return join_low_cardinality(rows, table, on=[])
    return rows.select("*", inline(literal))


class Lookup:
    """A lookup table with one row per key, materialized once for joins with possibly skewed data.

    The table is broadcast if its measured size allows. Otherwise the hot keys are salted.
    """

    def __init__(self, table: DataFrame, *on: str) -> None:
        self.table, self._on = snapshot(table), list(on)
        self._is_small = can_broadcast(self.table)

    def attach_to(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        if self._is_small:
            return rows.join(broadcast(self.table), self._on, how)
        return skew_join(HotKeys(rows, *self._on), rows, self.table, self._on, how)


def join_lookup(rows: DataFrame, lookup: DataFrame, *on: str) -> DataFrame:
    """Inner join ``rows`` to a single-use :class:`Lookup`."""
    return Lookup(lookup, *on).attach_to(rows)
