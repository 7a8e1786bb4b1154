"""Shared DataFrame helpers for pass-through columns, materialization and skew-safe joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    NumericType,
    StringType,
    StructField,
)

from bandwatch.operators.skew import HotKeys, shuffle_tasks
from bandwatch.sources.folders import snapshot

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def carried(column_names: Sequence[str]) -> Column:
    """Pack pass-through columns into a ``carried`` struct to avoid name collisions."""
    if not column_names:
        raise ValueError("name at least one column to carry into the result")
    escaped_names = (name.replace("`", "``") for name in column_names)
    return struct(*(col(f"`{name}`") for name in escaped_names)).alias("carried")


def unpack_carried_columns(df: DataFrame) -> DataFrame:
    """Flatten the :func:`carried` struct. Result columns take precedence on a name collision."""
    result_cols = [name for name in df.columns if name != "carried"]
    carried_cols = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col("carried")[name].alias(name) for name in carried_cols), *result_cols
    )


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and let Spark clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        return snapshot(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return snapshot(df)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_CONF)


def uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(xxhash64(*columns), 12) + 0.5) / 2.0**52


def hash_partition_id(n_partitions_col: str, *columns: str) -> Column:
    """Assign each row a zero-based partition id by hashing ``columns``."""
    return pmod(xxhash64(*columns), col(n_partitions_col))


def all_partition_ids(n_partitions_col: str) -> Column:
    return sequence(lit(0), col(n_partitions_col) - 1)


def skew_safe_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a lookup table with one row per ``join_key``.

    The join is null-safe. The lookup table is broadcast if its measured size is within the
    session's broadcast threshold. Otherwise null and hot keys are salted by the ``salt_by`` column.
    Detecting hot keys takes an extra pass over ``df``, so it should be materialized first.
    """
    lookup_df = materialize(lookup_df).withColumnRenamed(join_key, "lookup_key")
    keys_match = col(join_key).eqNullSafe(col("lookup_key"))
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys_match, how).drop("lookup_key")

    is_hot_key = HotKeys(df, join_key).is_listed | isnull(join_key)
    n_salts = when(is_hot_key, 4 * shuffle_tasks(df)).otherwise(1)
    salted_df = df.withColumn("salt", pmod(F.hash(salt_by), n_salts))
    replicated_df = lookup_df.withColumn(join_key, col("lookup_key"))
    replicated_df = replicated_df.withColumn(
        "lookup_salt", explode(sequence(lit(0), n_salts - 1))
    ).drop(join_key)
    salts_match = col("salt") == col("lookup_salt")
    joined_df = salted_df.join(
        replicated_df.hint("merge"), keys_match & salts_match, how
    )
    return joined_df.drop("lookup_key", "lookup_salt", "salt")


def can_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized table's size is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    (n_bytes,) = df.select(F.sum(sum(map(_estimate_field_bytes, df.schema)))).first()
    return (n_bytes or 0) <= threshold


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, NumericType | BooleanType):
        return lit(8)
    is_string_or_binary = isinstance(field.dataType, StringType | BinaryType)
    value = col(field.name) if is_string_or_binary else to_json(field.name)
    return coalesce(octet_length(value), lit(0)).cast("long") + 8
