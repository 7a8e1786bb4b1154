"""Incremental upserts of batches into stored tables.

A merge scans only the affected partitions and writes only the keys in the incoming batch. Batches
whose ``delivery_name`` has already been applied are skipped.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    percentile_approx,
    struct,
    unix_micros,
)
from pyspark.sql.types import StructType

from bandwatch.catalog import query
from bandwatch.functions.times import DAY, HOUR, MINUTE, floor_time, period_number
from bandwatch.operators.ordering import keep_latest
from bandwatch.operators.windows import (
    TOTAL_COLUMNS,
    merge_total_aggregates,
    filter_attributable,
    mean_of_totals,
    total_aggregates,
)
from bandwatch.sources.folders import write_partitioned, new_working_folder
from bandwatch.sources.rule_files import BOUND_COLUMNS
from bandwatch.sources.stored import WriteId, MergeTable, Partitioning, cached
from bandwatch.sources.tables import SCHEMAS, read_table
from bandwatch.spec import MEASURES

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

_READING_KEY = ("sensor_id", "event_time")
_ROLLUP_KEY = ("grain", "sensor_id", "period_start")
_RULE_KEY = ("sensor_id", "code")


class CleanReadings:
    """Readings deduplicated by sensor and event time, keeping the latest arrival.

    Merges are idempotent and the result is independent of batch order. Merging in arrival order is
    cheapest: incoming readings always supersede stored ones, so no stored readings are scanned.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType.fromDDL(SCHEMAS["sensor_readings"])
        partitioning = Partitioning.by_period("event_time", DAY)
        arrival_us = unix_micros(col("arrival_time").cast("timestamp"))
        self._table = MergeTable(
            spark, path, schema, partitioning, _READING_KEY, rank=arrival_us
        )

    def merge(self, readings: DataFrame, delivery_name: str) -> None:
        deduplicate = keep_latest(_READING_KEY, ["arrival_time", "reading_id"])
        self._table.merge(
            filter_attributable(readings), deduplicate, WriteId(delivery_name)
        )

    def read(self) -> DataFrame:
        return self._table.read().select(
            "sensor_id",
            "event_time",
            "reading_id",
            "arrival_time",
            "temperature",
            "humidity",
        )


class ReadingRollups:
    """Incremental minute, hour and day rollups per sensor that support late-arriving readings.

    Sums and counts are stored instead of means, so earlier batches are never reprocessed.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        columns = ["grain STRING", "sensor_id BIGINT", "period_start TIMESTAMP"]
        columns += [f"{name} BIGINT" for name in TOTAL_COLUMNS]
        columns += [
            f"{m.column(stat)} INT" for m in MEASURES for stat in ("min", "max")
        ]
        schema = StructType.fromDDL(", ".join(columns))
        partitioning = Partitioning.by_period("period_start", DAY)
        self._table = MergeTable(spark, path, schema, partitioning, _ROLLUP_KEY)

    def merge(self, readings: DataFrame, delivery_name: str) -> None:
        minute_stats = (
            filter_attributable(readings)
            .groupBy(
                col("sensor_id").cast("long"),
                floor_time("event_time", MINUTE).alias("at"),
            )
            .agg(
                *total_aggregates(),
                *(F.min(m.name).alias(m.column("min")) for m in MEASURES),
                *(F.max(m.name).alias(m.column("max")) for m in MEASURES),
            )
        )
        with cached(
            minute_stats.withColumnRenamed("at", "period_start")
        ) as minute_stats:
            self._table.merge(
                _expand_to_grains(minute_stats), _merge_rollups, WriteId(delivery_name)
            )

    def read(self) -> DataFrame:
        stat_columns = (
            column
            for measure in MEASURES
            for column in (
                mean_of_totals(measure),
                measure.column("min"),
                measure.column("max"),
            )
        )
        return self._table.read().select(
            "grain", "sensor_id", "period_start", "n_readings", *stat_columns
        )


def _expand_to_grains(minute_stats: DataFrame) -> DataFrame:
    periods = (
        struct(
            lit(grain).alias("grain"),
            floor_time("period_start", seconds).alias("start"),
        )
        for grain, seconds in GRAINS.items()
    )
    exploded = minute_stats.select("*", inline(array(*periods)))
    return exploded.withColumn("period_start", col("start")).drop("start")


def _merge_rollups(stored: DataFrame, summaries: DataFrame) -> DataFrame:
    return (
        stored.unionByName(summaries)
        .groupBy(*_ROLLUP_KEY)
        .agg(
            *merge_total_aggregates(),
            *(F.min(m.column("min")).alias(m.column("min")) for m in MEASURES),
            *(F.max(m.column("max")).alias(m.column("max")) for m in MEASURES),
        )
    )


class SensorRules:
    """The active rule for each sensor and code, maintained from the change log.

    Deletes are retained as tombstones so that a backdated change cannot restore a deleted rule.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = StructType.fromDDL(SCHEMAS["rule_changes"])
        self._table = MergeTable(spark, path, schema, key=_RULE_KEY)

    def merge(self, changes: DataFrame, delivery_name: str) -> None:
        deduplicate = keep_latest(_RULE_KEY, ["valid_from", "change_id"])
        self._table.merge(
            changes.dropna(subset=_RULE_KEY), deduplicate, WriteId(delivery_name)
        )

    def read(self) -> DataFrame:
        active_rules = self._table.read().filter(~col("removed"))
        return active_rules.select(
            "sensor_id", "code", "change_id", "valid_from", *BOUND_COLUMNS, "message"
        )


def iter_daily_batches(readings: DataFrame) -> Iterator[tuple[str, DataFrame]]:
    """Yield a (batch name, readings) pair for each UTC arrival day, oldest first.

    The input is scanned once and written to one partition directory per day.
    """
    spark = readings.sparkSession
    arrival_day = period_number("arrival_time", DAY)
    staging_dir = new_working_folder(spark, "deliveries")
    for day, subdir in write_partitioned(readings, arrival_day, staging_dir).items():
        yield f"day-{day}", spark.read.schema(readings.schema).parquet(
            f"{staging_dir}/{subdir}"
        )


@query
def readings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily batches so that re-sent and corrected readings replace earlier versions."""
    clean_readings = CleanReadings(spark, new_working_folder(spark, "clean-readings"))
    for batch_name, batch in iter_daily_batches(
        read_table(spark, data_dir, "sensor_readings")
    ):
        clean_readings.merge(batch, batch_name)
    return clean_readings.read()


@query
def reading_rollups_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute, hour and day rollups per sensor incrementally from daily batches."""
    rollups = ReadingRollups(spark, new_working_folder(spark, "rollups"))
    for batch_name, batch in iter_daily_batches(
        read_table(spark, data_dir, "sensor_readings")
    ):
        rollups.merge(batch, batch_name)
    return rollups.read()


@query
def sensor_rules_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log in two halves, oldest first, and return the active per-sensor rules."""
    changes = read_table(spark, data_dir, "rule_changes")
    (median_change_id,) = changes.select(percentile_approx("change_id", 0.5)).first()
    rules = SensorRules(spark, new_working_folder(spark, "sensor-rules"))
    rules.merge(changes.filter(col("change_id") <= median_change_id), "older half")
    rules.merge(changes.filter(col("change_id") > median_change_id), "newer half")
    return rules.read()
