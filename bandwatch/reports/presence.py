"""Reports on sensor clock skew and reporting gaps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, zeroifnull

from bandwatch.catalog import query
from bandwatch.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    period_number,
)
from bandwatch.operators.joins import join_lookup
from bandwatch.operators.ordering import assign_run_ids
from bandwatch.operators.windows import filter_attributable
from bandwatch.sources.folders import snapshot
from bandwatch.sources.tables import read_table, read_tables
from bandwatch.spec import WATERMARK_DELAY_SECONDS, TRIGGER_SECONDS


def detect_clock_faults(
    readings: DataFrame,
    tolerance_seconds: int = WATERMARK_DELAY_SECONDS,
    jitter_seconds: int = 2,
    min_slots: int = 3,
) -> DataFrame:
    """Find periods of sensor clock skew. A positive ``offset_seconds`` means the clock is ahead.

    A slow clock and delivery latency both make readings appear old, but only clock skew produces a
    consistent offset. Each arrival-time slot is therefore reduced to its lowest-latency reading. A
    fault is a run of slots whose offsets all exceed the tolerance and change by at most
    ``jitter_seconds`` from one slot to the next.
    """
    offset_micros = col("lead")
    slots = (
        filter_attributable(readings)
        .groupBy(
            "sensor_id", period_number("arrival_time", TRIGGER_SECONDS).alias("slot")
        )
        .agg(
            F.max(micros_between("arrival_time", "event_time")).alias("lead"),
            F.min("arrival_time").alias("first_arrival"),
            F.max("arrival_time").alias("last_arrival"),
            count("*").alias("n_readings"),
        )
        .withColumn(
            "is_off", F.abs(offset_micros) > tolerance_seconds * MICROS_PER_SECOND
        )
    )
    window_spec = Window.partitionBy("sensor_id").orderBy("slot")
    is_stable = (
        F.abs(offset_micros - lag(offset_micros).over(window_spec))
        <= jitter_seconds * MICROS_PER_SECOND
    )
    return (
        assign_run_ids(slots, window_spec, is_stable & lag("is_off").over(window_spec))
        .filter("is_off")
        .groupBy("sensor_id", "stretch")
        .agg(
            F.min("first_arrival").alias("first_arrival"),
            F.max("last_arrival").alias("last_arrival"),
            F.sum("n_readings").alias("n_readings"),
            (F.max(offset_micros) / MICROS_PER_SECOND).alias("offset_seconds"),
            count("*").alias("n_slots"),
        )
        .filter(col("n_slots") >= min_slots)
        .drop("stretch", "n_slots")
    )


def count_missed_minutes(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count the minutes in which each sensor was expected to report, and how many it missed.

    Sensors in a building share a reporting schedule, so a reading is expected whenever more than
    half of them report. Buildings that never reach this quorum produce no rows.
    """
    sensor_buildings = sensors.select("sensor_id", "building_id").dropna()
    sensor_counts = sensor_buildings.groupBy("building_id").agg(
        count("*").alias("n_sensors")
    )
    minute = period_number("event_time", MINUTE).alias("minute")
    reported = snapshot(
        filter_attributable(readings)
        .select("sensor_id", minute)
        .distinct()
        .join(sensor_buildings, "sensor_id")
    )
    expected = (
        reported.groupBy("building_id", "minute")
        .count()
        .join(sensor_counts, "building_id")
        .filter(col("count") * 2 > col("n_sensors"))
        .select("building_id", "minute")
    )
    expected_counts = expected.groupBy("building_id").agg(
        count("*").alias("minutes_due")
    )
    reported_counts = (
        join_lookup(reported, expected, "building_id", "minute")
        .groupBy("sensor_id")
        .count()
    )
    n_missed = col("minutes_due") - zeroifnull("count")
    return (
        join_lookup(sensor_buildings, expected_counts, "building_id")
        .join(reported_counts, "sensor_id", "left")
        .select(
            "sensor_id", "building_id", "minutes_due", n_missed.alias("minutes_missed")
        )
        .withColumn("missed_share", col("minutes_missed") / col("minutes_due"))
    )


@query
def sensor_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report periods when a sensor's clock skew exceeded the watermark delay, with the offset."""
    return detect_clock_faults(read_table(spark, data_dir, "sensor_readings"))


@query
def sensor_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each sensor had no readings while most sensors in its building did."""
    return count_missed_minutes(
        *read_tables(spark, data_dir, "sensor_readings", "sensors")
    )
