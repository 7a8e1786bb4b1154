"""Reports that simulate the watermark's effect on late readings, using archived arrival times.

The streaming job is assumed to trigger at the end of every 30-second arrival-time slot. The
watermark is global across sensors: the maximum event time of all preceding slots, minus the delay.
A reading is dropped from each of its windows that ends at or before that watermark.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bitwise_not,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)

from bandwatch.catalog import query
from bandwatch.functions.times import DAY, floor_time, period_number, shift_time
from bandwatch.operators.joins import join_lookup
from bandwatch.operators.rules import RuleSet
from bandwatch.operators.windows import WINDOW_KEY, filter_attributable, explode_windows
from bandwatch.plans.alerting import ALERT_KEY
from bandwatch.sources.folders import snapshot
from bandwatch.sources.tables import read_table, read_tables
from bandwatch.spec import WATERMARK_DELAY_SECONDS, MEASURES, TRIGGER_SECONDS, WINDOW

CANDIDATE_DELAYS = (0, 10, 30, 60, 300, 900, 3600)


def _with_slot_start(readings: DataFrame) -> DataFrame:
    slot_start = floor_time("arrival_time", TRIGGER_SECONDS)
    return filter_attributable(readings).withColumn("slot_start", slot_start)


def _with_preceding_max(slots: DataFrame, column: str) -> DataFrame:
    """Add ``earlier``: the running maximum of ``column`` over all preceding slots.

    Slots are partitioned by day, so the unpartitioned window processes only one row per day.
    """
    slots = snapshot(slots).withColumn("day", period_number("slot_start", DAY))
    preceding_frame = (Window.unboundedPreceding, -1)
    prior_days_max = F.max(column).over(
        Window.orderBy("day").rowsBetween(*preceding_frame)
    )
    intraday_max = F.max(column).over(
        Window.partitionBy("day").orderBy("slot_start").rowsBetween(*preceding_frame)
    )
    daily_max = slots.groupBy("day").agg(F.max(column).alias(column))
    return (
        slots.join(daily_max.select("day", prior_days_max.alias("earlier")), "day")
        .withColumn("earlier", greatest("earlier", intraday_max))
        .drop("day")
    )


def _with_max_event_time(readings: DataFrame) -> DataFrame:
    """Add ``fleet_time``: the maximum event time of all preceding slots, in epoch seconds."""
    readings = _with_slot_start(readings)
    slots = readings.groupBy("slot_start").agg(
        unix_seconds(F.max("event_time")).alias("latest")
    )
    max_event_times = _with_preceding_max(slots, "latest").select(
        "slot_start", col("earlier").alias("fleet_time")
    )
    return join_lookup(readings, max_event_times, "slot_start")


def _is_late_for_window(window_start: Column, delay: int) -> Column:
    """Return whether a reading arrived after the window starting at ``window_start`` had closed."""
    closes_at = unix_seconds(window_start) + (WINDOW.size + delay)
    return coalesce(closes_at <= col("fleet_time"), lit(False))


def trace_watermark(
    readings: DataFrame, delay: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Return the watermark after each slot, the sensor that set it and its processing-time lag."""
    # Break ties by lowest reading ID. Bitwise NOT reverses the ordering and cannot overflow.
    ranking_key = struct(
        "event_time", bitwise_not("reading_id").alias("tie_break"), "sensor_id"
    )
    slots = (
        _with_slot_start(readings)
        .groupBy("slot_start")
        .agg(count("*").alias("n_readings"), F.max(ranking_key).alias("leader"))
    )
    latest_reading = greatest("leader", "earlier")
    watermark = unix_seconds(latest_reading["event_time"]) - delay
    return _with_preceding_max(slots, "leader").select(
        "slot_start",
        "n_readings",
        timestamp_seconds(watermark).alias("watermark"),
        latest_reading["sensor_id"].alias("leading_sensor_id"),
        (unix_seconds("slot_start") + TRIGGER_SECONDS - watermark).alias("lag_seconds"),
    )


def count_dropped(
    readings: DataFrame, delay: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Count each sensor's readings that arrive on time for all, some or none of their windows."""
    last_window_start = floor_time("event_time", WINDOW.slide)
    is_late_for_first = _is_late_for_window(
        shift_time(last_window_start, WINDOW.slide - WINDOW.size), delay
    )
    is_late_for_last = _is_late_for_window(last_window_start, delay)
    return (
        _with_max_event_time(readings)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("n_readings"),
            count_if(~is_late_for_first).alias("n_complete"),
            count_if(is_late_for_first & ~is_late_for_last).alias("n_partly_dropped"),
            count_if(is_late_for_last).alias("n_dropped"),
        )
    )


def sweep_delays(
    readings: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Count late readings, affected sensors and windows, and fully dropped windows for each delay.

    Each delay has its own columns until the final unpivot, which avoids replicating rows per delay.
    """
    window_start = col("window_start")
    # A reading that is late for any window is late for its first, so count it only there.
    is_first_window = col("event_time") >= shift_time(
        window_start, WINDOW.size - WINDOW.slide
    )
    window_aggs = [count("*").alias("n_readings")]
    sensor_aggs = []
    global_aggs = []
    for delay in delays:
        missed_col, readings_hit_col, windows_hit_col, windows_lost_col = (
            f"{name}_{delay}"
            for name in ("missed", "readings_hit", "windows_hit", "windows_lost")
        )
        is_late = _is_late_for_window(window_start, delay)
        window_aggs += [
            count_if(is_late).alias(missed_col),
            count_if(is_late & is_first_window).alias(readings_hit_col),
        ]
        sensor_aggs += [
            F.sum(readings_hit_col).alias(readings_hit_col),
            count_if(col(missed_col) > 0).alias(windows_hit_col),
            count_if(col(missed_col) == col("n_readings")).alias(windows_lost_col),
        ]
        global_aggs.append(
            struct(
                lit(delay).alias("delay_seconds"),
                zeroifnull(F.sum(readings_hit_col)).alias("readings_hit"),
                count_if(col(readings_hit_col) > 0).alias("sensors_hit"),
                zeroifnull(F.sum(windows_hit_col)).alias("windows_hit"),
                zeroifnull(F.sum(windows_lost_col)).alias("windows_lost"),
            )
        )
    return (
        explode_windows(_with_max_event_time(readings))
        .groupBy(*WINDOW_KEY)
        .agg(*window_aggs)
        .groupBy("sensor_id")
        .agg(*sensor_aggs)
        .agg(array(*global_aggs).alias("delays"))
        .select(inline("delays"))
    )


def reconcile_alerts(
    readings: DataFrame, rules: DataFrame, delay: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Return alerts raised only on full history (``missed``) or only in streaming (``spurious``)."""
    is_on_time = ~_is_late_for_window(col("window_start"), delay)
    batch_avgs = (avg(m.name).alias(m.avg) for m in MEASURES)
    streaming_avgs = (avg(when(is_on_time, col(m.name))).alias(m.avg) for m in MEASURES)
    avg_variants = array(
        struct(lit("missed").alias("correction"), *batch_avgs),
        struct(lit("spurious").alias("correction"), *streaming_avgs),
    )
    affected_windows = (
        explode_windows(_with_max_event_time(readings))
        .groupBy(*WINDOW_KEY)
        .agg(bool_and(is_on_time).alias("complete"), avg_variants.alias("views"))
        .filter(~col("complete"))
        .select(*WINDOW_KEY, inline("views"))
    )
    return (
        RuleSet(rules)
        .alerts(affected_windows)
        .groupBy(*ALERT_KEY)
        .agg(count("*").alias("n_views"), F.max("correction").alias("correction"))
        .filter(col("n_views") == 1)
        .drop("n_views")
    )


@query
def watermark_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the global watermark after each trigger and the sensor whose event time set it."""
    return trace_watermark(read_table(spark, data_dir, "sensor_readings"))


@query
def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-sensor counts of late readings that the streaming job silently drops."""
    return count_dropped(read_table(spark, data_dir, "sensor_readings"))


@query
def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many readings, windows and sensors each candidate watermark delay would affect."""
    return sweep_delays(read_table(spark, data_dir, "sensor_readings"))


@query
def late_alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alerts that the streaming job missed or raised incorrectly due to late readings."""
    return reconcile_alerts(
        *read_tables(spark, data_dir, "sensor_readings", "alert_rules")
    )
