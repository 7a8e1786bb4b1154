"""Approximate fleet-wide metrics computed from mergeable, bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    trim,
)

from bandwatch.catalog import query
from bandwatch.functions.times import DAY, HOUR, floor_time, seconds_between
from bandwatch.operators.windows import measure_averages
from bandwatch.plans.alerting import sensor_windows
from bandwatch.sources.folders import materialize_parquet, new_working_folder
from bandwatch.sources.tables import read_table, read_tables
from bandwatch.spec import WATERMARK_DELAY_SECONDS

# 2**14 registers give a standard error of 0.8 percent.
DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# With this many counters, the count error is at most 0.25 percent of all rows.
TRACKED_SENSORS = 2_000
HEAVY_HITTER_SHARE = 0.015


def hourly_sensor_sketches(readings: DataFrame) -> DataFrame:
    """Compute the reading count and a HyperLogLog sketch of sensor IDs per event-time hour."""
    return (
        readings.dropna(subset=["sensor_id", "event_time"])
        .groupBy(floor_time("event_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_readings"),
            hll_sketch_agg("sensor_id", DISTINCT_SKETCH_BITS).alias("sensors"),
        )
    )


def estimate_active_sensors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensor counts per hour and per day by merging the hourly sketches."""
    periods = create_map(
        *(lit("hour"), col("hour_start")), *(lit("day"), floor_time("hour_start", DAY))
    )
    return (
        sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_readings").alias("n_readings"),
            hll_sketch_estimate(hll_union_agg("sensors")).alias("approx_sensors"),
        )
    )


def _approx_quantiles(
    column: Column | str, quantiles: dict[str, float]
) -> list[Column]:
    estimates = percentile_approx(column, list(quantiles.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def estimate_quantiles_by_model(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Estimate quantiles of the window averages per measure and normalized device model."""
    models = sensors.select(
        "sensor_id", lower(trim("device_model")).alias("device_model")
    )
    return (
        measure_averages(sensor_windows(readings))
        .join(models, "sensor_id", "left")
        .groupBy("device_model", "measure")
        .agg(
            count("*").alias("n_windows"),
            *_approx_quantiles("mean_value", {"p01": 0.01, "p50": 0.5, "p99": 0.99}),
        )
    )


def estimate_arrival_delays(
    readings: DataFrame, limit_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Estimate quantiles of the delay from event time to arrival time, per arrival hour."""
    delay = seconds_between("event_time", "arrival_time")
    return (
        readings.filter(col("event_time").isNotNull())
        .groupBy(floor_time("arrival_time", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("n_readings"),
            count_if(delay > limit_seconds).alias("n_over_limit"),
            *_approx_quantiles(
                delay, {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
            ),
        )
    )


def find_heavy_hitters(readings: DataFrame) -> DataFrame:
    """Find sensors estimated to send at least ``HEAVY_HITTER_SHARE`` of readings per arrival hour."""
    max_heavy_hitters = int(1 / HEAVY_HITTER_SHARE) + 1
    top_sensors = call_function(
        "approx_top_k",
        col("sensor_id"),
        lit(2 * max_heavy_hitters),
        lit(TRACKED_SENSORS),
    )
    return (
        readings.filter(col("sensor_id").isNotNull())
        .groupBy(floor_time("arrival_time", HOUR).alias("hour_start"))
        .agg(count("*").alias("hour_readings"), top_sensors.alias("frequent"))
        .select("*", inline("frequent").alias("sensor_id", "approx_readings"))
        .filter(col("approx_readings") >= col("hour_readings") * HEAVY_HITTER_SHARE)
        .select("hour_start", "sensor_id", "hour_readings", "approx_readings")
    )


@query
def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active sensor counts per hour and per day from materialized hourly sketches."""
    sketches = hourly_sensor_sketches(read_table(spark, data_dir, "sensor_readings"))
    return estimate_active_sensors(
        materialize_parquet(sketches, new_working_folder(spark, "sensor-sketches"))
    )


@query
def approx_average_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p01, p50 and p99 of window averages per device model, to help set band bounds."""
    return estimate_quantiles_by_model(
        *read_tables(spark, data_dir, "sensor_readings", "sensors")
    )


@query
def approx_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly arrival delays, to detect outages and tune the watermark delay."""
    return estimate_arrival_delays(read_table(spark, data_dir, "sensor_readings"))


@query
def approx_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each hour's heavy-hitter sensors with their approximate reading counts."""
    return find_heavy_hitters(read_table(spark, data_dir, "sensor_readings"))
