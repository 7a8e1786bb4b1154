"""Cross-sensor calibration: drift relative to room peers and bias relative to linked sensors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, regr_slope, try_divide, when

from bandwatch.catalog import query
from bandwatch.functions.times import DAY, MINUTE, period_number
from bandwatch.operators.joins import join_lookup
from bandwatch.operators.links import Neighbors
from bandwatch.operators.offsets import fit_offsets
from bandwatch.operators.skew import HotKeys
from bandwatch.operators.windows import filter_attributable
from bandwatch.sources.tables import read_tables

BIAS_PENALTY = 0.5
BIAS_TOLERANCE = 0.01
MIN_COMMON_MINUTES = 3

MIN_DRIFT_POINTS = 10
DRIFT_LIMIT_PER_DAY = 1
NEGLIGIBLE_DRIFT = 1e-6

_MINUTES_PER_DAY = DAY // MINUTE


def _avg_temperature_by_minute(readings: DataFrame) -> DataFrame:
    return (
        filter_attributable(readings)
        .dropna(subset="temperature")
        .groupBy("sensor_id", period_number("event_time", MINUTE).alias("minute"))
        .agg(avg("temperature").alias("t_avg"))
    )


def _with_room_totals(minute_avgs: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add the sum and count of ``t_avg`` per room and minute, dropping sensors with no room."""
    rooms = sensors.select("sensor_id", "room_id").dropna()
    keys = ["room_id", "minute"]
    totals = {"room_sum": F.sum("t_avg"), "room_count": count("*")}

    def add_via_window(df: DataFrame) -> DataFrame:
        return df.withColumns(
            {n: t.over(Window.partitionBy(keys)) for n, t in totals.items()}
        )

    def add_via_join(df: DataFrame) -> DataFrame:
        room_totals = df.groupBy(keys).agg(
            *(total.alias(name) for name, total in totals.items())
        )
        return join_lookup(df, room_totals, *keys)

    return HotKeys(rooms, "room_id").route(
        minute_avgs.join(rooms, "sensor_id"), add_via_window, add_via_join
    )


def estimate_room_drifts(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Fit the slope, in degrees per day, of each sensor's deviation from its room peers' mean."""
    sensor_avg, slope = col("t_avg"), col("slope")
    peer_avg = try_divide(col("room_sum") - sensor_avg, col("room_count") - 1)
    drift = when(F.abs(slope) < NEGLIGIBLE_DRIFT, 0.0).otherwise(slope)
    return (
        _with_room_totals(_avg_temperature_by_minute(readings), sensors)
        .withColumn("excess", sensor_avg - peer_avg)
        .dropna(subset="excess")
        .groupBy("sensor_id")
        .agg(
            count("*").alias("n_points"),
            (F.max("minute") - F.min("minute")).alias("span"),
            (regr_slope("excess", "minute") * _MINUTES_PER_DAY).alias("slope"),
        )
        .filter(
            (col("n_points") >= MIN_DRIFT_POINTS) & (col("span") >= _MINUTES_PER_DAY)
        )
        .select("sensor_id", "n_points", drift.alias("drift_per_day"))
        .withColumn("drifting", F.abs("drift_per_day") > DRIFT_LIMIT_PER_DAY)
    )


def estimate_link_biases(readings: DataFrame, links: DataFrame) -> DataFrame:
    """Fit per-sensor temperature offsets to the mean differences between linked sensors."""
    minute_avgs = _avg_temperature_by_minute(readings)
    differences = (
        Neighbors(links)
        .meet(minute_avgs, minute_avgs, on=["minute"])
        .groupBy(col("sensor_id").alias("a"), col("neighbor_id").alias("b"))
        .agg(
            avg(col("t_avg") - col("neighbor_t_avg")).alias("difference"),
            count("*").alias("n_minutes"),
        )
        .filter(col("n_minutes") >= MIN_COMMON_MINUTES)
    )
    offsets = fit_offsets(differences, BIAS_PENALTY, BIAS_TOLERANCE)
    return offsets.toDF("sensor_id", "n_pairs", "bias")


@query
def sensor_drift_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's temperature drift rate relative to its room, to plan recalibration."""
    return estimate_room_drifts(
        *read_tables(spark, data_dir, "sensor_readings", "sensors")
    )


@query
def sensor_bias_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's temperature bias from its differences with linked neighbors."""
    return estimate_link_biases(
        *read_tables(spark, data_dir, "sensor_readings", "sensor_links")
    )
