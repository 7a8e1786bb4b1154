"""Sensor fault classification from reading patterns, trained on technicians' inspection results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    least,
    lit,
    log1p,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from bandwatch.catalog import query
from bandwatch.functions.moments import has_multiple_values
from bandwatch.functions.times import DAY, MINUTE, period_number
from bandwatch.models.learning import fit_logistic_regression
from bandwatch.sources.folders import snapshot
from bandwatch.sources.tables import read_tables

# By default, sensor_fault_scores trains on inspections before this timestamp.
INSPECTION_CUTOFF = datetime(2025, 10, 29, tzinfo=UTC)

# Cap the drift feature: larger values add no signal, and one caused by an outlier would dominate.
_MAX_DRIFT_DEGREES = 10.0


def build_fault_features(readings: DataFrame) -> DataFrame:
    """Build per-sensor features for missing values, saturation, noise, stuck values and drift.

    Noise is measured within each minute so that real environmental changes do not count as noise.
    """
    minute_stats = (
        readings.filter(col("sensor_id").isNotNull())
        .groupBy("sensor_id", period_number("event_time", MINUTE))
        .agg(
            count("*").alias("n"),
            (count("temperature") + count("humidity")).alias("n_values"),
            count_if(col("humidity").isin(0, 100)).alias("n_pegged"),
            stddev_samp("temperature").alias("t_noise"),
            stddev_samp("humidity").alias("h_noise"),
            (
                has_multiple_values("temperature") | has_multiple_values("humidity")
            ).alias("moves"),
            avg("temperature").alias("t_avg"),
            (unix_seconds(F.min("arrival_time")) / DAY).alias("day"),
        )
    )
    is_flat = when((col("t_noise") + col("h_noise")).isNotNull(), ~col("moves"))
    trend = when(
        has_multiple_values("day"),
        try_divide(covar_pop("t_avg", "day"), stddev_pop("day")),
    )
    return minute_stats.groupBy("sensor_id").agg(
        (1 - F.sum("n_values") / F.sum("n") / 2).alias("missing_share"),
        (F.sum("n_pegged") / F.sum("n")).alias("pegged_share"),
        avg(log1p("t_noise")).alias("t_noise"),
        avg(log1p("h_noise")).alias("h_noise"),
        avg(is_flat.cast("int")).alias("flat_share"),
        least(F.abs(zeroifnull(trend)), lit(_MAX_DRIFT_DEGREES)).alias("drift"),
    )


def build_inspection_labels(inspections: DataFrame, cutoff: datetime) -> DataFrame:
    """Use each sensor's latest inspection result before ``cutoff`` as its training label.

    Sensors with no result before the cutoff get their latest result as a test label instead.
    """
    inspection = struct("inspected_at", "inspection_id", "faulty")
    train_label = F.max(when(col("inspected_at") < cutoff, inspection))["faulty"]
    test_label = when(train_label.isNull(), F.max(inspection)["faulty"])
    return (
        inspections.filter(col("faulty").isNotNull())
        .groupBy("sensor_id")
        .agg(train_label.alias("train_label"), test_label.alias("test_label"))
    )


def score_faults(
    readings: DataFrame, inspections: DataFrame, cutoff: datetime
) -> DataFrame:
    """Score every sensor that has readings, with a model fit on inspections before ``cutoff``."""
    features = build_fault_features(readings)
    dataset = snapshot(
        features.join(build_inspection_labels(inspections, cutoff), "sensor_id", "left")
    )
    score = fit_logistic_regression(dataset, features.columns[1:], col("train_label"))
    return dataset.select(
        "sensor_id", "train_label", "test_label", score.alias("fault_score")
    )


@query
def sensor_fault_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = INSPECTION_CUTOFF
) -> DataFrame:
    """Predict the probability that each sensor would be found faulty on inspection."""
    readings, inspections = read_tables(
        spark, data_dir, "sensor_readings", "inspections"
    )
    return score_faults(readings, inspections, cutoff)
