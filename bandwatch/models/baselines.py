"""Per-sensor baselines and anomaly scores, learned from each sensor's historical readings."""

from datetime import datetime
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    covar_pop,
    inline,
    lit,
    row_number,
    struct,
    var_pop,
    when,
    zeroifnull,
)

from bandwatch.catalog import query
from bandwatch.functions.moments import (
    MOMENT_TERMS,
    Moments,
    moment_terms,
    has_multiple_values,
)
from bandwatch.models.learning import TRAINING_CUTOFF
from bandwatch.operators.joins import join_lookup
from bandwatch.operators.ordering import percentile_position
from bandwatch.operators.skew import HotKeys
from bandwatch.operators.windows import unpivot_measures, measure_averages
from bandwatch.plans.alerting import sensor_windows
from bandwatch.sources.folders import snapshot, materialize_parquet, new_working_folder
from bandwatch.sources.tables import read_table

HISTOGRAM_MAX_BINS = 10_000

# Squared Mahalanobis distance that a bivariate normal sample exceeds with probability 0.001.
ANOMALY_SCORE = 13.8
MIN_TRAINING_READINGS = 30
MAX_SQUARED_CORRELATION = 0.99

_SERIES_KEY = ["sensor_id", "measure"]
_VALUE_COLUMNS = ["temperature", "humidity"]


def sigma_clip(readings: DataFrame, deviations: int = 3) -> DataFrame:
    """Compute baselines per sensor and measure by sigma clipping until no outliers remain.

    Readings are aggregated into histograms once. A sensor typically has a few hundred distinct
    values, so each histogram is clipped as an array in a single row. If any histogram is too large
    for that, clipping falls back to joins and each iteration runs as a Spark job.
    """
    hot_keys = HotKeys(readings, "sensor_id")
    histograms = hot_keys.route(
        readings.select("reading_id", "sensor_id", *_VALUE_COLUMNS).filter(
            col("sensor_id").isNotNull()
        ),
        lambda df: _build_histograms(hot_keys.shuffle(df, "sensor_id")),
        lambda df: _build_histograms(hot_keys.shuffle(df, *df.columns)),
    )
    sums = {
        name: term * col("count") for name, term in moment_terms(col("value")).items()
    }
    bins = snapshot(histograms).withColumns(sums)
    fits_in_row = (
        bins.groupBy(_SERIES_KEY)
        .count()
        .filter(col("count") > HISTOGRAM_MAX_BINS)
        .isEmpty()
    )
    clip = _clip_with_arrays if fits_in_row else _clip_with_joins
    inlier_moments = Moments(*map(col, MOMENT_TERMS))
    return clip(bins, deviations).select(
        *_SERIES_KEY,
        "n_values",
        inlier_moments.count.alias("n_kept"),
        "n_rounds",
        inlier_moments.mean.alias("baseline_mean"),
        inlier_moments.stddev.alias("baseline_stddev"),
    )


def _build_histograms(readings: DataFrame) -> DataFrame:
    values = unpivot_measures(
        readings.distinct(), "sensor_id", value=lambda m: col(m.name)
    ).dropna()
    return values.groupBy(*_SERIES_KEY, "value").count()


def _clip_with_arrays(bins: DataFrame, deviations: int) -> DataFrame:
    zero_sums = struct(*(lit(0).cast("long").alias(name) for name in MOMENT_TERMS))

    def add_bin(acc: Column, bin_: Column) -> Column:
        return struct(*((acc[name] + bin_[name]).alias(name) for name in MOMENT_TERMS))

    def clip_once(histogram: Column) -> Column:
        def drop_outliers(sums: Column) -> Column:
            moments = Moments(*(sums[name] for name in MOMENT_TERMS))
            return F.filter(
                histogram, lambda bin_: ~moments.is_far(bin_["value"], deviations)
            )

        return aggregate(histogram, zero_sums, add_bin, drop_outliers)

    def build_state(histogram: Column, prev_size: Column, n_passes: Column) -> Column:
        return struct(
            histogram.alias("bins"), prev_size.alias("size"), n_passes.alias("passes")
        )

    def update_state(state: Column, _: Column) -> Column:
        size = F.size(state["bins"])
        next_state = build_state(clip_once(state["bins"]), size, state["passes"] + 1)
        return when(size == state["size"], state).otherwise(next_state)

    # Until convergence each pass drops at least one bin, never all, so one pass per bin suffices.
    final_state = aggregate(
        "bins", build_state(col("bins"), lit(0), lit(0)), update_state
    )
    return (
        bins.groupBy(_SERIES_KEY)
        .agg(
            F.sum("count").alias("n_values"),
            collect_list(struct("value", *MOMENT_TERMS)).alias("bins"),
        )
        .select(*_SERIES_KEY, "n_values", inline(array(final_state)))
        .withColumn("kept", aggregate("bins", zero_sums, add_bin))
        .select(
            *_SERIES_KEY, "n_values", (col("passes") - 1).alias("n_rounds"), "kept.*"
        )
    )


def _clip_with_joins(bins: DataFrame, deviations: int) -> DataFrame:
    dropped_in = col("dropped_in")
    inlier_sums = [
        F.sum(when(dropped_in.isNull(), col(n))).alias(n) for n in MOMENT_TERMS
    ]
    sum_columns = [f"series_{name}" for name in MOMENT_TERMS]
    is_outlier = Moments(*map(col, sum_columns)).is_far(col("value"), deviations)

    bins = bins.withColumn("dropped_in", lit(None).cast("int"))
    for iteration in count(1):
        sums = (
            bins.groupBy(_SERIES_KEY).agg(*inlier_sums).toDF(*_SERIES_KEY, *sum_columns)
        )
        bins = snapshot(
            join_lookup(bins, sums, *_SERIES_KEY)
            .withColumn("dropped_in", coalesce(dropped_in, when(is_outlier, iteration)))
            .select(bins.columns)
        )
        if bins.filter(dropped_in == iteration).isEmpty():
            break
    return bins.groupBy(_SERIES_KEY).agg(
        F.sum("count").alias("n_values"),
        zeroifnull(F.max(dropped_in)).alias("n_rounds"),
        *inlier_sums,
    )


def learn_bands(
    readings: DataFrame, cutoff: datetime, min_windows: int = 10
) -> DataFrame:
    """Compute the p5 and p95 of window averages up to ``cutoff``, per sensor and measure."""
    windows = sensor_windows(readings.filter(col("event_time") < cutoff))
    series_window = Window.partitionBy(_SERIES_KEY)

    def percentile(percent: int) -> Column:
        is_target_rank = col("position") == percentile_position(col("n_train"), percent)
        return F.max(when(is_target_rank, col("mean_value")))

    return (
        measure_averages(windows.filter(col("window_end") <= cutoff))
        .withColumn("position", row_number().over(series_window.orderBy("mean_value")))
        .withColumn("n_train", F.count("*").over(series_window))
        .filter(col("n_train") >= min_windows)
        .groupBy(*_SERIES_KEY, "n_train")
        .agg(percentile(5).alias("band_low"), percentile(95).alias("band_high"))
    )


def count_outside_bands(
    readings: DataFrame, bands: DataFrame, since: datetime
) -> DataFrame:
    """Add total, below-band and above-band window counts to each band, starting at ``since``."""
    windows = sensor_windows(readings.filter(col("event_time") >= since))
    value = col("mean_value")
    return (
        bands.join(
            measure_averages(windows.filter(col("window_start") >= since)),
            _SERIES_KEY,
            "left",
        )
        .groupBy(bands.columns)
        .agg(
            F.count(value).alias("n_test"),
            count_if(value < col("band_low")).alias("n_below"),
            count_if(value > col("band_high")).alias("n_above"),
        )
    )


def compute_mahalanobis_scores(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Score readings at or after ``cutoff`` by squared Mahalanobis distance.

    Each sensor's mean and covariance are fitted on its earlier readings. Sensors with too few
    training readings or a near-singular covariance matrix are omitted.
    """
    samples = readings.select(
        "reading_id", "sensor_id", "event_time", "temperature", "humidity"
    )
    samples = samples.dropna().distinct()
    t_variance, h_variance, covariance = map(
        col, ("t_variance", "h_variance", "covariance")
    )
    models = (
        samples.filter(col("event_time") < cutoff)
        .groupBy("sensor_id")
        .agg(
            F.count("*").alias("n_train"),
            avg("temperature").alias("t_mean"),
            avg("humidity").alias("h_mean"),
            var_pop("temperature").alias("t_variance"),
            var_pop("humidity").alias("h_variance"),
            covar_pop("temperature", "humidity").alias("covariance"),
            (
                has_multiple_values("temperature") & has_multiple_values("humidity")
            ).alias("both_vary"),
        )
        .filter((col("n_train") >= MIN_TRAINING_READINGS) & col("both_vary"))
        .filter(
            covariance * covariance < t_variance * h_variance * MAX_SQUARED_CORRELATION
        )
        .drop("n_train", "both_vary")
    )

    dt = col("temperature") - col("t_mean")
    dh = col("humidity") - col("h_mean")
    determinant = t_variance * h_variance - covariance * covariance
    score = (
        dt * dt * h_variance - 2 * dt * dh * covariance + dh * dh * t_variance
    ) / determinant
    return (
        join_lookup(samples.filter(col("event_time") >= cutoff), models, "sensor_id")
        .select("reading_id", "sensor_id", "event_time", score.alias("score"))
        .withColumn("anomalous", col("score") > ANOMALY_SCORE)
    )


@query
def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's baseline mean and standard deviation after removing outliers."""
    return sigma_clip(read_table(spark, data_dir, "sensor_readings"))


@query
def learned_sensor_bands(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Fit and store each sensor's percentile bands, then count later windows outside them."""
    readings = read_table(spark, data_dir, "sensor_readings")
    bands = materialize_parquet(
        learn_bands(readings, cutoff), new_working_folder(spark, "learned-bands")
    )
    return count_outside_bands(readings, bands, cutoff)


@query
def joint_anomaly_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Score each reading against its sensor's joint temperature and humidity distribution."""
    return compute_mahalanobis_scores(
        read_table(spark, data_dir, "sensor_readings"), cutoff
    )
