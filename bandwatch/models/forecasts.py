"""One-minute-ahead forecasts from closed windows.

To avoid data leakage, features use only the current and earlier windows, and models are trained
only on windows whose outcome was complete before the cutoff.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    first,
    lit,
    log1p,
    size,
    sqrt,
    unix_seconds,
    when,
    zeroifnull,
)

from bandwatch.catalog import query
from bandwatch.functions.bands import band_state
from bandwatch.functions.times import MINUTE, floor_time, shift_time
from bandwatch.models.learning import (
    TRAINING_CUTOFF,
    fit_ridge_regression,
    fit_logistic_regression,
)
from bandwatch.operators.joins import cross_join
from bandwatch.operators.rules import RuleSet
from bandwatch.operators.windows import (
    WINDOW_KEY,
    filter_attributable,
    unpivot_measures,
    explode_windows,
)
from bandwatch.sources.folders import snapshot
from bandwatch.sources.tables import read_table, read_tables
from bandwatch.spec import HUMIDITY, MEASURES, TEMPERATURE, WINDOW, Measure

FORECAST_HORIZON_SECONDS = MINUTE

# Maximum plausible change per minute for each measure. Larger deltas are treated as outliers.
MAX_PLAUSIBLE_DELTA = {TEMPERATURE: 5.0, HUMIDITY: 12.0}

_LEVELS = ("newer", "before_30s", "before_60s", "recent", "usual")


def _sensor_window_spec() -> WindowSpec:
    return Window.partitionBy("sensor_id").orderBy(unix_seconds("window_start"))


def _value_at_offset(value: Column, seconds: int) -> Column:
    """Return the value from the sensor's window starting exactly ``seconds`` later, or null."""
    return first(value).over(_sensor_window_spec().rangeBetween(seconds, seconds))


def _clip_delta(delta: Column, measure: Measure) -> Column:
    limit = MAX_PLAUSIBLE_DELTA[measure]
    return when(delta > limit, limit).when(delta < -limit, -limit).otherwise(delta)


def _delta_columns(measure: Measure) -> list[str]:
    return [measure.column(f"to_{level}") for level in _LEVELS]


def build_window_features(readings: DataFrame, *measures: Measure) -> DataFrame:
    """Compute each measure's ``avg``, ``level``, ``spread`` and deltas per sensor and window.

    The level is the mean, excluding the minimum and maximum if the spread indicates an outlier.
    Each delta is a reference level minus this level. The references are the window's newer half,
    the preceding windows, and the sensor's historical averages.
    """
    in_newer_half = floor_time("event_time", WINDOW.slide) > col("window_start")
    aggregates = [count("*").alias("n_readings")]
    levels = {}
    deltas = {}
    for measure in measures:
        value = col(measure.name)
        column = measure.column
        trimmed_mean = (F.sum(value) - F.min(value) - F.max(value)) / (count(value) - 2)
        aggregates += [
            avg(value).alias(measure.avg),
            when(count(value) > 2, trimmed_mean).alias(column("inner")),
            avg(when(in_newer_half, value)).alias(column("newer")),
            (F.max(value).cast("double") - F.min(value)).alias(column("spread")),
        ]

        has_outlier = col(column("spread")) > 4 * MAX_PLAUSIBLE_DELTA[measure]
        mean_without_outlier = when(has_outlier, col(column("inner")))
        levels[column("level")] = coalesce(mean_without_outlier, measure.avg)
        level = col(column("level"))
        reference_levels = (
            when(~has_outlier, col(column("newer"))),
            _value_at_offset(level, -30),
            _value_at_offset(level, -60),
            avg(level).over(_sensor_window_spec().rangeBetween(-5 * MINUTE, 0)),
            avg(level).over(_sensor_window_spec()),
        )
        for name, reference in zip(
            _delta_columns(measure), reference_levels, strict=True
        ):
            deltas[name] = reference - level

    windows = explode_windows(filter_attributable(readings))
    features = (
        windows.groupBy(*WINDOW_KEY)
        .agg(*aggregates)
        .withColumns(levels)
        .withColumns(deltas)
    )
    return features.withColumns(
        {n: _clip_delta(col(n), m) for m in measures for n in _delta_columns(m)}
    )


def _train_test_split(
    windows: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split windows into train (outcome known by the cutoff) and test (starting at or after it)."""
    outcome_end = shift_time("window_start", FORECAST_HORIZON_SECONDS + WINDOW.size)
    windows = snapshot(windows)
    return windows.filter(outcome_end <= cutoff), windows.filter(
        col("window_start") >= cutoff
    )


def forecast_temperature(readings: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the current, next-minute and forecast mean for each window from the cutoff on."""
    level = col("t_level")
    windows = build_window_features(
        readings.dropna(subset="temperature"), TEMPERATURE
    ).select(
        *WINDOW_KEY,
        "t_avg",
        _value_at_offset(col("t_avg"), FORECAST_HORIZON_SECONDS).alias("t_next"),
        level,
        *_delta_columns(TEMPERATURE),
    )
    train_df, test_df = _train_test_split(windows, cutoff)
    delta = fit_ridge_regression(
        train_df,
        _delta_columns(TEMPERATURE),
        _clip_delta(col("t_next") - level, TEMPERATURE),
    )
    return test_df.select(
        *WINDOW_KEY, "t_avg", "t_next", (level + delta).alias("t_forecast")
    )


def with_band_gaps(windows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each measure's ``gap``, the distance from its projected ``heading`` to the nearest band.

    All live bands that do not already contain the ``avg`` are considered. The gap is null if there
    are none, and 0 if the heading has reached or passed one.
    """
    measure_bounds = unpivot_measures(
        rules.dropna(subset="code"),
        state=band_state,
        lower=lambda m: col(m.lower_bound).cast("double"),
        upper=lambda m: col(m.upper_bound).cast("double"),
    )
    bands = measure_bounds.filter(col("state") == "live").drop("state").distinct()
    # A placeholder band stops the cross join from dropping all windows when no band is live.
    placeholder = rules.sparkSession.range(1).select(lit("").alias("measure"))
    joined = cross_join(
        windows, bands.unionByName(placeholder, allowMissingColumns=True)
    )

    def compute_gap(measure: Measure) -> Column:
        mean = col(measure.avg)
        projected = col(measure.column("heading"))
        lower, upper = col("lower"), col("upper")
        distance = when(mean <= lower, lower - projected).when(
            mean >= upper, projected - upper
        )
        min_distance = F.min(when(col("measure") == measure.name, distance))
        return (
            when(min_distance < 0, 0.0)
            .otherwise(min_distance)
            .alias(measure.column("gap"))
        )

    return joined.groupBy(windows.columns).agg(*map(compute_gap, MEASURES))


def predict_alert_risk(
    readings: DataFrame, rules: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict the next-minute alert probability for each non-alerting window from the cutoff on.

    The features capture each measure's volatility and its projected distance to the nearest band.
    """
    features = {"sparseness": 1 / sqrt("n_readings")}
    projected_levels = {}
    for measure in MEASURES:
        column = measure.column
        projected_levels[column("heading")] = col(column("level")) + zeroifnull(
            column("to_newer")
        )
        normalized_gap = col(column("gap")) / MAX_PLAUSIBLE_DELTA[measure]
        features |= {
            column("near"): exp(-2 * normalized_gap),
            column("very_near"): exp(-8 * normalized_gap),
            column("unrest"): log1p(column("spread")),
            column("speed"): F.abs(column("to_newer")),
        }

    is_alerting = col("is_alerting")
    non_alerting_windows = (
        RuleSet(rules)
        .with_codes(build_window_features(readings, *MEASURES))
        .withColumn("is_alerting", size("codes") > 0)
        .withColumn(
            "alerts_next", _value_at_offset(is_alerting, FORECAST_HORIZON_SECONDS)
        )
        .filter(~is_alerting)
        .drop("codes")
        .withColumns(projected_levels)
        .transform(with_band_gaps, rules)
        .withColumns(features)
        .select(*WINDOW_KEY, "alerts_next", *features)
    )
    train_df, test_df = _train_test_split(non_alerting_windows, cutoff)
    risk = fit_logistic_regression(train_df, list(features), col("alerts_next"))
    return test_df.select(*WINDOW_KEY, "alerts_next", risk.alias("risk"))


@query
def next_minute_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Forecast each sensor's mean temperature one minute ahead."""
    return forecast_temperature(read_table(spark, data_dir, "sensor_readings"), cutoff)


@query
def alert_early_warning(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that a non-alerting sensor will alert one minute later."""
    readings, rules = read_tables(spark, data_dir, "sensor_readings", "alert_rules")
    return predict_alert_risk(readings, rules, cutoff)
