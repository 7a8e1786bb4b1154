"""Detection of persistent changes in a sensor's level or noise."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    get,
    lit,
    shiftright,
    sort_array,
    stddev_samp,
    timestamp_micros,
    unix_micros,
)

from bandwatch.catalog import query
from bandwatch.functions.times import HOUR, MINUTE, period_number
from bandwatch.operators.change_points import ChangePoint, find_persistent_change_points
from bandwatch.operators.skew import HotKeys
from bandwatch.operators.windows import filter_attributable, unpivot_measures
from bandwatch.sources.tables import read_table
from bandwatch.spec import HUMIDITY, MEASURES, TEMPERATURE

# Minimum changes that warrant reviewing a sensor's rules: in the measure's own unit for the level,
# and as a ratio for the noise.
MIN_LEVEL_CHANGE = {TEMPERATURE: 2.0, HUMIDITY: 5.0}
MIN_NOISE_FACTOR = 1.8

# In standard errors. Randomly permuted hourly series almost never reach this threshold.
MIN_STRENGTH = 5.0
MIN_HOURS = 12

# Compare whole days to cancel daily seasonality. Noise needs more data to estimate than a level.
LEVEL_CONTEXT_HOURS = 24
NOISE_CONTEXT_HOURS = 96

_HOURLY_COLUMNS = ("measure", "since", "level", "noise", "least_change")
_CHANGE_SCHEMA = (
    "sensor_id BIGINT, measure STRING, aspect STRING, changed_at BIGINT, value_before DOUBLE, "
    "value_after DOUBLE, hours_before BIGINT, hours_after BIGINT, strength DOUBLE"
)


def compute_hourly_stats(readings: DataFrame) -> DataFrame:
    """Compute ``level`` and, where defined, ``noise`` per sensor, measure and hour with readings.

    They are the medians of the per-minute means and standard deviations, so both are robust to
    outliers. Each sensor and measure has at most 24 rows a day, regardless of input volume.

    Regular sensors are shuffled once. Hot-key sensors are pre-aggregated by minute first.
    """
    hot_keys = HotKeys(readings, "sensor_id")
    minute_stats = hot_keys.route(
        filter_attributable(readings),
        lambda df: _compute_minute_stats(hot_keys.shuffle(df, "sensor_id")),
        lambda df: hot_keys.shuffle(_compute_minute_stats(df), "sensor_id"),
    )
    # An hour has at most 60 values. Sorting them is much cheaper than Spark's median, which builds
    # and serializes a frequency table for every group.
    hour_window = Window.partitionBy("sensor_id", period_number("since", HOUR))
    stat_cols = [m.column(stat) for m in MEASURES for stat in ("avg", "stddev")]
    hourly_stats = (
        minute_stats.select(
            "sensor_id",
            "since",
            F.min("since").over(hour_window).alias("first_since"),
            *(collect_list(name).over(hour_window).alias(name) for name in stat_cols),
        )
        .where(col("since") == col("first_since"))
        .withColumns({name: _median(col(name)) for name in stat_cols})
    )
    return unpivot_measures(
        hourly_stats,
        "sensor_id",
        "since",
        level=lambda m: col(m.avg),
        noise=lambda m: col(m.column("stddev")),
        least_change=lambda m: lit(MIN_LEVEL_CHANGE[m]),
    ).dropna(subset="level")


def _compute_minute_stats(readings: DataFrame) -> DataFrame:
    return readings.groupBy(
        "sensor_id", period_number("event_time", MINUTE).alias("minute")
    ).agg(
        F.min("event_time").alias("since"),
        *(avg(m.name).alias(m.avg) for m in MEASURES),
        *(stddev_samp(m.name).alias(m.column("stddev")) for m in MEASURES),
    )


def _median(values: Column) -> Column:
    ordered = sort_array(values)
    size = F.size(values)
    return (
        get(ordered, shiftright(size - 1, 1)) / 2
        + get(ordered, shiftright(size, 1)) / 2
    )


def detect_regime_changes(readings: DataFrame) -> DataFrame:
    """Return one row per abrupt level or noise change that lasts to the end of a sensor's series.

    Temporary excursions of any length and slow drifts are ignored. A change requires ``MIN_HOURS``
    hours with readings on each side. ``changed_at`` is the time of the first reading after the
    change, and ``hours_after`` is how long it has persisted so far.
    """
    return detect_changes_from_hourly_stats(compute_hourly_stats(readings))


def detect_changes_from_hourly_stats(hourly_stats: DataFrame) -> DataFrame:
    """Like :func:`detect_regime_changes`, but takes the output of :func:`compute_hourly_stats`."""

    def detect_sensor_changes(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        measures, timestamps, level, noise, min_change = (
            pdf[name].to_numpy() for name in _HOURLY_COLUMNS
        )
        sort_order, rows = timestamps.argsort(), []
        for measure in set(measures):
            indices = sort_order[measures[sort_order] == measure]
            series = (
                timestamps[indices],
                level[indices],
                noise[indices],
                min_change[indices[0]],
            )
            rows += (
                (*key, measure, *change) for change in _detect_series_changes(*series)
            )
        return pd.DataFrame(rows)

    # Avoid the Python UDF overhead for sensors with too few hours to contain a change.
    eligible_stats = (
        hourly_stats.withColumn("since", unix_micros("since"))
        .withColumn("n_rows", count("*").over(Window.partitionBy("sensor_id")))
        .where(col("n_rows") >= 2 * MIN_HOURS)
        .select("sensor_id", *_HOURLY_COLUMNS)
    )
    changes = eligible_stats.groupBy("sensor_id").applyInPandas(
        detect_sensor_changes, _CHANGE_SCHEMA
    )
    return changes.withColumn("changed_at", timestamp_micros("changed_at"))


def _detect_series_changes(
    timestamps: np.ndarray, level: np.ndarray, noise: np.ndarray, min_change: float
) -> Iterator[tuple]:
    def build_row(
        aspect: str, times: np.ndarray, step: ChangePoint, before: float, after: float
    ) -> tuple:
        return (
            aspect,
            times[step.at],
            before,
            after,
            step.at,
            len(times) - step.at,
            step.strength,
        )

    for step in _detect_steps(level, LEVEL_CONTEXT_HOURS, min_change):
        yield build_row("level", timestamps, step, step.before, step.after)

    # A sensor that logs once an hour has no per-minute stddev, so use hour-to-hour differences.
    is_dense = np.count_nonzero(~np.isnan(noise)) > len(noise) / 2
    noise = noise if is_dense else np.abs(np.diff(level, prepend=np.nan))
    has_noise = ~np.isnan(noise)
    epsilon = min_change / 20
    log_noise = np.log(noise[has_noise] + epsilon)
    for step in _detect_steps(
        log_noise, NOISE_CONTEXT_HOURS, math.log(MIN_NOISE_FACTOR)
    ):
        yield build_row(
            "noise",
            timestamps[has_noise],
            step,
            *(np.exp([step.before, step.after]) - epsilon),
        )


def _detect_steps(
    values: np.ndarray, window_size: int, min_shift: float
) -> list[ChangePoint]:
    if len(values) < 2 * MIN_HOURS:
        return []
    return find_persistent_change_points(
        values, window_size, MIN_HOURS, min_shift, MIN_STRENGTH
    )


@query
def sensor_regime_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find persistent changes in a sensor's level or noise that warrant reviewing its rules.

    The long-term history and the recent readings are sampled differently, so they are processed
    separately. ``origin`` identifies the source table.
    """
    history, recent = (
        detect_regime_changes(read_table(spark, data_dir, table)).withColumn(
            "origin", lit(table)
        )
        for table in ("sensor_history", "sensor_readings")
    )
    return history.union(recent)
