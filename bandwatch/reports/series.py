"""Per-sensor time series reports: trends, rapid changes, outliers and resampling."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    first,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    when,
    zeroifnull,
)

from bandwatch.catalog import query
from bandwatch.functions.moments import (
    MOMENT_TERMS,
    Moments,
    to_wide_decimal,
    moment_terms,
)
from bandwatch.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    period_number,
    shift_time,
)
from bandwatch.operators.ordering import equals_previous, running_sums
from bandwatch.operators.skew import HotKeys
from bandwatch.operators.windows import (
    WINDOW_KEY,
    aggregate_windows,
    filter_attributable,
    unpivot_measures,
    mean_aggregates,
    overlapping_window_averages,
    total_aggregates,
)
from bandwatch.sources.tables import read_table
from bandwatch.spec import HUMIDITY, MEASURES, TEMPERATURE, Measure, WindowShape

TREND_WINDOW = WindowShape(size=15 * MINUTE, slide=30)
CHANGE_LIMITS = {TEMPERATURE: 3, HUMIDITY: 8}

_READING_COLUMNS = ("reading_id", "sensor_id", "event_time")


def detect_rapid_changes(
    readings: DataFrame,
    limits: Mapping[Measure, int] = CHANGE_LIMITS,
    lag_seconds: int = MINUTE,
) -> DataFrame:
    """Return window averages that changed by more than the measure's limit over ``lag_seconds``.

    Means are compared as exact fractions, so a change equal to the limit is never flagged.
    """
    window_totals = unpivot_measures(
        aggregate_windows(filter_attributable(readings), *total_aggregates()),
        *WINDOW_KEY,
        total=lambda m: col(m.column("sum")),
        count=lambda m: col(m.column("count")),
        limit=lambda m: lit(limits[m]),
    ).filter(col("count") > 0)
    lag_window = (
        Window.partitionBy("sensor_id", "measure")
        .orderBy(unix_seconds("window_start"))
        .rangeBetween(-lag_seconds, -lag_seconds)
    )
    with_previous = window_totals.withColumns(
        {f"{name}_before": first(name).over(lag_window) for name in ("total", "count")}
    )

    total, count = col("total"), col("count")
    total_before = col("total_before")
    count_before = col("count_before")
    scaled_change = (
        to_wide_decimal(total) * count_before - to_wide_decimal(total_before) * count
    )
    return with_previous.filter(
        F.abs(scaled_change) > to_wide_decimal(count) * count_before * col("limit")
    ).select(
        *WINDOW_KEY,
        "measure",
        (total_before / count_before).alias("mean_before"),
        (total / count).alias("mean_now"),
        when(scaled_change > 0, "rise").otherwise("fall").alias("direction"),
    )


def detect_outliers(
    readings: DataFrame,
    lookback_seconds: int = 5 * MINUTE,
    min_samples: int = 10,
    z_threshold: int = 4,
) -> DataFrame:
    """Return values more than ``z_threshold`` standard deviations from their rolling mean.

    The lookback window covers the ``lookback_seconds`` before a reading, excluding its timestamp.
    """
    block_seconds = 2 * lookback_seconds
    valid_readings = filter_attributable(readings).select(
        *_READING_COLUMNS, *(measure.name for measure in MEASURES)
    )
    with_history = HotKeys(
        valid_readings, "sensor_id", period_number("event_time", block_seconds)
    ).route(
        valid_readings,
        lambda df: _rolling_sums_in_blocks(df, lookback_seconds, block_seconds),
        lambda df: _rolling_sums_in_slices(df.distinct(), lookback_seconds),
    )
    unpivoted = unpivot_measures(
        with_history,
        *_READING_COLUMNS,
        observed=lambda m: col(m.name),
        history=lambda m: struct(
            *(col(m.column(term)).alias(term) for term in MOMENT_TERMS)
        ),
    )
    history = Moments(*(col("history")[term] for term in MOMENT_TERMS))
    return unpivoted.filter(
        (history.count >= min_samples)
        & history.is_far(col("observed"), z_threshold)
        & (history.scaled_variance > 0)
    ).select(
        "reading_id",
        "measure",
        "sensor_id",
        "event_time",
        "observed",
        history.count.alias("n_history"),
        history.mean.alias("history_mean"),
        history.stddev.alias("history_stddev"),
    )


def _measure_power_terms() -> dict[str, Column]:
    return {
        measure.column(name): term
        for measure in MEASURES
        for name, term in moment_terms(col(measure.name)).items()
    }


def _rolling_sums_in_blocks(
    readings: DataFrame, lookback_seconds: int, block_seconds: int
) -> DataFrame:
    """Add rolling power sums per time block, replicating lookback rows into each block.

    Each rolling sum is the difference of two cumulative sums, since a sliding frame would
    re-aggregate the whole lookback window for every reading. Duplicate readings count once.
    """
    event_block = period_number("event_time", block_seconds)
    last_block = period_number(
        shift_time("event_time", lookback_seconds), block_seconds
    )
    block_window = Window.partitionBy("sensor_id", "block")
    dedup_window = block_window.orderBy("micros", "reading_id")
    preceding_window, expired_window = (
        block_window.orderBy("micros").rangeBetween(
            Window.unboundedPreceding, -lag_micros - 1
        )
        for lag_micros in (0, lookback_seconds * MICROS_PER_SECOND)
    )
    terms = _measure_power_terms()
    sums = {
        t: F.sum(t).over(preceding_window) - zeroifnull(F.sum(t).over(expired_window))
        for t in terms
    }
    return (
        readings.withColumn("block", explode(sequence(event_block, last_block)))
        .withColumn("micros", unix_micros("event_time"))
        .withColumn("is_copy", equals_previous("reading_id", dedup_window))
        .filter(~col("is_copy"))
        .withColumns(terms)
        .withColumns(sums)
        .filter(col("block") == event_block)
        .select(*readings.columns, *sums)
    )


def _rolling_sums_in_slices(readings: DataFrame, lookback_seconds: int) -> DataFrame:
    """Add rolling power sums for skewed data, where many readings share a minute or a timestamp.

    Each reading becomes three events on its sensor's timeline: one adds it just after its
    timestamp, one subtracts it on expiry, and a zero-weight probe reads the sums at the timestamp.
    """
    event_specs = ((0, 0), (1, 1), (lookback_seconds * MICROS_PER_SECOND + 1, -1))
    events = (
        struct(lit(micros).cast("long"), lit(sign)) for micros, sign in event_specs
    )
    sign = col("sign")
    terms = _measure_power_terms()
    timeline = (
        readings.select("*", inline(array(*events)).alias("after", "sign"))
        .withColumns(
            {"micros": unix_micros("event_time") + col("after"), "reads": sign == 0}
        )
        .withColumns({name: term * sign for name, term in terms.items()})
    )
    with_sums = running_sums(
        timeline, ["sensor_id"], ["micros", "reads", "reading_id"], list(terms)
    )
    return with_sums.filter("reads").select(*readings.columns, *terms)


def resample(
    readings: DataFrame, step_seconds: int = 10, max_gap_seconds: int = 60
) -> DataFrame:
    """Resample each measure to a regular grid, interpolating gaps of up to ``max_gap_seconds``.

    Values with the same timestamp are averaged into one point. Non-skewed sensors are shuffled
    once for all steps, while hot sensors are partitioned by time until they are downsampled.
    """
    step_micros = step_seconds * MICROS_PER_SECOND
    max_gap_micros = max_gap_seconds * MICROS_PER_SECOND
    hot_keys = HotKeys(readings, "sensor_id")
    return hot_keys.route(
        filter_attributable(readings),
        lambda df: _interpolate(
            hot_keys.shuffle(df, "sensor_id"), step_micros, max_gap_micros
        ),
        lambda df: _interpolate(df, step_micros, max_gap_micros),
    )


def _interpolate(
    readings: DataFrame, step_micros: int, max_gap_micros: int
) -> DataFrame:
    """Interpolate linearly onto the grid, sorting only the first and last point of each cell."""
    by_timestamp = readings.groupBy("sensor_id", unix_micros("event_time").alias("at"))
    points = unpivot_measures(
        by_timestamp.agg(*mean_aggregates(readings)),
        "sensor_id",
        "at",
        value=lambda m: col(m.avg),
    ).filter(col("value").isNotNull())

    cell_start = (col("at") - pmod("at", lit(step_micros))).alias("cell_start")
    series_window = Window.partitionBy("sensor_id", "measure").orderBy("cell_start")
    segments = (
        points.groupBy("sensor_id", "measure", cell_start)
        .agg(
            F.min("at").alias("to_time"),
            min_by("value", "at").alias("to_value"),
            F.max("at").alias("last_time"),
            max_by("value", "at").alias("last_value"),
        )
        .withColumn("from_time", lag("last_time").over(series_window))
        .withColumn("from_value", lag("last_value").over(series_window))
    )

    grid = col("grid")
    from_time = col("from_time")
    to_time = col("to_time")
    from_value = col("from_value")
    to_value = col("to_value")
    grid_times = when(
        to_time - from_time <= max_gap_micros,
        sequence("cell_start", from_time + 1, lit(-step_micros)),
    ).when(to_time == col("cell_start"), array("cell_start"))
    interpolated_value = from_value + (to_value - from_value) * (grid - from_time) / (
        to_time - from_time
    )
    return segments.withColumn("grid", explode(grid_times)).select(
        "sensor_id",
        "measure",
        timestamp_micros(grid).alias("grid_time"),
        when(grid == to_time, to_value)
        .otherwise(interpolated_value)
        .alias("grid_value"),
        (grid != to_time).alias("interpolated"),
    )


@query
def long_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute averages sliding every 30 seconds, for trends and less noisy rules."""
    readings = filter_attributable(read_table(spark, data_dir, "sensor_readings"))
    return overlapping_window_averages(readings, TREND_WINDOW)


@query
def rate_of_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rapid minute-over-minute rises and falls, even within the normal range."""
    return detect_rapid_changes(read_table(spark, data_dir, "sensor_readings"))


@query
def rolling_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers relative to the same sensor's readings in the previous five minutes."""
    return detect_outliers(read_table(spark, data_dir, "sensor_readings"))


@query
def resampled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample readings to a 10-second grid for charts and comparisons, filling short gaps."""
    return resample(read_table(spark, data_dir, "sensor_readings"))
