"""Event-time windows over batch and streaming readings.

All aggregations use map-side partial aggregation and shuffle by sensor *and* time, which limits
skew from high-volume sensors. The output has at most one row per sensor and slide (2,880 a day)
regardless of input volume, so downstream steps can sort a sensor's windows in a single task.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    col,
    count,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    window,
)
from pyspark.sql.types import DecimalType

from bandwatch.functions.times import floor_time, shift_time
from bandwatch.spec import (
    WATERMARK_DELAY_SECONDS,
    MEASURES,
    WINDOW,
    Measure,
    WindowShape,
)

WINDOW_KEY = ("sensor_id", "window_start")
SHAPE_COLUMNS = ("size_seconds", "slide_seconds")
TOTAL_COLUMNS = (
    "n_readings",
    *(m.column(stat) for m in MEASURES for stat in ("sum", "count")),
)
MAX_OBSERVED_WINDOWS = 100_000

_OBSERVATION_NAME = "readings by first window end"


def filter_attributable(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null ``sensor_id`` and ``event_time``."""
    return readings.filter(col("sensor_id").isNotNull() & col("event_time").isNotNull())


def with_watermark(
    readings: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS
) -> DataFrame:
    """Watermark a stream so windows close once any sensor is ``delay_seconds`` past their end."""
    if not readings.isStreaming:
        return readings
    return readings.withWatermark("event_time", f"{delay_seconds} seconds")


def observe_window_counts(
    readings: DataFrame, shape: WindowShape = WINDOW
) -> DataFrame:
    """Add a streaming metric that counts each micro-batch's readings by earliest window end.

    Spark drops late rows only after partial aggregation, and expressions cannot read the watermark,
    so :func:`late_readings` counts them from this metric. It needs no shuffle and no state.
    """
    if not readings.isStreaming:
        return readings
    first_start = floor_time(
        shift_time("event_time", shape.slide - shape.size), shape.slide
    )
    first_end = unix_seconds(first_start) + shape.size
    k = lit(MAX_OBSERVED_WINDOWS)
    return readings.observe(
        _OBSERVATION_NAME, call_function("approx_top_k", first_end, k, k)
    )


def late_readings(metrics: Mapping[str, Row], watermark_millis: int) -> int:
    """Count a batch's readings that missed a window; exact up to ``MAX_OBSERVED_WINDOWS`` ends."""
    (counts,) = metrics.get(_OBSERVATION_NAME, [None])
    non_null = (entry for entry in counts or () if entry["item"] is not None)
    return sum(
        entry["count"] for entry in non_null if 1000 * entry["item"] <= watermark_millis
    )


def event_window(shape: WindowShape = WINDOW) -> Column:
    """Generate the windows containing ``event_time``. A null event time yields no windows."""
    return window("event_time", f"{shape.size} seconds", f"{shape.slide} seconds")


def explode_windows(readings: DataFrame, shape: WindowShape = WINDOW) -> DataFrame:
    """Explode each timestamped batch reading into one row per window, adding ``window_start``.

    This is faster than :func:`event_window` and, unlike it, lets Spark reuse a downstream shuffle
    when the result appears twice in one plan.
    """
    starts = (
        shift_time("window_start", -offset)
        for offset in range(0, shape.size, shape.slide)
    )
    return (
        readings.filter(col("event_time").isNotNull())
        .withColumn("window_start", floor_time("event_time", shape.slide))
        .withColumn("window_start", explode(array(*starts)))
        .filter(col("event_time") < shift_time("window_start", shape.size))
    )


def explode_panes(shape: WindowShape = WINDOW) -> Column:
    """Generate the start time of each slide in the window beginning at ``window_start``."""
    starts = (
        shift_time("window_start", offset)
        for offset in range(0, shape.size, shape.slide)
    )
    return explode(array(*starts))


def aggregate_windows(
    readings: DataFrame, *aggregates: Column, shape: WindowShape = WINDOW
) -> DataFrame:
    """Aggregate per sensor and non-empty window, including ``window_start`` and ``window_end``."""
    if readings.isStreaming:
        # The window struct carries the watermark, so a stream must group by the whole struct.
        observed = observe_window_counts(readings, shape)
        grouped = observed.groupBy(event_window(shape), "sensor_id").agg(*aggregates)
        start = col("window.start")
    else:
        start = col("window_start")
        grouped = (
            explode_windows(readings, shape)
            .groupBy(start, "sensor_id")
            .agg(*aggregates)
        )
    return grouped.select(
        start.alias("window_start"),
        shift_time(start, shape.size).alias("window_end"),
        *grouped.columns[1:],
    )


def mean_aggregates(
    readings: DataFrame, measures: Sequence[Measure] = MEASURES
) -> list[Column]:
    """Build aggregate expressions for the unrounded mean of each measure, ignoring nulls."""

    def mean(name: str) -> Column:
        # avg() adds only four digits of scale to a decimal; sum / count keeps full precision.
        if isinstance(readings.schema[name].dataType, DecimalType):
            return F.sum(name) / count(name)
        return avg(name)

    return [mean(measure.name).alias(measure.avg) for measure in measures]


def window_averages(
    readings: DataFrame,
    shape: WindowShape = WINDOW,
    measures: Sequence[Measure] = MEASURES,
) -> DataFrame:
    """Compute the mean of each measure per sensor and window."""
    return aggregate_windows(
        readings, *mean_aggregates(readings, measures), shape=shape
    )


def unpivot_measures(
    df: DataFrame, *id_cols: str, **values: Callable[[Measure], Column]
) -> DataFrame:
    """Unpivot to one row per input row and measure, with ``id_cols``, ``measure`` and ``values``."""
    structs = (
        struct(
            lit(m.name).alias("measure"), *(fn(m).alias(n) for n, fn in values.items())
        )
        for m in MEASURES
    )
    return df.select(*id_cols, inline(array(*structs)))


def measure_averages(averages: DataFrame) -> DataFrame:
    """Unpivot window averages to one non-null ``mean_value`` per sensor, window and measure."""
    unpivoted = unpivot_measures(averages, *WINDOW_KEY, mean_value=lambda m: col(m.avg))
    return unpivoted.filter(col("mean_value").isNotNull())


def total_aggregates() -> list[Column]:
    """Build aggregate expressions for ``TOTAL_COLUMNS``. Unlike means, these are additive."""
    aggregates = [count("*").alias("n_readings")]
    for measure in MEASURES:
        aggregates.append(F.sum(measure.name).alias(measure.column("sum")))
        aggregates.append(count(measure.name).alias(measure.column("count")))
    return aggregates


def merge_total_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def mean_of_totals(measure: Measure) -> Column:
    return try_divide(measure.column("sum"), measure.column("count")).alias(measure.avg)


def pane_totals(readings: DataFrame, pane_seconds: int) -> DataFrame:
    """Compute ``TOTAL_COLUMNS`` per sensor and pane (an interval crossing no window boundary)."""
    pane_start = floor_time("event_time", pane_seconds).alias("pane_start")
    timestamped = readings.filter(col("event_time").isNotNull())
    return timestamped.groupBy("sensor_id", pane_start).agg(*total_aggregates())


def overlapping_window_averages(readings: DataFrame, shape: WindowShape) -> DataFrame:
    """Compute window averages and ``n_readings`` at a cost independent of the window overlap.

    Exploding each reading into all its windows is expensive when many overlap. Instead, a running
    sum adds a pane's totals when it enters the sliding window and subtracts them when it leaves.
    """
    if shape.size % shape.slide:
        raise ValueError(f"the size must be a multiple of the slide, got {shape}")

    sign = col("sign")
    delta_time = (
        unix_seconds("pane_start") + shape.slide - (sign > 0).cast("int") * shape.size
    )
    deltas = (
        pane_totals(readings, shape.slide)
        .withColumn("sign", explode(lit([1, -1])))
        .select(
            "sensor_id",
            delta_time.alias("at"),
            *((sign * col(c)).alias(c) for c in TOTAL_COLUMNS),
        )
    )
    window_spec = Window.partitionBy("sensor_id").orderBy("at")
    running_totals = deltas.select(
        "sensor_id",
        "at",
        lead("at").over(window_spec).alias("until"),
        *(F.sum(name).over(window_spec).alias(name) for name in TOTAL_COLUMNS),
    ).filter((col("at") < col("until")) & (col("n_readings") > 0))

    starts = sequence("at", col("until") - shape.slide, lit(shape.slide))
    return running_totals.withColumn("start", explode(starts)).select(
        "sensor_id",
        timestamp_seconds("start").alias("window_start"),
        timestamp_seconds(col("start") + shape.size).alias("window_end"),
        "n_readings",
        *map(mean_of_totals, MEASURES),
    )


def explode_shapes(shapes: Sequence[WindowShape]) -> Column:
    """Generate one row of ``SHAPE_COLUMNS`` per window shape."""
    structs = (struct(lit(shape.size), lit(shape.slide)) for shape in shapes)
    return inline(array(*structs)).alias(*SHAPE_COLUMNS)


def averages_for_shapes(
    readings: DataFrame, shapes: Sequence[WindowShape]
) -> DataFrame:
    """Compute averages for several window shapes in a single pass over the readings."""
    pane_seconds = math.gcd(*(n for shape in shapes for n in (shape.size, shape.slide)))
    size, slide = map(col, SHAPE_COLUMNS)
    last_start = unix_seconds(floor_time("pane_start", slide))
    starts = sequence(last_start, unix_seconds("pane_start") - size + 1, -slide)
    return (
        pane_totals(readings, pane_seconds)
        # Repartition before exploding to avoid shuffling many copies of each pane.
        .repartition("sensor_id")
        .select("*", explode_shapes(shapes))
        .withColumn("start", explode(starts))
        .groupBy(
            *SHAPE_COLUMNS,
            "sensor_id",
            timestamp_seconds("start").alias("window_start"),
        )
        .agg(*merge_total_aggregates())
        .select(*SHAPE_COLUMNS, *WINDOW_KEY, *map(mean_of_totals, MEASURES))
    )
