"""Streaming fleet views: latest values, sessions, inactivity alarms and building averages."""

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lead,
    lit,
    session_window,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from bandwatch.catalog import query
from bandwatch.functions.times import DAY, MINUTE, floor_time, period_number, shift_time
from bandwatch.operators.ordering import assign_run_ids
from bandwatch.operators.skew import estimate_num_partitions
from bandwatch.operators.windows import (
    filter_attributable,
    event_window,
    mean_aggregates,
    with_watermark,
    observe_window_counts,
)
from bandwatch.sources.stored import MergeTable, Partitioning, cached
from bandwatch.sources.tables import read_table, stream_table
from bandwatch.spec import DEFAULT_SPEC, WATERMARK_DELAY_SECONDS, AlertSpec, Measure
from bandwatch.streaming.runner import JobFolders, StreamJob
from bandwatch.streaming.sinks import append_job, batch_write_id, foreach_batch_sink

log = logging.getLogger(__name__)

SESSION_GAP_SECONDS = 30
SILENCE_SECONDS = 5 * MINUTE

_SESSION_BLOCK_SECONDS = 10 * MINUTE
_SPAN_SCHEMA = (
    "sensor_id BIGINT, first_seen TIMESTAMP, last_seen TIMESTAMP, alarm_at TIMESTAMP, "
    "resumed_at TIMESTAMP, settled_in STRING"
)
_SPAN_KEY = ["settled_in", "sensor_id", "first_seen"]
_UNSETTLED = "unsettled"


def latest_state_job(
    readings: DataFrame, folders: JobFolders, spec: AlertSpec = DEFAULT_SPEC
) -> StreamJob:
    """Maintain a table of each sensor's latest values. Late readings never overwrite newer ones.

    The table is the job's only state. It also stores each value's reading ID as a tiebreaker for
    equal timestamps, so the result does not depend on micro-batch boundaries.
    """
    states = filter_attributable(readings).select(
        "sensor_id",
        lit(1).cast("long").alias("n_readings"),
        col("event_time").alias("last_event_time"),
        *(column for measure in spec.measures for column in _reported_value(measure)),
    )
    table = MergeTable(
        readings.sparkSession, folders.output, states.schema, key=["sensor_id"]
    )
    get_latest = partial(_newest, measures=spec.measures)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(
            batch,
            lambda old, new: get_latest(old.unionByName(new)),
            batch_write_id(batch_id),
        )

    sink = foreach_batch_sink(write_batch, table.read, condense=get_latest)
    return StreamJob(states, sink, folders.progress, folders.output)


def _value_columns(measure: Measure) -> list[str]:
    """Return a measure's state column names, in the sort order used to pick the latest value."""
    return [f"{measure.name}_time", f"{measure.name}_reading_id", measure.name]


def _reported_value(measure: Measure) -> list[Column]:
    source_columns = ("event_time", "reading_id", measure.name)
    return [
        when(col(measure.name).isNotNull(), col(source)).alias(name)
        for source, name in zip(source_columns, _value_columns(measure), strict=True)
    ]


def _newest(states: DataFrame, measures: Sequence[Measure]) -> DataFrame:
    merged = states.groupBy("sensor_id").agg(
        F.sum("n_readings").alias("n_readings"),
        F.max("last_event_time").alias("last_event_time"),
        *(
            F.max(struct(_value_columns(measure))).alias(measure.name)
            for measure in measures
        ),
    )
    return merged.select(
        "sensor_id", "n_readings", "last_event_time", *(f"{m.name}.*" for m in measures)
    )


def sessionize_readings(
    readings: DataFrame,
    gap_seconds: int = SESSION_GAP_SECONDS,
    delay_seconds: int = WATERMARK_DELAY_SECONDS,
    sort_tasks: int | None = None,
) -> DataFrame:
    """Aggregate each sensor's readings into sessions with gaps of at most ``gap_seconds``.

    Event times are truncated to seconds, and pre-epoch readings are dropped. A stream emits a
    session once the watermark passes its end.

    Spark sorts all readings in a task to merge them into partial sessions, so the input is
    repartitioned by sensor and time bucket into ``sort_tasks`` partitions (by default, the shuffle
    partition count). ``sort_tasks`` is not part of the state and may change between restarts.
    """
    events = filter_attributable(readings).withColumn(
        "event_time", floor_time("event_time", 1)
    )
    events = events.filter(unix_seconds("event_time") >= 0)
    keys = "sensor_id", period_number("event_time", _SESSION_BLOCK_SECONDS)
    partitioned = (
        events.repartition(sort_tasks, *keys)
        if sort_tasks
        else events.repartition(*keys)
    )
    return (
        with_watermark(partitioned, delay_seconds)
        .groupBy("sensor_id", session_window("event_time", f"{gap_seconds} seconds"))
        .agg(
            F.min("event_time").alias("run_start"),
            F.max("event_time").alias("run_end"),
            count("*").alias("n_readings"),
            *mean_aggregates(readings),
        )
        .drop("session_window")
    )


def runs_job(
    readings: DataFrame,
    folders: JobFolders,
    spec: AlertSpec = DEFAULT_SPEC,
    sort_tasks: int | None = None,
) -> StreamJob:
    """Append a summary of each sensor session once it has closed."""
    runs = sessionize_readings(
        readings, delay_seconds=spec.delay_seconds, sort_tasks=sort_tasks
    )
    return append_job(runs, folders)


def silence_job(
    readings: DataFrame,
    folders: JobFolders,
    spec: AlertSpec = DEFAULT_SPEC,
    seconds: int = SILENCE_SECONDS,
) -> StreamJob:
    """Raise an alarm when a sensor is inactive for over ``seconds``, and record when it resumes.

    The watermark is fleet-wide, so an alarm can fire without another reading from its sensor. The
    output table holds activity spans, with ``alarm_at`` set once the gap after a span exceeds the
    timeout. Spans that are not yet finalized are the job's only state and are committed together
    with the alarms. Each batch processes only the sensors that have new readings or a timeout or
    resume time reached by the watermark, and writes only changed rows.
    """
    schema = StructType.fromDDL(_SPAN_SCHEMA)
    partitioning = Partitioning.by_column("settled_in")
    spans = MergeTable(
        readings.sparkSession, folders.output, schema, partitioning, _SPAN_KEY
    )

    def aggregate_spans(batch: DataFrame) -> DataFrame:
        # No gap within a timeout-sized bucket can exceed the timeout, so min and max are enough.
        seen_at = floor_time("event_time", 1)
        buckets = batch.groupBy(
            "sensor_id", period_number("event_time", seconds).alias("period")
        )
        return buckets.agg(
            F.min(seen_at).alias("first_seen"),
            F.max(seen_at).alias("last_seen"),
            count("*").alias("n_readings"),
        ).drop("period")

    def compute_watermark(df: DataFrame) -> int:
        (max_last_seen,) = df.select(F.max(unix_seconds("last_seen"))).first()
        return (max_last_seen or 0) - spec.delay_seconds

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        pending = spans.versions([_UNSETTLED])
        prev_watermark = compute_watermark(pending)
        watermark = max(prev_watermark, compute_watermark(batch))
        times_out = (unix_seconds("last_seen") + seconds).between(
            prev_watermark, watermark
        )
        becomes_final = unix_seconds("resumed_at").between(prev_watermark, watermark)
        due_sensors = pending.filter(times_out | becomes_final).select("sensor_id")
        with cached(
            due_sensors.union(batch.select("sensor_id")).distinct()
        ) as affected_sensors:
            # Materialize the cache so Spark has the size statistics to choose a broadcast join.
            affected_sensors.count()
            upsert_spans(
                spans.read([_UNSETTLED], affected_sensors), batch, watermark, batch_id
            )

    def upsert_spans(
        existing: DataFrame, batch: DataFrame, watermark: int, batch_id: int
    ) -> None:
        with cached(existing) as old, cached(
            _union_and_flag_past_spans(old, batch)
        ) as flagged:
            (n_late,) = flagged.filter("is_past").select(F.sum("n_readings")).first()
            if n_late:
                log.warning(
                    "batch %d: %d readings lie in a settled past", batch_id, n_late
                )
            merged = _merge_spans(flagged.filter(~col("is_past")), seconds)
            with cached(
                _with_alarms(merged, watermark, seconds).select(schema.names)
            ) as new:
                removed = old.join(new, _SPAN_KEY, "anti")
                spans.upsert(new.subtract(old), batch_write_id(batch_id), removed)

    def read_alarms() -> DataFrame:
        alarms = spans.read().filter(col("alarm_at").isNotNull())
        return alarms.select("sensor_id", "last_seen", "alarm_at", "resumed_at")

    events = filter_attributable(readings).select("sensor_id", "event_time")
    heartbeats = events.filter(unix_seconds("event_time") > 0)
    sink = foreach_batch_sink(write_batch, read_alarms, condense=aggregate_spans)
    return StreamJob(heartbeats, sink, folders.progress, folders.output)


def _union_and_flag_past_spans(pending: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union the spans, setting ``is_past`` on any that end before a sensor's first pending span."""
    span_start = col("first_seen").alias("open_since")
    spans = pending.select("sensor_id", "first_seen", "last_seen", span_start)
    open_since = F.min("open_since").over(Window.partitionBy("sensor_id"))
    is_past = (col("last_seen") < open_since).eqNullSafe(True)
    return spans.unionByName(incoming, allowMissingColumns=True).withColumn(
        "is_past", is_past
    )


def _merge_spans(spans: DataFrame, seconds: int) -> DataFrame:
    """Merge each sensor's spans that overlap or are at most ``seconds`` apart."""
    by_sensor = Window.partitionBy("sensor_id").orderBy("first_seen", "last_seen")
    prev_end = F.max("last_seen").over(
        by_sensor.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        assign_run_ids(
            spans, by_sensor, col("first_seen") <= shift_time(prev_end, seconds)
        )
        .groupBy("sensor_id", "stretch")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .drop("stretch")
    )


def _with_alarms(spans: DataFrame, watermark_seconds: int, seconds: int) -> DataFrame:
    """Add the alarm columns. A span is finalized once the watermark reaches the next span."""
    watermark = timestamp_seconds(lit(watermark_seconds))
    by_sensor = Window.partitionBy("sensor_id").orderBy("first_seen")
    timeout_at = shift_time("last_seen", seconds)
    resumed_at = col("resumed_at")
    settled_in = when(resumed_at <= watermark, str(watermark_seconds // DAY))
    return spans.withColumn(
        "resumed_at", lead("first_seen").over(by_sensor)
    ).withColumns(
        {
            "alarm_at": when(coalesce(resumed_at, watermark) > timeout_at, timeout_at),
            "settled_in": settled_in.otherwise(_UNSETTLED),
        }
    )


def building_averages(
    readings: DataFrame, sensors: DataFrame, spec: AlertSpec = DEFAULT_SPEC
) -> DataFrame:
    """Aggregate temperature and humidity per building and window, weighting sensors equally.

    Readings are aggregated per window before joining the sensors table, to avoid hot join keys.
    """
    per_sensor = (
        observe_window_counts(
            with_watermark(filter_attributable(readings), spec.delay_seconds),
            spec.window,
        )
        .groupBy(event_window(spec.window), "sensor_id")
        .agg(*mean_aggregates(readings))
    )
    per_building = (
        per_sensor.join(sensors.select("sensor_id", "building_id"), "sensor_id", "left")
        .groupBy("building_id", "window")
        .agg(
            count("*").alias("n_sensors"),
            avg("t_avg").alias("t_avg"),
            avg("h_avg").alias("h_avg"),
            F.min("t_avg").alias("t_low"),
            F.max("t_avg").alias("t_high"),
        )
    )
    return per_building.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "window_start"
    )


def buildings_job(
    readings: DataFrame,
    sensors: DataFrame,
    folders: JobFolders,
    spec: AlertSpec = DEFAULT_SPEC,
) -> StreamJob:
    """Append each building's averages per window, once the window has closed."""
    return append_job(building_averages(readings, sensors, spec), folders)


@query
def sensor_latest_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest temperature and humidity with their event times."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    states = latest_state_job(
        readings, JobFolders.fresh(spark, "latest")
    ).drained_result()
    value_columns = (
        name for m in DEFAULT_SPEC.measures for name in (m.name, f"{m.name}_time")
    )
    return states.select("sensor_id", "n_readings", "last_event_time", *value_columns)


@query
def sensor_runs_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per closed sensor session."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    n_tasks = estimate_num_partitions(
        readings, read_table(spark, data_dir, "sensor_readings").count()
    )
    return runs_job(
        readings, JobFolders.fresh(spark, "runs"), sort_tasks=n_tasks
    ).drained_result()


@query
def sensor_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alarm for each time a sensor was inactive for more than five minutes."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    return silence_job(readings, JobFolders.fresh(spark, "silence")).drained_result()


@query
def building_averages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of the per-sensor averages for each building and closed window."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    sensors = read_table(spark, data_dir, "sensors")
    return buildings_job(
        readings, sensors, JobFolders.fresh(spark, "buildings")
    ).drained_result()
