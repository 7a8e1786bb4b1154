"""Streaming jobs that run the alert pipeline end to end or output any of its stages."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from bandwatch.catalog import query
from bandwatch.functions.times import DAY
from bandwatch.operators.records import decode_readings, records_as_text
from bandwatch.operators.windows import WINDOW_KEY, window_averages, with_watermark
from bandwatch.plans.alerting import STAGES, AlertPlan
from bandwatch.sources.folders import new_working_folder
from bandwatch.sources.rule_files import read_rule_file
from bandwatch.sources.stored import Partitioning
from bandwatch.sources.tables import archived_topic, export_rules, stream_table
from bandwatch.sources.topics import FolderTopic, Topic
from bandwatch.spec import DEFAULT_SPEC, TRACEABLE_SPEC, AlertSpec
from bandwatch.streaming.runner import (
    JobFolders,
    Sink,
    StreamJob,
    checkpoint_folder,
    drain_concurrently,
)
from bandwatch.streaming.sinks import append_job, console_sink, upsert_job

# An archive receives no new records, so there is no need to wait between triggers.
ARCHIVE_TRIGGER_SECONDS = 0.05


def alert_job(
    spark: SparkSession,
    readings: Topic,
    alerts: Topic,
    rule_file: str,
    progress_dir: str,
    spec: AlertSpec = DEFAULT_SPEC,
) -> StreamJob:
    """Build the job that consumes a readings topic and publishes to an alerts topic.

    The rule file is read once, at build time. To change the rules, rebuild the job with the same
    ``progress_dir``: rules are applied after the stateful aggregation, so open windows stay valid.
    """
    plan = AlertPlan.from_records(
        readings.stream(spark), read_rule_file(spark, rule_file), spec
    )
    output_dir = alerts.path if isinstance(alerts, FolderTopic) else None
    return StreamJob(plan.records, Sink(alerts.sink), progress_dir, output_dir)


def read_open_windows(spark: SparkSession, progress_dir: str) -> DataFrame:
    """Read the open windows, which have not emitted alerts yet, from an alert job's state store."""
    state = spark.read.format("statestore").load(checkpoint_folder(progress_dir))
    return state.select(
        col("key.window.start").alias("window_start"),
        col("key.window.end").alias("window_end"),
        "key.sensor_id",
    )


def topic_averages(records: DataFrame, spec: AlertSpec = DEFAULT_SPEC) -> DataFrame:
    """Compute window averages from raw records, for jobs that do not need rules."""
    readings = with_watermark(decode_readings(records, spec), spec.delay_seconds)
    return window_averages(readings, spec.window, spec.measures)


def running_averages_job(averages: DataFrame, folders: JobFolders) -> StreamJob:
    """Build a job that upserts the latest averages for every window, open or closed."""
    return upsert_job(
        averages, WINDOW_KEY, Partitioning.by_period("window_start", DAY), folders
    )


def table_tap_job(plan: AlertPlan, stage: str, base_dir: str) -> StreamJob:
    """Build a job that writes one stage to its own table and checkpoint under ``base_dir``.

    The averages stage includes open windows.
    """
    folders = JobFolders.under(f"{base_dir}/{stage}")
    if stage == "averages":
        return running_averages_job(plan.averages, folders)
    return append_job(plan.stage(stage), folders)


def console_tap_job(
    plan: AlertPlan,
    stage: str,
    base_dir: str,
    truncate: bool = True,
    max_rows: int | None = None,
) -> StreamJob:
    """Build a job that prints one stage, with its own checkpoint under ``base_dir``.

    The averages stage includes open windows.
    """
    mode = "update" if stage == "averages" else "append"
    sink = console_sink(mode, truncate, max_rows)
    return StreamJob(plan.stage(stage), sink, f"{base_dir}/{stage}/printed")


def drain_taps(
    plan: AlertPlan, base_dir: str, stages: Sequence[str] = STAGES
) -> DataFrame:
    """Process all available input into one table per stage and return each table's row count."""
    jobs = {stage: table_tap_job(plan, stage, base_dir) for stage in stages}
    drain_concurrently(list(jobs.values()))
    counts = (
        job.result().select(lit(stage).alias("stage"), count("*").alias("n_rows"))
        for stage, job in jobs.items()
    )
    return reduce(DataFrame.union, counts)


def archive_plan(
    spark: SparkSession, data_dir: str, spec: AlertSpec = DEFAULT_SPEC
) -> AlertPlan:
    """Build an alert plan that streams from the archived readings topic."""
    rules = read_rule_file(spark, export_rules(spark, data_dir))
    return AlertPlan.from_records(
        stream_table(spark, data_dir, "reading_records"), rules, spec
    )


def _archive_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return topic_averages(stream_table(spark, data_dir, "reading_records"))


@query
def sensor_alerts_stream(
    spark: SparkSession, data_dir: str, spec: AlertSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute temperature and humidity alerts per sensor and closed window from raw records."""
    alerts = archive_plan(spark, data_dir, spec).alerts
    return append_job(alerts, JobFolders.fresh(spark, "alerts")).drained_result()


@query
def readings_decode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every raw record into a typed reading with its broker metadata."""
    readings = decode_readings(stream_table(spark, data_dir, "reading_records"))
    return append_job(readings, JobFolders.fresh(spark, "readings")).drained_result()


@query
def window_averages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's latest sliding-window averages, including open windows."""
    averages = _archive_averages(spark, data_dir)
    folders = JobFolders.fresh(spark, "averages")
    return running_averages_job(averages, folders).drained_result()


@query
def closed_averages_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each sensor's final sliding-window averages once, when the watermark closes a window."""
    averages = _archive_averages(spark, data_dir)
    return append_job(averages, JobFolders.fresh(spark, "closed")).drained_result()


@query
def open_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows that the watermark has not closed after the backlog is processed."""
    job = append_job(
        _archive_averages(spark, data_dir), JobFolders.fresh(spark, "open")
    )
    job.drain()
    return read_open_windows(spark, job.progress)


@query
def rule_candidates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join closed-window averages with the rules, before any thresholds are checked."""
    candidates = archive_plan(spark, data_dir).candidates
    return append_job(
        candidates, JobFolders.fresh(spark, "candidates")
    ).drained_result()


@query
def stage_taps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each of the five stages as a separate job and count its output rows."""
    return drain_taps(archive_plan(spark, data_dir), new_working_folder(spark, "taps"))


@query
def printed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print every alert from the backlog and return a summary of the run."""
    job = console_tap_job(
        archive_plan(spark, data_dir), "alerts", new_working_folder(spark, "printed")
    )
    return spark.createDataFrame([Row(**asdict(job.drain()))])


@query
def alert_publish_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the job once to completion, as if scheduled, and return its keyed JSON alerts."""
    job, alerts = _archive_alert_job(spark, data_dir, DEFAULT_SPEC)
    job.drain()
    return _read_published_alerts(spark, alerts)


@query
def alert_publish_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the long-running job until it catches up and return its keyed JSON alerts."""
    return _publish_until_caught_up(spark, data_dir, DEFAULT_SPEC)


@query
def live_broker_alerting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate the supervised job, publishing alerts that consumers can trace and deduplicate.

    Both topics are backed by folders. The ``alert`` command runs the same job against a broker.
    """
    return _publish_until_caught_up(spark, data_dir, TRACEABLE_SPEC)


def _archive_alert_job(
    spark: SparkSession, data_dir: str, spec: AlertSpec
) -> tuple[StreamJob, FolderTopic]:
    base_dir = new_working_folder(spark, "publish")
    readings = archived_topic(data_dir, "reading_records")
    alerts = FolderTopic(f"{base_dir}/alerts")
    rule_file = export_rules(spark, data_dir)
    return (
        alert_job(spark, readings, alerts, rule_file, f"{base_dir}/progress", spec),
        alerts,
    )


def _publish_until_caught_up(
    spark: SparkSession, data_dir: str, spec: AlertSpec
) -> DataFrame:
    job, alerts = _archive_alert_job(spark, data_dir, spec)
    job.keep_running(
        ARCHIVE_TRIGGER_SECONDS, StreamingQuery.processAllAvailable, max_failures=3
    )
    return _read_published_alerts(spark, alerts)


def _read_published_alerts(spark: SparkSession, alerts: FolderTopic) -> DataFrame:
    return records_as_text(alerts.read(spark)).select(
        col("record_key").alias("alert_key"), col("record_value").alias("alert_value")
    )
