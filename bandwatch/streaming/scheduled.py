"""Replay the alert job over an archive as scheduled runs that resume from a checkpoint.

Each run is a new streaming query on the same checkpoint location. It processes one hour or day of
rows as a single micro-batch, so the replay shows what a cron job would have emitted and dropped.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit, timestamp_seconds

from bandwatch.catalog import query
from bandwatch.functions.times import DAY, HOUR, period_number, utc_date
from bandwatch.operators.records import with_reading_fields
from bandwatch.operators.windows import (
    aggregate_windows,
    filter_attributable,
    mean_aggregates,
    with_watermark,
)
from bandwatch.plans.alerting import AlertPlan
from bandwatch.sources.folders import Folder, write_partitioned, new_working_folder
from bandwatch.sources.rule_files import parse_rule_texts
from bandwatch.sources.stored import BatchTable
from bandwatch.sources.tables import read_table, read_tables
from bandwatch.spec import DEFAULT_SPEC, AlertSpec
from bandwatch.streaming.runner import JobFolders, RunReport, StreamJob
from bandwatch.streaming.sinks import append_job, foreach_batch_sink

JobFactory = Callable[[DataFrame, Column], StreamJob]


def replay_schedule(
    archive_df: DataFrame,
    arrival_col: str,
    interval_seconds: int,
    job_factory: JobFactory,
) -> tuple[DataFrame, dict[int, RunReport]]:
    """Run a job to completion for each non-empty period of ``arrival_col``, oldest first.

    ``job_factory`` receives the stream and the period start. Returns the job's stored output and
    one report per run, keyed by period start in epoch seconds. The archive is copied once, so it
    should contain only the columns that the job reads.
    """
    spark = archive_df.sparkSession
    folder = Folder(spark, new_working_folder(spark, "schedule"))
    period = period_number(arrival_col, interval_seconds)
    pending_partitions = write_partitioned(archive_df, period, f"{folder.path}/pending")
    stream_df = spark.readStream.schema(archive_df.schema).parquet(
        f"{folder.path}/arrived/*"
    )

    if not pending_partitions:
        return job_factory(stream_df, timestamp_seconds(lit(0))).drained_result(), {}

    reports = {}
    for period_index, partition_dir in pending_partitions.items():
        folder.reveal(f"pending/{partition_dir}", f"arrived/{period_index}")
        period_start = period_index * interval_seconds
        job = job_factory(stream_df, timestamp_seconds(lit(period_start)))
        reports[period_start] = job.drain()
    return job.result(), reports


def labelled_alerts_job(
    records: DataFrame, rules: DataFrame, run_hour: Column, folders: JobFolders
) -> StreamJob:
    """Build a job that appends alerts for windows closed in this run, labelled by run hour."""
    alerts = AlertPlan(with_reading_fields(records), rules).alerts
    return append_job(alerts.select(run_hour.alias("run_hour"), "*"), folders)


def changelog_job(
    readings: DataFrame,
    run_hour: Column,
    folders: JobFolders,
    spec: AlertSpec = DEFAULT_SPEC,
) -> StreamJob:
    """Build a job that appends a changelog row for every window updated in this run."""
    readings = with_watermark(readings, spec.delay_seconds)
    aggregates = [
        *mean_aggregates(readings, spec.measures),
        count("*").alias("n_readings"),
    ]
    running_averages = aggregate_windows(readings, *aggregates, shape=spec.window)
    updates = running_averages.select(run_hour.alias("run_hour"), "*").drop(
        "window_end"
    )
    changelog = BatchTable(readings.sparkSession, folders.output, updates.schema)
    sink = foreach_batch_sink(changelog.append, changelog.read, mode="update")
    return StreamJob(updates, sink, folders.progress, folders.output)


def get_effective_rules(rule_files: DataFrame, as_of: Column) -> DataFrame:
    """Return the rules from the latest rule file effective at ``as_of``; empty if there is none."""
    effective_files = rule_files.filter(col("effective_from") <= as_of)
    latest_file = effective_files.orderBy(
        desc("effective_from"), desc("file_id")
    ).limit(1)
    return parse_rule_texts(latest_file)


def reloaded_rules_job(
    readings: DataFrame, rule_files: DataFrame, run_start: Column, folders: JobFolders
) -> StreamJob:
    """Build a job that appends alerts using the rule file effective at the start of this run."""
    rules = get_effective_rules(rule_files, run_start).drop("message", "bounds_type")
    alerts = AlertPlan(filter_attributable(readings), rules).matches.select(
        utc_date(run_start).alias("run_date"),
        "file_id",
        "sensor_id",
        "window_start",
        "t_avg",
        "h_avg",
        "code",
    )
    return append_job(alerts, folders)


def _read_timestamped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_records").select(
        "broker_time", "record_value"
    )


def _replay_hourly_alerts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, dict[int, RunReport]]:
    records = _read_timestamped_values(spark, data_dir)
    rules = read_table(spark, data_dir, "alert_rules")
    folders = JobFolders.fresh(spark, "hourly-alerts")
    return replay_schedule(
        records,
        "broker_time",
        HOUR,
        lambda df, run_hour: labelled_alerts_job(df, rules, run_hour, folders),
    )


@query
def sensor_alerts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from hourly runs that restore open windows and log dropped late data."""
    alerts, _ = _replay_hourly_alerts(spark, data_dir)
    return alerts


@query
def hourly_run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input record and late data counts for each hourly run of the alert job."""
    _, reports = _replay_hourly_alerts(spark, data_dir)
    rows = [
        (start, run.input_rows, run.late_readings, run.late_groups)
        for start, run in reports.items()
    ]
    schema = "run_hour BIGINT, n_records BIGINT, n_late_readings BIGINT, n_late_groups BIGINT"
    reports_df = spark.createDataFrame(rows, schema)
    return reports_df.withColumn("run_hour", timestamp_seconds("run_hour"))


@query
def window_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changelog of the running window averages across hourly runs."""
    folders = JobFolders.fresh(spark, "changelog")
    changelog, _ = replay_schedule(
        _read_timestamped_values(spark, data_dir),
        "broker_time",
        HOUR,
        lambda df, run_hour: changelog_job(with_reading_fields(df), run_hour, folders),
    )
    return changelog


@query
def rule_reload_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts from daily runs, each using the rule file effective at its start."""
    readings, rule_files = read_tables(spark, data_dir, "sensor_readings", "rule_files")
    folders = JobFolders.fresh(spark, "daily-alerts")
    alerts, _ = replay_schedule(
        readings.drop("reading_id"),
        "arrival_time",
        DAY,
        lambda df, run_start: reloaded_rules_job(df, rule_files, run_start, folders),
    )
    return alerts
