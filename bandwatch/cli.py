"""Threshold alerts over windowed sensor readings.

With --servers, topics are Kafka topics. Without it, they are folders of Parquet files.
"""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from bandwatch.catalog import get_all_queries
from bandwatch.maintenance.backfill import backfill_alerts
from bandwatch.maintenance.merges import CleanReadings, ReadingRollups, SensorRules
from bandwatch.plans.alerting import STAGES, AlertPlan
from bandwatch.reports.reconciliation import reconcile_alerts
from bandwatch.reports.rule_audit import audit_rule_lines
from bandwatch.sources.rule_files import read_rule_file, read_rule_texts
from bandwatch.sources.stored import MergeTable, read_output
from bandwatch.sources.topics import Broker, FolderTopic, KafkaTopic, Topic
from bandwatch.spec import (
    DEFAULT_SPEC,
    WATERMARK_DELAY_SECONDS,
    FRACTIONAL_PAYLOAD,
    TRACEABLE_SPEC,
    TRIGGER_SECONDS,
    WINDOW,
    AlertSpec,
    WindowShape,
)
from bandwatch.streaming.alerting import alert_job, drain_taps, console_tap_job
from bandwatch.streaming.endpoints import readback_job, send_readings
from bandwatch.streaming.followers import CONSUMER_JOBS
from bandwatch.streaming.runner import MAX_FAILURES, JobFolders, StreamJob
from bandwatch.streaming.sinks import console_sink, print_rows

PASSWORD_ENV_VAR = "BANDWATCH_PASSWORD"

_MERGED_TABLES = {
    "readings": CleanReadings,
    "rollups": ReadingRollups,
    "sensor-rules": SensorRules,
}
_TABLE_HELP = {
    "rules": "CSV file of rules",
    "sensors": "Parquet table with the sensor register",
    "links": "Parquet table of linked sensors",
    "changes": "Parquet table of edits to single sensors' rules, which may grow",
}
_MAX_LEAD_HELP = "ignore times more seconds than this ahead of the broker"


def main(argv: Sequence[str] | None = None) -> None:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args = build_parser().parse_args(argv)
    args.command(args)


def _cmd_alert(args: argparse.Namespace) -> None:
    """Consume a readings topic and publish to an alerts topic until stopped."""
    readings = _build_topic(args, args.readings_topic)
    alerts = _build_topic(args, args.alerts_topic)
    job = alert_job(
        _get_spark_session(), readings, alerts, args.rules, args.progress, _spec(args)
    )
    _run_job(job, args)


def _cmd_follow(args: argparse.Namespace) -> None:
    """Consume a topic and update a downstream output until stopped."""
    spark = _get_spark_session()

    def read_table(table: str) -> DataFrame:
        path = getattr(args, table)
        return (
            read_rule_file(spark, path)
            if table == "rules"
            else spark.read.parquet(path)
        )

    records_df = _build_topic(args, args.topic).stream(spark)
    folders = JobFolders(args.output, args.progress)
    _run_job(
        CONSUMER_JOBS[args.job].job(records_df, read_table, folders, _spec(args)), args
    )


def _cmd_taps(args: argparse.Namespace) -> None:
    """Write the output of individual alert job stages to tables or the console."""
    spark = _get_spark_session()
    records_df = _build_topic(args, args.readings_topic).stream(spark)
    plan = AlertPlan.from_records(
        records_df, read_rule_file(spark, args.rules), _spec(args)
    )
    if not args.print:
        drain_taps(plan, args.folder, args.stages).show()
        return
    for stage in args.stages:
        print(f"Stage {stage}")
        console_tap_job(plan, stage, args.folder, args.truncate, args.rows).drain()


def _cmd_publish(args: argparse.Namespace) -> None:
    """Publish a Parquet table of readings to a topic."""
    topic = _build_topic(args, args.topic)
    send_readings(_get_spark_session().read.parquet(args.table), topic)


def _cmd_readback(args: argparse.Namespace) -> None:
    """Print or store the raw records added to a topic since the last run."""
    topic = _build_topic(args, args.topic)
    spark = _get_spark_session()
    if args.output:
        readback_job(spark, topic, JobFolders(args.output, args.progress)).drain()
    else:
        sink = console_sink(truncate=args.truncate, max_rows=args.rows)
        StreamJob(topic.stream(spark), sink, args.progress).drain()


def _cmd_backfill(args: argparse.Namespace) -> None:
    """Recompute alerts from a Parquet table of all readings, overwriting all or selected days."""
    spark = _get_spark_session()
    readings_df = spark.read.parquet(args.table)
    rules_df = read_rule_file(spark, args.rules)
    backfill_alerts(readings_df, rules_df, args.output, _spec(args), args.days)


def _cmd_reconcile(args: argparse.Namespace) -> None:
    """List alerts whose count in a topic differs from the count expected from a readings table."""
    spark = _get_spark_session()
    readings_df = spark.read.parquet(args.table)
    rules_df = read_rule_file(spark, args.rules)
    records_df = _build_topic(args, args.alerts_topic).read(spark)
    _write_or_show(
        reconcile_alerts(records_df, readings_df, rules_df, _spec(args)), args
    )


def _cmd_check_rules(args: argparse.Namespace) -> None:
    """Print how the alert job parses each line of a rule file, and fail if any has a problem."""
    audit_df = audit_rule_lines(read_rule_texts(_get_spark_session(), args.rules))
    print_rows(audit_df, truncate=False)
    if n_problems := audit_df.dropna(subset="problem").count():
        raise SystemExit(f"lines with a problem: {n_problems}")


def _merge(args: argparse.Namespace) -> None:
    """Merge Parquet deliveries into a stored table. Each delivery path is applied only once."""
    spark = _get_spark_session()
    table = _MERGED_TABLES[args.kind](spark, args.table)
    for path in args.deliveries:
        table.merge(spark.read.parquet(path), delivery_name=path.rstrip("/"))


def _cmd_show(args: argparse.Namespace) -> None:
    """Print a job's output table, or export it to plain Parquet."""
    if args.kind:
        _write_or_show(
            _MERGED_TABLES[args.kind](_get_spark_session(), args.table).read(), args
        )
    else:
        _write_or_show(read_output(_get_spark_session(), args.table), args)


def _cmd_superseded(args: argparse.Namespace) -> None:
    """List the folders that a merged table no longer references, for a retention job."""
    for folder in MergeTable.open(
        _get_spark_session(), args.table
    ).superseded_folders():
        print(folder)


def _cmd_run(args: argparse.Namespace) -> None:
    """Run a built-in query over a folder of tables."""
    query_fn = get_all_queries()[args.query]
    options = {} if args.cutoff is None else {"cutoff": args.cutoff}
    if options and "cutoff" not in inspect.signature(query_fn).parameters:
        raise SystemExit(f"{args.query} learns nothing, so it takes no --cutoff")
    _write_or_show(query_fn(_get_spark_session(), args.data, **options), args)


def _cmd_list(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in get_all_queries().items():
        print(f"{name}: {_get_doc_summary(query_fn)}")


def _get_doc_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName(__package__)
        .config("spark.ui.enabled", False)
        .getOrCreate()
    )


def _run_job(job: StreamJob, args: argparse.Namespace) -> None:
    if args.once:
        job.drain()
    else:
        job.keep_running(args.every, max_failures=args.max_failures)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, args.truncate)


def _build_topic(args: argparse.Namespace, name: str) -> Topic:
    options = dict(args.source_option)
    if args.servers is None:
        return FolderTopic(name, options)
    if args.username is not None and PASSWORD_ENV_VAR not in os.environ:
        raise SystemExit(f"--username needs the password in {PASSWORD_ENV_VAR}")
    password = os.environ.get(PASSWORD_ENV_VAR, "")
    broker = Broker(args.servers, args.username, password, args.security_protocol)
    return KafkaTopic(broker, name, args.fail_on_data_loss, options)


def _spec(args: argparse.Namespace) -> AlertSpec:
    return replace(
        TRACEABLE_SPEC if args.traceable else DEFAULT_SPEC,
        payload=FRACTIONAL_PAYLOAD if args.fractional else DEFAULT_SPEC.payload,
        window=WindowShape(args.window, args.slide),
        delay_seconds=args.delay,
        max_lead_seconds=args.max_lead,
    )


def _add_connection_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("connection").add_argument
    add("--servers", help="Kafka bootstrap servers; without them, topics are folders")
    add(
        "--username",
        help=f"SASL/PLAIN login, whose password is read from {PASSWORD_ENV_VAR}",
    )
    add(
        "--security-protocol",
        default="SASL_PLAINTEXT",
        choices=["SASL_PLAINTEXT", "SASL_SSL"],
    )
    add(
        "--fail-on-data-loss",
        action="store_true",
        help="stop when offsets have expired",
    )
    add(
        "--source-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option for Spark's source, such as maxOffsetsPerTrigger",
    )


def _add_alert_args(parser: argparse.ArgumentParser, from_records: bool = True) -> None:
    parser.add_argument("--rules", required=True, help=_TABLE_HELP["rules"])
    _add_settings_args(parser, from_records)


def _add_settings_args(
    parser: argparse.ArgumentParser, from_records: bool = True
) -> None:
    add = parser.add_argument_group("settings of the alert job").add_argument
    add(
        "--window",
        type=int,
        default=WINDOW.size,
        help="window size in seconds (%(default)s)",
    )
    add(
        "--slide",
        type=int,
        default=WINDOW.slide,
        help="window slide in seconds (%(default)s)",
    )
    if from_records:
        add("--delay", type=int, help="watermark delay in seconds (%(default)s)")
        add("--max-lead", type=int, help=_MAX_LEAD_HELP)
        add(
            "--fractional",
            action="store_true",
            help="accept fractions and the field 'sensor'",
        )
        add(
            "--traceable",
            action="store_true",
            help="publish the sensor and repeatable keys",
        )
    parser.set_defaults(
        delay=WATERMARK_DELAY_SECONDS, max_lead=None, fractional=False, traceable=False
    )


def _add_schedule_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--progress", required=True, help="shared folder from which to resume"
    )
    trigger = parser.add_mutually_exclusive_group()
    trigger.add_argument(
        "--every", type=float, default=TRIGGER_SECONDS, help="seconds (%(default)s)"
    )
    trigger.add_argument(
        "--once", action="store_true", help="drain the backlog, then stop"
    )
    max_failures_help = "give up after so many failed starts in a row (%(default)s)"
    parser.add_argument(
        "--max-failures", type=int, default=MAX_FAILURES, help=max_failures_help
    )


def _add_display_args(parser: argparse.ArgumentParser, rows: int | None = None) -> None:
    add = parser.add_argument_group("printing").add_argument
    add(
        "--rows",
        type=int,
        default=rows,
        help=f"rows per batch or result ({rows or 'all'})",
    )
    add("--truncate", action="store_true", help="shorten long cells")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=__package__, description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    alert = add_command("alert", _cmd_alert)
    alert.add_argument("readings_topic")
    alert.add_argument("alerts_topic")
    _add_schedule_args(alert)
    _add_alert_args(alert)
    _add_connection_args(alert)

    jobs = add_command("follow", _cmd_follow).add_subparsers(
        dest="job", required=True, metavar="job"
    )
    for name, consumer in CONSUMER_JOBS.items():
        job = jobs.add_parser(name, help=_get_doc_summary(consumer.build))
        job.add_argument("topic")
        job.add_argument("output")
        for table in consumer.tables:
            job.add_argument(f"--{table}", required=True, help=_TABLE_HELP[table])
        _add_schedule_args(job)
        _add_settings_args(job)
        _add_connection_args(job)

    taps = add_command("taps", _cmd_taps)
    taps.add_argument("readings_topic")
    taps.add_argument(
        "--folder", required=True, help="shared folder for outputs and progress"
    )
    taps.add_argument("--stages", nargs="+", choices=STAGES, default=STAGES)
    taps.add_argument(
        "--print", action="store_true", help="print batches in place of storing them"
    )
    _add_alert_args(taps)
    _add_connection_args(taps)
    _add_display_args(taps)

    publish = add_command("publish", _cmd_publish)
    publish.add_argument("table")
    publish.add_argument("topic")
    _add_connection_args(publish)

    readback = add_command("readback", _cmd_readback)
    readback.add_argument("topic")
    readback.add_argument(
        "--progress", required=True, help="shared folder from which to resume"
    )
    readback.add_argument(
        "--output", help="append to this Parquet table in place of printing"
    )
    _add_connection_args(readback)
    _add_display_args(readback)

    backfill = add_command("backfill", _cmd_backfill)
    backfill.add_argument("table")
    backfill.add_argument("output")
    days_help = "recompute only these UTC dates"
    backfill.add_argument(
        "--days", nargs="+", type=date.fromisoformat, default=(), help=days_help
    )
    _add_alert_args(backfill, from_records=False)

    reconcile = add_command("reconcile", _cmd_reconcile)
    reconcile.add_argument("alerts_topic")
    reconcile.add_argument("table")
    _add_alert_args(reconcile, from_records=False)
    _add_connection_args(reconcile)

    add_command("check-rules", _cmd_check_rules).add_argument(
        "rules", help=_TABLE_HELP["rules"]
    )

    merge = add_command("merge", _merge)
    merge.add_argument("kind", choices=_MERGED_TABLES)
    merge.add_argument("table")
    merge.add_argument("deliveries", nargs="+")

    show = add_command("show", _cmd_show)
    show.add_argument("table")
    show.add_argument(
        "--kind", choices=_MERGED_TABLES, help="for a table of the merge command"
    )

    add_command("superseded", _cmd_superseded).add_argument("table")

    run = add_command("run", _cmd_run)
    run.add_argument(
        "query", choices=get_all_queries(), metavar="query", help="see the list command"
    )
    run.add_argument("data", help="folder of Parquet tables")
    run.add_argument(
        "--cutoff",
        type=_parse_timestamp,
        help="ISO time before which a model learns (UTC)",
    )

    for subparser in (reconcile, show, run):
        subparser.add_argument(
            "--output", help="write a new Parquet table in place of printing"
        )
        _add_display_args(subparser, rows=20)

    add_command("list", _cmd_list)
    return parser
