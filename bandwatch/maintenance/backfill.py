"""Batch backfill of alerts. All windows are evaluated and no readings are dropped as late."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bandwatch.catalog import query
from bandwatch.functions.times import utc_date
from bandwatch.plans.alerting import AlertPlan
from bandwatch.sources.folders import new_working_folder
from bandwatch.sources.stored import MergeTable, Partitioning
from bandwatch.sources.tables import read_tables
from bandwatch.spec import DEFAULT_SPEC, FRACTIONAL_PAYLOAD, AlertSpec, WindowShape


def backfill_alerts(
    readings: DataFrame,
    rules: DataFrame,
    path: str,
    spec: AlertSpec = DEFAULT_SPEC,
    days: Collection[date] = (),
) -> MergeTable:
    """Recompute alerts from historical readings into a table partitioned by ``alert_date``.

    Partitions for the given UTC ``days`` are overwritten, even if they no longer have alerts, and
    other partitions are unchanged. The default is every day on which a window starts. For a partial
    backfill, pass ``days`` instead of filtering ``readings``, because windows can span midnight.
    """
    plan = AlertPlan(
        _filter_readings_for_days(readings, days, spec.window) if days else readings,
        rules,
        spec,
    )
    alert_date = utc_date("window_start").alias("alert_date")
    alerts = plan.alerts.select(alert_date, "*")
    partitioning = Partitioning.by_column("alert_date")
    table = MergeTable(readings.sparkSession, path, alerts.schema, partitioning)
    if days:
        table.replace(
            alerts.filter(col("alert_date").isin(*days)), emptied=map(str, days)
        )
    elif table.partitions():
        table.replace(
            alerts, emptied=table.partitions_of(plan.averages.select(alert_date))
        )
    else:
        table.replace(alerts)
    return table


def _filter_readings_for_days(
    readings: DataFrame, days: Collection[date], window: WindowShape
) -> DataFrame:
    start, last_day_start = (
        datetime.combine(day, time(), UTC) for day in (min(days), max(days))
    )
    end = last_day_start + timedelta(days=1, seconds=window.size)
    return readings.filter((col("event_time") >= start) & (col("event_time") < end))


@query
def sensor_alerts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute all historical alerts in one batch and store them partitioned by day."""
    readings, rules = read_tables(spark, data_dir, "sensor_readings", "alert_rules")
    return backfill_alerts(
        readings, rules, new_working_folder(spark, "backfill")
    ).read()


@query
def fractional_payload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alerts from raw records that may have fractional values or a ``sensor`` id field."""
    records, rules = read_tables(spark, data_dir, "reading_records", "alert_rules")
    return AlertPlan.from_records(records, rules, AlertSpec(FRACTIONAL_PAYLOAD)).alerts
