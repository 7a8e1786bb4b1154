"""Alerting with versioned per-sensor rules that override the shared rules."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, last, lit, struct, when

from bandwatch.catalog import query
from bandwatch.functions.bands import in_any_band
from bandwatch.functions.times import ceil_time
from bandwatch.operators.rules import RuleSet
from bandwatch.plans.alerting import ALERT_KEY, sensor_windows
from bandwatch.sources.rule_files import BOUND_COLUMNS
from bandwatch.sources.tables import read_tables
from bandwatch.spec import MEASURES, WINDOW


def alerts_with_overrides(
    windows: DataFrame, shared_rules: RuleSet, changes: DataFrame
) -> DataFrame:
    """Compute alerts using per-sensor overrides as of window start, falling back to shared rules.

    This is a sort-based as-of join: union the rule changes, shared alerts and windows of sensors
    with overrides, then forward-fill the latest change per sensor and code. Only the last change
    between two window starts is kept, which bounds the row count for frequently updated rules.
    """
    windows = windows.drop("window_end")
    changes = changes.dropna(subset=["sensor_id", "code"])

    effective_start = ceil_time("valid_from", WINDOW.slide).alias("window_start")
    latest_changes = changes.groupBy("sensor_id", "code", effective_start).agg(
        F.max(struct("valid_from", "change_id", "removed", *BOUND_COLUMNS)).alias(
            "edit"
        )
    )
    shared_alerts = shared_rules.alerts(windows).withColumn("is_shared", lit(True))
    candidates = windows.join(
        changes.select("sensor_id", "code").distinct(), "sensor_id"
    )
    timeline = shared_alerts.unionByName(
        candidates.withColumn("is_shared", lit(False))
    ).unionByName(latest_changes, allowMissingColumns=True)

    as_of_window = (
        Window.partitionBy("sensor_id", "code")
        .orderBy("window_start", asc_nulls_first("is_shared"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    change = col("edit")
    is_shared = col("is_shared")
    is_overridden = ~change["removed"]
    override_matches = in_any_band({m: col(m.avg) for m in MEASURES}, change.getField)
    change_id = when(is_overridden, change["change_id"]).alias("change_id")
    return (
        timeline.withColumn("edit", last(change, ignorenulls=True).over(as_of_window))
        .filter(when(is_overridden, ~is_shared & override_matches).otherwise(is_shared))
        .select(*ALERT_KEY, change_id, "t_avg", "h_avg")
    )


@query
def sensor_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alerts with point-in-time per-sensor rules overriding the shared rules."""
    readings, rules, changes = read_tables(
        spark, data_dir, "sensor_readings", "alert_rules", "rule_changes"
    )
    return alerts_with_overrides(sensor_windows(readings), RuleSet(rules), changes)
