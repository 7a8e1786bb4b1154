"""Reports on the individual readings behind alerts, and on breaches masked by window averages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, zeroifnull

from bandwatch.catalog import query
from bandwatch.functions.bands import in_band
from bandwatch.functions.times import floor_time
from bandwatch.operators.rules import RuleSet, raw_measure_values
from bandwatch.operators.skew import HotKeys
from bandwatch.operators.windows import (
    aggregate_windows,
    filter_attributable,
    explode_panes,
    explode_windows,
    mean_aggregates,
)
from bandwatch.plans.alerting import ALERT_KEY, sensor_windows
from bandwatch.sources.tables import read_tables
from bandwatch.spec import MEASURES, WINDOW


def explain_alerts(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each alert's matched bands, window min/max values and count of in-band readings.

    Most sensors have few readings per window, so they are shuffled first and then aggregated in
    small tasks. Hot sensors are partially aggregated on the map side before the shuffle.
    """
    rule_set = RuleSet(rules.dropna(subset="code"))
    hot_keys = HotKeys(readings, "sensor_id")
    return hot_keys.route(
        filter_attributable(readings),
        lambda df: _build_explanations(hot_keys.shuffle(df, "sensor_id"), rule_set),
        lambda df: _build_explanations(df, rule_set),
    )


def _build_explanations(readings: DataFrame, rule_set: RuleSet) -> DataFrame:
    min_max_aggs = {
        measure.column(suffix): agg_func(measure.name)
        for measure in MEASURES
        for suffix, agg_func in (("min", F.min), ("max", F.max))
    }
    windows = aggregate_windows(
        readings,
        *mean_aggregates(readings),
        count("*").alias("n_readings"),
        *(expr.alias(name) for name, expr in min_max_aggs.items()),
    )
    hit_aggs = {f"{m.name}_hit": count_if(in_band(col(m.avg), m)) > 0 for m in MEASURES}
    alerts = (
        rule_set.matches(windows)
        .groupBy(*ALERT_KEY, "n_readings", *min_max_aggs)
        .agg(*(expr.alias(name) for name, expr in hit_aggs.items()))
    )
    return alerts.join(
        _count_readings_in_band(readings, rule_set), [*ALERT_KEY], "left"
    ).select(
        *ALERT_KEY,
        *hit_aggs,
        "n_readings",
        zeroifnull("n_in_band").alias("n_in_band"),
        *min_max_aggs,
    )


def _count_readings_in_band(readings: DataFrame, rule_set: RuleSet) -> DataFrame:
    pane = floor_time("event_time", WINDOW.slide).alias("event_time")
    value_counts = readings.groupBy(
        "sensor_id", pane, "temperature", "humidity"
    ).count()
    breaches = explode_windows(rule_set.alerts(value_counts, raw_measure_values()))
    return breaches.groupBy(*ALERT_KEY).agg(F.sum("count").alias("n_in_band"))


def find_unalerted_breaches(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Return readings that fall in a code's band but belong to no window that raised that code."""
    rule_set = RuleSet(rules.dropna(subset="code"))
    breaches = rule_set.matches(
        filter_attributable(readings), raw_measure_values()
    ).select("reading_id", "code", "sensor_id", "event_time", "temperature", "humidity")
    alerts = rule_set.alerts(sensor_windows(readings))
    alerted_panes = alerts.select("sensor_id", "code", explode_panes().alias("pane"))
    return (
        breaches.distinct()
        .withColumn("pane", floor_time("event_time", WINDOW.slide))
        .join(alerted_panes, ["sensor_id", "code", "pane"], "left_anti")
        .select(breaches.columns)
    )


@query
def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which measure's band triggered each alert and how many readings were in band."""
    return explain_alerts(
        *read_tables(spark, data_dir, "sensor_readings", "alert_rules")
    )


@query
def masked_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report individual readings inside an alert band that were masked by averaging."""
    return find_unalerted_breaches(
        *read_tables(spark, data_dir, "sensor_readings", "alert_rules")
    )
