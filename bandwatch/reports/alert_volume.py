"""Reports on alert volume by sensor, room and building, and on alert code co-occurrence."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    grouping,
    posexplode,
    row_number,
    size,
    when,
    zeroifnull,
)

from bandwatch.catalog import query
from bandwatch.functions.times import utc_date
from bandwatch.operators.rules import RuleSet
from bandwatch.plans.alerting import compute_alerts, sensor_windows
from bandwatch.sources.folders import snapshot
from bandwatch.sources.tables import read_table, read_tables


def code_cooccurrence(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute the count and lift of each pair of codes that fire in the same window.

    Windows are pre-aggregated by code set, so pairs are generated per set instead of per window.
    """
    windows = RuleSet(rules).with_codes(sensor_windows(readings))
    code_sets = snapshot(windows.groupBy("codes").count())
    (n_windows,) = code_sets.select(zeroifnull(F.sum("count"))).first()
    exploded = code_sets.select("*", posexplode("codes").alias("index", "code_a"))
    code_counts = exploded.groupBy("code_a").agg(F.sum("count").alias("n_a"))
    higher_codes = F.slice("codes", col("index") + 2, size("codes"))
    pair_counts = (
        exploded.withColumn("code_b", explode(higher_codes))
        .groupBy("code_a", "code_b")
        .agg(F.sum("count").alias("n_both"))
    )
    marginal_product = col("n_a").cast("double") * col("n_b")
    lift = col("n_both").cast("double") * n_windows / marginal_product
    return (
        pair_counts.join(code_counts, "code_a")
        .join(code_counts.toDF("code_b", "n_b"), "code_b")
        .select("code_a", "code_b", "n_both", "n_a", "n_b", lift.alias("lift"))
    )


def top_alerting_sensors(
    alerts: DataFrame, sensors: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` sensors by alert count per UTC day and code, with their share of alerts.

    Spark limits each partition to its top N rows per group before the shuffle for ranking.
    """
    group_cols = ["alert_date", "code"]
    dated_alerts = alerts.withColumn("alert_date", utc_date("window_start"))
    counts = dated_alerts.groupBy(*group_cols, "sensor_id").agg(
        count("*").alias("n_alerts")
    )
    totals = counts.groupBy(group_cols).agg(F.sum("n_alerts").alias("n_all"))
    rank_window = Window.partitionBy(group_cols).orderBy(desc("n_alerts"), "sensor_id")
    share = (col("n_alerts") / col("n_all")).alias("alert_share")
    return (
        counts.withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .join(totals, group_cols)
        .join(sensors, "sensor_id", "left")
        .select(*group_cols, "place", "sensor_id", "building_id", "n_alerts", share)
    )


def alert_rates(readings: DataFrame, rules: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the share of windows with an alert per UTC day, by room, by building and overall."""
    daily_counts = (
        RuleSet(rules)
        .with_codes(sensor_windows(readings))
        .groupBy(utc_date("window_start").alias("report_date"), "sensor_id")
        .agg(count("*").alias("windows"), count_if(size("codes") > 0).alias("alerting"))
    )
    levels = ["report_date", "building_id", "room_id"]
    grain = (
        when(grouping("building_id") == 1, "all")
        .when(grouping("room_id") == 1, "building")
        .otherwise("room")
    )
    return (
        daily_counts.join(sensors, "sensor_id", "left")
        .groupingSets([levels, levels[:2], levels[:1]], *levels)
        .agg(
            grain.alias("grain"),
            count("*").alias("n_sensors"),
            F.sum("windows").alias("n_windows"),
            F.sum("alerting").alias("n_alerting"),
        )
        .select(
            "report_date", "grain", *levels[1:], "n_sensors", "n_windows", "n_alerting"
        )
        .withColumn("alerting_share", col("n_alerting") / col("n_windows"))
    )


@query
def alert_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find co-occurring alert codes, which suggest redundant rules or compound conditions."""
    return code_cooccurrence(
        *read_tables(spark, data_dir, "sensor_readings", "alert_rules")
    )


@query
def noisiest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten sensors with the most alerts per day and code, to prioritize maintenance."""
    alerts = compute_alerts(
        *read_tables(spark, data_dir, "sensor_readings", "alert_rules")
    )
    return top_alerting_sensors(alerts, read_table(spark, data_dir, "sensors"))


@query
def building_alert_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the daily share of alerting windows by room, by building and overall."""
    tables = read_tables(spark, data_dir, "sensor_readings", "alert_rules", "sensors")
    return alert_rates(*tables)
