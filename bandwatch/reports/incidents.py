"""Reports that group alerts with a common cause, over time and across neighboring sensors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    monotonically_increasing_id,
    sequence,
    session_window,
    struct,
    unix_seconds,
)

from bandwatch.catalog import query
from bandwatch.functions.times import shift_time, utc_date
from bandwatch.operators.components import connected_components
from bandwatch.operators.links import Neighbors
from bandwatch.operators.windows import explode_panes
from bandwatch.plans.alerting import compute_alerts
from bandwatch.sources.folders import snapshot
from bandwatch.sources.tables import read_table, read_tables
from bandwatch.spec import MEASURES, WINDOW


def sessionize_alerts(alerts: DataFrame, gap_seconds: int = WINDOW.size) -> DataFrame:
    """Merge alerts starting at most ``gap_seconds`` apart into episodes, per sensor and code."""
    min_max_aggs = (
        agg_func(measure.avg).alias(measure.column(suffix))
        for measure in MEASURES
        for suffix, agg_func in (("low", F.min), ("high", F.max))
    )
    session = session_window("window_start", f"{gap_seconds} seconds")
    return (
        alerts.groupBy("sensor_id", "code", session)
        .agg(
            F.min("window_start").alias("episode_start"),
            shift_time(F.max("window_start"), WINDOW.size).alias("episode_end"),
            count("*").alias("n_alerts"),
            *min_max_aggs,
        )
        .drop("session_window")
    )


def group_incidents(alerts: DataFrame, links: DataFrame) -> DataFrame:
    """Group same-code alerts at most one slide apart on the same or linked sensors into incidents.

    Each sensor's consecutive alerts are sessionized first, which makes the graph much smaller.
    Node IDs are assigned in code and time order so that linked nodes tend to share a partition.
    """
    episodes = sessionize_alerts(alerts, WINDOW.slide).select(
        "sensor_id", "code", "episode_start", "episode_end", "n_alerts"
    )
    sorted_episodes = episodes.orderBy("code", "episode_start", "sensor_id")
    nodes = snapshot(sorted_episodes.withColumn("node", monotonically_increasing_id()))

    def explode_slides(padding: int) -> DataFrame:
        first_slide = (unix_seconds("episode_start") / WINDOW.slide).cast("long")
        slide_range = sequence(
            first_slide - padding, first_slide + col("n_alerts") - 1 + padding
        )
        return nodes.select(
            "sensor_id", "code", "node", explode(slide_range).alias("slide")
        )

    adjacent_pairs = Neighbors(links).meet(
        explode_slides(0), explode_slides(1), on=["code", "slide"]
    )
    edges = adjacent_pairs.select(
        col("node").alias("a"), col("neighbor_node").alias("b")
    ).distinct()

    per_sensor = (
        nodes.join(connected_components(edges), "node", "left")
        .groupBy("code", coalesce("component", "node").alias("incident"), "sensor_id")
        .agg(
            F.min("episode_start").alias("start"),
            F.max("episode_end").alias("end"),
            F.sum("n_alerts").alias("n_alerts"),
        )
    )
    earliest = F.min(struct("start", "sensor_id"))
    return (
        per_sensor.groupBy("code", "incident")
        .agg(
            earliest["start"].alias("incident_start"),
            earliest["sensor_id"].alias("first_sensor_id"),
            F.max("end").alias("incident_end"),
            F.sum("n_alerts").alias("n_alerts"),
            count("*").alias("n_sensors"),
        )
        .drop("incident")
    )


def compute_room_exposure(alerts: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute the time covered by any sensor's alert windows, per UTC day, room and code.

    Time covered by multiple windows or sensors is counted once. ``n_spells`` is the number of
    contiguous exposure intervals within the day.
    """
    group_keys = ["exposure_date", "room_id", "code"]
    return (
        alerts.join(sensors.select("sensor_id", "room_id").dropna(), "sensor_id")
        .select("room_id", "code", explode_panes().alias("pane"))
        .distinct()
        .withColumn("exposure_date", utc_date("pane"))
        .groupBy(*group_keys, session_window("pane", f"{WINDOW.slide} seconds"))
        .agg((count("*") * WINDOW.slide).alias("seconds"))
        .groupBy(group_keys)
        .agg(
            F.sum("seconds").alias("exposed_seconds"),
            count("*").alias("n_spells"),
            F.max("seconds").alias("longest_seconds"),
        )
    )


@query
def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report alerts from overlapping windows as episodes with a start, end and min/max averages."""
    return sessionize_alerts(
        compute_alerts(*read_tables(spark, data_dir, "sensor_readings", "alert_rules"))
    )


@query
def alert_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report one incident per group of alerts connected in time and across neighboring sensors."""
    alerts = compute_alerts(
        *read_tables(spark, data_dir, "sensor_readings", "alert_rules")
    )
    return group_incidents(alerts, read_table(spark, data_dir, "sensor_links"))


@query
def room_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long each room was out of range per day, to help assess damage to its contents."""
    alerts = compute_alerts(
        *read_tables(spark, data_dir, "sensor_readings", "alert_rules")
    )
    return compute_room_exposure(alerts, read_table(spark, data_dir, "sensors"))
