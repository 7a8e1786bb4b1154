"""Streaming jobs that turn raw alerts into actionable notifications.

Spark does not support custom state after a windowed aggregation in the same query without a Python
call per key. These jobs instead process each batch of closed windows as a DataFrame and persist
their state in small tables next to the checkpoint. A window closes once, and later batches contain
only later windows. The output is written before the state tables are updated, so a retried batch
computes it from the same state as the first attempt.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    stack,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from bandwatch.catalog import query
from bandwatch.functions.times import DAY, MINUTE, shift_time
from bandwatch.operators.links import Neighbors
from bandwatch.operators.ordering import latest
from bandwatch.operators.records import repeatable_key
from bandwatch.operators.rules import RuleSet
from bandwatch.operators.windows import WINDOW_KEY
from bandwatch.plans.alerting import ALERT_KEY, sensor_windows
from bandwatch.plans.sensor_rules import alerts_with_overrides
from bandwatch.sources.stored import BatchTable, MergeTable, Partitioning, cached
from bandwatch.sources.tables import read_table, read_tables, stream_table
from bandwatch.spec import DEFAULT_SPEC, AlertSpec
from bandwatch.streaming.runner import JobFolders, StreamJob
from bandwatch.streaming.sinks import (
    BACKLOG_PARTITION_SECONDS,
    LIVE_PARTITION_SECONDS,
    batch_write_id,
    foreach_batch_sink,
)

COOLDOWN_SECONDS = 5 * MINUTE
RAISE_AFTER_WINDOWS = 3
CLEAR_AFTER_WINDOWS = 2

_ALARM_KEY = ["sensor_id", "code"]
_NOTIFICATION_SCHEMA = (
    "sensor_id BIGINT, code INT, window_start TIMESTAMP, n_suppressed BIGINT"
)
_TRANSITION_SCHEMA = (
    "sensor_id BIGINT, code INT, window_start TIMESTAMP, transition STRING"
)
_TAIL_SCHEMA = "sensor_id BIGINT, age INT, window_start TIMESTAMP, codes ARRAY<INT>"
_ALERT_SCHEMA = "sensor_id BIGINT, window_start TIMESTAMP, code INT"


def _closed_windows(readings: DataFrame, spec: AlertSpec) -> DataFrame:
    """Compute window averages with 64-bit sensor IDs for both decoded and archived readings."""
    return sensor_windows(
        readings.withColumn("sensor_id", col("sensor_id").cast("long")), spec
    )


def _state_table(
    spark: SparkSession, folders: JobFolders, name: str, schema_ddl: str, *key: str
) -> MergeTable:
    return MergeTable(
        spark, f"{folders.progress}/{name}", StructType.fromDDL(schema_ddl), key=key
    )


def keyed_alerts_job(
    readings: DataFrame,
    rules: DataFrame,
    folders: JobFolders,
    spec: AlertSpec = DEFAULT_SPEC,
) -> StreamJob:
    """Upsert alerts by a deterministic key, so that partial and full replays are idempotent."""
    rule_set = RuleSet(rules.filter(col("code").isNotNull()))
    matches = rule_set.matches(_closed_windows(readings, spec))

    def deduplicate(df: DataFrame) -> DataFrame:
        alerts = df.groupBy(*ALERT_KEY, "t_avg", "h_avg").agg(
            F.min("message").alias("message")
        )
        return alerts.select(repeatable_key().alias("alert_key"), "*")

    by_day = Partitioning.by_period("window_start", DAY)
    schema = deduplicate(matches).schema
    table = MergeTable(
        readings.sparkSession, folders.output, schema, by_day, ["alert_key"]
    )
    sink = foreach_batch_sink(
        lambda alerts, _: table.upsert(alerts), table.read, condense=deduplicate
    )
    return StreamJob(matches, sink, folders.progress)


def own_rules_job(
    readings: DataFrame,
    rules: DataFrame,
    read_changes: Callable[[], DataFrame],
    folders: JobFolders,
    spec: AlertSpec = DEFAULT_SPEC,
) -> StreamJob:
    """Write alerts using per-sensor rule overrides, falling back to the shared rules.

    The rule changelog is reloaded for every batch, so changes take effect without a restart.
    Backdated changes do not affect alerts for windows that have already closed.
    """
    windows = _closed_windows(readings, spec)
    shared_rules = RuleSet(rules)

    def apply_rules(df: DataFrame) -> DataFrame:
        return alerts_with_overrides(df, shared_rules, read_changes())

    table = BatchTable(
        readings.sparkSession, folders.output, apply_rules(windows).schema
    )
    sink = foreach_batch_sink(
        lambda df, batch_id: table.append(apply_rules(df), batch_id), table.read
    )
    return StreamJob(windows, sink, folders.progress, folders.output)


def cooldown_job(
    readings: DataFrame,
    rules: DataFrame,
    folders: JobFolders,
    spec: AlertSpec = DEFAULT_SPEC,
    seconds: int = COOLDOWN_SECONDS,
) -> StreamJob:
    """Emit a notification, then suppress alerts with the same sensor and code for ``seconds``.

    Each notification includes the number of alerts suppressed since the previous one.
    """
    spark = readings.sparkSession
    rule_set = RuleSet(rules)
    notifications = BatchTable(
        spark, folders.output, StructType.fromDDL(_NOTIFICATION_SCHEMA)
    )
    cooldowns = _state_table(spark, folders, "waits", _NOTIFICATION_SCHEMA, *_ALARM_KEY)

    def write_batch(alerts: DataFrame, batch_id: int) -> None:
        matching_cooldowns = cooldowns.read(matching=alerts.select(_ALARM_KEY))
        with cached(apply_cooldown(alerts, matching_cooldowns, seconds)) as per_key:
            notifications.append(
                per_key.select(*_ALARM_KEY, inline("notifications")), batch_id
            )
            cooldowns.upsert(
                per_key.select(*_ALARM_KEY, "wait.*"), batch_write_id(batch_id)
            )

    sink = foreach_batch_sink(
        write_batch,
        notifications.read,
        condense=lambda df: rule_set.alerts(df).select(*ALERT_KEY),
    )
    return StreamJob(
        _closed_windows(readings, spec), sink, folders.progress, folders.output
    )


def apply_cooldown(alerts: DataFrame, cooldowns: DataFrame, seconds: int) -> DataFrame:
    """Return the new ``notifications`` and updated cooldown state (``wait``) per sensor and code.

    The state holds a key's last notification time and the number of alerts suppressed since.
    Whether an alert is emitted depends on which earlier ones were, which a window function cannot
    express, so each key's window starts (at most one per slide) are folded in order.
    """

    def make_entry(start: Column, n_suppressed: Column) -> Column:
        return struct(start.alias("window_start"), n_suppressed.alias("n_suppressed"))

    def make_state(cooldown: Column, notifications: Column) -> Column:
        return struct(cooldown.alias("wait"), notifications.alias("notifications"))

    def update_state(acc: Column, start: Column) -> Column:
        notified_at = acc["wait"]["window_start"]
        n_suppressed = acc["wait"]["n_suppressed"]
        sent = acc["notifications"]
        suppressed = make_state(make_entry(notified_at, n_suppressed + 1), sent)
        emitted = make_state(
            make_entry(start, lit(0)),
            array_append(sent, make_entry(start, n_suppressed)),
        )
        return when(start < shift_time(notified_at, seconds), suppressed).otherwise(
            emitted
        )

    start = col("window_start")
    is_state = col("n_suppressed").isNotNull()
    timeline = cooldowns.unionByName(
        alerts.select(*ALERT_KEY), allowMissingColumns=True
    )
    per_key = timeline.groupBy(_ALARM_KEY).agg(
        make_entry(
            F.max(when(is_state, start)), zeroifnull(F.max("n_suppressed"))
        ).alias("wait"),
        sort_array(collect_list(when(~is_state, start))).alias("starts"),
    )
    entry_type = "STRUCT<window_start: TIMESTAMP, n_suppressed: BIGINT>"
    initial = make_state(col("wait"), array())
    initial = initial.cast(
        f"STRUCT<wait: {entry_type}, notifications: ARRAY<{entry_type}>>"
    )
    return per_key.select(
        *_ALARM_KEY, inline(array(aggregate("starts", initial, update_state)))
    )


def raise_clear_job(
    readings: DataFrame,
    rules: DataFrame,
    folders: JobFolders,
    spec: AlertSpec = DEFAULT_SPEC,
    raise_after: int = RAISE_AFTER_WINDOWS,
    clear_after: int = CLEAR_AFTER_WINDOWS,
) -> StreamJob:
    """Debounce alerts into alarm state transitions.

    An alarm is raised after ``raise_after`` consecutive windows with an alert and cleared after
    ``clear_after`` without one. Only a sensor's non-empty windows count, regardless of gaps.
    """
    spark = readings.sparkSession
    rule_set = RuleSet(rules)
    transitions = BatchTable(
        spark, folders.output, StructType.fromDDL(_TRANSITION_SCHEMA)
    )
    alarms = _state_table(spark, folders, "alarms", _TRANSITION_SCHEMA, *_ALARM_KEY)
    lookback = _state_table(spark, folders, "tails", _TAIL_SCHEMA, "sensor_id", "age")
    age = F.row_number().over(
        Window.partitionBy("sensor_id").orderBy(desc("window_start"))
    )
    in_lookback = col("age") <= max(raise_after - 1, clear_after)

    def with_codes(windows: DataFrame) -> DataFrame:
        return rule_set.with_codes(windows).select(*WINDOW_KEY, "codes")

    def write_batch(windows: DataFrame, batch_id: int) -> None:
        write_id = batch_write_id(batch_id)
        sensors = windows.select("sensor_id")
        new_windows = windows.withColumn("is_new", lit(True))
        recent = lookback.read(matching=sensors).unionByName(
            new_windows, allowMissingColumns=True
        )
        candidates = _find_completed_streaks(recent, raise_after, clear_after)
        transitions.append(
            _find_state_transitions(candidates, alarms.read(matching=sensors)), batch_id
        )
        alarms.upsert(
            latest(transitions.read(batch_id), _ALARM_KEY, ["window_start"]), write_id
        )
        lookback.upsert(recent.withColumn("age", age).filter(in_lookback), write_id)

    sink = foreach_batch_sink(write_batch, transitions.read, condense=with_codes)
    return StreamJob(
        _closed_windows(readings, spec), sink, folders.progress, folders.output
    )


def _find_completed_streaks(
    windows: DataFrame, raise_after: int, clear_after: int
) -> DataFrame:
    """Return the new windows that complete an alert streak or an alert-free streak after an alert.

    Both are derived from the alert rows alone, which avoids cross joining windows with all codes.
    """
    by_sensor = Window.partitionBy("sensor_id").orderBy("window_start")
    by_alarm = Window.partitionBy(_ALARM_KEY).orderBy("number")
    start_if_new = when(col("is_new"), col("window_start"))
    row_number = col("number")
    alerts = windows.withColumns(
        {
            "number": F.row_number().over(by_sensor),
            "quiet_at": lead(start_if_new, clear_after).over(by_sensor),
        }
    ).withColumn("code", explode("codes"))

    has_streak = lag(row_number, raise_after - 1).over(by_alarm) == row_number - (
        raise_after - 1
    )
    alert_recurs = lead(row_number).over(by_alarm) <= row_number + clear_after
    transition_times = alerts.select(
        *_ALARM_KEY,
        when(has_streak, start_if_new).alias("raised"),
        when(alert_recurs, None).otherwise(col("quiet_at")).alias("cleared"),
    )
    candidates = transition_times.unpivot(
        _ALARM_KEY, ["raised", "cleared"], "transition", "window_start"
    )
    return candidates.filter(col("window_start").isNotNull())


def _find_state_transitions(
    candidates: DataFrame, last_transitions: DataFrame
) -> DataFrame:
    """Return the candidate transitions that change an alarm's state, which is initially cleared."""
    by_alarm = Window.partitionBy(_ALARM_KEY).orderBy("window_start")
    return (
        candidates.withColumn("is_new", lit(True))
        .unionByName(last_transitions, allowMissingColumns=True)
        .withColumn("before", lag("transition", default="cleared").over(by_alarm))
        .filter(col("is_new") & (col("transition") != col("before")))
    )


def confirmed_alerts_job(
    readings: DataFrame,
    rules: DataFrame,
    links: DataFrame,
    folders: JobFolders,
    spec: AlertSpec = DEFAULT_SPEC,
    partition_seconds: int = LIVE_PARTITION_SECONDS,
) -> StreamJob:
    """Write alerts that a linked sensor also raised within one slide, with the neighbor count.

    An alert is written as soon as it is confirmed. The next window may close in a later batch and
    add confirmations, so alerts from the two latest windows are kept in state and recounted.
    """
    spark = readings.sparkSession
    rule_set = RuleSet(rules)
    neighbors = Neighbors(links)
    slide = spec.window.slide
    confirmed = MergeTable(
        spark,
        folders.output,
        StructType.fromDDL(f"{_ALERT_SCHEMA}, n_neighbors BIGINT"),
        Partitioning.by_period("window_start", partition_seconds),
        ALERT_KEY,
    )
    alert_state = _state_table(spark, folders, "newest", _ALERT_SCHEMA)

    def keep_max_count(existing: DataFrame, updates: DataFrame) -> DataFrame:
        counts = existing.unionByName(updates).groupBy(*ALERT_KEY)
        return counts.agg(F.max("n_neighbors").alias("n_neighbors"))

    def write_batch(alerts: DataFrame, batch_id: int) -> None:
        # Start from the table so the joins are planned in the caller's session, where AQE can split
        # partitions skewed by high-degree sensors. Stateful streams disable AQE for their batches.
        recent = alert_state.read().unionByName(alerts)
        with cached(_count_confirmations(recent, neighbors, slide)) as counts:
            confirmed.merge(counts, keep_max_count)
        start = unix_seconds("window_start")
        (latest_start,) = alerts.select(F.max(start)).first()
        pending = recent.filter(start >= latest_start - slide)
        alert_state.replace(pending, alert_state.partitions(), batch_write_id(batch_id))

    sink = foreach_batch_sink(
        write_batch,
        confirmed.read,
        condense=lambda df: rule_set.alerts(df).select(*ALERT_KEY),
    )
    return StreamJob(_closed_windows(readings, spec), sink, folders.progress)


def _count_confirmations(
    alerts: DataFrame, neighbors: Neighbors, slide: int
) -> DataFrame:
    starts = array(
        *(shift_time("window_start", offset * slide) for offset in (-1, 0, 1))
    )
    candidates = alerts.select(
        *_ALARM_KEY,
        col("window_start").alias("start"),
        explode(starts).alias("window_start"),
    )
    pairs = neighbors.meet(alerts, candidates, on=["code", "window_start"])
    both_directions = stack(
        lit(2),
        *("sensor_id", "window_start", "neighbor_id"),
        *("neighbor_id", "neighbor_start", "sensor_id"),
    )
    return (
        pairs.select(
            "code", both_directions.alias("sensor_id", "window_start", "confirmer")
        )
        .groupBy(*ALERT_KEY)
        .agg(count_distinct("confirmer").alias("n_neighbors"))
    )


@query
def keyed_alert_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-sensor alerts, upserted by a deterministic key so replays add no duplicates."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    rules = read_table(spark, data_dir, "alert_rules")
    return keyed_alerts_job(
        readings, rules, JobFolders.fresh(spark, "keyed")
    ).drained_result()


@query
def sensor_rule_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for closed windows, using per-sensor rules that can change at runtime."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    rules = read_table(spark, data_dir, "alert_rules")
    read_changes = partial(read_table, spark, data_dir, "rule_changes")
    return own_rules_job(
        readings, rules, read_changes, JobFolders.fresh(spark, "own")
    ).drained_result()


@query
def alert_cooldown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one notification per sensor and code every five minutes."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    rules = read_table(spark, data_dir, "alert_rules")
    return cooldown_job(
        readings, rules, JobFolders.fresh(spark, "cooldown")
    ).drained_result()


@query
def alert_raise_clear_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return debounced alarms, raised when a condition persists and cleared when it resolves."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    rules = read_table(spark, data_dir, "alert_rules")
    return raise_clear_job(
        readings, rules, JobFolders.fresh(spark, "alarms")
    ).drained_result()


@query
def neighbor_confirmed_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts confirmed by a neighboring sensor within one window slide."""
    readings = stream_table(spark, data_dir, "sensor_readings")
    rules, links = read_tables(spark, data_dir, "alert_rules", "sensor_links")
    folders = JobFolders.fresh(spark, "confirmed")
    job = confirmed_alerts_job(
        readings, rules, links, folders, partition_seconds=BACKLOG_PARTITION_SECONDS
    )
    return job.drained_result()
