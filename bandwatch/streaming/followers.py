"""Registry of the topic consumer jobs that run alongside the alert job, keyed by job name."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp

from bandwatch.functions.times import HOUR, floor_time
from bandwatch.operators.records import decode_readings
from bandwatch.operators.windows import window_averages, with_watermark
from bandwatch.spec import DEFAULT_SPEC, AlertSpec
from bandwatch.streaming import (
    alert_history,
    alerting,
    fleet,
    intake,
    notifications,
    scheduled,
)
from bandwatch.streaming.runner import JobFolders, StreamJob

# These tables are passed as loader functions so that jobs can reload them in every batch.
_MUTABLE_TABLES = {"changes"}


@dataclass(frozen=True)
class ConsumerJobFactory:
    """Factory that builds a job from a stream, the lookup ``tables``, job folders and a spec."""

    build: Callable[..., StreamJob]
    tables: tuple[str, ...] = ()
    takes_raw_records: bool = False

    def job(
        self,
        records: DataFrame,
        load: Callable[[str], DataFrame],
        folders: JobFolders,
        spec: AlertSpec = DEFAULT_SPEC,
    ) -> StreamJob:
        """Build the job for a topic's records, using ``load`` to read each table by name."""
        stream = (
            records if self.takes_raw_records else _to_archive_schema(records, spec)
        )
        tables = (
            partial(load, t) if t in _MUTABLE_TABLES else load(t) for t in self.tables
        )
        return self.build(stream, *tables, folders, spec)


def _to_archive_schema(records: DataFrame, spec: AlertSpec) -> DataFrame:
    """Decode topic records into readings with the typed archive's schema."""
    return decode_readings(records, spec).select(
        col("record_offset").alias("reading_id"),
        col("sensor_id").cast("long"),
        "event_time",
        col("broker_time").alias("arrival_time"),
        *(measure.name for measure in spec.measures),
    )


def _averages_job(
    readings: DataFrame, folders: JobFolders, spec: AlertSpec
) -> StreamJob:
    """Maintain a table of the latest averages of every window, open or closed."""
    watermarked = with_watermark(readings, spec.delay_seconds)
    averages = window_averages(watermarked, spec.window, spec.measures)
    return alerting.running_averages_job(averages, folders)


def _changelog_job(
    readings: DataFrame, folders: JobFolders, spec: AlertSpec
) -> StreamJob:
    """Append every update to the running averages, tagged with its processing hour."""
    return scheduled.changelog_job(
        readings, floor_time(current_timestamp(), HOUR), folders, spec
    )


CONSUMER_JOBS = {
    "quarantine": ConsumerJobFactory(intake.quarantine_job, takes_raw_records=True),
    "dedup": ConsumerJobFactory(intake.dedup_job, takes_raw_records=True),
    "averages": ConsumerJobFactory(_averages_job),
    "changelog": ConsumerJobFactory(_changelog_job),
    "latest": ConsumerJobFactory(fleet.latest_state_job),
    "runs": ConsumerJobFactory(fleet.runs_job),
    "silences": ConsumerJobFactory(fleet.silence_job),
    "buildings": ConsumerJobFactory(fleet.buildings_job, ("sensors",)),
    "keyed-alerts": ConsumerJobFactory(notifications.keyed_alerts_job, ("rules",)),
    "own-rules": ConsumerJobFactory(notifications.own_rules_job, ("rules", "changes")),
    "cooldown": ConsumerJobFactory(notifications.cooldown_job, ("rules",)),
    "alarms": ConsumerJobFactory(notifications.raise_clear_job, ("rules",)),
    "confirmed": ConsumerJobFactory(
        notifications.confirmed_alerts_job, ("rules", "links")
    ),
    "alert-history": ConsumerJobFactory(
        alert_history.history_job, takes_raw_records=True
    ),
    "alert-counts": ConsumerJobFactory(
        alert_history.alert_counts_job, takes_raw_records=True
    ),
}
