"""Tests that streaming jobs match their single-batch results after restarts and crashes.

The edge-case tables are fed in three batches, one per run. After the second run, the last checkpoint
commit is deleted to simulate a crash between writing a batch and committing it.
"""

import tempfile
from collections.abc import Callable
from contextlib import suppress
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from bandwatch.catalog import Query
from bandwatch.operators.records import decode_readings
from bandwatch.sources.stored import BatchTable, read_output
from bandwatch.sources.tables import read_table, read_tables, stream_table
from bandwatch.sources.topics import FolderTopic
from bandwatch.streaming import (
    alert_history,
    alerting,
    endpoints,
    fleet,
    intake,
    notifications,
)
from bandwatch.streaming.runner import JobFolders, StreamJob, checkpoint_folder
from bandwatch.streaming.scheduled import changelog_job
from bandwatch.streaming.sinks import append_job
from tests.building import (
    FileStreamSource,
    make_bounds,
    make_dataframe,
    reading,
    record,
    rule,
    sent,
)
from tests.comparing import (
    assert_matches_sql,
    expected_table,
    get_executed_plan,
    collect_sorted_rows,
)
from tests.side_by_side import side_by_side


class Case(NamedTuple):
    build: Callable[..., StreamJob]
    query: Query
    source: str = "sensor_readings"
    tables: tuple[str, ...] = ()
    takes_late_rows: bool = False


RULES = ("alert_rules",)
CASES = [
    Case(
        append_job,
        endpoints.alert_topic_readback,
        "alert_records",
        takes_late_rows=True,
    ),
    Case(
        intake.quarantine_job,
        intake.reading_quarantine_stream,
        "reading_records",
        (),
        True,
    ),
    Case(intake.dedup_job, intake.readings_dedup_stream, "reading_records", (), True),
    Case(
        alert_history.history_job,
        alert_history.alert_history_load,
        "alert_records",
        (),
        True,
    ),
    Case(
        alert_history.alert_counts_job,
        alert_history.alert_counts_stream,
        "alert_records",
        (),
        True,
    ),
    Case(
        fleet.latest_state_job, fleet.sensor_latest_state_stream, takes_late_rows=True
    ),
    Case(fleet.runs_job, fleet.sensor_runs_stream),
    Case(fleet.silence_job, fleet.sensor_silence_stream),
    Case(fleet.buildings_job, fleet.building_averages_stream, tables=("sensors",)),
    Case(
        notifications.keyed_alerts_job,
        notifications.keyed_alert_upsert_stream,
        tables=RULES,
    ),
    Case(notifications.cooldown_job, notifications.alert_cooldown_stream, tables=RULES),
    Case(
        notifications.raise_clear_job,
        notifications.alert_raise_clear_stream,
        tables=RULES,
    ),
    Case(
        notifications.confirmed_alerts_job,
        notifications.neighbor_confirmed_alerts_stream,
        tables=(*RULES, "sensor_links"),
    ),
]


def delete_last_commit(progress_dir: str) -> None:
    commits_dir = Path(checkpoint_folder(progress_dir), "commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.glob("[0-9]*") if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def split_into_three_batches(
    rows: list[dict], allow_out_of_order: bool
) -> list[list[dict]]:
    if allow_out_of_order:
        return [rows[batch_index::3] for batch_index in range(3)]
    rows = sorted(rows, key=lambda row: row["event_time"] or 0)
    first_split = len(rows) * 2 // 5
    second_split = len(rows) * 2 // 3
    return [rows[:first_split], rows[first_split:second_split], rows[second_split:]]


@pytest.fixture(scope="module")
def interrupted_results(request, spark, awkward_rows, awkward_data, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("restarts")

    def run_with_restarts(session, case: Case):
        job_dir = Path(tempfile.mkdtemp(dir=base_dir))
        source = FileStreamSource(job_dir / "feed", case.source)
        folders = JobFolders.under(str(job_dir))
        tables = read_tables(session, awkward_data, *case.tables)
        batches = split_into_three_batches(
            awkward_rows[case.source], case.takes_late_rows
        )
        for batch_index, batch in enumerate(batches):
            source.add(*batch)
            job = case.build(source.stream(session), *tables, folders)
            job.drain()
            if batch_index == 1:
                delete_last_commit(folders.progress)
        return job.result().toArrow()

    with side_by_side(request, spark, run_with_restarts) as results:
        yield results


@pytest.mark.parametrize("case", CASES, ids=lambda case: case.query.__name__)
def test_restarts_preserve_results(request, interrupted_results, awkward_data, case):
    result = interrupted_results[request.node.nodeid].result()
    columns = expected_table(case.query, awkward_data).column_names
    assert_matches_sql(result.select(columns), case.query, awkward_data)


def test_keyed_alert_upsert_is_idempotent_on_full_replay(spark, awkward_data, tmp_path):
    readings = stream_table(spark, awkward_data, "sensor_readings")
    rules = read_table(spark, awkward_data, "alert_rules")
    for attempt in ("first", "second"):
        folders = JobFolders(str(tmp_path / "alerts"), str(tmp_path / attempt))
        result = notifications.keyed_alerts_job(
            readings, rules, folders
        ).drained_result()
    assert_matches_sql(
        result.toArrow(), notifications.keyed_alert_upsert_stream, awkward_data
    )


def test_retried_run_does_not_duplicate_changelog_revisions(spark, tmp_path):
    source = FileStreamSource(tmp_path / "feed", "reading_records")
    folders = JobFolders.under(str(tmp_path))
    readings = decode_readings(source.stream(spark))

    def run_job(run_hour: int) -> list[tuple]:
        changelog = changelog_job(readings, lit(run_hour), folders).drained_result()
        return collect_sorted_rows(
            changelog.filter("unix_seconds(window_start) = 600").select(
                "run_hour", "t_avg"
            )
        )

    source.add(sent(7, 605, 40))
    run_job(run_hour=1)
    source.add(sent(7, 604, 42))
    run_job(run_hour=2)
    delete_last_commit(folders.progress)
    assert run_job(run_hour=2) == [(1, 40.0), (2, 41.0)]


def test_running_averages_are_updated_for_open_windows(spark, tmp_path):
    source = FileStreamSource(tmp_path / "feed", "reading_records")
    folders = JobFolders.under(str(tmp_path))
    averages = alerting.topic_averages(source.stream(spark))
    for event_time, temperature in ((605, 42), (635, 44)):
        source.add(sent(None, event_time, temperature))
        result = alerting.running_averages_job(averages, folders).drained_result()
    assert collect_sorted_rows(result.select("window_start", "t_avg")) == [
        (570, 42),
        (600, 43),
        (630, 44),
    ]


def test_sensor_rule_change_applies_without_rebuilding_job(spark, tmp_path):
    source = FileStreamSource(tmp_path / "feed", "sensor_readings")
    rule_changes = FileStreamSource(tmp_path / "log", "rule_changes")
    rule_changes.add()
    job = notifications.own_rules_job(
        source.stream(spark),
        make_dataframe(spark, "alert_rules", [rule(4, (40, 300))]),
        lambda: spark.read.parquet(rule_changes.path),
        JobFolders.under(str(tmp_path)),
    )
    source.add(reading(7, 605, 42), reading(7, 905, 25))
    job.drain()
    change = {
        "change_id": 1,
        "sensor_id": 7,
        "code": 4,
        "valid_from": 0,
        "removed": False,
    }
    rule_changes.add(change | make_bounds(temperature=(20, 30)))
    source.add(reading(7, 1205, 25))
    delete_last_commit(job.progress)
    alerts = job.drained_result().select("window_start", "change_id")
    assert collect_sorted_rows(alerts) == [(570, None), (600, None), (870, 1), (900, 1)]


def test_silence_alarm_opens_on_fleet_event_time_and_closes_when_sensor_resumes(
    spark, tmp_path
):
    source = FileStreamSource(tmp_path / "feed", "sensor_readings")
    folders = JobFolders.under(str(tmp_path))

    def ingest_and_collect_alarms(*rows: dict) -> list[tuple]:
        source.add(*rows)
        return collect_sorted_rows(
            fleet.silence_job(source.stream(spark), folders).drained_result()
        )

    assert ingest_and_collect_alarms(reading(7, 600), reading(8, 910)) == []
    assert ingest_and_collect_alarms(reading(8, 911)) == [(7, 600, 900, None)]
    assert ingest_and_collect_alarms(reading(7, 950), reading(8, 990)) == [
        (7, 600, 900, 950)
    ]
    assert ingest_and_collect_alarms(reading(7, 100)) == [(7, 600, 900, 950)]


def test_each_record_is_accepted_or_quarantined_with_raw_bytes_exactly_once(
    spark, tmp_path
):
    source = FileStreamSource(tmp_path / "feed", "reading_records")
    folders = JobFolders.under(str(tmp_path))
    job = intake.quarantine_job(source.stream(spark), folders)
    # The corrupted value is synthetic.
    source.add(sent(7, 600, 20, 100), record(b"\xff{"))
    job.drain()
    delete_last_commit(folders.progress)
    source.add(sent(8, 610, None, 0))

    assert collect_sorted_rows(
        job.drained_result().select("record_value", "reason")
    ) == [(b"\xff{", "not_object")]
    accepted_df = read_output(spark, f"{folders.output}/accepted")
    assert collect_sorted_rows(accepted_df.select("sensor_id", "humidity")) == [
        (7, 100),
        (8, 0),
    ]


def test_retries_are_deduplicated_until_key_expires_after_one_day(spark, tmp_path):
    source = FileStreamSource(tmp_path / "feed", "reading_records")
    folders = JobFolders.under(str(tmp_path))
    job = intake.dedup_job(source.stream(spark), folders)

    def ingest_and_count_rows(key: bytes, day: int) -> int:
        source.add(sent(7, 600, 20, record_key=key, broker_time=day * 86_400))
        return job.drained_result().count()

    runs = [(b"a", 1), (b"a", 2), (b"b", 4), (b"a", 4)]
    assert [ingest_and_count_rows(key, day) for key, day in runs] == [1, 1, 2, 3]


def test_records_without_key_or_offset_are_not_deduplicated(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    topic.publish(
        spark.range(5).selectExpr("string(NULL) record_key", "'same' record_value")
    )
    job = intake.dedup_job(topic.stream(spark), JobFolders.under(str(tmp_path)))
    assert (job.drain().input_rows, job.result().count()) == (5, 5)


def test_state_keys_are_evicted_after_one_day_but_late_records_are_still_written(
    spark, tmp_path
):
    source = FileStreamSource(tmp_path / "feed", "reading_records")
    folders = JobFolders.under(str(tmp_path))
    job = intake.dedup_job(source.stream(spark), folders)

    def ingest_and_count_state_keys(*records: tuple[bytes, int]) -> int:
        source.add(*(record("{}", key, at=hour * 3_600) for key, hour in records))
        job.drain()
        return (
            spark.read.format("statestore")
            .load(checkpoint_folder(folders.progress))
            .count()
        )

    assert (
        ingest_and_count_state_keys((b"first", 1), (b"recent", 3), (b"newest", 26)) == 2
    )
    assert (
        ingest_and_count_state_keys((b"behind", 1), (b"behind", 1), (b"recent", 3)) == 2
    )
    keys = [key for (key,) in collect_sorted_rows(job.result().select("record_key"))]
    assert keys == ["behind", "first", "newest", "recent"]


def test_deduplicated_backlog_is_written_in_one_pass(spark, awkward_data, monkeypatch):
    plans, original_append = [], BatchTable.append

    def capture_plan_and_append(table, batch_df, batch_id):
        plans.append(get_executed_plan(batch_df))
        original_append(table, batch_df, batch_id)

    monkeypatch.setattr(BatchTable, "append", capture_plan_and_append)
    query = intake.readings_dedup_stream
    assert_matches_sql(query(spark, awkward_data).toArrow(), query, awkward_data)
    (plan,) = plans
    assert [plan.count(operator) for operator in ("Scan", "from_json", "Exchange")] == [
        1,
        1,
        0,
    ]


@pytest.mark.parametrize(
    "earlier_hours", [(), (1,), (50,)], ids=["backlog", "recent", "too old"]
)
def test_edge_case_records_are_deduplicated_consistently_in_any_batch(
    spark, tmp_path, earlier_hours
):
    source = FileStreamSource(tmp_path / "feed", "reading_records")
    folders = JobFolders.under(str(tmp_path))
    job = intake.dedup_job(source.stream(spark), folders)
    for hour in earlier_hours:
        source.add(record("{}", "earlier", at=hour * 3_600))
        job.drain()
    # The corrupted value is synthetic.
    edge_cases = [
        (None, None),
        (None, "a"),
        ("", "a"),
        (b"\xff{", "a"),
        ('{"humidity": 5}', ""),
    ]
    source.add(
        *(
            record(value, key, broker_time)
            for value, key in edge_cases
            for broker_time in (-1, 7_200)
        )
    )

    result = job.drained_result().filter("record_key IS DISTINCT FROM 'earlier'")
    expected = [(None, None)] * 2 + [("", 5)] + [("a", None)] * 3
    assert collect_sorted_rows(result.select("record_key", "humidity")) == expected


@pytest.mark.parametrize("n_originals", [0, 1])
def test_retried_first_batch_persists_dedup_keys(
    spark, tmp_path, monkeypatch, n_originals
):
    source = FileStreamSource(tmp_path / "feed", "reading_records")
    folders = JobFolders.under(str(tmp_path))
    job = intake.dedup_job(source.stream(spark), folders)
    original_append = BatchTable.append

    def append_then_crash(table, batch_df, batch_id):
        original_append(table, batch_df, batch_id)
        raise RuntimeError("crash")

    source.add(*[record("{}", "a")] * n_originals)
    with monkeypatch.context() as patch, suppress(StreamingQueryException):
        patch.setattr(BatchTable, "append", append_then_crash)
        job.drain()
    assert job.drained_result().count() == n_originals
    source.add(record("{}", "a"), record("{}", "b"))
    assert collect_sorted_rows(job.drained_result().select("record_key")) == [
        ("a",),
        ("b",),
    ]


@pytest.mark.parametrize(
    ("build", "needs_rules", "rows_per_sensor"),
    [
        (fleet.latest_state_job, False, 1),
        (fleet.silence_job, False, 1),
        (notifications.cooldown_job, True, 1),
        (notifications.raise_clear_job, True, 4),
        (notifications.keyed_alerts_job, True, 2),
    ],
)
def test_small_batch_writes_incrementally_for_large_fleet(
    spark, tmp_path, build, needs_rules, rows_per_sensor
):
    source = FileStreamSource(tmp_path / "feed", "sensor_readings")
    job_dir = tmp_path / "job"
    tables = [make_dataframe(spark, "alert_rules", [rule(4, (40, 300))])] * needs_rules
    job = build(source.stream(spark), *tables, JobFolders.under(str(job_dir)))

    def ingest_and_count_stored_rows(n_sensors: int, event_time: int) -> int:
        source.add(
            *(reading(sensor_id, event_time, 42) for sensor_id in range(n_sensors)),
            reading(0, event_time + 90),
        )
        job.drain()
        return sum(
            pq.read_metadata(path).num_rows for path in job_dir.rglob("*.parquet")
        )

    initial_row_count = ingest_and_count_stored_rows(20_000, event_time=600)
    assert initial_row_count >= 20_000
    assert (
        ingest_and_count_stored_rows(100, event_time=750) - initial_row_count
        <= 100 * rows_per_sensor
    )
