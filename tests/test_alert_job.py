"""Streaming tests for the alert job: window emission, late data and checkpoint recovery."""

import json
import logging

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from bandwatch.operators.records import decode_alerts
from bandwatch.plans.alerting import AlertPlan
from bandwatch.sources.topics import FolderTopic
from bandwatch.spec import TRACEABLE_SPEC, AlertSpec, WindowShape
from bandwatch.streaming import alerting
from bandwatch.streaming.runner import JobFolders, RunReport, StreamJob
from bandwatch.streaming.sinks import append_job, foreach_batch_sink
from tests.building import FileStreamSource, make_dataframe, record, rule, sent
from tests.comparing import collect_sorted_rows

HEADER = "id,humidity_min,humidity_max,temperature_min,temperature_max,code,message"


@pytest.fixture
def feed(tmp_path):
    return FileStreamSource(tmp_path / "readings", "reading_records")


@pytest.fixture
def plan(spark, feed):
    rules = [
        rule(4, (40, 300), message="a message that is longer than a short cell"),
        rule(5),
    ]
    return AlertPlan.from_records(
        feed.stream(spark), make_dataframe(spark, "alert_rules", rules)
    )


def test_windows_emit_once_drop_late_readings_and_keep_state_across_rule_changes(
    spark, tmp_path, feed
):
    alerts = FolderTopic(str(tmp_path / "alerts"))
    rule_file = tmp_path / "rules.csv"
    checkpoint_dir = str(tmp_path / "progress")

    def run_job(code: int) -> tuple[RunReport, list[tuple]]:
        rule_file.write_text(f"{HEADER}\n1,-999,-999,40,300,{code},hot\n")
        job = alerting.alert_job(
            spark, FolderTopic(feed.path), alerts, str(rule_file), checkpoint_dir
        )
        report = job.drain()
        published = decode_alerts(alerts.read(spark))
        return report, collect_sorted_rows(
            published.select("window_start", "t_avg", "code")
        )

    feed.add(sent(7, 605, 42), sent(7, 635, 44), sent(8, 669, 20), record("junk"))
    assert run_job(code=1)[1] == [(570, 42.0, 1)]

    feed.add(sent(8, 670, 20))
    first_alerts = [(570, 42.0, 1), (600, 43.0, 1)]
    assert run_job(code=1)[1] == first_alerts
    open_windows = alerting.read_open_windows(spark, checkpoint_dir).select(
        "window_start", "sensor_id"
    )
    assert collect_sorted_rows(open_windows) == [(630, 7), (630, 8), (660, 8)]
    assert run_job(code=1) == (RunReport(), first_alerts)

    # The first reading is late for both of its windows; the second only for its earlier window.
    feed.add(sent(9, 610, 100), sent(7, 645, 50), sent(8, 700, 20))
    report, published = run_job(code=2)
    assert published == [*first_alerts, (630, 47.0, 2)]
    assert (report.input_rows, report.late_readings, report.late_groups) == (3, 2, 3)


def test_late_readings_are_counted_per_row(tmp_path, feed, plan, caplog):
    job = append_job(plan.alerts, JobFolders.under(str(tmp_path)))
    feed.add(sent(8, 900, 20))
    job.drain()
    feed.add(*(sent(7, 605, 42) for _ in range(100)), sent(7, 895, 42), record("junk"))
    report = job.drain()
    assert (report.input_rows, report.late_readings, report.late_groups) == (
        102,
        100,
        2,
    )
    assert "dropped as late: 100 readings, in 2 groups" in caplog.text


class CrashingTopic:
    """Fake topic that retains every write, like a broker, and fails the first batch before commit."""

    def __init__(self) -> None:
        self.deliveries: list[list[tuple]] = []

    def sink(self, records):
        return foreach_batch_sink(self._take).writer(records)

    def _take(self, records, _) -> None:
        self.deliveries.append(collect_sorted_rows(records))
        if len(self.deliveries) == 1:
            raise ConnectionError("crashed before the commit")


def test_traceable_alert_keys_are_stable_across_crash_and_offset_gap(
    spark, tmp_path, feed
):
    rule_file = tmp_path / "rules.csv"
    alerts = CrashingTopic()
    rule_file.write_text(f"{HEADER}\n1,-999,-999,40,300,4,hot\n")
    job_args = (
        FolderTopic(feed.path),
        alerts,
        str(rule_file),
        str(tmp_path / "progress"),
    )

    for offset, event_time in ((10, 605), (5_000, 905)):
        hot_record = sent(7, event_time, 42)
        later_record = sent(7, event_time + 65, 20)
        feed.add(
            hot_record | {"record_offset": offset},
            later_record | {"record_offset": offset + 9},
        )
        job = alerting.alert_job(spark, *job_args, TRACEABLE_SPEC)
        job.keep_running(0.1, StreamingQuery.processAllAvailable, first_pause_seconds=0)

    failed_batch, replayed_batch, post_gap_batch = alerts.deliveries
    assert failed_batch == replayed_batch
    keys = [key for key, _ in replayed_batch + post_gap_batch]
    assert keys == ["7:570:4", "7:600:4", "7:870:4", "7:900:4"]


def test_window_size_slide_and_watermark_delay_are_configurable(spark, tmp_path, feed):
    spec = AlertSpec(window=WindowShape(size=20, slide=20), delay_seconds=100)
    rules = make_dataframe(spark, "alert_rules", [rule(4, (40, 300))])
    feed.add(sent(7, 600, 41), sent(7, 619, 42), sent(7, 620, 43), sent(7, 739, 44))
    alerts = AlertPlan.from_records(feed.stream(spark), rules, spec).alerts
    result = append_job(alerts, JobFolders.under(str(tmp_path))).drained_result()
    assert collect_sorted_rows(result) == [(600, 620, 7, 41.5, None, 4, "rule 4")]


def test_update_mode_emits_only_averages_updated_in_each_batch(tmp_path, feed, plan):
    batches = []
    sink = foreach_batch_sink(
        lambda batch_df, _: batches.append(collect_sorted_rows(batch_df)), mode="update"
    )
    averages = plan.averages.select("window_start", "t_avg")
    query = StreamJob(averages, sink, str(tmp_path / "progress")).start(
        every_seconds=0.1
    )
    try:
        for event_time, temperature in ((605, 42), (635, 44)):
            feed.add(sent(7, event_time, temperature))
            query.processAllAvailable()
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert batches == [[(570, 42.0), (600, 42.0)], [(600, 43.0), (630, 44.0)]]


def make_flaky_job(
    plan, checkpoint_dir, num_failures: int, attempts: list
) -> StreamJob:
    def write_batch(batch_df, _):
        attempts.append(collect_sorted_rows(batch_df))
        if len(attempts) <= num_failures:
            raise ConnectionError("the output is down")

    return StreamJob(
        plan.alerts.select("window_start"),
        foreach_batch_sink(write_batch),
        str(checkpoint_dir),
    )


def test_supervised_job_retries_failed_batch(tmp_path, feed, plan, caplog):
    feed.add(sent(7, 605, 42), sent(7, 670, 20))
    job = make_flaky_job(plan, tmp_path, 1, attempts := [])
    with caplog.at_level(logging.ERROR):
        job.keep_running(0.1, StreamingQuery.processAllAvailable, first_pause_seconds=0)
    assert attempts == [[(570,), (600,)]] * 2
    assert "restarting" in caplog.text


def test_supervised_job_raises_after_max_failures(spark, tmp_path, feed, plan):
    feed.add(sent(7, 605, 42), sent(7, 670, 20))
    job = make_flaky_job(plan, tmp_path, 99, attempts := [])
    with pytest.raises(StreamingQueryException, match="the output is down"):
        job.keep_running(0.1, max_failures=2, first_pause_seconds=0)
    assert len(attempts) == 2 and not spark.streams.active


def test_each_tap_resumes_from_its_own_checkpoint(tmp_path, feed, plan):
    def drain_stages(*stages: str) -> list[tuple]:
        return collect_sorted_rows(
            alerting.drain_taps(plan, str(tmp_path / "taps"), stages)
        )

    feed.add(sent(7, 605, 42))
    assert drain_stages("readings", "candidates") == [
        ("candidates", 0),
        ("readings", 1),
    ]
    feed.add(sent(7, 670, 20))
    assert drain_stages("candidates") == [("candidates", 4)]
    assert drain_stages("readings", "candidates") == [
        ("candidates", 4),
        ("readings", 2),
    ]


@pytest.mark.parametrize("truncate", [True, False])
def test_console_tap_respects_truncate_option(tmp_path, feed, plan, capsys, truncate):
    feed.add(sent(7, 605, 42), sent(7, 670, 20))
    alerting.console_tap_job(plan, "alerts", str(tmp_path / "taps"), truncate).drain()
    stdout = capsys.readouterr().out
    assert "2 rows" in stdout and ("than a short cell" in stdout) != truncate


def test_new_checkpoint_is_rejected_when_existing_output_would_skip_batches(
    tmp_path, feed, plan
):
    feed.add(sent(7, 605, 42))
    output_dir = str(tmp_path / "output")
    append_job(plan.readings, JobFolders(output_dir, str(tmp_path / "old"))).drain()
    with pytest.raises(FileExistsError, match="was not written with"):
        append_job(plan.readings, JobFolders(output_dir, str(tmp_path / "new"))).drain()


def test_starting_job_leaves_session_config_unchanged(spark, tmp_path, plan):
    original_conf = spark.conf.getAll
    append_job(plan.readings, JobFolders.under(str(tmp_path))).drain()
    assert spark.conf.getAll == original_conf
