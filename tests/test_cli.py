"""End-to-end CLI tests using directory-backed topics."""

import json
import shlex

import pytest

from bandwatch import cli
from bandwatch.sources.stored import read_output
from bandwatch.sources.tables import read_table
from bandwatch.streaming.followers import CONSUMER_JOBS
from bandwatch.streaming.runner import JobFolders
from tests.building import FileStreamSource, reading, record, sent, write_tables
from tests.comparing import collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to the test data directory and returns stdout."""
    header = (
        "id,humidity_min,humidity_max,temperature_min,temperature_max,code,message\n"
    )
    (tmp_path / "rules.csv").write_text(header + "1,-999,-999,40,300,4,hot\n")
    write_tables(
        tmp_path, sensor_readings=[reading(7, 605, 42, 50), reading(7, 700, 20, 50)]
    )

    def run_command(command: str) -> str:
        cli.main([arg.replace("~", str(tmp_path)) for arg in shlex.split(command)])
        return capsys.readouterr().out

    return run_command


def test_publish_alert_and_readback_round_trip(spark, run, tmp_path):
    run("publish ~/sensor_readings.parquet ~/readings")
    options = "--rules ~/rules.csv --window 20 --slide 20 --traceable --once"
    run(f"alert ~/readings ~/alerts --progress ~/alerting {options}")
    assert "1 rows" in run("readback ~/alerts --progress ~/printing")
    assert run("readback ~/alerts --progress ~/printing") == ""

    run("readback ~/alerts --progress ~/copying --output ~/copy")
    (copied_record,) = spark.read.parquet(str(tmp_path / "copy")).collect()
    assert copied_record.record_key == b"7:600:4"
    assert (
        json.loads(copied_record.record_value)["window"]["end"]
        == "1970-01-01T00:10:20.000Z"
    )


def test_taps_and_follow_commands_consume_topic(run, tmp_path):
    FileStreamSource(tmp_path / "readings", "reading_records").add(
        sent(7, 605, 42.5), sent(7, 700, 20)
    )
    taps_command = (
        "taps ~/readings --folder ~/taps --rules ~/rules.csv --fractional --stages"
    )
    assert "|readings|     2|" in run(f"{taps_command} readings")
    assert "42.5" in run(f"{taps_command} averages --print")

    run("follow latest ~/readings ~/latest --progress ~/following --once")
    assert "|7        |2         |" in run("show ~/latest")


def test_readback_prints_all_records_unless_row_limit_is_set(run, tmp_path):
    FileStreamSource(tmp_path / "topic", "reading_records").add(
        *(sent(7, ts) for ts in range(50))
    )
    assert run("readback ~/topic --progress ~/all").count("\ntopic | 0 |") == 50
    assert (
        run("readback ~/topic --progress ~/some --rows 3").count("\ntopic | 0 |") == 3
    )


def test_consumer_jobs_accept_alert_job_options(spark, run, tmp_path):
    FileStreamSource(tmp_path / "readings", "reading_records").add(
        sent(7, 605, 42.5), sent(7, 620, 20)
    )
    options = "--window 20 --slide 20 --delay 0 --fractional --traceable --once"
    run(f"alert ~/readings ~/alerts --rules ~/rules.csv --progress ~/p1 {options}")
    run(f"follow alert-history ~/alerts ~/history --progress ~/p2 {options}")
    run(
        f"follow keyed-alerts ~/readings ~/keyed --rules ~/rules.csv --progress ~/p3 {options}"
    )
    for name in ("history", "keyed"):
        alerts = read_output(spark, str(tmp_path / name))
        assert collect_sorted_rows(
            alerts.select("sensor_id", "window_start", "t_avg")
        ) == [(7, 600, 42.5)]


def test_reconcile_finds_missing_duplicate_and_unexpected_alerts(spark, run, tmp_path):
    def make_alert(start: str, end: str, code: int) -> dict:
        window = {"start": f"1970-01-01T00:{start}Z", "end": f"1970-01-01T00:{end}Z"}
        payload = {
            "window": window,
            "t_avg": 42.0,
            "h_avg": 50.0,
            "code": code,
            "message": "hot",
        }
        return record(json.dumps(payload))

    FileStreamSource(tmp_path / "alerts", "alert_records").add(
        *(make_alert("10:00", "11:00", code) for code in (4, 4, 9))
    )
    run(
        "reconcile ~/alerts ~/sensor_readings.parquet --rules ~/rules.csv --output ~/found"
    )
    discrepancies = spark.read.parquet(str(tmp_path / "found")).drop(
        "t_avg", "h_avg", "message"
    )
    assert collect_sorted_rows(discrepancies) == [
        (570, 4, 1, 0, "missing"),
        (600, 4, 1, 2, "surplus"),
        (600, 9, 0, 1, "unexpected"),
    ]


def test_check_rules_fails_only_on_invalid_line(run, tmp_path):
    assert "| 2 | 4 | hot | NULL" in run("check-rules ~/rules.csv")
    (tmp_path / "short.csv").write_text("id,code,message\n1,4\n")
    with pytest.raises(SystemExit, match="problem: 1"):
        run("check-rules ~/short.csv")


@pytest.mark.parametrize("name", CONSUMER_JOBS)
def test_every_consumer_job_accepts_topic_record_schema(
    spark, tmp_path, small_data, name
):
    table_by_option = {
        "rules": "alert_rules",
        "links": "sensor_links",
        "changes": "rule_changes",
    }

    def read_input(option: str):
        return read_table(spark, small_data, table_by_option.get(option, option))

    records = FileStreamSource(tmp_path / "topic", "reading_records").stream(spark)
    job = CONSUMER_JOBS[name].job(records, read_input, JobFolders.under(str(tmp_path)))
    assert job.drained_result().isEmpty()


def test_repeated_backfill_leaves_superseded_partition(spark, run, tmp_path):
    for days_option in ("", "--days 1970-01-01"):
        run(
            f"backfill ~/sensor_readings.parquet ~/alerts --rules ~/rules.csv {days_option}"
        )
    run("show ~/alerts --output ~/plain")
    exported_alerts = spark.read.parquet(str(tmp_path / "plain"))
    assert collect_sorted_rows(exported_alerts.select("window_start", "code")) == [
        (570, 4),
        (600, 4),
    ]
    (superseded_path,) = run("superseded ~/alerts").splitlines()
    assert superseded_path.endswith("alert_date=1970-01-01")


def test_merging_same_batch_twice_is_idempotent(spark, run, tmp_path):
    run("merge rollups ~/rollups ~/sensor_readings.parquet ~/sensor_readings.parquet")
    run("show ~/rollups --kind rollups --output ~/plain")
    daily_rollups = spark.read.parquet(str(tmp_path / "plain")).filter("grain = 'day'")
    assert collect_sorted_rows(daily_rollups.select("n_readings", "t_avg")) == [
        (2, 31.0)
    ]


def test_lists_and_runs_queries(run):
    assert "\nsensor_alerts_stream: Which sensors" in run("list")
    stdout = run("run next_minute_forecast ~ --cutoff 1970-01-01T00:11")
    assert "20.0" in stdout and "42.0" not in stdout
    with pytest.raises(SystemExit, match="takes no --cutoff"):
        run("run fleet_health ~ --cutoff 1970-01-01")


def test_username_requires_password_env_var(run, monkeypatch):
    monkeypatch.delenv(cli.PASSWORD_ENV_VAR, raising=False)
    # The hostname and username are dummy values.
    with pytest.raises(SystemExit, match=cli.PASSWORD_ENV_VAR):
        run(
            "publish ~/sensor_readings.parquet readings --servers broker.example --username user"
        )
