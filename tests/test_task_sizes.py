"""Tests that task count, not task size, grows with input, regardless of shuffle partitions."""

import uuid

import pytest

from bandwatch.models import baselines
from bandwatch.operators import skew
from bandwatch.reports import evidence, sensor_health, series
from bandwatch.streaming import fleet
from tests.building import reading, rule, write_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows

N_SENSORS, READINGS_EACH, N_TASKS = 100, 24, 30


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    readings = [
        reading(sensor, 50 * sensor + 7 * i, 20 + i // 12, 50)
        for sensor in range(N_SENSORS)
        for i in range(READINGS_EACH)
    ]
    data_dir = tmp_path_factory.mktemp("fleet")
    return write_tables(
        data_dir, sensor_readings=readings, alert_rules=[rule(1, (20, 30))]
    )


@pytest.fixture
def most_tasks(spark, monkeypatch):
    """Lower ROWS_PER_TASK and yield a function returning the test's maximum tasks per stage."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", N_SENSORS * READINGS_EACH // N_TASKS)
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex

    def get_max_stage_tasks() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(job_tag)
        tracker = sc.statusTracker()
        stages = (
            tracker.getStageInfo(stage_id)
            for job_id in job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        )
        return max(stage.numTasks for stage in stages if stage)

    sc.addJobTag(job_tag)
    yield get_max_stage_tasks
    sc.removeJobTag(job_tag)


def test_resampling_task_count_scales_with_input(spark, data, most_tasks):
    query = series.resampled_readings
    assert_matches_sql(query(spark, data).toArrow(), query, data)
    assert most_tasks() == N_TASKS


def test_sensor_runs_stream_task_count_scales_with_backlog(spark, data, most_tasks):
    query = fleet.sensor_runs_stream
    assert_matches_sql(query(spark, data).toArrow(), query, data)
    assert most_tasks() == N_TASKS


def test_stuck_sensor_runs_task_count_scales_with_input(spark, data, most_tasks):
    query = sensor_health.stuck_sensor_runs
    assert_matches_sql(query(spark, data).toArrow(), query, data)
    assert most_tasks() == N_TASKS


def test_fleet_health_task_count_scales_with_input(spark, data, most_tasks):
    query = sensor_health.fleet_health
    assert_matches_sql(query(spark, data).toArrow(), query, data)
    assert most_tasks() == N_TASKS


def test_alert_evidence_task_count_scales_with_input(spark, data, most_tasks):
    query = evidence.alert_evidence
    assert_matches_sql(query(spark, data).toArrow(), query, data)
    assert most_tasks() == N_TASKS


def test_baseline_histogram_task_count_scales_with_input(spark, data, most_tasks):
    assert collect_sorted_rows(baselines.clipped_baselines(spark, data)) == [
        (sensor, measure, READINGS_EACH, READINGS_EACH, 0, mean, stddev)
        for sensor in range(N_SENSORS)
        for measure, mean, stddev in [
            ("humidity", 50.0, 0.0),
            ("temperature", 20.5, 0.5),
        ]
    ]
    assert most_tasks() == N_TASKS
