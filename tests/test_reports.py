"""Tests for reports with no SQL equivalent and for code paths only used at high data volumes."""

from collections import defaultdict

import numpy as np
import pytest

from bandwatch.models import calibration
from bandwatch.operators import joins, skew
from bandwatch.reports import (
    estimates,
    evidence,
    incidents,
    lateness,
    presence,
    rule_audit,
    sensor_health,
    series,
    topics,
    tuning,
)
from tests.building import make_dataframe, reading
from tests.comparing import (
    assert_matches_sql,
    get_executed_plan,
    collect_sorted_rows,
    query_shared_relations,
)
from tests.graphs import reference_components


@pytest.fixture(params=["medium_data", "awkward_data"])
def data(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(
    quantiles: tuple, probabilities: tuple, values: list[float], error: float
) -> None:
    assert min(values) <= quantiles[0] <= quantiles[1] <= quantiles[2] <= max(values)
    for estimate, probability in zip(quantiles, probabilities, strict=True):
        assert np.less(values, estimate).mean() <= probability + error
        assert np.less_equal(values, estimate).mean() >= probability - error


def test_incidents_are_connected_components_of_adjacent_alerts(spark, data):
    alerts = set(
        query_shared_relations(data, "SELECT code, start_s, sensor_id FROM alerts")
    )
    neighbors = defaultdict(set)
    for a, b in query_shared_relations(data, "FROM sensor_links"):
        neighbors[a].add(b)
        neighbors[b].add(a)
    edges = [
        ((code, start, sensor_id), adjacent_alert)
        for code, start, sensor_id in alerts
        for neighbor in neighbors[sensor_id] | {sensor_id}
        for offset in (-30, 0, 30)
        if (adjacent_alert := (code, start + offset, neighbor)) in alerts
    ]
    expected = [
        (
            *min(component),
            max(component)[1] + 60,
            len(component),
            len({sensor_id for _, _, sensor_id in component}),
        )
        for component in reference_components(alerts, edges)
    ]
    assert collect_sorted_rows(incidents.alert_incidents(spark, data)) == sorted(
        expected
    )


def test_approx_active_sensors_are_within_tolerance(spark, data):
    exact_rows = query_shared_relations(
        data,
        """SELECT grain, floor(event_s / span)::BIGINT * span, count(*), count(DISTINCT sensor_id)
           FROM (SELECT *, unnest(['hour', 'day']) grain, unnest([3600, 86400]) span
                 FROM attributable)
           GROUP BY ALL""",
    )
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.03, abs=1)) for row in exact_rows
    ]
    assert collect_sorted_rows(estimates.approx_active_sensors(spark, data)) == expected


def test_sensor_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    columns = ("id sensor_id", "timestamp_seconds(id % 7200) event_time")
    sketches = estimates.hourly_sensor_sketches(
        spark.range(500_000).selectExpr(*columns)
    )
    assert all(len(sketch) < 20_000 for _, _, sketch in collect_sorted_rows(sketches))
    for _, _, n_readings, approx_sensors in collect_sorted_rows(
        estimates.estimate_active_sensors(sketches)
    ):
        assert approx_sensors == pytest.approx(n_readings, rel=0.03)


def test_approx_average_quantiles_are_within_tolerance(spark, data):
    exact_rows = query_shared_relations(
        data,
        """SELECT lower(trim(device_model)), measure, list(mean_value)
           FROM measure_averages LEFT JOIN sensors USING (sensor_id) GROUP BY ALL""",
    )
    result = collect_sorted_rows(estimates.approx_average_quantiles(spark, data))
    for row, (model, measure, values) in zip(result, exact_rows, strict=True):
        assert row[:3] == (model, measure, len(values))
        assert_quantiles(row[3:], (0.01, 0.5, 0.99), values, error=0.002)


def test_approx_arrival_delays_are_within_tolerance(spark, data):
    exact_rows = query_shared_relations(
        data,
        """SELECT floor(arrival_s / 3600)::BIGINT * 3600, list((arrival_us - event_us) / 1e6)
           FROM readings WHERE event_us IS NOT NULL GROUP BY ALL""",
    )
    result = collect_sorted_rows(estimates.approx_arrival_delays(spark, data))
    for row, (hour, delays) in zip(result, exact_rows, strict=True):
        assert row[:3] == (hour, len(delays), sum(delay > 10 for delay in delays))
        assert_quantiles(row[3:], (0.5, 0.95, 0.99), delays, error=0.002)


def test_approx_chatty_sensors_finds_all_heavy_hitters_and_no_low_volume_sensors(
    spark, data
):
    exact_rows = query_shared_relations(
        data,
        """SELECT floor(arrival_s / 3600)::BIGINT * 3600 AS hour_s, sensor_id, count(*),
                  (sum(count(*)) OVER (PARTITION BY hour_s))::BIGINT
           FROM readings WHERE sensor_id IS NOT NULL GROUP BY hour_s, sensor_id""",
    )
    heavy_hitters = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(estimates.approx_chatty_sensors(spark, data))
    }
    for hour, sensor_id, count, total in exact_rows:
        if reported_counts := heavy_hitters.pop((hour, sensor_id), None):
            assert count >= 0.01 * total
            assert reported_counts == (total, pytest.approx(count, abs=0.005 * total))
        else:
            assert count < 0.02 * total
    assert not heavy_hitters


def test_finds_heavy_hitters_when_sensors_outnumber_counters(spark):
    sensor_id_expr = (
        "CASE WHEN id % 50 = 0 THEN -1 WHEN id % 101 = 0 THEN -2 ELSE id END sensor_id"
    )
    readings = spark.range(500_000).selectExpr(
        sensor_id_expr, "timestamp_seconds(0) arrival_time"
    )
    expected = [(0, -1, 500_000, pytest.approx(10_000, abs=1_250))]
    assert collect_sorted_rows(estimates.find_heavy_hitters(readings)) == expected


@pytest.mark.parametrize(
    ("query", "harmless_rows"),
    [
        (calibration.sensor_drift_trends, 3),
        (evidence.alert_evidence, 600),
        (sensor_health.fleet_health, 600),
        (sensor_health.room_peer_deviation, 3),
        (sensor_health.stuck_sensor_runs, 12),
        (series.resampled_readings, 600),
        (series.rolling_outliers, 20),
        (series.rolling_outliers, 200),
        (topics.alert_replay_suspects, 100),
    ],
)
def test_skew_handling_preserves_results(
    unmerged, awkward_data, monkeypatch, query, harmless_rows
):
    monkeypatch.setattr(skew, "HARMLESS_GROUP_ROWS", harmless_rows)
    monkeypatch.setattr(skew, "shuffle_tasks", lambda _: 10_000)
    result = query(unmerged, awkward_data)
    assert "Union" in get_executed_plan(result)
    assert_matches_sql(result.toArrow(), query, awkward_data)


@pytest.mark.parametrize(
    "query",
    [
        lateness.late_alert_corrections,
        rule_audit.published_alert_audit,
        rule_audit.rule_blind_spots,
        tuning.rule_file_backtest,
    ],
)
def test_non_broadcast_fallback_preserves_results(
    spark, awkward_data, monkeypatch, query
):
    monkeypatch.setattr(joins, "LITERAL_MAX_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_MAX_VALUES", 0)
    assert_matches_sql(query(spark, awkward_data).toArrow(), query, awkward_data)


def test_large_value_exactly_four_stddevs_from_mean_is_not_an_outlier(spark):
    mean = 2 * 10**9
    history = [reading(7, 600 + second, mean + (-1) ** second) for second in range(10)]
    candidates = [reading(7, 900, mean + deviation) for deviation in (4, -4, 5)]
    outliers = series.detect_outliers(
        make_dataframe(spark, "sensor_readings", history + candidates)
    )
    assert [row[4:] for row in collect_sorted_rows(outliers)] == [
        (mean + 5, 10, mean, 1.0)
    ]


def test_distinguishes_clock_skew_from_delivery_delay(spark):
    timestamps = range(6_000, 6_300, 10)
    slow_clock_rows = [
        reading(1, ts - 200, arrival_time=ts + ts % 20 // 10) for ts in timestamps
    ]
    burst_rows = [
        reading(2, ts, arrival_time=7_000 + ts // 100 * 30) for ts in timestamps
    ]
    on_time_rows = [reading(3, ts, arrival_time=ts + 1) for ts in timestamps]
    readings = make_dataframe(
        spark, "sensor_readings", slow_clock_rows + burst_rows + on_time_rows
    )
    assert collect_sorted_rows(presence.detect_clock_faults(readings)) == [
        (1, 6_000, 6_291, 30, -200.0)
    ]
