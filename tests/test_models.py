"""Test exact models against brute-force references and the other models on held-out data."""

from collections import defaultdict
from datetime import UTC, datetime
from fractions import Fraction
from random import Random
from statistics import fmean, mean, pstdev, pvariance

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from bandwatch.models import (
    baselines,
    calibration,
    clusters,
    faults,
    forecasts,
    regimes,
)
from bandwatch.models.learning import TRAINING_CUTOFF, fit_ridge_regression
from bandwatch.operators import skew
from bandwatch.sources.tables import read_table, read_tables
from tests.building import make_dataframe, reading, rule
from tests.comparing import (
    assert_same_rows,
    collect_sorted_rows,
    query_shared_relations,
)
from tests.graphs import least_squares_offsets

HOUR = 3_600


def area_under_roc(predictions: DataFrame, label_col: str, score_col: str) -> float:
    scored = (
        predictions.select(label_col, score_col).dropna(subset=label_col).toPandas()
    )
    assert scored[score_col].between(0, 1).all()
    ranks = scored[score_col].rank()[scored[label_col]]
    return (ranks.mean() - (len(ranks) + 1) / 2) / (len(scored) - len(ranks))


def compute_expected_clipped_rows(rows: list[dict]) -> list[tuple]:
    series, result = defaultdict(list), []
    for row in {row["reading_id"]: row for row in rows}.values():
        for measure in ("temperature", "humidity"):
            if None not in (row["sensor_id"], row[measure]):
                series[row["sensor_id"], measure].append(Fraction(row[measure]))
    for key, values in series.items():
        previous_inliers, inliers, iterations = [], values, 0
        while len(inliers) != len(previous_inliers):
            inlier_mean, threshold = mean(inliers), 9 * pvariance(inliers)
            previous_inliers, inliers = inliers, [
                value for value in inliers if (value - inlier_mean) ** 2 <= threshold
            ]
            iterations += 1
        result.append(
            (
                *key,
                len(values),
                len(inliers),
                iterations - 1,
                fmean(inliers),
                pstdev(inliers),
            )
        )
    return result


@pytest.mark.parametrize(
    "bins", [baselines.HISTOGRAM_MAX_BINS, 3], ids=["in rows", "by joins"]
)
def test_sigma_clip_matches_reference_implementation(
    spark, awkward_rows, monkeypatch, bins
):
    monkeypatch.setattr(baselines, "HISTOGRAM_MAX_BINS", bins)
    three_sigma_boundary_rows = [
        reading(1000, None, value) for value in [10**9] * 9 + [10**9 + 1]
    ]
    multi_pass_rows = [
        reading(1001, None, value) for value in [0] * 20 + [10**n for n in range(6)]
    ]
    rows = awkward_rows["sensor_readings"] + three_sigma_boundary_rows + multi_pass_rows
    result = baselines.sigma_clip(make_dataframe(spark, "sensor_readings", rows))
    assert_same_rows(collect_sorted_rows(result), compute_expected_clipped_rows(rows))


def test_sigma_clip_matches_reference_with_hot_key(unmerged, awkward_rows, monkeypatch):
    monkeypatch.setattr(skew, "HARMLESS_GROUP_ROWS", 600)
    monkeypatch.setattr(skew, "shuffle_tasks", lambda _: 10_000)
    rows = awkward_rows["sensor_readings"]
    readings = make_dataframe(unmerged, "sensor_readings", rows)
    assert skew.HotKeys(readings, "sensor_id")
    assert_same_rows(
        collect_sorted_rows(baselines.sigma_clip(readings)),
        compute_expected_clipped_rows(rows),
    )


def test_sensor_with_constant_measure_has_no_anomaly_scores(unmerged):
    rows = [
        reading(sensor, ts, ts % 5, 100 - sensor)
        for sensor in range(40)
        for ts in range(150 + 7 * sensor)
    ]
    cutoff = datetime.fromtimestamp(140, UTC)
    assert baselines.compute_mahalanobis_scores(
        make_dataframe(unmerged, "sensor_readings", rows), cutoff
    ).isEmpty()


def test_stuck_sensor_features_are_flat_regardless_of_partitioning(unmerged):
    rows = [
        reading(sensor, i / 4, 20 + sensor, 100)
        for sensor in range(40)
        for i in range(50 + 3 * sensor)
    ]
    features = faults.build_fault_features(
        make_dataframe(unmerged, "sensor_readings", rows).repartition(5)
    )
    assert collect_sorted_rows(features.select("flat_share", "drift").distinct()) == [
        (1.0, 0.0)
    ]


def test_bias_estimates_match_least_squares_solution(spark, awkward_data, awkward_rows):
    minute_temps = defaultdict(lambda: defaultdict(list))
    for row in awkward_rows["sensor_readings"]:
        if None not in (row["sensor_id"], row["event_time"], row["temperature"]):
            minute_temps[row["sensor_id"]][row["event_time"] // 60].append(
                row["temperature"]
            )
    linked_pairs = {frozenset(link.values()) for link in awkward_rows["sensor_links"]}
    edges = [
        (
            a,
            b,
            fmean(
                fmean(minute_temps[a][minute]) - fmean(minute_temps[b][minute])
                for minute in shared_minutes
            ),
        )
        for a, b in (pair for pair in linked_pairs if len(pair) == 2)
        if len(shared_minutes := minute_temps[a].keys() & minute_temps[b].keys()) >= 3
    ]
    expected = least_squares_offsets(edges, penalty=0.5)
    result = collect_sorted_rows(calibration.sensor_bias_estimates(spark, awkward_data))
    assert result == [
        (sensor, n, pytest.approx(bias, abs=0.01)) for sensor, n, bias in expected
    ]


def test_forecast_outperforms_persistence_baseline(spark, large_data):
    result = (
        forecasts.next_minute_forecast(spark, large_data)
        .drop("window_start")
        .toPandas()
    )
    mae = result[["t_forecast", "t_avg"]].sub(result.t_next, axis="index").abs().mean()
    assert np.isfinite(result.t_forecast).all() and result.t_next.count() > 10_000
    assert mae.t_forecast < 0.9 * mae.t_avg


def test_early_warning_auc_exceeds_threshold(spark, large_data):
    result = forecasts.alert_early_warning(spark, large_data)
    assert area_under_roc(result, "alerts_next", "risk") > 0.8


def test_fault_score_auc_exceeds_threshold_on_test_labels(spark, large_data):
    result = faults.sensor_fault_scores(spark, large_data)
    assert area_under_roc(result, "test_label", "fault_score") > 0.8


def test_predictions_have_expected_windows_and_labels(spark, awkward_data):
    cutoff_filter = f"now.start_s >= {TRAINING_CUTOFF.timestamp()}"
    next_minute_condition = (
        "later.sensor_id = now.sensor_id AND later.start_s = now.start_s + 60"
    )
    expected = query_shared_relations(
        awkward_data,
        f"""WITH marked AS (
                SELECT *, (sensor_id, start_s) IN (SELECT (sensor_id, start_s) FROM alerts) AS fires
                FROM averages
            )
            SELECT now.sensor_id, now.start_s, now.t_avg, later.t_avg, now.fires, later.fires
            FROM marked now LEFT JOIN marked later ON {next_minute_condition} WHERE {cutoff_filter}""",
    )
    forecast = collect_sorted_rows(forecasts.next_minute_forecast(spark, awkward_data))
    assert_same_rows(
        [row[:4] for row in forecast], [r[:4] for r in expected if r[2] is not None]
    )
    assert np.isfinite([row[4] for row in forecast]).all()
    risks = collect_sorted_rows(forecasts.alert_early_warning(spark, awkward_data))
    assert_same_rows(
        [row[:3] for row in risks], [(*r[:2], r[5]) for r in expected if not r[4]]
    )
    assert all(0 <= row[3] <= 1 for row in risks)


@pytest.mark.parametrize("prediction", ["t_forecast", "risk"])
def test_predictions_have_no_future_data_leakage(spark, medium_data, prediction):
    readings, rules = read_tables(spark, medium_data, "sensor_readings", "alert_rules")

    def predict(df: DataFrame) -> list[tuple]:
        if prediction == "risk":
            result = forecasts.predict_alert_risk(df, rules, TRAINING_CUTOFF)
        else:
            result = forecasts.forecast_temperature(df, TRAINING_CUTOFF)
        return collect_sorted_rows(
            result.select("window_start", "sensor_id", prediction)
        )

    with_future = predict(readings)
    busiest_start = int(pd.Series([start for start, _, _ in with_future]).mode()[0])
    without_future = predict(
        readings.where(unix_seconds("event_time") < busiest_start + 60)
    )
    complete_windows = [
        [row for row in rows if row[0] <= busiest_start]
        for rows in (with_future, without_future)
    ]
    assert_same_rows(*complete_windows)


def test_fault_scores_are_independent_of_test_labels_and_sensor_ids(spark, medium_data):
    readings, inspections = read_tables(
        spark, medium_data, "sensor_readings", "inspections"
    )
    cutoff = faults.INSPECTION_CUTOFF
    negated_ids = {"sensor_id": -col("sensor_id")}
    flipped_labels = {"faulty": col("faulty") != (col("inspected_at") >= cutoff)}
    original = faults.score_faults(readings, inspections, cutoff)
    altered = faults.score_faults(
        readings.withColumns(negated_ids),
        inspections.withColumns(negated_ids | flipped_labels),
        cutoff,
    ).withColumns(negated_ids)
    assert_same_rows(
        *(
            collect_sorted_rows(df.select("sensor_id", "fault_score"))
            for df in (original, altered)
        )
    )


def test_latest_inspection_sets_train_label_or_falls_back_to_test_label(spark):
    inspections = [(1, 10, False), (1, 10, True), (1, 20, None), (1, 100, False)]
    inspections += [(2, 200, False), (2, 100, True), (3, 5, None), (9, 5, False)]
    columns = ("inspection_id", "sensor_id", "inspected_at", "faulty")
    rows = [
        dict(zip(columns, (n, *inspection), strict=True))
        for n, inspection in enumerate(inspections)
    ]
    readings = make_dataframe(
        spark, "sensor_readings", [reading(sensor, None) for sensor in (1, 2, 3, None)]
    )
    cutoff = datetime.fromtimestamp(100, UTC)
    scores = faults.score_faults(
        readings, make_dataframe(spark, "inspections", rows), cutoff
    )
    expected_labels = [(1, True, None), (2, None, False), (3, None, None)]
    assert collect_sorted_rows(scores) == [(*row, 2 / 3) for row in expected_labels]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def test_clusters_converge_near_best_of_random_restarts(spark, large_data):
    assert_converged_near_optimum(clusters.sensor_climate_clusters(spark, large_data))


def assert_converged_near_optimum(clustered_df: DataFrame) -> None:
    result = clustered_df.toPandas()
    means = result[["t_mean", "h_mean"]]
    groups = result.groupby("cluster_id")
    assert list(groups.sensor_id.min().sort_values().index) == list(range(6))
    expected_centroids = groups[["t_mean", "h_mean"]].transform("mean")
    np.testing.assert_allclose(result[["t_centre", "h_centre"]], expected_centroids)

    points = means / means.std(ddof=0)

    def compute_distances(labels) -> np.ndarray:
        return squared_distances(
            points.to_numpy(), points.groupby(labels).mean().to_numpy()
        )

    def compute_kmeans_cost(seed: int) -> float:
        initial_centroids = points.sample(6, random_state=seed).to_numpy()
        labels = squared_distances(points.to_numpy(), initial_centroids).argmin(axis=1)
        for _ in range(30):
            labels = compute_distances(labels).argmin(axis=1)
        return compute_distances(labels).min(axis=1).sum()

    distances = compute_distances(result.cluster_id)
    assert (distances.argmin(axis=1) == result.cluster_id).mean() >= 0.99
    assert distances[result.index, result.cluster_id].sum() < 1.05 * min(
        map(compute_kmeans_cost, range(30))
    )


@pytest.mark.parametrize(("climates", "expected"), [(1, 1), (4, 4), (6, 6), (9, 6)])
def test_no_empty_clusters_when_most_sensors_are_identical(spark, climates, expected):
    rows = [reading(sensor, None, 20, 50) for sensor in range(5_000)]
    rows += [reading(-i, None, 20 + i, 50) for i in range(1, climates)]
    result = clusters.cluster_by_climate(
        make_dataframe(spark, "sensor_readings", [*rows, reading(9, 1, 20)])
    )
    assert collect_sorted_rows(result.select("cluster_id").distinct()) == [
        (n,) for n in range(expected)
    ]


def test_only_persistent_level_or_noise_changes_are_detected(spark):
    rng = Random(4)
    level_and_noise = {
        1: lambda hour: (20, 1),
        2: lambda hour: (20 if hour < 30 else 26, 1),
        3: lambda hour: (30 if 20 <= hour < 24 else 20, 1),
        4: lambda hour: (20, 1 if hour < 12 else 4),
    }
    rows = [
        reading(sensor, ts, round(rng.gauss(*get_params(hour))), None)
        for sensor, get_params in level_and_noise.items()
        for hour in range(48)
        for ts in range(hour * HOUR, hour * HOUR + 300, 5)
    ]
    rows += [
        reading(1, 7 * HOUR, 2**31 - 1),
        reading(None, 0, 20),
        reading(1, None, 90),
    ]
    changes = regimes.detect_regime_changes(
        make_dataframe(spark, "sensor_readings", rows)
    )
    assert collect_sorted_rows(
        changes.select("sensor_id", "measure", "aspect", "changed_at")
    ) == [
        (2, "temperature", "level", 30 * HOUR),
        (4, "temperature", "noise", 12 * HOUR),
    ]


def test_detects_injected_step_changes_in_hourly_data_but_not_transients_or_drift(
    spark,
):
    rng = np.random.default_rng(5)
    hours = np.arange(1_000)
    rows = []
    injected = set()
    for sensor in range(250):
        scenario = sensor % 5
        change_hour = int(rng.integers(200, 600))
        revert_hour = change_hour + (30 if sensor % 2 else 300)
        shift = rng.choice([-1, 1]) * rng.uniform(4, 10)
        level = (
            shift
            * [
                hours >= change_hour,
                0,
                (change_hour <= hours) & (hours < revert_hour),
                hours / 1_000,
                0,
            ][scenario]
        )
        noise = np.where(hours >= change_hour, 2.0, 0.5) if scenario == 1 else 0.5
        values = (
            20 + level + np.sin(hours * np.pi / 12) / 2 + noise * rng.normal(size=1_000)
        )
        rows += (
            reading(sensor, hour * HOUR, value)
            for hour, value in enumerate(values.tolist())
        )
        if scenario < 2:
            injected.add((sensor, ("level", "noise")[scenario], change_hour))
    changes = regimes.detect_regime_changes(
        make_dataframe(spark, "sensor_history", rows)
    )
    detected = {
        (sensor, aspect): changed_at / HOUR
        for sensor, _, aspect, changed_at, *_ in collect_sorted_rows(changes)
    }
    true_positives = sum(
        abs(detected.get((sensor, aspect), -99) - hour) <= 24
        for sensor, aspect, hour in injected
    )
    assert (
        true_positives >= 0.95 * len(injected)
        and len(detected.keys() - {row[:2] for row in injected}) <= 1
    )


def test_shuffled_hours_yield_few_false_positives(spark, large_data):
    hourly_stats = regimes.compute_hourly_stats(
        read_table(spark, large_data, "sensor_history")
    )
    shuffled_time = timestamp_seconds(F.hash("sensor_id", "since"))
    assert (
        regimes.detect_changes_from_hourly_stats(
            hourly_stats.withColumn("since", shuffled_time)
        ).count()
        <= 4
    )
    assert regimes.detect_changes_from_hourly_stats(hourly_stats).count() > 200


def test_nearest_band_gap_is_exact_with_many_rules(spark):
    rng = Random(6)
    rules = [rule(n, (10 * n + rng.randrange(4), 10 * n + 5)) for n in range(200)]
    means = [(10 * n + 6 + 3 * rng.random(),) for n in range(200)]
    windows = spark.createDataFrame(means, "t_avg DOUBLE")
    windows = windows.selectExpr(
        "t_avg", "t_avg t_heading", "50D h_avg", "50D h_heading"
    )
    gaps = forecasts.with_band_gaps(
        windows, make_dataframe(spark, "alert_rules", rules)
    )
    bounds = [
        rule_row[f"temperature_{suffix}"]
        for rule_row in rules
        for suffix in ("min", "max")
    ]
    expected = [
        (mean, min(abs(mean - bound) for bound in bounds), None) for (mean,) in means
    ]
    assert_same_rows(
        collect_sorted_rows(gaps.select("t_avg", "t_gap", "h_gap")), expected
    )


@pytest.mark.parametrize(("n_examples", "expected"), [(20, 7.0), (1, 1.0), (0, 0.0)])
def test_ridge_regression_handles_small_and_empty_training_sets(
    spark, n_examples, expected
):
    features = {"x": col("id"), **{f"other_{n}": col("id") % n for n in (2, 3, 4, 5)}}
    df = spark.range(20).withColumns(features)
    prediction = fit_ridge_regression(
        df.where(col("id") < n_examples), [*features], 2 * col("x") + 1
    )
    assert df.where("id = 3").select(prediction).first()[0] == pytest.approx(
        expected, abs=0.1
    )


def test_clusters_converge_near_best_of_random_restarts_on_large_imbalanced_data(spark):
    rng = np.random.default_rng(7)
    cluster_sizes = [9_000, 6_000, 3_000, 1_500, 400, 80, 15, 5]
    centroids = rng.normal(size=(8, 2)) * 200 * np.arange(1, 9)[:, None]
    sensor_centroids = np.repeat(centroids, cluster_sizes, axis=0)
    climates = (
        (sensor_centroids + rng.normal(size=sensor_centroids.shape) * 60)
        .astype(int)
        .tolist()
    )
    rows = [reading(sensor, None, *climate) for sensor, climate in enumerate(climates)]
    readings = make_dataframe(spark, "sensor_readings", rows)
    assert_converged_near_optimum(clusters.cluster_by_climate(readings))
