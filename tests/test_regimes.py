"""Tests for the correctness and query plan efficiency of regime change detection."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, median, stddev_samp

from bandwatch.functions.times import HOUR, MINUTE, period_number
from bandwatch.models import regimes
from bandwatch.operators import change_points, skew
from tests.building import make_dataframe, reading
from tests.comparing import assert_same_rows, get_executed_plan, collect_sorted_rows


def test_regime_detection_shuffles_once_without_object_hash_aggregate(spark):
    readings = make_dataframe(
        spark, "sensor_readings", [reading(1, hour * HOUR, 20) for hour in range(30)]
    )
    plan = get_executed_plan(regimes.detect_regime_changes(readings))
    assert plan.count("Exchange") == 1 and "ObjectHashAggregate" not in plan


@pytest.mark.parametrize("harmless_rows", [600, skew.HARMLESS_GROUP_ROWS])
def test_hourly_stats_are_medians_of_minute_stats(
    unmerged, awkward_rows, monkeypatch, harmless_rows
):
    monkeypatch.setattr(skew, "HARMLESS_GROUP_ROWS", harmless_rows)
    monkeypatch.setattr(skew, "shuffle_tasks", lambda _: 10_000)
    readings = make_dataframe(
        unmerged, "sensor_readings", awkward_rows["sensor_readings"]
    )
    expected = (
        readings.dropna(subset=["sensor_id", "event_time"])
        .groupBy("sensor_id", period_number("event_time", MINUTE))
        .agg(F.min("event_time"), avg("humidity"), stddev_samp("humidity"))
        .toDF("sensor_id", "minute", "since", "level", "noise")
        .groupBy("sensor_id", period_number("since", HOUR).alias("hour"))
        .agg(F.min("since"), median("level").alias("level"), median("noise"))
        .dropna(subset="level")
        .drop("hour")
    )
    hourly_stats = regimes.compute_hourly_stats(readings).where("measure = 'humidity'")
    assert_same_rows(
        collect_sorted_rows(hourly_stats.drop("measure", "least_change")),
        collect_sorted_rows(expected),
    )


@pytest.mark.parametrize(
    ("size", "width", "least"), [(5, 24, 12), (30, 96, 12), (9_000, 13, 13)]
)
def test_sliding_quartiles_match_pandas_rolling_quantiles(size, width, least):
    values = np.random.default_rng(size).normal(size=size).round(1)
    values[::50], values[3::70], values[4::90] = np.nan, np.inf, -np.inf
    padded = pd.Series(np.pad(values, (1, width - 1), constant_values=np.nan))
    windows = padded.rolling(width, min_periods=least)
    expected = [windows.quantile(0.25), windows.median(), windows.quantile(0.75)]
    np.testing.assert_array_equal(
        change_points.sliding_quartiles(values, width, least), expected
    )
