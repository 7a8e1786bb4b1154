"""Tests for the three window average implementations against a pure Python reference."""

from collections import defaultdict
from statistics import fmean

import pytest

from bandwatch.operators import windows
from bandwatch.spec import AlertSpec, WindowShape
from tests.building import make_dataframe
from tests.comparing import assert_same_rows, collect_sorted_rows

WINDOW_SHAPES = [
    WindowShape(60, 30),
    WindowShape(45, 45),
    WindowShape(70, 20),
    WindowShape(300, 10),
]
COLUMNS = ("sensor_id", "window_start", "t_avg", "h_avg")


def compute_expected_averages(rows: list[dict], shape: WindowShape) -> list[tuple]:
    rows_by_window = defaultdict(list)
    for row in rows:
        if (event_time := row["event_time"]) is not None:
            window_start = event_time // shape.slide * shape.slide
            while event_time < window_start + shape.size:
                rows_by_window[row["sensor_id"], window_start].append(row)
                window_start -= shape.slide

    def mean(group: list[dict], measure: str) -> float | None:
        values = [row[measure] for row in group if row[measure] is not None]
        return fmean(values) if values else None

    return [
        (*key, mean(group, "temperature"), mean(group, "humidity"))
        for key, group in rows_by_window.items()
    ]


@pytest.fixture(scope="module")
def rows(awkward_rows):
    return awkward_rows["sensor_readings"]


@pytest.fixture(scope="module")
def readings(spark, rows):
    return make_dataframe(spark, "sensor_readings", rows)


@pytest.mark.parametrize("shape", WINDOW_SHAPES, ids=str)
def test_window_averages(readings, rows, shape):
    result = windows.window_averages(readings, shape).select(*COLUMNS)
    assert_same_rows(
        collect_sorted_rows(result), compute_expected_averages(rows, shape)
    )


@pytest.mark.parametrize(
    "shape", [s for s in WINDOW_SHAPES if s.size % s.slide == 0], ids=str
)
def test_averages_from_running_totals(readings, rows, shape):
    result = windows.overlapping_window_averages(readings, shape).select(*COLUMNS)
    assert_same_rows(
        collect_sorted_rows(result), compute_expected_averages(rows, shape)
    )


def test_averages_for_multiple_window_shapes(readings, rows):
    expected = [
        (s.size, s.slide, *row)
        for s in WINDOW_SHAPES
        for row in compute_expected_averages(rows, s)
    ]
    assert_same_rows(
        collect_sorted_rows(windows.averages_for_shapes(readings, WINDOW_SHAPES)),
        expected,
    )


def test_invalid_settings_raise_value_error(readings):
    with pytest.raises(ValueError, match="slide"):
        WindowShape(size=30, slide=60)
    with pytest.raises(ValueError, match="delay"):
        AlertSpec(delay_seconds=-1)
    with pytest.raises(ValueError, match="multiple"):
        windows.overlapping_window_averages(readings, WindowShape(70, 20))
