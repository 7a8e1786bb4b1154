"""Detection of step changes that persist to the end of a time series."""

from itertools import combinations
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Scale factors for Gaussian noise: IQR to standard deviation, median absolute first difference to
# standard deviation, and standard error of the mean to standard error of the median.
_PER_QUARTILE_RANGE = 0.7413
_PER_DIFFERENCE = 1.0484
_MEDIAN_ERROR = 1.2533

_WINDOW_BATCH_SIZE = 4_096


class ChangePoint(NamedTuple):
    at: int
    before: float
    after: float
    strength: float

    @property
    def size(self) -> float:
        return self.after - self.before


def find_persistent_change_points(
    values: np.ndarray,
    window_size: int,
    min_points: int,
    min_shift: float,
    min_strength: float,
) -> list[ChangePoint]:
    """Find step changes that are not reverted later and do not revert an earlier change.

    A step is a shift in the median between the ``window_size`` points on either side, which
    excludes slow drift. Its strength is that shift in standard errors.
    """
    steps = _find_abrupt_change_points(
        values, window_size, min_points, min_shift, min_strength
    )
    adjusted = values.copy()
    for onset, reversal in sorted(
        combinations(steps, 2), key=lambda pair: pair[1].at - pair[0].at
    ):
        cancels = (
            abs(onset.size + reversal.size)
            < max(abs(onset.size), abs(reversal.size)) / 3
        )
        if cancels and onset in steps and reversal in steps:
            steps = [step for step in steps if step not in (onset, reversal)]
            adjusted[onset.at : reversal.at] -= onset.size
    return [step for step in steps if _is_persistent(adjusted, step, window_size)]


def sliding_quartiles(values: np.ndarray, width: int, min_points: int) -> np.ndarray:
    """Compute quartiles of the finite values among the ``width`` points before each position.

    The result has one row per quartile and extends ``width`` positions past the end of the input.
    Windows with fewer than ``min_points`` finite values give NaN.
    """
    is_finite = np.isfinite(values)
    padding = np.full(width, np.inf)
    padded = np.concatenate([padding, np.where(is_finite, values, np.inf), padding[1:]])
    windows = sliding_window_view(padded, width)
    counts = _sliding_counts(is_finite, width)
    valid_indices = np.flatnonzero(counts >= max(min_points, 1))
    quartiles = np.full((3, len(windows)), np.nan)
    for start in range(0, len(valid_indices), _WINDOW_BATCH_SIZE):
        batch_indices = valid_indices[start : start + _WINDOW_BATCH_SIZE]
        ordered = windows[batch_indices]
        offsets = np.arange(len(batch_indices)) * width
        ordered.sort()
        ranks = np.outer([0.25, 0.5, 0.75], counts[batch_indices] - 1)
        low_ranks = ranks.astype(int)
        low = ordered.take(offsets + low_ranks)
        high = ordered.take(offsets + low_ranks + (ranks > low_ranks))
        batch_quartiles = low + (high - low) * (ranks - low_ranks)
        batch_quartiles[1] = (low[1] + high[1]) / 2
        quartiles[:, batch_indices] = batch_quartiles
    return quartiles


def _sliding_counts(mask: np.ndarray, width: int) -> np.ndarray:
    padding = np.zeros(width + 1, bool)
    cumulative_counts = np.concatenate([padding, mask, padding[2:]]).cumsum()
    return cumulative_counts[width:] - cumulative_counts[:-width]


def _find_abrupt_change_points(
    values: np.ndarray,
    window_size: int,
    min_points: int,
    min_shift: float,
    min_strength: float,
) -> list[ChangePoint]:
    # Put a lower bound on the spread so a few coincidentally similar points cannot inflate strength.
    abs_diffs = np.abs(np.diff(values))
    min_spread = max(
        _PER_DIFFERENCE * np.median(abs_diffs[~np.isnan(abs_diffs)]), min_shift / 10
    )

    # One position's leading window is a later position's trailing window, so one pass covers both.
    q1, median, q3 = sliding_quartiles(values, window_size, min_points)
    spread = np.fmax(_PER_QUARTILE_RANGE * (q3 - q1), min_spread)
    variance = (_MEDIAN_ERROR * spread) ** 2 / _sliding_counts(
        ~np.isnan(values), window_size
    ).clip(1)
    before = median[:-window_size]
    variance_before = variance[:-window_size]
    after = median[window_size:]
    variance_after = variance[window_size:]
    shifts = np.abs(after - before)
    strengths = shifts / np.sqrt(variance_before + variance_after)
    shifts[~((shifts >= min_shift) & (strengths >= min_strength))] = 0

    steps = []
    while shifts.any():
        peak = shifts.argmax()
        start = max(peak - window_size // 2, 0)
        levels = sorted([before[peak], after[peak]])
        centered = values[start : peak + window_size // 2].clip(*levels) - np.mean(
            levels
        )
        index = (
            start
            + 1
            + np.cumsum(centered * np.sign(after[peak] - before[peak])).argmin()
        )
        step = ChangePoint(int(index), before[peak], after[peak], strengths[peak])
        if not any(
            abs(s.at - index) < window_size // 2 and s.size * step.size > 0
            for s in steps
        ):
            steps.append(step)
        shifts[start : peak + window_size // 2 + 1] = 0
    return sorted(
        step for step in steps if min_points <= step.at <= len(values) - min_points
    )


def _is_persistent(values: np.ndarray, step: ChangePoint, window_size: int) -> bool:
    """Check that no rolling median nears the old level after the step or the new one before it."""

    def compute_rolling_medians(segment: np.ndarray) -> np.ndarray:
        width = min(window_size, len(segment)) // 2 + 1
        return sliding_quartiles(segment, width, width)[1]

    normalized = (values - step.before) / step.size
    before = compute_rolling_medians(normalized[: step.at])
    after = compute_rolling_medians(normalized[step.at :])
    return np.fmax.reduce(before) < 0.75 and np.fmin.reduce(after) > 0.25
