"""Mean and variance of integers, computed from exact power sums to avoid rounding error."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import shiftright, sqrt, zeroifnull

MOMENT_TERMS = ("count", "total", "squares_high", "squares_low")

_LOW_BITS = 31


def to_wide_decimal(value: Column) -> Column:
    """Cast an integer to a 38-digit decimal, for sums and products that would overflow 64 bits."""
    return value.cast("decimal(38,0)")


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that checks whether a column has more than one distinct value.

    Variance is unreliable here: merging partial aggregates of equal values can leave it above 0.
    """
    return F.min(column) < F.max(column)


def moment_terms(value: Column) -> dict[str, Column]:
    """Return a 32-bit integer's contribution to each of the ``MOMENT_TERMS`` (zero for null).

    The square is split into high and low bits, which can be summed as 64-bit integers. That is
    several times faster than summing decimals.
    """
    as_long = zeroifnull(value.cast("long"))
    square = as_long * as_long
    halves = (shiftright(square, _LOW_BITS), square.bitwiseAND(2**_LOW_BITS - 1))
    return dict(
        zip(
            MOMENT_TERMS,
            (value.isNotNull().cast("long"), as_long, *halves),
            strict=True,
        )
    )


@dataclass(frozen=True, eq=False)
class Moments:
    """Sums of :func:`moment_terms` over a group of integers."""

    count: Column
    total: Column
    squares_high: Column
    squares_low: Column

    @property
    def mean(self) -> Column:
        return self.total.cast("double") / self.count

    @property
    def scaled_variance(self) -> Column:
        """The population variance times the squared count. The result is always an integer."""
        sum_squares = (
            to_wide_decimal(self.squares_high) * 2**_LOW_BITS + self.squares_low
        )
        return sum_squares * self.count - to_wide_decimal(self.total) * self.total

    @property
    def stddev(self) -> Column:
        return sqrt(self.scaled_variance.cast("double")) / self.count

    def is_far(self, value: Column, n_stddevs: int) -> Column:
        """Check whether ``value`` is more than ``n_stddevs`` standard deviations from the mean."""
        scaled_distance = to_wide_decimal(value) * self.count - self.total
        is_outlier = (
            scaled_distance * scaled_distance > self.scaled_variance * n_stddevs**2
        )
        return self._may_be_far(value, n_stddevs) & is_outlier

    def _may_be_far(self, value: Column, n_stddevs: int) -> Column:
        """Prefilter with doubles so most values skip decimal math. May give false positives."""
        total = self.total.cast("double")
        sum_squares = self.squares_high * 2.0**_LOW_BITS + self.squares_low
        distance = (value.cast("double") * self.count - total) / n_stddevs
        return distance * distance + total * total >= sum_squares * self.count * (
            1 - 1e-9
        )
