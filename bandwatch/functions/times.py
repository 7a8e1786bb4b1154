"""Epoch-based timestamp arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def floor_time(time: Column | str, seconds: Column | int) -> Column:
    """Round ``time`` down to a multiple of ``seconds`` since the epoch."""
    epoch_seconds = unix_seconds(time)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def ceil_time(time: Column | str, seconds: int) -> Column:
    """Round ``time`` up to a multiple of ``seconds`` since the epoch."""
    micros = unix_micros(time)
    return timestamp_micros(micros + pmod(-micros, lit(seconds * MICROS_PER_SECOND)))


def shift_time(time: Column | str, seconds: Column | int) -> Column:
    """Add an integer number of seconds to ``time``."""
    return timestamp_micros(
        unix_micros(time) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def period_number(time: Column | str, seconds: int) -> Column:
    """Return the number of complete periods of the given length from the epoch to ``time``."""
    return floor(unix_seconds(time) / seconds)


def utc_date(time: Column | str) -> Column:
    return date_from_unix_date(period_number(time, DAY))


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND
