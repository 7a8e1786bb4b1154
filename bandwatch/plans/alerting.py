"""Pipeline stages that transform raw records into keyed alerts."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from bandwatch.operators.records import decode_readings, encode_alerts
from bandwatch.operators.rules import RuleSet
from bandwatch.operators.windows import (
    filter_attributable,
    window_averages,
    with_watermark,
)
from bandwatch.spec import DEFAULT_SPEC, AlertSpec

STAGES = ("readings", "averages", "candidates", "alerts", "records")
ALERT_KEY = ("sensor_id", "window_start", "code")


class AlertPlan:
    """The ``STAGES`` of the alert job as lazily evaluated DataFrames.

    Batch input emits every window. Streaming input in append mode emits a window once the
    watermark passes its end, and drops any readings that arrive for it afterwards.
    """

    def __init__(
        self, readings: DataFrame, rules: DataFrame, spec: AlertSpec = DEFAULT_SPEC
    ) -> None:
        self.readings = readings
        self._rules = RuleSet(rules, spec.measures)
        self._spec = spec

    @classmethod
    def from_records(
        cls, records: DataFrame, rules: DataFrame, spec: AlertSpec = DEFAULT_SPEC
    ) -> "AlertPlan":
        """Build a plan from the raw records of a readings topic."""
        return cls(decode_readings(records, spec), rules, spec)

    def stage(self, name: str) -> DataFrame:
        if name not in STAGES:
            raise ValueError(f"unknown stage {name!r}; choose from {', '.join(STAGES)}")
        return getattr(self, name)

    @cached_property
    def averages(self) -> DataFrame:
        """Averages per sensor and window. Readings with a null ``sensor_id`` are grouped together."""
        watermarked = with_watermark(self.readings, self._spec.delay_seconds)
        return window_averages(watermarked, self._spec.window, self._spec.measures)

    @cached_property
    def candidates(self) -> DataFrame:
        """Window averages cross joined with all rules."""
        return self._rules.candidates(self.averages)

    @cached_property
    def matches(self) -> DataFrame:
        """Candidates whose rule matches, including the rule's ID and bounds."""
        return self._rules.matches(self.averages)

    @cached_property
    def alerts(self) -> DataFrame:
        """One row per window, sensor and matching rule, with the rule's code and message."""
        averages = (col(measure.avg).cast("double") for measure in self._spec.measures)
        return self.matches.select(
            "window_start", "window_end", "sensor_id", *averages, "code", "message"
        )

    @cached_property
    def records(self) -> DataFrame:
        """Alerts encoded as keyed JSON records, ready to publish to a topic."""
        return encode_alerts(self.alerts, self._spec)


def sensor_windows(readings: DataFrame, spec: AlertSpec = DEFAULT_SPEC) -> DataFrame:
    """Compute window averages for batch or streaming readings with a non-null ``sensor_id``."""
    watermarked = with_watermark(filter_attributable(readings), spec.delay_seconds)
    return window_averages(watermarked, spec.window, spec.measures)


def compute_alerts(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute one alert per sensor, window and matching code from stored readings, with averages."""
    return RuleSet(rules).alerts(sensor_windows(readings).drop("window_end"))
