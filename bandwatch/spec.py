"""Alert job configuration: measures, payload schema and windowing."""

from dataclasses import dataclass

from pyspark.sql.types import DataType, DecimalType, IntegerType


@dataclass(frozen=True)
class Measure:
    """A measured quantity and its associated column names."""

    name: str
    short: str

    def column(self, suffix: str) -> str:
        """Return the name of a column derived from this measure, such as ``t_sum``."""
        return f"{self.short}_{suffix}"

    @property
    def avg(self) -> str:
        return self.column("avg")

    @property
    def lower_bound(self) -> str:
        return f"{self.name}_min"

    @property
    def upper_bound(self) -> str:
        return f"{self.name}_max"


TEMPERATURE = Measure("temperature", "t")
HUMIDITY = Measure("humidity", "h")
MEASURES = (TEMPERATURE, HUMIDITY)


@dataclass(frozen=True)
class WindowShape:
    """Half-open windows of ``size`` seconds that start at every multiple of ``slide`` seconds."""

    size: int = 60
    slide: int = 30

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.size:
            raise ValueError(
                f"need 0 < slide <= size, got slide={self.slide}, size={self.size}"
            )


WINDOW = WindowShape()
WATERMARK_DELAY_SECONDS = 10
TRIGGER_SECONDS = 30


@dataclass(frozen=True)
class PayloadSchema:
    """The JSON fields of a reading, in addition to one field named after each measure.

    The sensor ID comes from the first of ``sensor_fields`` that holds a 32-bit integer. Despite its
    name, ``number_of_sensors`` is the ID of the sending sensor.
    """

    time_field: str = "timestamp"
    sensor_fields: tuple[str, ...] = ("number_of_sensors",)
    measure_type: DataType = IntegerType()


@dataclass(frozen=True)
class AlertSpec:
    """All settings, other than the rules, that determine which alerts a stream produces.

    A window closes once any reading's event time is ``delay_seconds`` past the window end.
    Published alerts include the sensor ID only if ``publish_sensor`` is set. They are keyed by a
    random UUID or, with ``repeatable_keys``, deterministically by sensor, window and code.

    All sensors share one watermark, so a single fast clock makes other sensors' readings late. If
    ``max_lead_seconds`` is set, event times further than that ahead of the broker timestamp are
    treated as null.
    """

    payload: PayloadSchema = PayloadSchema()
    measures: tuple[Measure, ...] = MEASURES
    window: WindowShape = WINDOW
    delay_seconds: int = WATERMARK_DELAY_SECONDS
    publish_sensor: bool = False
    repeatable_keys: bool = False
    max_lead_seconds: int | None = None

    def __post_init__(self) -> None:
        if self.delay_seconds < 0:
            raise ValueError(f"the delay cannot be negative, got {self.delay_seconds}")

    @property
    def payload_fields(self) -> list[str]:
        """The names of all JSON fields parsed from a reading."""
        measures = [measure.name for measure in self.measures]
        return [self.payload.time_field, *measures, *self.payload.sensor_fields]

    @property
    def alert_fields(self) -> tuple[str, ...]:
        """The names of the JSON fields of a published alert, in order."""
        sensor_fields = ["sensor_id"] if self.publish_sensor else []
        return (
            "window",
            *(measure.avg for measure in self.measures),
            "code",
            "message",
            *sensor_fields,
        )


DEFAULT_SPEC = AlertSpec()

# Alerts include the sensor ID and keep the same key when they are republished after a crash.
TRACEABLE_SPEC = AlertSpec(publish_sensor=True, repeatable_keys=True)

# Accepts measures below one billion with six decimal places, and the legacy sensor ID field.
FRACTIONAL_PAYLOAD = PayloadSchema(
    sensor_fields=("number_of_sensors", "sensor"), measure_type=DecimalType(16, 6)
)
