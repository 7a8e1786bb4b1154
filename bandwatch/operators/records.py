"""Serialization and deserialization of readings and alerts as keyed JSON records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    inline,
    lit,
    sha2,
    struct,
    to_json,
    unhex,
    unix_seconds,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    VariantType,
)

from bandwatch.functions import parsing
from bandwatch.functions.times import shift_time
from bandwatch.sources.topics import POSITION_COLUMNS
from bandwatch.spec import DEFAULT_SPEC, AlertSpec

# Parse the message as a variant because StringType would coerce any JSON value to a string.
_ALERT_PAYLOAD_SCHEMA = (
    StructType()
    .add("window", StructType().add("start", StringType()).add("end", StringType()))
    .add("t_avg", DoubleType())
    .add("h_avg", DoubleType())
    .add("code", IntegerType())
    .add("message", VariantType())
    .add("sensor_id", LongType())
)


def records_as_text(records: DataFrame) -> DataFrame:
    """Decode each record's key and value as UTF-8 strings."""
    return records.withColumns(
        {
            name: parsing.decode_utf8(col(name))
            for name in ("record_key", "record_value")
        }
    )


def with_payload(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse the record value into ``payload``, which is null unless it is a UTF-8 JSON object."""
    fields = parsing.parse_json_fields(
        parsing.try_decode_utf8(col("record_value")), schema
    )
    payload = col("payload")
    parsed = records.withColumn("payload", fields)
    return parsed.withColumn("payload", when(parsing.is_json_object(payload), payload))


def _pushdown_barrier(**columns: Column) -> Column:
    """Wrap the columns in a single-row generator to block predicate pushdown on them.

    A pushed-down filter would repeat the JSON parsing for each field it references.
    """
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def reading_payload_schema(spec: AlertSpec = DEFAULT_SPEC) -> StructType:
    """Build the schema used to parse a reading's JSON payload.

    The timestamp is a variant because producers may quote it and it must keep full precision.
    Decimal measures are variants because Spark accepts quoted decimals, unlike other numeric types.
    """
    measure_type = spec.payload.measure_type
    parse_type = (
        VariantType() if isinstance(measure_type, DecimalType) else measure_type
    )
    schema = StructType().add(spec.payload.time_field, VariantType())
    for measure in spec.measures:
        schema.add(measure.name, parse_type)
    for name in spec.payload.sensor_fields:
        schema.add(name, IntegerType())
    return schema


def with_reading_fields(
    records: DataFrame, spec: AlertSpec = DEFAULT_SPEC
) -> DataFrame:
    """Add ``is_object`` and the payload's ``event_time``, measures and ``sensor_id``."""
    payload = col("payload")
    measure_type = spec.payload.measure_type
    measures = {measure.name: payload[measure.name] for measure in spec.measures}
    if isinstance(measure_type, DecimalType):
        measures = {
            n: parsing.decimal_from_variant(v, measure_type)
            for n, v in measures.items()
        }
    event_time = parsing.timestamp_from_epoch(col("epoch_seconds"))
    if spec.max_lead_seconds is not None:
        within_max_lead = event_time <= shift_time("broker_time", spec.max_lead_seconds)
        event_time = when(within_max_lead, event_time)
    fields = _pushdown_barrier(
        is_object=payload.isNotNull(),
        event_time=event_time,
        **measures,
        sensor_id=coalesce(*(payload[name] for name in spec.payload.sensor_fields)),
    )
    return (
        with_payload(records, reading_payload_schema(spec))
        .withColumn("stated_time", payload[spec.payload.time_field].try_cast("string"))
        .withColumn("epoch_seconds", parsing.parse_integer_part(col("stated_time")))
        .select(*records.columns, fields)
    )


def decode_readings(records: DataFrame, spec: AlertSpec = DEFAULT_SPEC) -> DataFrame:
    """Decode each record into a typed reading with broker metadata. Invalid fields are null."""
    return with_reading_fields(records, spec).select(reading_columns(spec))


def reading_columns(spec: AlertSpec = DEFAULT_SPEC) -> list[Column | str]:
    """Return the typed reading columns to select from :func:`with_reading_fields` output."""
    return [
        *POSITION_COLUMNS,
        parsing.decode_utf8(col("record_key")).alias("record_key"),
        "broker_time",
        "timestamp_type",
        "event_time",
        *(measure.name for measure in spec.measures),
        "sensor_id",
    ]


def encode_readings(readings: DataFrame, spec: AlertSpec = DEFAULT_SPEC) -> DataFrame:
    """Encode each reading as a record keyed by a random UUID, serialized as a JSON string."""
    epoch_seconds = expr("unix_micros(event_time) * 0.000001BD")
    payload = struct(
        epoch_seconds.alias(spec.payload.time_field),
        *(measure.name for measure in spec.measures),
        col("sensor_id").alias(spec.payload.sensor_fields[0]),
    )
    return readings.select(
        concat(lit('"'), random_key(), lit('"')).alias("record_key"),
        to_json(payload, {"ignoreNullFields": "false"}).alias("record_value"),
    )


def random_key() -> Column:
    """Generate a random UUID key. A redelivered batch gets different keys."""
    return expr("uuid()")


def repeatable_key() -> Column:
    """Build a ``sensor_id:window_start:code`` key so consumers can deduplicate redeliveries."""
    parts = (col("sensor_id"), unix_seconds("window_start"), col("code"))
    return concat_ws(":", *(coalesce(part.cast("string"), lit("")) for part in parts))


def alert_body(fields: Sequence[str] = DEFAULT_SPEC.alert_fields) -> Column:
    """Build a struct of the given alert fields, with start and end nested under ``window``."""
    window = struct(col("window_start").alias("start"), col("window_end").alias("end"))
    return struct(
        *(window.alias(name) if name == "window" else name for name in fields)
    )


def alert_to_json(fields: Sequence[str] = DEFAULT_SPEC.alert_fields) -> Column:
    """Serialize an alert as compact JSON with UTC timestamps, omitting null fields."""
    return to_json(alert_body(fields), {"timeZone": "UTC", "ignoreNullFields": "true"})


def encode_alerts(alerts: DataFrame, spec: AlertSpec = DEFAULT_SPEC) -> DataFrame:
    """Encode each alert as a keyed JSON record."""
    key = repeatable_key() if spec.repeatable_keys else random_key()
    value = alert_to_json(spec.alert_fields)
    return alerts.select(key.alias("record_key"), value.alias("record_value"))


def decode_alerts(records: DataFrame, spec: AlertSpec = DEFAULT_SPEC) -> DataFrame:
    """Add the parsed alert fields to each record. Missing or wrongly typed fields are null."""
    fields = _pushdown_barrier(
        window_start=parsing.parse_iso_timestamp(col("payload.window.start")),
        window_end=parsing.parse_iso_timestamp(col("payload.window.end")),
        t_avg=col("payload.t_avg"),
        h_avg=col("payload.h_avg"),
        code=col("payload.code"),
        message=parsing.string_from_variant(col("payload.message")),
        **({"sensor_id": col("payload.sensor_id")} if spec.publish_sensor else {}),
    )
    return with_payload(records, _ALERT_PAYLOAD_SCHEMA).select(*records.columns, fields)


def digest(data: Column | str) -> Column:
    """Return the binary SHA-256 digest, a fixed-size substitute for ``data`` in shuffles."""
    return unhex(sha2(data, 256))
