"""Parse untrusted text into typed values. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    from_json,
    json_object_keys,
    lit,
    make_valid_utf8,
    overlay,
    schema_of_variant,
    substring,
    substring_index,
    timestamp_seconds,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

_CORRUPT_RECORD_FIELD = "_text_that_does_not_fit"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_FIELD,
}


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def try_decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return try_validate_utf8(data.cast("string"))


def parse_json_fields(text: Column, schema: StructType) -> Column:
    """Parse a JSON object. Missing or mistyped fields become null without affecting the others."""
    parse_schema = StructType(
        [*schema.fields, StructField(_CORRUPT_RECORD_FIELD, StringType())]
    )
    return from_json(text, parse_schema, _STRICT_JSON_OPTIONS)


def is_json_object(fields: Column) -> Column:
    """Check whether a result of :func:`parse_json_fields` came from a well-formed JSON object.

    Spark flags both type mismatches and malformed JSON as corrupt. Only flagged records are
    parsed again to distinguish the two.
    """
    corrupt = fields[_CORRUPT_RECORD_FIELD]
    return fields.isNotNull() & (
        corrupt.isNull() | json_object_keys(corrupt).isNotNull()
    )


def parse_double(text: Column) -> Column:
    """Parse a decimal string as a double. Unlike a cast, this rejects ``NaN``, ``12d``, etc."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, data_type: str) -> Column:
    return when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))


def parse_integer_part(text: Column) -> Column:
    """Parse a decimal string as a long, truncating toward zero.

    Avoids doubles, which could round a value ending in ``.999999999`` up to the next integer.
    """
    integer_part = substring_index(text, ".", 1).try_cast("long")
    fallback = when(
        text.rlike(NUMBER_PATTERN), text.try_cast("decimal(38, 25)").try_cast("long")
    )
    return when(text.rlike(r"^\d+(\.\d*)?\z"), integer_part).otherwise(fallback)


def timestamp_from_epoch(seconds: Column) -> Column:
    """Convert integer epoch seconds to a timestamp, or null outside the years 1 to 9999.

    The range check also stops a value sent in milliseconds from pushing the watermark far ahead.
    """
    return timestamp_seconds(
        when(seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS), seconds)
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp. ``Z`` or an offset is required to make it unambiguous."""
    with_seconds = when(substring(text, 17, 1) == ":", text).otherwise(
        overlay(text, lit(":00"), 17, 0)
    )
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))


def string_from_variant(value: Column) -> Column:
    """Extract a JSON string from a variant, returning null for any other JSON type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def decimal_from_variant(value: Column, data_type: DecimalType) -> Column:
    """Extract an unquoted JSON number from a variant, rounded to the scale of ``data_type``.

    One digit of precision is reserved so that rounding up cannot overflow the type.
    """
    limit = 10 ** (data_type.precision - data_type.scale - 1)
    is_number = ~schema_of_variant(value).isin("STRING", "BOOLEAN")
    in_range = F.abs(value.try_cast("double")) < float(limit)
    return when(is_number & in_range, value.try_cast(data_type))
