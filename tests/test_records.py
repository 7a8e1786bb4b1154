"""Tests for record serialization and deserialization. The corrupted payloads are synthetic."""

import json
import math
import re
from datetime import UTC, datetime
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bandwatch.operators import records
from bandwatch.plans import steps
from bandwatch.plans.alerting import AlertPlan
from bandwatch.spec import FRACTIONAL_PAYLOAD, TRACEABLE_SPEC, AlertSpec
from bandwatch.streaming.endpoints import publish_readings
from tests.building import INT_MAX, INT_MIN, make_dataframe, reading, record, rule, sent
from tests.comparing import assert_same_rows, collect_sorted_rows

UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
NULL_READING = (None, None, None, None)


def decode_records(spark, rows, **spec_kwargs) -> list[tuple]:
    """Return the event time, temperature, humidity and sensor ID of each record, in offset order."""
    readings = records.decode_readings(
        make_dataframe(spark, "reading_records", rows), AlertSpec(**spec_kwargs)
    )
    values_df = readings.select(
        "record_offset", "event_time", "temperature", "humidity", "sensor_id"
    )
    return [row[1:] for row in collect_sorted_rows(values_df)]


def make_reading_record(time="600", temperature="30") -> dict:
    fields = f'"timestamp": {time}, "temperature": {temperature}'
    return record(f'{{{fields}, "humidity": 50, "number_of_sensors": 7}}')


def parse_json_object(value: bytes | None) -> dict | None:
    try:
        fields = json.loads((value or b"").decode())
    except ValueError:
        return None
    return fields if isinstance(fields, dict) else None


def as_integer(value: object) -> int | None:
    return value if type(value) is int and INT_MIN <= value <= INT_MAX else None


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def any_session(request, spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def test_timestamps_are_truncated_toward_zero_or_null_if_invalid(any_session):
    cases = {
        "1704067210.9": 1704067210,
        '"1704067210"': 1704067210,
        "1.70406721e9": 1704067210,
        "1761602429.999999999": 1761602429,
        '" 1.761602429999999999e9 "': 1761602429,
        "-1.5": -1,
        "253402300799.5": 253402300799,
        "253402300800": None,
        "-62135596800": -62135596800,
        "-62135596801": None,
        "1704067210900": None,
        "1e400": None,
        '"NaN"': None,
        '"12d"': None,
        '"2024-01-01T00:00:10Z"': None,
        '""': None,
        "true": None,
        "[600]": None,
    }
    result = decode_records(
        any_session, [make_reading_record(time=text) for text in cases]
    )
    assert result == [(event_time, 30, 50, 7) for event_time in cases.values()]


def test_measure_type_mismatch_does_not_affect_other_fields(any_session):
    invalid_values = [
        "30.0",
        "30.5",
        "3e1",
        '"30"',
        '""',
        "2147483648",
        "true",
        "[30]",
        '{"humidity":1}',
    ]
    result = decode_records(
        any_session, [make_reading_record(temperature=text) for text in invalid_values]
    )
    assert result == [(600, None, 50, 7)] * len(invalid_values)


def test_malformed_or_non_object_json_decodes_to_null_row(any_session):
    payload = make_reading_record()["record_value"]
    truncated = [payload[:length] for length in range(len(payload))]
    values = [
        None,
        b"null",
        b"5",
        b"[" + payload + b"]",
        payload.replace(b"hum", b"\xff"),
        *truncated,
    ]
    assert decode_records(any_session, map(record, values)) == [NULL_READING] * len(
        values
    )


def test_fields_are_parsed_after_large_values_and_by_exact_name_only(spark):
    fields = {
        "note": "é" * 100_000,
        "Temperature": 1,
        "inner": {"timestamp": 5},
        "humidity": 9,
    }
    assert decode_records(spark, [record(json.dumps(fields))]) == [
        (None, None, 9, None)
    ]


_JSON_VALUE_STRATEGY = st.recursive(
    st.none()
    | st.booleans()
    | st.integers(-(2**33), 2**33)
    | st.integers(-100, 100)
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('abc é"\\\n{}'),
    lambda children: st.lists(children, max_size=2)
    | st.dictionaries(st.just("humidity"), children),
    max_leaves=3,
)
_FIELD_NAMES = ("timestamp", "temperature", "humidity", "number_of_sensors", "other")


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.dictionaries(st.sampled_from(_FIELD_NAMES), _JSON_VALUE_STRATEGY),
        min_size=30,
        max_size=30,
    )
)
def test_decoding_matches_stdlib_json(spark, payloads):
    def get_expected_row(fields: dict) -> tuple:
        timestamp = fields.get("timestamp")
        is_valid_timestamp = (
            type(timestamp) in (int, float)
            and -62135596800 <= math.trunc(timestamp) <= 253402300799
        )
        integers = (as_integer(fields.get(name)) for name in _FIELD_NAMES[1:4])
        return (math.trunc(timestamp) if is_valid_timestamp else None, *integers)

    result = decode_records(spark, [record(json.dumps(fields)) for fields in payloads])
    assert result == list(map(get_expected_row, payloads))


def test_fractional_schema_accepts_unquoted_numbers_and_legacy_id_field(spark):
    measures = {
        "30.5": "30.5",
        "3e1": "30",
        "1.0000005": "1.000001",
        '"30"': None,
        "1e9": None,
    }
    rows = [make_reading_record(temperature=text) for text in measures]
    rows.append(record('{"number_of_sensors": "x", "sensor": 8}'))
    expected = [(600, text and Fraction(text), 50, 7) for text in measures.values()]
    assert decode_records(spark, rows, payload=FRACTIONAL_PAYLOAD) == [
        *expected,
        (None, None, None, 8),
    ]


def test_max_lead_nulls_event_times_too_far_ahead_of_broker_time(spark):
    rows = [sent(7, event_time, broker_time=600) for event_time in (10, 660, 661)]
    assert [row[0] for row in decode_records(spark, rows, max_lead_seconds=60)] == [
        10,
        660,
        None,
    ]


def test_key_decoding_preserves_quotes_and_replaces_invalid_bytes(spark):
    rows = [record("{}", key) for key in ('"k"', b"a\xffb", "", None)]
    readings = records.decode_readings(make_dataframe(spark, "reading_records", rows))
    keys = [
        key
        for _, key in collect_sorted_rows(
            readings.select("record_offset", "record_key")
        )
    ]
    assert keys == ['"k"', "a�b", "", None]


def test_record_texts_are_not_truncated(spark, awkward_data, awkward_rows):
    columns = ("record_key", "record_value")
    expected = [
        tuple(
            None if row[name] is None else row[name].decode(errors="replace")
            for name in columns
        )
        for row in awkward_rows["reading_records"]
    ]
    assert_same_rows(
        collect_sorted_rows(steps.record_texts(spark, awkward_data).select(*columns)),
        expected,
    )


def test_parsed_payloads_match_stdlib_json(spark, awkward_data, awkward_rows):
    payloads = [
        parse_json_object(row["record_value"])
        for row in awkward_rows["reading_records"]
    ]
    expected = [
        (
            fields is not None,
            *(as_integer((fields or {}).get(name)) for name in _FIELD_NAMES[1:4]),
        )
        for fields in payloads
    ]
    parsed_df = steps.parsed_payloads(spark, awkward_data).select(
        "is_object", *_FIELD_NAMES[1:4]
    )
    assert_same_rows(collect_sorted_rows(parsed_df), expected)


@pytest.mark.parametrize("query", [publish_readings, steps.outgoing_reading_records])
def test_reading_encoding_is_lossless(spark, awkward_data, awkward_rows, query):
    columns = ("event_time", "temperature", "humidity", "sensor_id")
    source_rows = [
        tuple(row[name] for name in columns) for row in awkward_rows["sensor_readings"]
    ]
    published_rows = collect_sorted_rows(query(spark, awkward_data))
    payloads = [json.loads(row[1], parse_float=Fraction) for row in published_rows]

    assert {tuple(fields) for fields in payloads} == {_FIELD_NAMES[:4]}
    assert_same_rows([tuple(fields.values()) for fields in payloads], source_rows)
    assert len(
        {key for key, *_ in published_rows if re.fullmatch(f'"{UUID_PATTERN}"', key)}
    ) == len(source_rows)
    if query is publish_readings:
        assert [row[2:] for row in published_rows] == [
            tuple(fields.values()) for fields in payloads
        ]


def make_alert_record(spark, spec, message) -> tuple[str, str]:
    readings = make_dataframe(spark, "sensor_readings", [reading(7, 1704067210, 43)])
    rules = make_dataframe(
        spark, "alert_rules", [rule(104, (40, 300), message=message)]
    )
    return max(
        collect_sorted_rows(AlertPlan(readings, rules, spec).records),
        key=lambda row: row[1],
    )


def test_alert_is_compact_json_in_utc_without_nulls_or_sensor_id(spark):
    key, value = make_alert_record(spark, AlertSpec(), 'zu "heiß" 🌡')
    assert re.fullmatch(UUID_PATTERN, key)
    assert value == (
        '{"window":{"start":"2024-01-01T00:00:00.000Z","end":"2024-01-01T00:01:00.000Z"},'
        '"t_avg":43.0,"code":104,"message":"zu \\"heiß\\" 🌡"}'
    )


def test_traceable_alert_includes_sensor_id_in_key_and_value(spark):
    key, value = make_alert_record(spark, TRACEABLE_SPEC, None)
    assert key == "7:1704067200:104"
    assert value.endswith('"t_avg":43.0,"code":104,"sensor_id":7}')


def test_alert_values_are_consistent_across_serialization_steps(spark, awkward_data):
    alerts = collect_sorted_rows(steps.batch_alerts(spark, awkward_data))

    def flatten_alert(sensor_id: int | None, text: str) -> tuple:
        fields = json.loads(text)
        window = (
            int(datetime.fromisoformat(bound).timestamp())
            for bound in fields["window"].values()
        )
        return (
            *window,
            sensor_id,
            *map(fields.get, ("t_avg", "h_avg", "code", "message")),
        )

    json_rows = collect_sorted_rows(steps.alert_texts(spark, awkward_data))
    assert_same_rows([flatten_alert(*row) for row in json_rows], alerts)

    bodies_df = steps.alert_bodies(spark, awkward_data)
    flattened_df = bodies_df.select("alert.window.*", "sensor_id", "alert.*").drop(
        "window"
    )
    assert_same_rows(collect_sorted_rows(flattened_df), alerts)

    output_records = collect_sorted_rows(
        steps.outgoing_alert_records(spark, awkward_data)
    )
    assert sorted(value for _, value in output_records) == sorted(
        text for _, text in json_rows
    )

    keys = collect_sorted_rows(steps.alert_keys(spark, awkward_data))
    assert len(
        {random_key for random_key, _ in keys if re.fullmatch(UUID_PATTERN, random_key)}
    ) == len(alerts)
    assert sorted(deterministic_key for _, deterministic_key in keys) == sorted(
        f"{sensor_id}:{start}:{code}".replace("None", "")
        for start, _, sensor_id, _, _, code, _ in alerts
    )


def test_published_alert_fields_are_decoded_independently(any_session):
    midnight = int(datetime(2025, 10, 21, tzinfo=UTC).timestamp())
    cases = {
        '{"window":{"start":"2025-10-21T00:00:00.5Z"},"t_avg":41}': (
            midnight + 0.5,
            41.0,
        ),
        '{"window":{"start":"2025-10-21T05:30+05:30"},"t_avg":"41"}': (midnight, None),
        '{"window":{"start":"2025-10-21T00:00:00"},"t_avg":1.5}': (None, 1.5),
        '{"window":{"start":"2025-02-30T00:00:00Z"},"t_avg":"NaN"}': (None, None),
        '{"window":"2025-10-21T00:00:00Z","t_avg":2.5}': (None, 2.5),
        '{"t_avg":2.5,"window":{"start":"2025-10-21T00:00:00Z"}': (None, None),
    }
    alerts = records.decode_alerts(
        make_dataframe(any_session, "alert_records", map(record, cases))
    )
    result = collect_sorted_rows(
        alerts.select("record_offset", "window_start", "t_avg")
    )
    assert [row[1:] for row in result] == list(cases.values())
