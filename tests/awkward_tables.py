"""A small edge-case dataset with many nulls, duplicates, ties, extremes and boundary values.

All data is synthetic, including the deliberately corrupted payloads and rule files.
"""

import json
from datetime import UTC, datetime, timedelta, timezone
from fractions import Fraction
from random import Random

from tests.building import (
    INT_MAX,
    INT_MIN,
    OFF,
    make_bounds,
    payload,
    reading,
    record,
    rule,
)

HOUR, DAY = 3_600, 86_400
FIRST_DAY = int(datetime(2025, 10, 24, tzinfo=UTC).timestamp())
MICROSECOND = Fraction(1, 10**6)

HOT, STUCK, UNREGISTERED, SILENT = 7, 3, 99, 50
SENSORS = (-4, 0, 1, 2, STUCK, 5, HOT, UNREGISTERED, 2**40, 2**63 - 1)
_CLOCK_LAG_SECONDS = {0: 10, 5: 200}

# Sensor reporting runs that span an hour boundary, midnight and the model training cutoff.
_RUN_STARTS = [
    FIRST_DAY + offset
    for offset in (HOUR - 200, DAY - 150, 2 * DAY - 240, 2 * DAY + 700)
]

_RULES = [
    rule(101, humidity=(0, 40), message='dry, "very" dry'),
    rule(102, humidity=(60, 100), message="feucht – lüften\nbitte"),
    rule(102, humidity=(55, 70), rule_id=None, message=" damp "),
    rule(103, temperature=(-999, 30), message=None),
    rule(104, temperature=(40, 300), message=""),
    rule(104, temperature=(40, 300), message=""),
    rule(105, temperature=(38, 45), humidity=(58, 90), message="back\\slash 🌡"),
    rule(106, temperature=(50, 20), humidity=(None, 50)),
    rule(107),
    rule(-1, temperature=(1_000, INT_MAX), humidity=(INT_MIN, -5)),
    rule(None, temperature=(33, 36), rule_id=8),
    {},
]

_MALFORMED_VALUES = [
    None,
    "",
    "  ",
    "null",
    "17",
    '"text"',
    "[]",
    "{}",
    "not json",
    b"\xff\xfe{}",
    b'{"temperature": 41, "code": 1, "note": "\xc3"}',
]

_RULE_FILES = [
    "id,humidity_min,humidity_max,temperature_min,temperature_max,code,message\n"
    '1,0,40,-999,-999,101,"dry, too dry"\n2,-999,-999,39,300,104,hot\n2,-999,-999,39,300,104,hot\n',
    "message,code,id,temperature_max,temperature_min,humidity_max,humidity_min\r\n"
    " Kälte ,103, 4 ,30.5,-50,,\r\n\r\nshort,108\r\nlong,109,5,36,34.25,0,0,surplus\r\n",
    "code,id,humidity_min,humidity_max,temperature_min,temperature_max,message\n"
    '102,x,59,high,,,wet\n1.5,7,"60",100,NaN,1e2,\n102,8,+61,1e2,.5,5.,wet',
    "id,humidity_min,humidity_max,temperature_min,temperature_max,code,message",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    readings = _generate_readings(rng)
    effective_times = (FIRST_DAY + DAY, FIRST_DAY + DAY, FIRST_DAY + DAY + 1, None)
    links = [
        (1, 2),
        (2, 1),
        (2, STUCK),
        (5, 5),
        (0, None),
        (-4, 0),
        (2**40, 2**63 - 1),
        (1, 1234),
    ]
    return {
        "sensor_readings": readings,
        "reading_records": _assign_partitions_and_offsets(
            rng, _generate_reading_records(rng)
        ),
        "alert_records": _assign_partitions_and_offsets(
            rng, _generate_alert_records(rng)
        ),
        "alert_rules": _RULES,
        "rule_files": [
            {
                "file_id": file_id,
                "effective_from": effective_times[file_id],
                "csv_text": text,
            }
            for file_id, text in enumerate(_RULE_FILES)
        ],
        "rule_changes": _generate_rule_changes(rng),
        "sensors": _generate_sensors(),
        "sensor_links": [
            {"sensor_id": a, "neighbor_id": b}
            for a, b in links
            + [(HOT, neighbor) for neighbor in (1, 5, 5, UNREGISTERED, 2**40)]
        ],
        "inspections": [
            {
                "inspection_id": inspection_id,
                "sensor_id": rng.choice(SENSORS),
                "inspected_at": FIRST_DAY + rng.choice([4, 5, 5]) * DAY,
                "faulty": rng.choice([True, False, None]),
            }
            for inspection_id in range(25)
        ],
    }


def _generate_sensors() -> list[dict]:
    metadata = {
        -4: (None, None, None),
        0: (2, None, " ÄRA-1 "),
        2**40: (None, 20, "ära-1"),
        2**63 - 1: (2, 20, "Ära-1"),
        SILENT: (1, 10, ""),
    } | dict.fromkeys((1, 2, STUCK, 5, HOT), (1, 10, "tx"))
    columns = ("sensor_id", "building_id", "room_id", "device_model")
    return [
        dict(zip(columns, (sensor, *attrs), strict=True))
        for sensor, attrs in metadata.items()
    ]


def _generate_measures(rng: Random, baseline: tuple[int, int]) -> list[int | None]:
    edge_values = [None, None, None, 0, 100, 127, -999, INT_MIN, INT_MAX]
    return [
        (
            rng.choice(edge_values)
            if rng.random() < 0.03
            else value + rng.choice([-1, 0, 0, 0, 1])
        )
        for value in baseline
    ]


def _generate_sensor_run(
    rng: Random, sensor: int, start: int, duration_seconds: int
) -> list[dict]:
    intervals = (
        [0, MICROSECOND, 1, 2, 5]
        if sensor == HOT
        else [0, 5, 5, 10, 10, 10 - MICROSECOND]
    )
    gaps = [30, 31, 60, 60 + MICROSECOND, 300, 301]
    rows = []
    ts = start + rng.choice([0, 3])
    baseline = None
    while ts < start + duration_seconds:
        if baseline is None or rng.random() < 0.03:
            baseline = rng.choice([29, 30, 35, 35, 40, 43]), rng.choice(
                [40, 50, 50, 58, 61]
            )
        rows.append(
            reading(
                sensor,
                ts,
                *(baseline if sensor == STUCK else _generate_measures(rng, baseline)),
            )
        )
        ts += rng.choice(gaps if sensor != HOT and rng.random() < 0.04 else intervals)
    return rows


def _generate_readings(rng: Random) -> list[dict]:
    rows = [
        row
        for start in _RUN_STARTS
        for sensor in SENSORS
        for row in _generate_sensor_run(rng, sensor, start, 480)
    ]
    for row in rows:
        row["arrival_time"] += rng.choices(
            [0, 1, 10, 75, DAY, -25], [30, 30, 30, 5, 2, 1]
        )[0]
        row["arrival_time"] += _CLOCK_LAG_SECONDS.get(row["sensor_id"], 0)
    for sensor in (1, HOT):
        clock_reset_rows = _generate_sensor_run(rng, sensor, -100, 200)
        rows += [row | {"arrival_time": _RUN_STARTS[0]} for row in clock_reset_rows]
    for row in rng.sample(rows, 120):
        late_update = {"temperature": 44, "arrival_time": row["arrival_time"] + DAY}
        rows.append(
            row
            | rng.choice([{}, late_update, {"sensor_id": None}, {"event_time": None}])
        )
    ids = rng.sample(range(-len(rows), len(rows)), len(rows) - 2) + [
        -(2**63),
        2**63 - 1,
    ]
    rows = [
        row | {"reading_id": reading_id}
        for row, reading_id in zip(rows, ids, strict=True)
    ]
    rows += rng.choices(rows, k=80)
    rng.shuffle(rows)
    return rows


def _generate_reading_records(rng: Random) -> list[dict]:
    starts = [FIRST_DAY + hour * HOUR - 100 for hour in (1, 2)]
    rows = [
        row
        for start in starts
        for sensor in SENSORS
        for row in _generate_sensor_run(rng, sensor, start, 200)
    ]
    records = [record(value, at=starts[0]) for value in _MALFORMED_VALUES]
    for i, row in enumerate(rows):
        ts = float(row["event_time"])
        value = payload(row["sensor_id"], ts, row["temperature"], row["humidity"])
        if rng.random() < 0.3:
            value = _corrupt_payload(rng, value, _edge_case_reading_fields(ts))
        key = rng.choices([f'"key-{i}"', '"reused"', "", None], [30, 1, 1, 2])[0]
        records.append(
            record(value, key, ts + rng.choices([0, 2, 150, -11], [9, 9, 2, 1])[0])
        )
    return records + [
        row | {"record_key": b"retry"} for row in records[:30] for _ in range(2)
    ]


def _edge_case_reading_fields(ts: float) -> list[dict]:
    timestamps = [
        None,
        str(ts),
        ts * 1000,
        1e18,
        -1.5,
        -45,
        20,
        "NaN",
        "2025-10-24",
        True,
        [ts],
    ]
    numbers = [
        None,
        30.0,
        40.0000004,
        39.9999996,
        1e9,
        "41",
        "",
        2**31,
        True,
        [1],
        {"a": 1},
    ]
    return [
        *({"timestamp": value} for value in timestamps),
        *(
            {name: n}
            for name in ("temperature", "humidity", "number_of_sensors")
            for n in numbers
        ),
        {"number_of_sensors": None, "sensor": 2},
        {"temperature": None, "humidity": None, "Temperature": 45},
        {"extra": {"temperature": 45}, "größe": 10**25, "": -0.0},
    ]


def _corrupt_payload(rng: Random, value: str, edge_case_fields: list[dict]) -> str:
    if rng.random() < 0.1:
        return rng.choice(
            [value[:-1], value[: len(value) // 2], f"[{value}]", f" {value}\n"]
        )
    fields = list((json.loads(value) | rng.choice(edge_case_fields)).items())
    return json.dumps(dict(rng.sample(fields, len(fields))))


def _generate_alert_records(rng: Random) -> list[dict]:
    def format_iso(ts: int) -> str:
        tz = rng.choice([UTC, UTC, timezone(timedelta(hours=-3, minutes=-30))])
        text = datetime.fromtimestamp(ts, tz).isoformat(timespec="milliseconds")
        return text.replace("+00:00", "Z")

    edge_case_fields = [
        *(
            {"window": w}
            for w in (None, "soon", [], {"start": 5, "end": "2025-10-24T00:00:00"})
        ),
        *({"code": code} for code in (None, "101", 101.0, 2**31)),
        *({"t_avg": mean} for mean in (None, "41.0", 41, "NaN", [41])),
        *({"message": message} for message in (None, 5, {"a": 1}, 'a "b"\né')),
    ]
    records = [record(value, at=FIRST_DAY) for value in _MALFORMED_VALUES]
    for i in range(300):
        start = FIRST_DAY + DAY - 900 + 30 * rng.randrange(60)
        value = json.dumps(
            {
                "window": {"start": format_iso(start), "end": format_iso(start + 60)},
                "t_avg": rng.choice([29.5, 30.0, 40.0, 41.25]),
                "h_avg": rng.choice([39.0, 50.0, 60.0, 65.5]),
                "code": rng.choice([101, 102, 104, 107, 555]),
                "message": "check",
            }
        )
        if rng.random() < 0.3:
            value = _corrupt_payload(rng, value, edge_case_fields)
        delay = rng.choice([-5, 40, 41.5, 70, 70 + MICROSECOND, 3 * HOUR])
        records.append(record(value, f"key-{i}", start + 60 + delay))
    replays = rng.choices(records, k=40) + [records[-1]] * 150
    return records + [
        r | {"broker_time": r["broker_time"] + rng.randrange(3)} for r in replays
    ]


def _assign_partitions_and_offsets(rng: Random, records: list[dict]) -> list[dict]:
    """Assign records to topic partitions, with offset gaps and out-of-order timestamps."""
    offsets = {("main", 0): 99_950, ("main", 1): 0, ("Main", 0): 2**62}
    assigned_records = []
    for row in sorted(records, key=lambda row: row["broker_time"] + rng.randrange(5)):
        topic, partition = topic_partition = rng.choices(list(offsets), [6, 3, 1])[0]
        offsets[topic_partition] += rng.choices([1, 2, 250_000], [40, 2, 1])[0]
        assigned_records.append(
            row
            | {
                "topic": topic,
                "partition_id": partition,
                "record_offset": offsets[topic_partition],
            }
        )
    return assigned_records


def _generate_rule_changes(rng: Random) -> list[dict]:
    candidate_bounds = [OFF, OFF, (30, 40), (34, 60), (49, 51), (None, None), (45, 20)]
    changes = [
        {
            "change_id": change_id,
            "sensor_id": rng.choice([*SENSORS, HOT, HOT, HOT, SILENT, None]),
            "code": rng.choice([102, 103, 104, 900, None]),
            "valid_from": rng.choice(_RUN_STARTS) // 30 * 30
            + rng.choice([-DAY, 60, 60, 60 + MICROSECOND, 75]),
            "removed": rng.random() < 0.3,
            "message": rng.choice([None, "own rule"]),
        }
        | make_bounds(rng.choice(candidate_bounds), rng.choice(candidate_bounds))
        for change_id in range(-10, 150)
    ]
    return changes + rng.choices(changes, k=15)
