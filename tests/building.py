"""Test data builders. Rows are dicts with timestamps in epoch seconds; missing keys become null."""

import itertools
import json
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bandwatch.sources.tables import SCHEMAS, table_path

OFF = (-999, -999)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_id_counter = itertools.count(1)


def reading(sensor, at, temperature=None, humidity=None, **columns) -> dict:
    return {
        "reading_id": next(_id_counter),
        "sensor_id": sensor,
        "event_time": at,
        "arrival_time": at or 0,
        "temperature": temperature,
        "humidity": humidity,
    } | columns


def make_bounds(temperature=OFF, humidity=OFF) -> dict:
    column_names = (
        "temperature_min",
        "temperature_max",
        "humidity_min",
        "humidity_max",
    )
    return dict(zip(column_names, (*temperature, *humidity), strict=True))


def rule(code, temperature=OFF, humidity=OFF, **columns) -> dict:
    defaults = {"rule_id": code, "code": code, "message": f"rule {code}"}
    return defaults | make_bounds(temperature, humidity) | columns


def record(value, key=None, at=1, **columns) -> dict:
    """Build a Kafka record. The key and value may be bytes or strings."""
    key, value = (
        field.encode() if isinstance(field, str) else field for field in (key, value)
    )
    return {
        "topic": "topic",
        "partition_id": 0,
        "record_offset": next(_id_counter),
        "record_key": key,
        "record_value": value,
        "broker_time": at,
        "timestamp_type": 1,
    } | columns


def payload(sensor, at, temperature=None, humidity=None) -> str:
    fields = {"timestamp": at, "temperature": temperature, "humidity": humidity}
    return json.dumps(fields | {"number_of_sensors": sensor})


def sent(sensor, at, temperature=None, humidity=None, **columns) -> dict:
    """Build a Kafka record with a sensor reading as its JSON payload."""
    return record(payload(sensor, at, temperature, humidity), at=at) | columns


def make_arrow_table(table: str, rows: Iterable[dict]) -> pa.Table:
    rows, columns = list(rows), {}
    for name, dtype in map(str.split, SCHEMAS[table].split(",")):
        values = [row.get(name) for row in rows]
        if dtype == "TIMESTAMP":
            values = [None if ts is None else round(ts * 10**6) for ts in values]
        columns[name] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def make_dataframe(spark: SparkSession, table: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(folder: Path, **rows: Iterable[dict]) -> str:
    """Write every table to ``folder`` as Parquet. Tables not passed in are written empty."""
    for table in SCHEMAS:
        path = table_path(str(folder), table)
        pq.write_table(
            make_arrow_table(table, rows.get(table, [])), path, row_group_size=400
        )
    return str(folder)


class FileStreamSource:
    """A streaming source directory to which a test adds one Parquet file at a time."""

    def __init__(self, folder: Path, table: str) -> None:
        folder.mkdir(parents=True)
        self.path, self._table = str(folder), table

    def add(self, *rows: dict) -> None:
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        filename = f"{next(_id_counter)}.parquet"
        pq.write_table(make_arrow_table(self._table, rows), f"{self.path}/_{filename}")
        Path(self.path, f"_{filename}").rename(Path(self.path, filename))

    def stream(self, spark: SparkSession) -> DataFrame:
        return spark.readStream.schema(SCHEMAS[self._table]).parquet(self.path)
