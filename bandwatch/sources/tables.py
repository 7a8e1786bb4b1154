"""Schemas and readers for the ``<table>.parquet`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from bandwatch.sources.folders import stream_parquet, new_working_folder
from bandwatch.sources.rule_files import write_rule_file
from bandwatch.sources.topics import RECORD_SCHEMA, FolderTopic

_BOUNDS_SCHEMA = (
    "humidity_min INT, humidity_max INT, temperature_min INT, temperature_max INT"
)

SCHEMAS = {
    "reading_records": RECORD_SCHEMA,
    "alert_records": RECORD_SCHEMA,
    "sensor_readings": (
        "reading_id BIGINT, sensor_id BIGINT, event_time TIMESTAMP, arrival_time TIMESTAMP, "
        "temperature INT, humidity INT"
    ),
    "sensor_history": "sensor_id BIGINT, event_time TIMESTAMP, temperature DOUBLE, humidity DOUBLE",
    "alert_rules": f"rule_id BIGINT, {_BOUNDS_SCHEMA}, code INT, message STRING",
    "rule_files": "file_id BIGINT, effective_from TIMESTAMP, csv_text STRING",
    "rule_changes": (
        "change_id BIGINT, sensor_id BIGINT, code INT, valid_from TIMESTAMP, removed BOOLEAN, "
        f"{_BOUNDS_SCHEMA}, message STRING"
    ),
    "sensors": "sensor_id BIGINT, building_id BIGINT, room_id BIGINT, device_model STRING",
    "sensor_links": "sensor_id BIGINT, neighbor_id BIGINT",
    "inspections": "inspection_id BIGINT, sensor_id BIGINT, inspected_at TIMESTAMP, faulty BOOLEAN",
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    if SCHEMAS[table] == RECORD_SCHEMA:
        return archived_topic(data_dir, table).read(spark)
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as a stream whose first micro-batch contains all existing rows."""
    if SCHEMAS[table] == RECORD_SCHEMA:
        return archived_topic(data_dir, table).stream(spark)
    return stream_parquet(spark, table_path(data_dir, table), SCHEMAS[table])


def archived_topic(data_dir: str, table: str) -> FolderTopic:
    """Return a topic backed by a table of archived raw records."""
    return FolderTopic(table_path(data_dir, table))


def export_rules(spark: SparkSession, data_dir: str) -> str:
    """Export the ``alert_rules`` table as a rule file for the alert job and return its path."""
    path = new_working_folder(spark, "rules")
    write_rule_file(read_table(spark, data_dir, "alert_rules"), path)
    return path
