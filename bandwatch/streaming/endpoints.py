"""The alert job's upstream readings producer and downstream alerts consumer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, timestamp_seconds

from bandwatch.catalog import query
from bandwatch.operators.records import decode_alerts, encode_readings, records_as_text
from bandwatch.sources.folders import new_working_folder
from bandwatch.sources.tables import archived_topic, export_rules, read_table
from bandwatch.sources.topics import FolderTopic, Topic
from bandwatch.spec import DEFAULT_SPEC, AlertSpec
from bandwatch.streaming.alerting import alert_job
from bandwatch.streaming.runner import JobFolders, StreamJob
from bandwatch.streaming.sinks import append_job

_LOSSLESS_PAYLOAD_SCHEMA = (
    "timestamp DECIMAL(19, 6), temperature INT, humidity INT, number_of_sensors BIGINT"
)


def send_readings(
    readings: DataFrame, topic: Topic, spec: AlertSpec = DEFAULT_SPEC
) -> None:
    """Publish each reading as a keyed JSON record in the sensors' payload format."""
    topic.publish(encode_readings(readings, spec))


def readback_job(spark: SparkSession, topic: Topic, folders: JobFolders) -> StreamJob:
    """Build a job that appends a topic's raw records to a table."""
    return append_job(topic.stream(spark), folders)


@query
def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all stored readings and return each published record with its parsed payload."""
    topic = FolderTopic(f"{new_working_folder(spark, 'producer')}/readings")
    send_readings(read_table(spark, data_dir, "sensor_readings"), topic)
    records = records_as_text(topic.read(spark))
    return records.withColumn(
        "sent", from_json("record_value", _LOSSLESS_PAYLOAD_SCHEMA)
    ).select(
        "record_key",
        "record_value",
        timestamp_seconds("sent.timestamp").alias("event_time"),
        "sent.temperature",
        "sent.humidity",
        col("sent.number_of_sensors").alias("sensor_id"),
    )


@query
def alert_topic_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from the alerts topic, tolerating offset gaps."""
    topic = archived_topic(data_dir, "alert_records")
    return readback_job(
        spark, topic, JobFolders.fresh(spark, "readback")
    ).drained_result()


@query
def readings_topic_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw records from the readings topic, starting at the earliest offset."""
    topic = archived_topic(data_dir, "reading_records")
    return readback_job(
        spark, topic, JobFolders.fresh(spark, "readback")
    ).drained_result()


@query
def readings_to_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run stored readings through the producer, alert job and consumer, and return the alerts."""
    base_dir = new_working_folder(spark, "chain")
    readings = FolderTopic(f"{base_dir}/readings")
    alerts = FolderTopic(f"{base_dir}/alerts")

    send_readings(read_table(spark, data_dir, "sensor_readings"), readings)
    alert_job(
        spark, readings, alerts, export_rules(spark, data_dir), f"{base_dir}/alerting"
    ).drain()
    received = readback_job(
        spark, alerts, JobFolders.under(f"{base_dir}/readback")
    ).drained_result()

    return decode_alerts(received).select(
        "window_start", "window_end", "t_avg", "h_avg", "code", "message"
    )
