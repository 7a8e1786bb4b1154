"""Tests for options and data passed to Spark's Kafka connector. Hosts and credentials are fake."""

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from bandwatch.sources.topics import (
    RECORD_SCHEMA,
    Broker,
    FolderTopic,
    KafkaTopic,
    from_kafka_columns,
    to_kafka_columns,
)
from tests.comparing import collect_sorted_rows


def test_read_options_use_sasl_start_at_earliest_offset_and_tolerate_data_loss():
    broker = Broker("broker.example:9092", "user", 'a"b\\c')
    topic = KafkaTopic(broker, "readings", source_options={"maxOffsetsPerTrigger": "5"})
    assert topic.read_options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "kafka.security.protocol": "SASL_PLAINTEXT",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            "org.apache.kafka.common.security.plain.PlainLoginModule required "
            'username="user" password="a\\"b\\\\c";'
        ),
        "subscribe": "readings",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "5",
    }


def test_sasl_options_are_omitted_without_username():
    options = KafkaTopic(Broker("broker.example:9092"), "alerts").write_options()
    assert options == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "topic": "alerts",
    }


def test_repr_omits_password():
    assert "made-up" not in repr(
        KafkaTopic(Broker("broker.example", "user", "made-up"), "alerts")
    )


@pytest.fixture
def kafka_rows(spark):
    return spark.sql(
        "SELECT X'6b' key, X'ff' value, 'readings' topic, 1 partition, 9L offset, "
        "timestamp_seconds(600) timestamp, 0 timestampType"
    )


@pytest.fixture
def record_calls(monkeypatch):
    """Provide a helper that stubs Spark reader and writer methods and records their arguments."""

    def patch_methods(target_class: type, *methods: str, result=None) -> list[tuple]:
        def record_call(self, *args, **options):
            calls.append((*args, options))
            return self if result is None else result

        calls = []
        for method in methods:
            monkeypatch.setattr(target_class, method, record_call)
        return calls

    return patch_methods


@pytest.mark.parametrize(
    ("kind", "way"), [(DataStreamReader, "stream"), (DataFrameReader, "read")]
)
def test_topic_reads_use_kafka_connector(spark, kafka_rows, record_calls, kind, way):
    topic = KafkaTopic(Broker("broker.example:9092", "user", "made-up"), "readings")
    calls = record_calls(kind, "load", result=kafka_rows)
    assert collect_sorted_rows(getattr(topic, way)(spark)) == [
        ("readings", 1, 9, b"k", b"\xff", 600, 0)
    ]
    assert calls == [({"format": "kafka", **topic.read_options()},)]


def test_topic_writes_use_kafka_connector(spark, kafka_rows, record_calls):
    topic = KafkaTopic(Broker("broker.example:9092", "user", "made-up"), "alerts")
    calls = record_calls(DataFrameWriter, "save")
    topic.publish(from_kafka_columns(kafka_rows))
    assert calls == [({"format": "kafka", "mode": "append", **topic.write_options()},)]

    stream_df = (
        spark.readStream.format("rate")
        .load()
        .selectExpr("'k' record_key", "'v' record_value")
    )
    calls = record_calls(DataStreamWriter, "format", "options")
    assert topic.sink(stream_df)._df.dtypes == [("key", "binary"), ("value", "binary")]
    assert calls == [("kafka", {}), (topic.write_options(),)]


def test_kafka_column_conversion_round_trips(spark, kafka_rows):
    records_df = from_kafka_columns(kafka_rows)
    assert records_df.dtypes == spark.createDataFrame([], RECORD_SCHEMA).dtypes
    assert collect_sorted_rows(records_df) == [
        ("readings", 1, 9, b"k", b"\xff", 600, 0)
    ]
    assert to_kafka_columns(records_df).first().asDict() == {
        "key": b"k",
        "value": b"\xff",
    }


def test_folder_topic_appends_each_published_batch(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "alerts"))
    for value in ("", None):
        records_df = spark.createDataFrame(
            [("é", value)], "record_key STRING, record_value STRING"
        )
        topic.publish(records_df)
    stored_df = topic.read(spark).select("topic", "record_key", "record_value")
    assert collect_sorted_rows(stored_df) == [
        ("alerts", "é".encode(), None),
        ("alerts", "é".encode(), b""),
    ]
