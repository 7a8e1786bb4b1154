"""Topics of keyed records, backed by Kafka or by a folder of Parquet files.

Both implementations return rows with ``RECORD_SCHEMA`` and accept rows with ``record_key`` and
``record_value`` columns, so jobs can use them interchangeably.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from bandwatch.sources.folders import stream_parquet

RECORD_SCHEMA = (
    "topic STRING, partition_id INT, record_offset BIGINT, record_key BINARY, "
    "record_value BINARY, broker_time TIMESTAMP, timestamp_type INT"
)
POSITION_COLUMNS = ("topic", "partition_id", "record_offset")

# Kafka's CreateTime timestamp type: the timestamp is set by the producer, not the broker.
_CREATE_TIME = 0

# Records are expensive to parse, so write small row groups that can be read in parallel.
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(4 * 2**20)}


class Topic(Protocol):
    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest available record."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records as a batch."""

    def sink(self, records: DataFrame) -> DataStreamWriter:
        """Return a streaming writer for ``records`` with at-least-once delivery."""

    def publish(self, records: DataFrame) -> None:
        """Append a batch of records."""


@dataclass(frozen=True)
class Broker:
    """Kafka connection settings. Authentication is skipped if no username is set."""

    servers: str
    username: str | None = None
    password: str = field(default="", repr=False)
    protocol: str = "SASL_PLAINTEXT"

    def options(self) -> dict[str, str]:
        options = {"kafka.bootstrap.servers": self.servers}
        if self.username is None:
            return options
        return options | {
            "kafka.security.protocol": self.protocol,
            "kafka.sasl.mechanism": "PLAIN",
            "kafka.sasl.jaas.config": (
                "org.apache.kafka.common.security.plain.PlainLoginModule required "
                f"username={_quote_jaas_value(self.username)} password={_quote_jaas_value(self.password)};"
            ),
        }


def _quote_jaas_value(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace('"', '\\"')
    return f'"{escaped}"'


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    By default, readers continue past expired offsets and split the input across all cores, since
    the topic may have few partitions. ``source_options``, such as ``maxOffsetsPerTrigger``, are
    passed through to the connector.
    """

    broker: Broker
    name: str
    fail_on_data_loss: bool = False
    source_options: Mapping[str, str] = field(default_factory=dict)

    def read_options(self) -> dict[str, str]:
        return {
            **self.broker.options(),
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": str(self.fail_on_data_loss).lower(),
            **self.source_options,
        }

    def write_options(self) -> dict[str, str]:
        return {**self.broker.options(), "topic": self.name}

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.readStream, spark.sparkContext.defaultParallelism)

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read, spark.sparkContext.defaultParallelism)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, min_partitions: int
    ) -> DataFrame:
        reader = reader.option("minPartitions", min_partitions)
        return from_kafka_columns(reader.load(format="kafka", **self.read_options()))

    def sink(self, records: DataFrame) -> DataStreamWriter:
        return (
            to_kafka_columns(records)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )

    def publish(self, records: DataFrame) -> None:
        to_kafka_columns(records).write.save(
            format="kafka", mode="append", **self.write_options()
        )


def from_kafka_columns(kafka_df: DataFrame) -> DataFrame:
    """Rename the columns of Spark's Kafka source to match ``RECORD_SCHEMA``."""
    return kafka_df.select(
        "topic",
        col("partition").alias("partition_id"),
        col("offset").alias("record_offset"),
        col("key").alias("record_key"),
        col("value").alias("record_value"),
        col("timestamp").alias("broker_time"),
        col("timestampType").alias("timestamp_type"),
    )


def to_kafka_columns(records: DataFrame) -> DataFrame:
    return records.select(
        col("record_key").cast("binary").alias("key"),
        col("record_value").cast("binary").alias("value"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for archived topics or for running without a broker.

    Written records have no partition or offset, since only a broker assigns those. Use either
    batch writes or a single streaming query per folder: once a stream has written to it, Spark
    reads only the files committed by that stream.
    """

    path: str
    source_options: Mapping[str, str] = field(default_factory=dict)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.path, RECORD_SCHEMA, **self.source_options)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(RECORD_SCHEMA).parquet(self.path)

    def sink(self, records: DataFrame) -> DataStreamWriter:
        writer = self._stamp(records).writeStream.format("parquet")
        return writer.options(path=self.path, **_SMALL_ROW_GROUP_OPTIONS)

    def publish(self, records: DataFrame) -> None:
        self._stamp(records).write.options(**_SMALL_ROW_GROUP_OPTIONS).mode(
            "append"
        ).parquet(self.path)

    def _stamp(self, records: DataFrame) -> DataFrame:
        return records.select(
            lit(self.path.rstrip("/").rpartition("/")[2]).alias("topic"),
            col("record_key").cast("binary"),
            col("record_value").cast("binary"),
            current_timestamp().alias("broker_time"),
            lit(_CREATE_TIME).alias("timestamp_type"),
        )
