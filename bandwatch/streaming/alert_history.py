"""Consumers of the alerts topic that maintain a typed history table and dashboard counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from bandwatch.catalog import query
from bandwatch.functions.parsing import decode_utf8
from bandwatch.functions.times import MINUTE, floor_time
from bandwatch.operators.records import decode_alerts, digest
from bandwatch.sources.stored import MergeTable, Partitioning, cached
from bandwatch.sources.tables import stream_table
from bandwatch.sources.topics import POSITION_COLUMNS
from bandwatch.spec import DEFAULT_SPEC, AlertSpec
from bandwatch.streaming.runner import JobFolders, StreamJob
from bandwatch.streaming.sinks import (
    BACKLOG_PARTITION_SECONDS,
    LIVE_PARTITION_SECONDS,
    append_job,
    batch_write_id,
    foreach_batch_sink,
)

COUNT_PERIOD_SECONDS = 10 * MINUTE

_COUNT_KEY = ["period_start", "code"]
_VALUE_KEY = [*_COUNT_KEY, "value_digest"]
_COUNTS_SCHEMA = (
    "period_start TIMESTAMP, code INT, n_records BIGINT, n_distinct BIGINT, "
    "last_published TIMESTAMP"
)


def alert_history(records: DataFrame, spec: AlertSpec = DEFAULT_SPEC) -> DataFrame:
    """Decode each alert record into a typed row, flagged ``usable`` if it has a window and a code.

    The result also includes ``sensor_id`` if ``spec.publish_sensor`` is set.
    """
    is_usable = (
        col("window_start").isNotNull()
        & col("window_end").isNotNull()
        & col("code").isNotNull()
    )
    return decode_alerts(records, spec).select(
        *POSITION_COLUMNS,
        "broker_time",
        decode_utf8(col("record_key")).alias("alert_key"),
        "window_start",
        "window_end",
        *(name for name in spec.alert_fields if name != "window"),
        is_usable.alias("usable"),
    )


def history_job(
    records: DataFrame, folders: JobFolders, spec: AlertSpec = DEFAULT_SPEC
) -> StreamJob:
    """Build a job that appends all decoded alerts to a table to keep them past topic retention."""
    return append_job(alert_history(records, spec), folders)


def alert_counts_job(
    records: DataFrame,
    folders: JobFolders,
    spec: AlertSpec = DEFAULT_SPEC,
    partition_seconds: int = LIVE_PARTITION_SECONDS,
) -> StreamJob:
    """Build a job that counts records and distinct values per code and ten-minute period.

    Replays can arrive at any time, so deduplication state can never expire. To avoid an unbounded
    state store, value digests are kept in a table, where each batch scans only the partitions it
    touches. Counts are committed before digests, so that a retried batch does not treat its own
    values as duplicates.
    """
    spark = records.sparkSession
    partitioning = Partitioning.by_period("period_start", partition_seconds)
    values = (
        decode_alerts(records, spec)
        .select(
            floor_time("window_start", COUNT_PERIOD_SECONDS).alias("period_start"),
            "code",
            digest("record_value").alias("value_digest"),
            "broker_time",
        )
        .dropna(subset=_COUNT_KEY)
    )
    digests_schema = values.select(_VALUE_KEY).schema
    counts_schema = StructType.fromDDL(_COUNTS_SCHEMA)
    digests_table = MergeTable(
        spark, f"{folders.progress}/tallies", digests_schema, partitioning, _VALUE_KEY
    )
    counts_table = MergeTable(
        spark, folders.output, counts_schema, partitioning, _COUNT_KEY
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        seen = digests_table.lookup(batch.select(_VALUE_KEY)).withColumn(
            "n_distinct", lit(0)
        )
        with cached(
            batch.join(seen, _VALUE_KEY, "left").fillna({"n_distinct": 1})
        ) as counts:
            counts_table.merge(counts, _merge_counts, batch_write_id(batch_id))
            digests_table.upsert(
                counts.filter(col("n_distinct") == 1), batch_write_id(batch_id)
            )

    sink = foreach_batch_sink(write_batch, counts_table.read, condense=_count_by_value)
    return StreamJob(values, sink, folders.progress, folders.output)


def _count_by_value(values: DataFrame) -> DataFrame:
    return values.groupBy(_VALUE_KEY).agg(
        count("*").alias("n_records"), F.max("broker_time").alias("last_published")
    )


def _merge_counts(stored: DataFrame, tallies: DataFrame) -> DataFrame:
    combined = stored.unionByName(tallies.select(stored.columns))
    return combined.groupBy(_COUNT_KEY).agg(
        F.sum("n_records").alias("n_records"),
        F.sum("n_distinct").alias("n_distinct"),
        F.max("last_published").alias("last_published"),
    )


@query
def alert_history_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the alerts topic into a history table that outlives the topic's retention."""
    records = stream_table(spark, data_dir, "alert_records")
    return history_job(records, JobFolders.fresh(spark, "history")).drained_result()


@query
def alert_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count published alerts per code and ten-minute period, with and without duplicates."""
    records = stream_table(spark, data_dir, "alert_records")
    folders = JobFolders.fresh(spark, "counts")
    job = alert_counts_job(
        records, folders, partition_seconds=BACKLOG_PARTITION_SECONDS
    )
    return job.drained_result()
