"""Ingestion jobs for the readings topic: quarantine invalid records and deduplicate retries."""

from collections.abc import Iterator
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    greatest,
    isnull,
    lit,
    octet_length,
    struct,
    timestamp_millis,
    timestamp_seconds,
    when,
)

from bandwatch.catalog import query
from bandwatch.functions.times import DAY, shift_time
from bandwatch.operators.records import digest, reading_columns, with_reading_fields
from bandwatch.sources.stored import BatchTable, cached
from bandwatch.sources.tables import stream_table
from bandwatch.sources.topics import POSITION_COLUMNS
from bandwatch.spec import DEFAULT_SPEC, AlertSpec
from bandwatch.streaming.runner import (
    JobFolders,
    Sink,
    StreamJob,
    get_late_event_watermark,
)
from bandwatch.streaming.sinks import foreach_batch_sink


def rejection_reason(spec: AlertSpec = DEFAULT_SPEC) -> Column:
    """Return the reason a parsed record fails validation, or null if it is valid.

    Clock skew is limited because an event time that is ahead by more than the watermark delay
    would make all other sensors' readings late.
    """
    max_lead = (
        spec.delay_seconds if spec.max_lead_seconds is None else spec.max_lead_seconds
    )
    return (
        when(col("record_value").isNull(), "no_value")
        .when(~col("is_object"), "not_object")
        .when(col("event_time").isNull(), "no_time")
        .when(col("sensor_id").isNull(), "no_sensor")
        .when(coalesce("temperature", "humidity").isNull(), "no_measure")
        .when(col("event_time") > shift_time("broker_time", max_lead), "clock_ahead")
        .when(~col("humidity").between(0, 100), "humidity_range")
    )


def quarantine_job(
    records: DataFrame, folders: JobFolders, spec: AlertSpec = DEFAULT_SPEC
) -> StreamJob:
    """Write each record once: parsed to ``accepted``, or raw with a reason to ``quarantine``.

    The job's result is the quarantine table.
    """
    is_rejected = col("reason").isNotNull()
    validated = (
        with_reading_fields(records, replace(spec, max_lead_seconds=None))
        .withColumn("reason", rejection_reason(spec))
        .select(
            when(~is_rejected, struct(*reading_columns(spec))).alias("accepted"),
            when(is_rejected, struct(*records.columns, "reason")).alias("quarantine"),
        )
    )
    tables = {
        field.name: BatchTable(
            records.sparkSession, f"{folders.output}/{field.name}", field.dataType
        )
        for field in validated.schema
    }

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        for name, table in tables.items():
            table.append(
                batch.filter(col(name).isNotNull()).select(f"{name}.*"), batch_id
            )

    sink = foreach_batch_sink(write_batch, tables["quarantine"].read)
    return StreamJob(validated, sink, folders.progress, folders.output)


def dedup_job(
    records: DataFrame,
    folders: JobFolders,
    spec: AlertSpec = DEFAULT_SPEC,
    memory_seconds: int = DAY,
) -> StreamJob:
    """Write a topic's readings, deduplicating producer retries.

    A retry has the same key and value as the original and is detected until the topic's broker
    time is ``memory_seconds`` past the original. This bounds the state without losing data: late
    records and records with a null key bypass the state store through a second read of the batch.
    """
    spark = records.sparkSession
    # Spark's initial watermark is the epoch, so records at or before it would be treated as late.
    seen_at = greatest("broker_time", timestamp_seconds(lit(1)))
    records = records.withColumn("seen_at", seen_at)
    deduplicated = (
        _deduplicate_map_side(_with_dedup_key(records, spec), "identity")
        .withWatermark("seen_at", f"{memory_seconds + 1} seconds")
        # Otherwise Spark would retain each key for an additional delay past the watermark.
        .withMetadata("seen_at", {"spark.watermarkDelayMs": 0})
        .dropDuplicatesWithinWatermark(["identity"])
        .select(when(col("identity").isNotNull(), col("reading")).alias("reading"))
    )
    table = BatchTable(spark, folders.output, deduplicated.schema["reading"].dataType)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        watermark = timestamp_millis(
            lit(get_late_event_watermark(spark, folders.progress, batch_id))
        )
        is_tracked = col("record.record_key").isNotNull() & (
            col("record.seen_at") > watermark
        )
        df = batch.filter(~is_tracked)
        if batch_id == 0 and not table.has(batch_id):
            # The first batch may hold the entire backlog, and has no watermark to make rows late.
            table.append(
                _extract_deduplicated_readings(df, spec, may_be_old=False), batch_id
            )
            return
        with cached(df):
            # The count also commits the state when an earlier attempt already wrote this batch.
            if df.count():
                table.append(
                    _extract_deduplicated_readings(df, spec, may_be_old=True), batch_id
                )

    raw = records.select(struct("*").alias("record"))
    sink = Sink(lambda stream: stream.writeStream.foreachBatch(write_batch), table.read)
    combined = deduplicated.unionByName(raw, allowMissingColumns=True)
    return StreamJob(
        combined, sink, folders.progress, folders.output, bypasses_state=True
    )


def _extract_deduplicated_readings(
    df: DataFrame, spec: AlertSpec, may_be_old: bool
) -> DataFrame:
    """Combine deduplicated readings with those parsed from records that bypassed the state store.

    Only late records can still be duplicates. If ``may_be_old`` is false, ``df`` is scanned once.
    """
    if not may_be_old:
        records = df.dropna(how="all").select(
            "record.*", col("reading").alias("passed")
        )
        reading = coalesce("passed", "reading").alias("reading")
        return (
            _with_dedup_key(records, spec, "passed").select(reading).select("reading.*")
        )
    bypassed = _with_dedup_key(df.dropna(subset="record").select("record.*"), spec)
    late_records = bypassed.dropna(subset="identity").dropDuplicates(["identity"])
    bypassed = bypassed.filter(isnull("identity")).unionByName(late_records)
    return (
        df.dropna(subset="reading")
        .select("reading.*")
        .union(bypassed.select("reading.*"))
    )


def _with_dedup_key(
    records: DataFrame, spec: AlertSpec, *passthrough: str
) -> DataFrame:
    """Parse each record into ``reading`` and hash its key and value into ``identity``.

    ``identity`` is null if the key is null. ``seen_at`` and the ``passthrough`` columns are kept.
    """
    # The length prefix marks where the key ends and distinguishes a null value from an empty one.
    lengths = concat_ws(
        ":", *map(octet_length, ("record_key", "record_value")), lit(";")
    )
    value = coalesce("record_value", lit(b""))
    dedup_key = digest(concat(lengths.cast("binary"), "record_key", value)).alias(
        "identity"
    )
    fields = (
        "record_key",
        "event_time",
        *(measure.name for measure in spec.measures),
        "sensor_id",
    )
    parsed = with_reading_fields(records, spec)
    readings = parsed.select(dedup_key, "seen_at", *passthrough, *reading_columns(spec))
    return readings.select(
        "identity", "seen_at", *passthrough, struct(*fields).alias("reading")
    )


def _deduplicate_map_side(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch, before the shuffle.

    Streaming deduplication has no map-side step of its own, so without this a producer stuck in a
    retry loop would send all of its records to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)


@query
def reading_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined records with their rejection reasons."""
    records = stream_table(spark, data_dir, "reading_records")
    quarantine = quarantine_job(
        records, JobFolders.fresh(spark, "quarantine")
    ).drained_result()
    return quarantine.select(*POSITION_COLUMNS, "broker_time", "reason")


@query
def readings_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings after deduplicating producer retries."""
    records = stream_table(spark, data_dir, "reading_records")
    return dedup_job(records, JobFolders.fresh(spark, "dedup")).drained_result()
