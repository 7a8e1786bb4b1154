"""Topic health reports: payload fields, throughput, offset gaps, duplicates and publish delay."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    from_json,
    lag,
    lead,
    lit,
    lower,
    octet_length,
    schema_of_variant,
    struct,
    substring_index,
    try_parse_json,
    when,
    zeroifnull,
)

from bandwatch.catalog import query
from bandwatch.functions.parsing import INTEGER_PATTERN, try_decode_utf8
from bandwatch.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    micros_between,
    seconds_between,
)
from bandwatch.operators.ordering import (
    number_rows_in_slices,
    number_rows,
    percentile_position,
)
from bandwatch.operators.records import decode_alerts, digest
from bandwatch.operators.skew import HotKeys
from bandwatch.sources.folders import snapshot
from bandwatch.sources.tables import read_table
from bandwatch.sources.topics import POSITION_COLUMNS
from bandwatch.spec import (
    DEFAULT_SPEC,
    WATERMARK_DELAY_SECONDS,
    TRIGGER_SECONDS,
    AlertSpec,
)

OFFSETS_PER_BLOCK = 100_000

# The watermark delay, plus one trigger to detect that a window has closed and one to emit it.
OVERDUE_SECONDS = WATERMARK_DELAY_SECONDS + 2 * TRIGGER_SECONDS

_PARTITION_KEY = ["origin", "topic", "partition_id"]


def profile_fields(records: DataFrame, spec: AlertSpec = DEFAULT_SPEC) -> DataFrame:
    """Count the top-level fields of JSON object payloads, by name and JSON type."""
    field_name = col("field_name")
    value = col("value")
    variant_type = col("kind")
    # Integers that overflow 64 bits parse as decimals or doubles, so check the raw text.
    is_oversized_integer = (F.abs(value.try_cast("double")) >= 2.0**63) & (
        from_json("text", "map<string, string>")[field_name].rlike(INTEGER_PATTERN)
    )
    json_type = (
        when(variant_type == "BIGINT", "integer")
        .when(variant_type == "VOID", "null")
        .when(
            variant_type.isin("BOOLEAN", "STRING", "ARRAY", "OBJECT"),
            lower(variant_type),
        )
        .when(is_oversized_integer, "integer")
        .otherwise("decimal")
    )
    fields = try_parse_json("text").try_cast("map<string, variant>")
    return (
        records.select(
            "broker_time", try_decode_utf8(col("record_value")).alias("text")
        )
        .select("*", explode(fields).alias("field_name", "value"))
        .withColumn("kind", substring_index(schema_of_variant(value), "<", 1))
        .groupBy(field_name, json_type.alias("json_type"))
        .agg(
            count("*").alias("n_records"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
        .withColumn("in_schema", field_name.isin(spec.payload_fields))
    )


def find_offset_gaps(
    records: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return the missing offset ranges between records, per ``origin``, topic and partition.

    A topic may have only a few partitions, so records are compared within offset blocks for
    parallelism. Only the first and last record of each block are compared across blocks.
    """
    offset = col("record_offset")
    blocks = records.select(
        *_PARTITION_KEY,
        floor(offset / block_size).alias("block"),
        struct(offset, "broker_time").alias("record"),
    )
    block_window = Window.partitionBy(*_PARTITION_KEY, "block").orderBy(
        "record.record_offset"
    )
    first_missing = col("before.record_offset") + 1
    last_missing = col("record.record_offset") - 1
    follows_gap = first_missing <= last_missing
    is_block_boundary = col("before").isNull() | col("is_last")
    gap_candidates = blocks.withColumns(
        {
            "before": lag("record").over(block_window),
            "is_last": lead("block").over(block_window).isNull(),
        }
    ).filter(is_block_boundary | follows_gap)

    interior_block = when(~is_block_boundary, col("block"))
    cross_block_window = Window.partitionBy(*_PARTITION_KEY, interior_block).orderBy(
        "record.record_offset"
    )
    return (
        gap_candidates.withColumn(
            "before", coalesce("before", lag("record").over(cross_block_window))
        )
        .filter(follows_gap)
        .select(
            *_PARTITION_KEY,
            first_missing.alias("first_missing"),
            last_missing.alias("last_missing"),
            (last_missing - first_missing + 1).alias("n_missing"),
            col("before.broker_time").alias("time_before"),
            col("record.broker_time").alias("time_after"),
        )
    )


def throughput(records: DataFrame) -> DataFrame:
    """Aggregate records, bytes and partition share per ``origin``, topic, partition and minute."""
    key_bytes, value_bytes = (
        zeroifnull(octet_length(name)).cast("long")
        for name in ("record_key", "record_value")
    )
    topic_window = Window.partitionBy("origin", "topic", "minute_start")
    return (
        records.groupBy(
            *_PARTITION_KEY, floor_time("broker_time", MINUTE).alias("minute_start")
        )
        .agg(
            count("*").alias("n_records"),
            F.sum(key_bytes + value_bytes).alias("n_bytes"),
            F.max(value_bytes).alias("max_value_bytes"),
        )
        .withColumn(
            "partition_share", col("n_records") / F.sum("n_records").over(topic_window)
        )
    )


def find_duplicate_values(records: DataFrame) -> DataFrame:
    """Return records that duplicate an earlier value on their topic, with its first position."""
    group_cols = ["topic", "value_digest"]
    order_cols = ["broker_time", "partition_id", "record_offset"]
    projection = ["topic", digest("record_value").alias("value_digest"), *order_cols]
    numbered = HotKeys(records, "record_value").route(
        records.dropna(subset="record_value"),
        lambda df: number_rows(df.select(projection), group_cols, order_cols),
        lambda df: number_rows_in_slices(df.select(projection), group_cols, order_cols),
    )
    return numbered.filter(col("position") > 1).select(
        *POSITION_COLUMNS,
        col("position").alias("copy_number"),
        col("first.partition_id").alias("first_partition_id"),
        col("first.record_offset").alias("first_offset"),
        micros_between("first.broker_time", "broker_time").alias("micros_after"),
    )


def publish_delays(
    records: DataFrame, overdue_seconds: int = OVERDUE_SECONDS
) -> DataFrame:
    """Compute exact percentiles of the delay from window end to alert, per hour of window end."""
    delay = col("delay")
    # A sort scans its input twice, and parsing costs far more than materializing three numbers.
    delays = snapshot(
        decode_alerts(records).select(
            floor_time("window_end", HOUR).alias("hour_start"),
            seconds_between("window_end", "broker_time").alias("delay"),
            "record_offset",
        )
    )

    def percentile(percent: int) -> Column:
        is_target_rank = col("position") == percentile_position(
            col("group_size"), percent
        )
        return F.max(when(is_target_rank, delay)).alias(f"p{percent}_seconds")

    return (
        number_rows_in_slices(
            delays.dropna(subset="delay"), ["hour_start"], ["delay", "record_offset"]
        )
        .groupBy("hour_start")
        .agg(
            count("*").alias("n_alerts"),
            percentile(50),
            percentile(99),
            F.max(delay).alias("max_seconds"),
            count_if(delay > overdue_seconds).alias("n_overdue"),
        )
    )


def _read_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    readings, alerts = (
        read_table(spark, data_dir, table).withColumn("origin", lit(table))
        for table in ("reading_records", "alert_records")
    )
    return readings.unionByName(alerts)


@query
def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types that producers send, with first and last seen times."""
    return profile_fields(read_table(spark, data_dir, "reading_records"))


@query
def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offset gaps in both topics: lost records that consumers skip silently."""
    return find_offset_gaps(_read_both_topics(spark, data_dir))


@query
def topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report records, bytes and partition balance per minute, for sizing the topics and the job."""
    return throughput(_read_both_topics(spark, data_dir))


@query
def alert_replay_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate alerts by value, since their record keys are random."""
    return find_duplicate_values(read_table(spark, data_dir, "alert_records"))


@query
def alert_publish_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay between a window's end and its alerts reaching the topic, per hour."""
    return publish_delays(read_table(spark, data_dir, "alert_records"))
