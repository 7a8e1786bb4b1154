"""Reports on sensor faults that band rules cannot detect."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, struct, when

from bandwatch.catalog import query
from bandwatch.functions.moments import to_wide_decimal
from bandwatch.functions.times import MINUTE, period_number, seconds_between, shift_time
from bandwatch.operators.joins import join_lookup
from bandwatch.operators.ordering import (
    number_rows_in_slices,
    number_rows,
    assign_run_ids,
    equals_previous,
    range_partition_and_sort,
)
from bandwatch.operators.skew import HotKeys
from bandwatch.operators.windows import (
    WINDOW_KEY,
    aggregate_windows,
    filter_attributable,
    mean_of_totals,
    total_aggregates,
)
from bandwatch.sources.tables import read_table, read_tables
from bandwatch.spec import TEMPERATURE

MIN_STUCK_READINGS = 10
STUCK_GAP_SECONDS = 60
ROOM_TOLERANCE_DEGREES = 3

_MEASURE_COLUMNS = ["temperature", "humidity"]
_ROOM_WINDOW_KEY = ["room_id", "window_start"]
_MEAN_COLUMNS = ["t_avg", "t_sum", "t_count"]


def _is_median_position(position: Column, group_size: Column) -> Column:
    """Return whether the 1-based ``position`` is one of the one or two that define the median."""
    return (position * 2).between(group_size, group_size + 2)


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate readings, adding ``lag``, data quality flags and the source row ``count``."""
    lag = seconds_between("event_time", "arrival_time").alias("lag")
    is_incomplete = (col("temperature").isNull() | col("humidity").isNull()).alias(
        "incomplete"
    )
    deduplicated = readings.groupBy(
        "reading_id", "sensor_id", "arrival_time", lag, is_incomplete
    ).count()
    return deduplicated.withColumn("untimed", col("lag").isNull())


def summarise_sensor_health(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return each sensor's status, data quality counts, last arrival time and median lag."""
    partition_cols = ["sensor_id", "untimed"]
    order_cols = ["lag", "reading_id"]
    hot_keys = HotKeys(readings, "sensor_id")
    ranked = hot_keys.route(
        readings.filter(col("sensor_id").isNotNull()),
        lambda df: number_rows(
            _deduplicate_readings(hot_keys.shuffle(df, "sensor_id")),
            partition_cols,
            order_cols,
        ),
        lambda df: number_rows_in_slices(
            _deduplicate_readings(df), partition_cols, order_cols
        ),
    )
    count_aggs = {
        "n_readings": count("*"),
        "n_copies": F.sum(col("count") - 1),
        "n_untimed": count_if("untimed"),
        "n_incomplete": count_if("incomplete"),
    }
    middle_lag = when(
        _is_median_position(col("position"), col("group_size")), col("lag")
    )
    sensor_stats = ranked.groupBy("sensor_id").agg(
        *(expr.alias(name) for name, expr in count_aggs.items()),
        F.max("arrival_time").alias("last_arrival"),
        avg(middle_lag).alias("median_lag_seconds"),
    )
    status = (
        when(col("n_readings").isNull(), "silent")
        .when(col("registered"), "reporting")
        .otherwise("unregistered")
    )
    return (
        sensors.select("sensor_id", lit(True).alias("registered"))
        .join(sensor_stats, "sensor_id", "full")
        .select("sensor_id", status.alias("status"), *sensor_stats.columns[1:])
        .fillna(0, list(count_aggs))
    )


def find_stuck_runs(
    readings: DataFrame,
    min_readings: int = MIN_STUCK_READINGS,
    gap_seconds: int = STUCK_GAP_SECONDS,
    block_seconds: int = MINUTE,
) -> DataFrame:
    """Find runs in which a sensor repeats both measures with no gap longer than ``gap_seconds``.

    Run segments are first found within short time blocks, or within range partitions for hot
    sensors. Only the first and last segment of a block can continue into another block, so only
    those are then sorted and merged per sensor.
    """
    order_cols = ["sensor_id", "event_time", "reading_id"]
    time_block = period_number("event_time", block_seconds)
    meets_min_length = col("n_readings") >= min_readings
    complete_readings = readings.select(*order_cols, *_MEASURE_COLUMNS).dropna()
    hot_keys = HotKeys(complete_readings, "sensor_id", time_block)

    def find_segments(df: DataFrame, block: Column) -> DataFrame:
        partitioned = hot_keys.shuffle(
            df.withColumn("block", block), "sensor_id", "block"
        )
        return _find_segments_in_blocks(partitioned, gap_seconds)

    segments = hot_keys.route(
        complete_readings,
        lambda df: find_segments(df, time_block),
        lambda df: find_segments(
            range_partition_and_sort(df.distinct(), order_cols), col("slice")
        ),
    )
    candidates = segments.filter(col("inner_id").isNull() | meets_min_length)
    return (
        _merge_segments(
            hot_keys.shuffle(candidates, "sensor_id", "inner_id"),
            "inner_id",
            gap_seconds,
        )
        .filter(meets_min_length)
        .select(
            "sensor_id",
            "first_reading_id",
            "first_time",
            "last_time",
            "n_readings",
            *_MEASURE_COLUMNS,
        )
    )


def _segment_window_spec(partition_col: str) -> WindowSpec:
    return Window.partitionBy("sensor_id", partition_col).orderBy(
        "first_time", "first_reading_id"
    )


def _find_segments_in_blocks(readings: DataFrame, gap_seconds: int) -> DataFrame:
    """Find the run segments in each block, setting ``inner_id`` on all but the first and last."""
    is_duplicate = equals_previous("first_reading_id", _segment_window_spec("block"))
    single_row_segments = readings.select(
        "sensor_id",
        "block",
        col("reading_id").alias("first_reading_id"),
        col("event_time").alias("first_time"),
        col("event_time").alias("last_time"),
        lit(True).alias("adjoins_previous"),
        *_MEASURE_COLUMNS,
    ).withColumn("n_readings", (~is_duplicate).cast("int"))
    run_id = col("stretch")
    last_run_id = F.max(run_id).over(Window.partitionBy("sensor_id", "block"))
    inner_id = when((run_id > 1) & (run_id < last_run_id), col("first_reading_id"))
    segments = _merge_segments(single_row_segments, "block", gap_seconds)
    return segments.withColumns({"inner_id": inner_id, "adjoins_previous": run_id == 1})


def _merge_segments(
    segments: DataFrame, partition_col: str, gap_seconds: int
) -> DataFrame:
    """Merge consecutive segments of the same run, per sensor and ``partition_col``."""
    window_spec = _segment_window_spec(partition_col)
    continues_run = (
        col("adjoins_previous")
        & (
            struct(_MEASURE_COLUMNS)
            == F.lag(struct(_MEASURE_COLUMNS)).over(window_spec)
        )
        & (
            col("first_time")
            <= shift_time(F.lag("last_time").over(window_spec), gap_seconds)
        )
    )
    return (
        assign_run_ids(segments, window_spec, continues_run)
        .groupBy("sensor_id", partition_col, "stretch", *_MEASURE_COLUMNS)
        .agg(
            F.min(when(col("starts_stretch"), col("first_reading_id"))).alias(
                "first_id"
            ),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("n_readings").alias("n_readings"),
        )
        .withColumnRenamed("first_id", "first_reading_id")
    )


def find_room_outliers(
    readings: DataFrame, sensors: DataFrame, tolerance: int = ROOM_TOLERANCE_DEGREES
) -> DataFrame:
    """Find mean temperatures that deviate from the room median by more than ``tolerance``.

    At least three sensors in the room must report in the window. Means are compared as exact
    fractions, so a deviation equal to the tolerance is never flagged.
    """
    sensor_rooms = sensors.select("sensor_id", "room_id").dropna()
    means = (
        aggregate_windows(
            filter_attributable(readings).dropna(subset="temperature"),
            *total_aggregates(),
        )
        .join(sensor_rooms, "sensor_id")
        .select(*WINDOW_KEY, "room_id", mean_of_totals(TEMPERATURE), "t_sum", "t_count")
    )
    with_medians = HotKeys(sensor_rooms, "room_id").route(
        means, _with_median_values, _with_median_values_in_slices
    )

    sensor_mean = struct(_MEAN_COLUMNS)
    low = col("low")
    high = col("high")
    median_numerator = (
        to_wide_decimal(low["t_sum"]) * high["t_count"]
        + to_wide_decimal(high["t_sum"]) * low["t_count"]
    )
    median_denominator = to_wide_decimal(low["t_count"]) * high["t_count"] * 2
    deviation_numerator = (
        median_denominator * sensor_mean["t_sum"]
        - median_numerator * sensor_mean["t_count"]
    )
    is_outlier = (
        F.abs(deviation_numerator)
        > median_denominator * sensor_mean["t_count"] * tolerance
    )
    room_median = ((low["t_avg"] + high["t_avg"]) / 2).alias("room_median")
    return with_medians.filter((col("n_sensors") >= 3) & is_outlier).select(
        *WINDOW_KEY, "room_id", "n_sensors", "t_avg", room_median
    )


def _median_aggregates() -> dict[str, Column]:
    """Return aggregates over ranked means: the count and the low and high medians (may be equal)."""
    middle_value = when(
        _is_median_position(col("position"), col("group_size")), struct(_MEAN_COLUMNS)
    )
    return {
        "n_sensors": count("*"),
        "low": F.min(middle_value),
        "high": F.max(middle_value),
    }


def _with_median_values(means: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy(_ROOM_WINDOW_KEY)
    ranked = number_rows(means, _ROOM_WINDOW_KEY, ["t_avg"]).drop("first")
    return ranked.withColumns(
        {name: expr.over(window_spec) for name, expr in _median_aggregates().items()}
    )


def _with_median_values_in_slices(means: DataFrame) -> DataFrame:
    ranked = number_rows_in_slices(
        means, _ROOM_WINDOW_KEY, ["t_avg", "sensor_id"]
    ).drop("first")
    median_aggs = (expr.alias(name) for name, expr in _median_aggregates().items())
    return join_lookup(
        ranked, ranked.groupBy(_ROOM_WINDOW_KEY).agg(*median_aggs), *_ROOM_WINDOW_KEY
    )


@query
def fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's status, missing values, duplicate deliveries and clock offset."""
    return summarise_sensor_health(
        *read_tables(spark, data_dir, "sensor_readings", "sensors")
    )


@query
def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report runs of ten or more consecutive readings with identical values from one sensor."""
    return find_stuck_runs(read_table(spark, data_dir, "sensor_readings"))


@query
def room_peer_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report windows in which a sensor deviates from its room median, suggesting a sensor fault."""
    return find_room_outliers(
        *read_tables(spark, data_dir, "sensor_readings", "sensors")
    )
