"""Backtests of alternative rule files, thresholds and window shapes on historical readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    when,
    zeroifnull,
)

from bandwatch.catalog import query
from bandwatch.operators.joins import cross_join
from bandwatch.operators.rules import RuleSet
from bandwatch.operators.windows import (
    SHAPE_COLUMNS,
    filter_attributable,
    averages_for_shapes,
    explode_shapes,
    measure_averages,
)
from bandwatch.plans.alerting import ALERT_KEY, sensor_windows
from bandwatch.sources.folders import snapshot
from bandwatch.sources.rule_files import BOUND_COLUMNS, parse_rule_texts
from bandwatch.sources.tables import read_table, read_tables
from bandwatch.spec import MEASURES, WindowShape

LOWEST_THRESHOLD, HIGHEST_THRESHOLD = 0, 100
CANDIDATE_SHAPES = (
    WindowShape(30, 30),
    WindowShape(60, 30),
    WindowShape(60, 60),
    WindowShape(300, 60),
    WindowShape(900, 300),
)


def compare_editions(
    readings: DataFrame, rules: DataFrame, rule_files: DataFrame
) -> DataFrame:
    """Count the alerts kept, gained and lost relative to ``rules``, per rule file version and code.

    All versions and the current rules, whose ``file_id`` is null, are matched in one pass.
    """
    candidate_rules = parse_rule_texts(rule_files).select(
        "file_id", "code", *BOUND_COLUMNS
    )
    all_rules = candidate_rules.unionByName(
        rules.select("code", *BOUND_COLUMNS), allowMissingColumns=True
    )
    is_current = col("file_id").isNull()
    counts = snapshot(
        RuleSet(all_rules.dropna(subset="code"))
        .matches(sensor_windows(readings))
        .select(*ALERT_KEY, "file_id")
        .distinct()
        .withColumn("kept", F.max(is_current).over(Window.partitionBy(*ALERT_KEY)))
        .groupBy("file_id", "code")
        .agg(count_if("kept").alias("n_kept"), count_if(~col("kept")).alias("n_gained"))
    )
    current_counts = counts.filter(is_current).select(
        "code", col("n_kept").alias("n_current")
    )
    return (
        cross_join(rule_files.select("file_id"), current_counts)
        .join(counts.filter(~is_current), ["file_id", "code"], "full")
        .fillna(0, ["n_current", "n_kept", "n_gained"])
        .withColumn("n_lost", col("n_current") - col("n_kept"))
        .drop("n_current")
    )


def sweep_thresholds(
    readings: DataFrame,
    min_threshold: int = LOWEST_THRESHOLD,
    max_threshold: int = HIGHEST_THRESHOLD,
) -> DataFrame:
    """Count the windows and sensors strictly above and below each integer threshold, per measure.

    Averages are bucketed once by ``level``: ``2 * n`` for exactly ``n``, and ``2 * n + 1`` for
    values between ``n`` and ``n + 1``. Each threshold then sums the buckets on either side. Sensors
    count as above based on their highest bucket and as below based on their lowest.
    """
    level = col("level")
    clamped_mean = least(
        greatest("mean_value", lit(min_threshold - 0.5)), lit(max_threshold + 0.5)
    )
    by_sensor = Window.partitionBy("measure", "sensor_id")
    histogram = (
        measure_averages(sensor_windows(readings))
        .groupBy(
            "measure",
            "sensor_id",
            (floor(clamped_mean) + ceil(clamped_mean)).alias("level"),
        )
        .count()
        .withColumn("is_top", level == F.max(level).over(by_sensor))
        .withColumn("is_bottom", level == F.min(level).over(by_sensor))
        .groupBy("measure", "level")
        .agg(
            F.sum("count").alias("windows"),
            count_if("is_top").alias("tops"),
            count_if("is_bottom").alias("bottoms"),
        )
    )
    thresholds = readings.sparkSession.range(
        min_threshold, max_threshold + 1, numPartitions=1
    ).select(
        explode(lit([measure.name for measure in MEASURES])).alias("measure"),
        (col("id") * 2).alias("level"),
        col("id").cast("int").alias("threshold"),
    )

    def sum_preceding(count_col: str, sort_order: Column) -> Column:
        window = Window.partitionBy("measure").orderBy(sort_order)
        return zeroifnull(
            F.sum(count_col).over(window.rangeBetween(Window.unboundedPreceding, -1))
        )

    return (
        histogram.unionByName(thresholds, allowMissingColumns=True)
        .select(
            "measure",
            "threshold",
            sum_preceding("windows", level.desc()).alias("windows_above"),
            sum_preceding("windows", level.asc()).alias("windows_below"),
            sum_preceding("tops", level.desc()).alias("sensors_above"),
            sum_preceding("bottoms", level.asc()).alias("sensors_below"),
        )
        .filter(col("threshold").isNotNull())
    )


def compare_shapes(
    readings: DataFrame,
    rules: DataFrame,
    shapes: Sequence[WindowShape] = CANDIDATE_SHAPES,
) -> DataFrame:
    """Count total windows, alerts and alerting sensors per window shape and code."""
    windows = RuleSet(rules).with_codes(
        averages_for_shapes(filter_attributable(readings), shapes)
    )
    # Count every window under a null code too, to get the total. Each code also gets a placeholder
    # row, so codes that never fire still appear.
    window_codes = windows.select(
        *SHAPE_COLUMNS, "sensor_id", explode(array_append("codes", None)).alias("code")
    )
    all_codes = rules.select(explode_shapes(shapes), "code")
    total_windows = F.max(when(col("code").isNull(), col("n_alerts")).otherwise(0))
    return (
        window_codes.unionByName(all_codes, allowMissingColumns=True)
        .groupBy(*SHAPE_COLUMNS, "code")
        .agg(
            count("sensor_id").alias("n_alerts"),
            count_distinct("sensor_id").alias("n_sensors"),
        )
        .withColumn("n_windows", total_windows.over(Window.partitionBy(*SHAPE_COLUMNS)))
        .filter(col("code").isNotNull())
        .select(*SHAPE_COLUMNS, "code", "n_windows", "n_alerts", "n_sensors")
    )


@query
def rule_file_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each rule file version would gain and lose on historical readings."""
    tables = read_tables(
        spark, data_dir, "sensor_readings", "alert_rules", "rule_files"
    )
    return compare_editions(*tables)


@query
def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count windows and sensors that would alert above or below each threshold from 0 to 100."""
    return sweep_thresholds(read_table(spark, data_dir, "sensor_readings"))


@query
def window_shape_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare alert counts across window sizes and slides, including tumbling windows."""
    return compare_shapes(
        *read_tables(spark, data_dir, "sensor_readings", "alert_rules")
    )
