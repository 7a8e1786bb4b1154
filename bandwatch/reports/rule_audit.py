"""Reports that audit alert rules for validity, hit counts and coverage gaps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from bandwatch.catalog import query
from bandwatch.functions.bands import band_state
from bandwatch.operators.records import decode_alerts
from bandwatch.operators.rules import RuleSet
from bandwatch.operators.windows import WINDOW_KEY, unpivot_measures, measure_averages
from bandwatch.plans.alerting import sensor_windows
from bandwatch.sources.rule_files import (
    BOUND_COLUMNS,
    parse_rule_texts,
    parse_rule_lines,
)
from bandwatch.sources.tables import read_table, read_tables
from bandwatch.spec import MEASURES


def audit_rule_lines(files: DataFrame) -> DataFrame:
    """Parse each rule line in ``csv_text`` as the alert job does and report its first ``problem``.

    An unclosed quote makes the parsed fields unreliable, so the code and message are set to null.
    """
    has_balanced_quotes = ~col("problem").eqNullSafe("unclosed_quote")
    return parse_rule_lines(files).select(
        "file_id",
        "line_number",
        when(has_balanced_quotes, col("code")).alias("code"),
        when(has_balanced_quotes & (col("message") != ""), col("message")).alias(
            "message"
        ),
        "problem",
    )


def band_states(rules: DataFrame, changes: DataFrame) -> DataFrame:
    """Return both band states for each shared rule and each change that sets a sensor's rule."""
    shared_rules = rules.select(
        lit("shared").alias("origin"),
        col("rule_id").alias("origin_id"),
        "code",
        *BOUND_COLUMNS,
    )
    sensor_rules = changes.filter(~col("removed")).select(
        lit("sensor").alias("origin"),
        col("change_id").alias("origin_id"),
        "sensor_id",
        "code",
        *BOUND_COLUMNS,
    )
    states = {f"{measure.name}_band": band_state(measure) for measure in MEASURES}
    return (
        sensor_rules.unionByName(shared_rules, allowMissingColumns=True)
        .withColumns(states)
        .withColumn("can_fire", array_contains(array(*states), "live"))
        .drop(*BOUND_COLUMNS)
    )


def count_rule_hits(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Count matched windows and sensors per rule ID and code, with first and last match times."""
    rule_key = ["rule_id", "code"]
    hits = (
        RuleSet(rules)
        .matches(sensor_windows(readings))
        .select(*WINDOW_KEY, *rule_key)
        .distinct()
    )
    return (
        hits.unionByName(rules.select(rule_key), allowMissingColumns=True)
        .groupBy(rule_key)
        .agg(
            count("window_start").alias("n_windows"),
            count_distinct("sensor_id").alias("n_sensors"),
            F.min("window_start").alias("first_start"),
            F.max("window_start").alias("last_start"),
        )
    )


def find_coverage_gaps(readings: DataFrame, rules: DataFrame) -> DataFrame:
    """Find unmatched averages that are ``on_bound`` of an active band or ``beyond`` all of them."""
    bands = unpivot_measures(
        rules, lower=lambda m: col(m.lower_bound), upper=lambda m: col(m.upper_bound)
    ).filter(col("lower") < col("upper"))
    # Safe to broadcast: one row per measure, regardless of the number of rules.
    measure_ranges = bands.groupBy("measure").agg(
        F.min("lower").alias("lowest"), F.max("upper").alias("highest")
    )

    value = col("mean_value")
    bounds = bands.select(
        "measure",
        explode(array("lower", "upper").cast("array<double>")).alias("mean_value"),
    )
    measure_values = {m: when(col("measure") == m.name, value) for m in MEASURES}
    covered_bounds = (
        RuleSet(rules).matches(bounds, measure_values).select(bounds.columns)
    )
    uncovered_bounds = bounds.subtract(covered_bounds).withColumn(
        "kind", lit("on_bound")
    )

    out_of_range_label = when(~value.between(col("lowest"), col("highest")), "beyond")
    return (
        measure_averages(sensor_windows(readings))
        .join(broadcast(measure_ranges), "measure")
        .join(uncovered_bounds, ["measure", "mean_value"], "left")
        .select(
            *WINDOW_KEY,
            "measure",
            "mean_value",
            coalesce("kind", out_of_range_label).alias("kind"),
        )
        .filter(col("kind").isNotNull())
    )


def revalidate_published_alerts(records: DataFrame, rules: DataFrame) -> DataFrame:
    """Check if each published code still has a rule and count its alerts that would still fire."""
    published = decode_alerts(records).dropna(subset="code")
    alert_counts = published.groupBy(
        col("code").alias("sent_code"), "t_avg", "h_avg"
    ).count()
    valid_count = when(
        array_contains("codes", col("sent_code")), col("count")
    ).otherwise(0)
    known_codes = rules.select("code", lit(True).alias("code_known")).distinct()
    return (
        RuleSet(rules)
        .with_codes(alert_counts)
        .groupBy(col("sent_code").alias("code"))
        .agg(F.sum("count").alias("n_alerts"), F.sum(valid_count).alias("n_upheld"))
        .join(known_codes, "code", "left")
        .select(
            "code",
            col("code_known").isNotNull().alias("code_known"),
            "n_alerts",
            "n_upheld",
        )
        .withColumn("n_lapsed", col("n_alerts") - col("n_upheld"))
    )


@query
def rules_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each version of the rule file into typed rules, with the inferred type of its bounds."""
    return parse_rule_texts(read_table(spark, data_dir, "rule_files"))


@query
def rule_band_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each rule can fire or has only disabled, reversed or incomplete bands."""
    return band_states(*read_tables(spark, data_dir, "alert_rules", "rule_changes"))


@query
def rule_hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many windows and sensors each rule matches, including rules that never fire."""
    return count_rule_hits(
        *read_tables(spark, data_dir, "sensor_readings", "alert_rules")
    )


@query
def rule_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report averages that raise no alert because they equal a bound or lie beyond every band."""
    return find_coverage_gaps(
        *read_tables(spark, data_dir, "sensor_readings", "alert_rules")
    )


@query
def published_alert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which past alerts the current rules would still raise and which codes were removed."""
    return revalidate_published_alerts(
        *read_tables(spark, data_dir, "alert_records", "alert_rules")
    )
