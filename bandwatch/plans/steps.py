"""Intermediate results of each alert pipeline step, computed from the archived readings topic.

These batch views help debug why a record did or did not raise an alert. Rows keep their record's
position, or their window and sensor, so a single case can be traced by filtering each view.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from bandwatch.catalog import query
from bandwatch.functions.bands import band_state, in_any_band, in_band
from bandwatch.functions.parsing import timestamp_from_epoch, parse_integer_part
from bandwatch.operators import records
from bandwatch.operators.windows import (
    WINDOW_KEY,
    unpivot_measures,
    event_window,
    window_averages,
)
from bandwatch.plans.alerting import ALERT_KEY, AlertPlan
from bandwatch.sources.rule_files import read_rule_file
from bandwatch.sources.tables import export_rules, read_table, read_tables
from bandwatch.sources.topics import POSITION_COLUMNS
from bandwatch.spec import HUMIDITY, MEASURES, TEMPERATURE, Measure


def _read_parsed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.with_reading_fields(read_table(spark, data_dir, "reading_records"))


def _read_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "reading_records")
    payload = col("payload").withField(
        "timestamp", col("payload.timestamp").try_cast("string")
    )
    parsed = records.with_payload(raw, records.reading_payload_schema())
    return parsed.withColumn("payload", payload)


def _build_plan(spark: SparkSession, data_dir: str) -> AlertPlan:
    return AlertPlan.from_records(
        *read_tables(spark, data_dir, "reading_records", "alert_rules")
    )


def _band_hits(plan: AlertPlan, measure: Measure) -> DataFrame:
    matches = plan.matches.filter(in_band(col(measure.avg), measure))
    return matches.select(
        *ALERT_KEY, measure.lower_bound, measure.avg, measure.upper_bound
    )


@query
def record_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw reading with its key and value decoded as strings."""
    return records.records_as_text(read_table(spark, data_dir, "reading_records"))


@query
def parsed_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw reading's parsed payload fields and whether it is a JSON object."""
    fields = (f"payload.{name}" for name in records.reading_payload_schema().names)
    is_object = col("payload").isNotNull().alias("is_object")
    return _read_payloads(spark, data_dir).select(*POSITION_COLUMNS, is_object, *fields)


@query
def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw reading's event time, flagging timestamps that are present but invalid."""
    raw_timestamp = col("payload.timestamp")
    event_time = timestamp_from_epoch(parse_integer_part(raw_timestamp)).alias(
        "event_time"
    )
    is_invalid = (raw_timestamp.isNotNull() & event_time.isNull()).alias("time_refused")
    return _read_payloads(spark, data_dir).select(
        *POSITION_COLUMNS, event_time, is_invalid
    )


@query
def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw reading's typed event time, temperature, humidity and sensor ID."""
    columns = ("event_time", "temperature", "humidity", "sensor_id")
    return _read_parsed_records(spark, data_dir).select(*POSITION_COLUMNS, *columns)


@query
def reading_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows assigned to each reading that has an event time."""
    windowed = _read_parsed_records(spark, data_dir).select(
        *POSITION_COLUMNS, "event_time", event_window()
    )
    bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
    return windowed.withColumns(bounds).drop("window")


@query
def batch_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean temperature and humidity per window and sensor."""
    readings = records.decode_readings(read_table(spark, data_dir, "reading_records"))
    return window_averages(readings)


@query
def batch_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join the averages per window and sensor with all rules."""
    return _build_plan(spark, data_dir).candidates


@query
def candidate_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether either band matches for each window, sensor and rule."""
    fires = (
        in_any_band({m: col(m.avg) for m in MEASURES}).eqNullSafe(True).alias("fires")
    )
    return _build_plan(spark, data_dir).candidates.select(
        *WINDOW_KEY, "rule_id", "code", fires
    )


@query
def rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join window averages to their matching rules, including the rule bounds."""
    return _build_plan(spark, data_dir).matches


@query
def temperature_band_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperatures that are strictly inside a rule's temperature band."""
    return _band_hits(_build_plan(spark, data_dir), TEMPERATURE)


@query
def humidity_band_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean humidities that are strictly inside a rule's humidity band."""
    return _band_hits(_build_plan(spark, data_dir), HUMIDITY)


@query
def ignored_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ignored measure's average for alerts whose rule has one band disabled."""
    matches = _build_plan(spark, data_dir).matches
    bands = unpivot_measures(
        matches, *ALERT_KEY, mean_value=lambda m: col(m.avg), state=band_state
    )
    return bands.filter(col("state") == "off").drop("state")


@query
def batch_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alerts for all windows of the raw readings, including those a stream leaves open."""
    return _build_plan(spark, data_dir).alerts


@query
def archive_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alerts from the typed archive, keeping only the code and message of each rule."""
    return AlertPlan(
        *read_tables(spark, data_dir, "sensor_readings", "alert_rules")
    ).alerts


@query
def alert_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's payload struct along with the sensor ID, which the payload omits."""
    return _build_plan(spark, data_dir).alerts.select(
        "sensor_id", records.alert_body().alias("alert")
    )


@query
def alert_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's JSON and sensor ID, for tracing a published alert to its sensor."""
    alerts = _build_plan(spark, data_dir).alerts
    return alerts.select("sensor_id", records.alert_to_json().alias("alert_value"))


@query
def alert_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both record key options for each alert: random and deterministic."""
    return _build_plan(spark, data_dir).alerts.select(
        records.random_key().alias("random_key"),
        records.repeatable_key().alias("repeatable_key"),
    )


@query
def outgoing_alert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's key and value as they would be published to the alerts topic."""
    return _build_plan(spark, data_dir).records


@query
def outgoing_reading_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored reading's key and value as they would be sent to the readings topic."""
    return records.encode_readings(read_table(spark, data_dir, "sensor_readings"))


@query
def rule_file_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rules from CSV as the job does and count the alerts each distinct rule would raise."""
    rules = read_rule_file(spark, export_rules(spark, data_dir))
    matches = AlertPlan.from_records(
        read_table(spark, data_dir, "reading_records"), rules
    ).matches
    per_rule = matches.unionByName(rules, allowMissingColumns=True).groupBy(
        rules.columns
    )
    return per_rule.agg(count("window_start").alias("n_alerts"))
