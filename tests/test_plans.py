"""Test the physical plan properties that determine query cost on a cluster."""

import re
from pathlib import Path

import pytest

import bandwatch
from bandwatch.catalog import get_all_queries
from bandwatch.plans import sensor_rules, steps
from bandwatch.plans.alerting import AlertPlan
from bandwatch.reports import alert_volume, lateness, series
from bandwatch.sources.tables import read_table
from bandwatch.streaming.notifications import apply_cooldown
from tests.building import make_dataframe, rule
from tests.comparing import get_executed_plan
from tests.side_by_side import side_by_side

BATCH_QUERIES = [
    query
    for query in get_all_queries().values()
    if re.search(r"\.(models|plans|reports)\.", query.__module__)
]

# The only steps allowed to run outside the JVM. Each processes whole batches or series, never single rows.
VECTORISED_STEPS = {
    "models/regimes.py": ["applyInPandas"],
    "operators/components.py": ["mapInArrow"],
    "operators/kmeans.py": ["mapInArrow"],
    "streaming/intake.py": ["mapInArrow"],
}


@pytest.mark.parametrize("data", ["small_data", "large_data"])
def test_alert_job_has_one_json_parse_one_shuffle_and_no_joins(request, spark, data):
    plan = get_executed_plan(
        steps.outgoing_alert_records(spark, request.getfixturevalue(data))
    )
    assert plan.count("from_json") == plan.count("Exchange") == 1
    assert "partial_avg" in plan and "Join" not in plan
    assert "ReadSchema: struct<record_value:binary>" in plan


def test_alert_job_shuffles_once_with_long_rule_message(spark, small_data):
    rules = make_dataframe(
        spark, "alert_rules", [rule(1, (0, 99), message="long " * 3_400)]
    )
    plan = get_executed_plan(
        AlertPlan(read_table(spark, small_data, "sensor_readings"), rules).records
    )
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_cooldown_shuffles_once_without_python_udfs(spark):
    alerts = spark.range(9).selectExpr(
        "id sensor_id", "int(id) code", "timestamp(id) window_start"
    )
    plan = get_executed_plan(
        apply_cooldown(alerts, alerts.selectExpr("*", "0L n_suppressed"), 300)
    )
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


def test_only_allowlisted_steps_use_python_workers():
    # Micro-batch plans are not visible from a streaming query's result, so scan the source instead.
    python_api_pattern = re.compile(
        r"\b(?:\w*udt?f|(?:map|apply)In\w+|transformWithState\w*|rdd)\b"
    )
    root = Path(bandwatch.__file__).parent
    calls_by_file = {}
    for (
        package
    ) in (
        "functions maintenance models operators plans reports sources streaming".split()
    ):
        for path in (root / package).glob("*.py"):
            if calls := python_api_pattern.findall(path.read_text(encoding="utf-8")):
                calls_by_file[f"{package}/{path.name}"] = calls
    assert calls_by_file == VECTORISED_STEPS


def test_reports_use_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_executed_plan(lateness.late_readings_report(spark, small_data))
    assert "PushedFilters: [IsNotNull(sensor_id), IsNotNull(event_time)" in plan
    assert (
        "struct<sensor_id:bigint,event_time:timestamp,arrival_time:timestamp>" in plan
    )


@pytest.mark.parametrize("query", [series.resampled_readings, series.rolling_outliers])
def test_readings_without_hot_keys_are_shuffled_once(spark, small_data, query):
    assert get_executed_plan(query(spark, small_data)).count("Exchange") == 1


@pytest.mark.parametrize(
    "query", [sensor_rules.sensor_rule_alerts, alert_volume.noisiest_sensors]
)
def test_reused_averages_scan_readings_once(spark, small_data, query):
    result = query(spark, small_data)
    result.collect()
    assert (
        get_executed_plan(result)
        .partition("Initial Plan")[0]
        .count("partial_avg(temperature")
        == 1
    )


@pytest.fixture(scope="module")
def report_plans(request, spark, small_data):
    with side_by_side(
        request,
        spark,
        lambda session, query: get_executed_plan(query(session, small_data)),
    ) as plans:
        yield plans


@pytest.mark.parametrize("query", BATCH_QUERIES)
def test_reports_avoid_cartesian_joins_and_row_wise_python_udfs(
    request, report_plans, query
):
    plan = report_plans[request.node.nodeid].result()
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|MapIn", plan)
