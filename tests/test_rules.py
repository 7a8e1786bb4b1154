"""Tests for matching small and large sets of band rules, and for reading rules from CSV."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bandwatch.operators import joins
from bandwatch.operators.rules import RuleSet
from bandwatch.plans.alerting import AlertPlan
from bandwatch.sources.rule_files import (
    parse_rule_texts,
    read_rule_file,
    write_rule_file,
)
from bandwatch.sources.tables import read_table
from bandwatch.spec import AlertSpec, Measure, WindowShape
from tests.building import INT_MAX, INT_MIN, OFF, make_dataframe, record, rule
from tests.comparing import assert_same_rows, collect_sorted_rows

AVERAGES_SCHEMA = "number INT, t_avg DOUBLE, h_avg DOUBLE"


def is_within_bounds(value, rule_row: dict, measure: str) -> bool:
    lower = rule_row[f"{measure}_min"]
    upper = rule_row[f"{measure}_max"]
    return None not in (value, lower, upper) and lower < value < upper


@pytest.mark.parametrize(
    "literal_rows", [joins.LITERAL_MAX_ROWS, 0], ids=["constant", "joined"]
)
def test_bounds_are_exclusive_and_have_no_sentinel_values(
    spark, monkeypatch, literal_rows
):
    monkeypatch.setattr(joins, "LITERAL_MAX_ROWS", literal_rows)
    rules = [
        rule(1, humidity=(0, 40)),
        rule(2, humidity=(60, 100)),
        rule(3, temperature=(-999, 30)),
        rule(4, temperature=(40, 300), humidity=(None, 100)),
    ]
    expected_codes = {
        (35.0, 50.0): [],
        (30.0, 40.0): [],
        (40.0, 60.0): [],
        (35.0, 0.0): [],
        (35.0, 100.0): [],
        (-999.0, -999.0): [],
        (None, None): [],
        (-998.0, 39.5): [1, 3],
        (40.5, 60.5): [2, 4],
        (None, 20.0): [1],
    }
    averages = spark.createDataFrame(
        [(n, *means) for n, means in enumerate(expected_codes)], AVERAGES_SCHEMA
    )
    result = RuleSet(make_dataframe(spark, "alert_rules", rules)).with_codes(averages)
    assert [row[-1] for row in collect_sorted_rows(result)] == list(
        expected_codes.values()
    )


def test_rule_fires_once_per_row_when_both_bands_match(spark):
    rules = RuleSet(make_dataframe(spark, "alert_rules", [rule(5, (0, 9), (0, 9))] * 2))
    averages = spark.createDataFrame([(0, 5.0, 5.0)], AVERAGES_SCHEMA)
    assert (rules.matches(averages).count(), rules.alerts(averages).count()) == (2, 1)


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_MAX_BYTES, 0], ids=["broadcast", "salted"]
)
def test_large_rule_set_join_matches_nested_loop_reference(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "BROADCAST_MAX_BYTES", limit)
    rng = Random(3)

    def make_random_band() -> tuple:
        lower = rng.randrange(-50, 150)
        return rng.choice([OFF, (None, lower), (lower, lower + rng.randrange(-2, 9))])

    rules = [
        rule(code, make_random_band(), make_random_band())
        for code in range(joins.LITERAL_MAX_ROWS)
    ]
    rules += [rule(-1, (INT_MIN, INT_MAX), (INT_MIN, INT_MAX))] * 2
    values = [None, 1e12, *(i / 2 for i in range(-120, 320))]
    rows = [(0, None, None), *((n, *rng.choices(values, k=2)) for n in range(1, 150))]
    rule_set = RuleSet(make_dataframe(spark, "alert_rules", rules))
    averages = spark.createDataFrame(rows, AVERAGES_SCHEMA)

    expected = [
        (row_id, rule_row["code"])
        for row_id, t_avg, h_avg in rows
        for rule_row in rules
        if is_within_bounds(t_avg, rule_row, "temperature")
        or is_within_bounds(h_avg, rule_row, "humidity")
    ]
    assert_same_rows(
        collect_sorted_rows(rule_set.matches(averages).select("number", "code")),
        expected,
    )
    assert rule_set.candidates(averages).count() == len(rows) * len(rules)


def test_read_rule_file_maps_columns_by_header_and_tolerates_malformed_lines(
    spark, tmp_path
):
    # The formatting errors in this CSV are synthetic.
    lines = [
        "﻿message, code,temperature_max,temperature_min,id",
        '"hot, dry",4,300, 40 ,1',
    ]
    lines += ["", "typo,5,high,-999,x", "short,6", "long,7,2,1,4,surplus"]
    (tmp_path / "rules.csv").write_bytes("\r\n".join(lines).encode())
    rules = read_rule_file(spark, str(tmp_path / "rules.csv"))
    assert dict(rules.dtypes)["temperature_min"] == "int"
    columns = ("code", "rule_id", "temperature_min", "temperature_max", "message")
    assert collect_sorted_rows(rules.select(*columns)) == [
        (4, 1, 40, 300, "hot, dry"),
        (5, None, -999, None, "typo"),
        (6, None, None, None, "short"),
        (7, 4, 1, 2, "long"),
    ]


# The formatting errors in these CSVs are synthetic.
@pytest.mark.parametrize(
    ("text", "dry", "problem"),
    [
        ('{}\r\n1,0,40,1,dry\n2,60,99,2,"wet, very"\n3,,,3,hot\n', "dry", ""),
        ('{}\n1,0,40,1,dry\r\n2,60,99,2,"wet, very"\r\n3,,,3,hot', "dry", ""),
        (
            '{}\n   \n1,0,40,1,"d\nry"\n2,60,99,2,"wet, very"\n3,x,,3,hot',
            "d\nry",
            "6: bad_number",
        ),
        (
            '{}\n1,0,40,1,"dry\n2,60,99,2,"wet, very"\n3,,,3,hot\n',
            '"dry',
            "2: unclosed_quote",
        ),
    ],
    ids=["CRLF header", "CRLF lines", "spaces and a quoted break", "unclosed quote"],
)
def test_malformed_csv_preserves_all_rules_and_logs_warnings(
    spark, tmp_path, caplog, text, dry, problem
):
    text = text.format("id,humidity_min,humidity_max,code,message")
    (tmp_path / "rules.csv").write_bytes(text.encode())
    loaded_rules = read_rule_file(spark, str(tmp_path / "rules.csv"))
    assert collect_sorted_rows(loaded_rules.select("code", "message")) == [
        (1, dry),
        (2, "wet, very"),
        (3, "hot"),
    ]
    warnings = [
        entry.getMessage() for entry in caplog.records if entry.levelname == "WARNING"
    ]
    assert "".join(warning.partition(", line ")[2] for warning in warnings) == problem
    parsed_rules = parse_rule_texts(
        make_dataframe(spark, "rule_files", [{"file_id": 1, "csv_text": text}])
    )
    assert collect_sorted_rows(
        parsed_rules.select(loaded_rules.columns)
    ) == collect_sorted_rows(loaded_rules)


def test_read_rule_file_matches_parse_rule_texts_for_all_file_versions(
    spark, tmp_path, small_data
):
    rule_files = read_table(spark, small_data, "rule_files")
    for file_id, _, text in collect_sorted_rows(rule_files):
        (tmp_path / f"{file_id}.csv").write_bytes(text.encode())
    loaded_rules = read_rule_file(spark, str(tmp_path))
    assert collect_sorted_rows(loaded_rules) == collect_sorted_rows(
        parse_rule_texts(rule_files).select(loaded_rules.columns)
    )


def test_rejects_rule_file_without_code_column(spark, tmp_path):
    (tmp_path / "rules.csv").write_text(
        "id,humidity_min,humidity_max,message\n1,0,40,dry\n"
    )
    with pytest.raises(ValueError, match="lacks code"):
        read_rule_file(spark, str(tmp_path / "rules.csv"))


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text(" a,\"\\\n\r\t#'é🌡", max_size=6), min_size=40, max_size=40
    )
)
def test_rules_round_trip_through_csv(spark, tmp_path_factory, messages):
    rows = [rule(n, (INT_MIN, None), message=text) for n, text in enumerate(messages)]
    rules = make_dataframe(spark, "alert_rules", [*rows, {}])
    path = tmp_path_factory.mktemp("rules") / "csv"
    write_rule_file(rules, str(path))
    assert collect_sorted_rows(read_rule_file(spark, str(path))) == collect_sorted_rows(
        rules
    )


def test_supports_custom_measures_and_fractional_bounds(spark, tmp_path):
    (tmp_path / "rules.csv").write_text(
        "id,co2_min,co2_max,code,message\n1,999.25,5000,9,stale\n"
    )
    spec = AlertSpec(measures=(Measure("co2", "c"),), window=WindowShape(60, 60))
    payloads = (
        f'{{"timestamp": 600, "co2": {co2}, "number_of_sensors": 7}}'
        for co2 in (999, 1000)
    )
    records = make_dataframe(spark, "reading_records", map(record, payloads))
    plan = AlertPlan.from_records(
        records, read_rule_file(spark, str(tmp_path / "rules.csv")), spec
    )
    assert collect_sorted_rows(plan.alerts) == [(600, 660, 7, 999.5, 9, "stale")]
    assert collect_sorted_rows(plan.records)[0][1].endswith(
        '"c_avg":999.5,"code":9,"message":"stale"}'
    )
