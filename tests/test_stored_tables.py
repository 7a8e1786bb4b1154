"""Tests for idempotency and failure recovery in stored tables and their batch jobs."""

import json
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from bandwatch.maintenance import merges
from bandwatch.maintenance.backfill import backfill_alerts
from bandwatch.sources import stored
from bandwatch.sources.folders import get_checkpoint_root
from bandwatch.sources.stored import (
    BatchTable,
    WriteId,
    MergeTable,
    Partitioning,
    read_output,
)
from bandwatch.sources.tables import read_table
from tests.building import make_dataframe, reading, rule, write_tables
from tests.comparing import assert_matches_sql, collect_sorted_rows
from tests.measuring import rows_read_by_stage

DAY = 86_400


def counts(spark, *rows):
    return spark.createDataFrame(rows, "day INT, key INT, n LONG")


def with_failing_column(df):
    return df.withColumn("n", when(col("key") > 1, raise_error("crash")).otherwise(0))


def add_up(earlier, incoming):
    return earlier.union(incoming).groupBy("day", "key").agg(F.sum("n").alias("n"))


@pytest.fixture
def open_table(spark, tmp_path):
    by_day = Partitioning.by_column("day")
    return lambda: MergeTable(
        spark, str(tmp_path), counts(spark).schema, by_day, ["day", "key"]
    )


def test_merge_writes_only_incoming_keys(spark, tmp_path, open_table):
    table = open_table()
    table.merge(counts(spark, (1, 1, 10), (2, 1, 20), (2, None, 30)), add_up)
    table.merge(counts(spark, (2, None, 1), (3, 1, 40)), add_up)

    expected = [(1, 1, 10), (2, None, 31), (2, 1, 20), (3, 1, 40)]
    assert collect_sorted_rows(read_output(spark, str(tmp_path))) == expected
    assert (table.versions().count(), table.superseded_folders()) == (5, [])


def test_compaction_keeps_latest_rows_without_restoring_deleted_rows(
    spark, open_table, monkeypatch
):
    monkeypatch.setattr(stored, "FOLDED_AT_ONCE", 2)
    open_table().upsert(counts(spark, (1, 1, 0), (1, 2, 0), (1, 3, 0)))
    for n in range(1, 7):
        deletes_df = counts(spark, (1, 2, None)) if n == 4 else None
        open_table().upsert(counts(spark, (1, 1, n)), removed=deletes_df)
    assert collect_sorted_rows(open_table().read()) == [(1, 1, 6), (1, 3, 0)]

    open_table().upsert(counts(spark, (1, 1, 7)))
    assert collect_sorted_rows(open_table().versions()) == [(1, 1, 7), (1, 3, 0)]
    superseded = open_table().superseded_folders()
    assert len(superseded) == 14 and all(Path(folder).is_dir() for folder in superseded)


def test_merge_is_idempotent_per_write_id(spark, open_table):
    for batch_id in (0, 0, 1, 0, 1):
        open_table().merge(
            counts(spark, (1, 1, 10)), add_up, WriteId("sender", batch_id)
        )
    assert collect_sorted_rows(open_table().read()) == [(1, 1, 20)]


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(spark, open_table):
    df = counts(spark, (1, 1, 10), (2, 2, 20))
    open_table().merge(df, add_up)
    with pytest.raises(PySparkException, match="crash"):
        open_table().merge(
            df, lambda *dfs: with_failing_column(add_up(*dfs)), WriteId("late")
        )
    assert collect_sorted_rows(open_table().read()) == collect_sorted_rows(df)
    open_table().merge(df, add_up, WriteId("late"))
    assert collect_sorted_rows(open_table().read()) == [(1, 1, 20), (2, 2, 40)]


def test_merge_does_not_overwrite_unread_partitions(spark, open_table):
    open_table().merge(counts(spark, (1, 1, 10)), add_up)
    open_table().merge(
        counts(spark, (2, 2, 5)), lambda _, new: new.withColumn("day", lit(1))
    )
    assert collect_sorted_rows(open_table().read()) == [(1, 1, 10), (1, 2, 5)]


def test_concurrent_writer_fails_without_overwriting_data(spark, open_table):
    first_writer = open_table()
    second_writer = open_table()
    first_writer.merge(counts(spark, (1, 1, 10)), add_up)
    with pytest.raises(FileExistsError):
        second_writer.merge(counts(spark, (1, 1, 99)), add_up)
    assert collect_sorted_rows(open_table().read()) == [(1, 1, 10)]


def test_table_rejects_partitioning_change(spark, tmp_path, open_table):
    open_table().merge(counts(spark, (1, 1, 10)), add_up)
    with pytest.raises(ValueError, match="partitioned by day"):
        MergeTable(
            spark, str(tmp_path), counts(spark).schema, Partitioning.by_column("key")
        )


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    df = counts(spark, (1, 1, 10), (2, 2, 20))
    table = BatchTable(spark, str(tmp_path), df.schema)
    with pytest.raises(PySparkException, match="crash"):
        table.append(with_failing_column(df), 0)
    assert table.read().isEmpty()
    for batch_id in (0, 0, 1):
        table.append(df, batch_id)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df.union(df))


@pytest.mark.parametrize(
    ("kind", "source", "query"),
    [
        (merges.CleanReadings, "sensor_readings", merges.readings_upsert),
        (merges.ReadingRollups, "sensor_readings", merges.reading_rollups_merge),
        (merges.SensorRules, "rule_changes", merges.sensor_rules_merge),
    ],
)
def test_merge_handles_arbitrarily_split_and_replayed_batches(
    spark, tmp_path, awkward_rows, awkward_data, kind, source, query
):
    for batch_id in (2, 0, 2, 1, 0):
        batch_df = make_dataframe(spark, source, awkward_rows[source][batch_id::3])
        kind(spark, str(tmp_path)).merge(batch_df, f"delivery {batch_id}")
    assert_matches_sql(kind(spark, str(tmp_path)).read().toArrow(), query, awkward_data)


def test_batches_in_arrival_order_do_not_scan_stored_readings(spark, tmp_path):
    rows = [
        reading(sensor, day * DAY + 600, 20)
        for day in range(3)
        for sensor in range(100)
    ]
    rows += [reading(7, 600, 20 + day, arrival_time=day * DAY) for day in (1, 2)]
    data = write_tables(tmp_path, sensor_readings=rows)
    with rows_read_by_stage(spark) as rows_read:
        clean_df = merges.readings_upsert(spark, data)

    # Up to three scans: to split the archive, to find each batch's partitions and to write it.
    assert len(rows) < sum(rows_read) <= 3 * len(rows)
    assert_matches_sql(clean_df.toArrow(), merges.readings_upsert, data)


@pytest.fixture
def temperatures_after(spark, tmp_path):
    """Provide a helper that merges a batch into CleanReadings and returns sensor temperatures."""

    def merge_batch(batch_name: str, *rows: dict) -> list[tuple]:
        table = merges.CleanReadings(spark, str(tmp_path))
        table.merge(make_dataframe(spark, "sensor_readings", rows), batch_name)
        return collect_sorted_rows(table.read().select("sensor_id", "temperature"))

    return merge_batch


@pytest.mark.parametrize(
    ("stored_arrival", "new_arrival", "new_id", "winner"),
    [
        (700, 700.000001, 1, None),
        (700.000001, 700, 9, 20),
        (700, 700, 1, 20),
        (700, 700, 9, None),
        (-700, None, 9, 20),
        (None, -700, 1, None),
        (None, None, 1, 20),
    ],
)
def test_upsert_keeps_latest_arrival_regardless_of_other_rows_in_batch(
    temperatures_after, stored_arrival, new_arrival, new_id, winner
):
    temperatures_after(
        "first", reading(7, 600, 20, arrival_time=stored_arrival, reading_id=5)
    )
    updated_row = reading(7, 600, None, arrival_time=new_arrival, reading_id=new_id)
    assert temperatures_after("second", updated_row, reading(8, 900, 30)) == [
        (7, winner),
        (8, 30),
    ]


def test_upsert_ignores_empty_batches_duplicates_and_null_keys(temperatures_after):
    row = reading(7, 600, 20)
    null_key_rows = (reading(None, 900, 30), reading(7, None, 30))
    assert temperatures_after("empty") == []
    assert temperatures_after("repeated", row, row, *null_key_rows) == [(7, 20)]
    assert temperatures_after("keyless", *null_key_rows) == [(7, 20)]


def test_earlier_arrivals_do_not_overwrite_compacted_readings(
    temperatures_after, monkeypatch
):
    monkeypatch.setattr(stored, "FOLDED_AT_ONCE", 2)
    temperatures_after("last", reading(7, 600, 20, arrival_time=900))
    temperatures_after("first", reading(8, 600, 30, arrival_time=700))
    stale_row = reading(7, 600, 99, arrival_time=800)
    assert temperatures_after("between", stale_row) == [(7, 20), (8, 30)]


def test_upsert_scans_layers_without_max_rank_metadata(tmp_path, temperatures_after):
    temperatures_after("later", reading(7, 600, 20, arrival_time=900))
    commit = json.loads((tmp_path / "commits" / f"{1:012d}.json").read_text())
    commit |= {
        "version": 2,
        "folders": {"0": [layer[:2] for layer in commit["folders"]["0"]]},
    }
    (tmp_path / "commits" / f"{2:012d}.json").write_text(json.dumps(commit))
    assert temperatures_after("earlier", reading(7, 600, 99, arrival_time=800)) == [
        (7, 20)
    ]


def test_daily_batches_scan_archive_once(spark, small_data):
    archive_df = read_table(spark, small_data, "sensor_readings")
    batches = [df for _, df in merges.iter_daily_batches(archive_df)]
    files = [path for df in (archive_df, *batches) for path in df.inputFiles()]
    assert len(batches) > 1 and len(files) == len(set(files))
    assert sum(df.count() for df in batches) == archive_df.count()


def test_backfill_overwrites_only_days_in_input(spark, tmp_path):
    rules_df = make_dataframe(spark, "alert_rules", [rule(4, (40, 300))])

    def run_backfill(temperature_by_day: dict[int, int]) -> list[tuple]:
        rows = [reading(7, day * DAY + 600, t) for day, t in temperature_by_day.items()]
        table = backfill_alerts(
            make_dataframe(spark, "sensor_readings", rows), rules_df, str(tmp_path)
        )
        return collect_sorted_rows(table.read().groupBy("alert_date", "t_avg").count())

    run_backfill({0: 41, 1: 41, 2: 41})
    assert run_backfill({1: 20, 2: 45}) == [
        (date(1970, 1, 1), 41.0, 2),
        (date(1970, 1, 3), 45.0, 2),
    ]


def test_backfill_of_selected_days_uses_full_windows_and_preserves_adjacent_days(
    spark, tmp_path
):
    rows = [
        reading(7, day * DAY + offset, 50 + offset)
        for day in (1, 2)
        for offset in (-5, 5)
    ]
    history_df = make_dataframe(spark, "sensor_readings", rows)

    def run_backfill(code: int, min_temperature: int, *days: date) -> list[tuple]:
        rules_df = make_dataframe(
            spark, "alert_rules", [rule(code, (min_temperature, 300))]
        )
        table = backfill_alerts(history_df, rules_df, str(tmp_path), days=days)
        return collect_sorted_rows(table.read().select("window_start", "t_avg", "code"))

    run_backfill(1, 45)
    prev_day_alert = (DAY - 30, 50.0, 1)
    next_day_alert = (2 * DAY, 55.0, 1)
    recomputed = [(DAY, 55.0, 2), (2 * DAY - 30, 50.0, 2)]
    assert run_backfill(2, 45, date(1970, 1, 2)) == [
        prev_day_alert,
        *recomputed,
        next_day_alert,
    ]
    assert run_backfill(3, 99, date(1970, 1, 2)) == [prev_day_alert, next_day_alert]


def make_fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=sc)


def test_checkpoint_root_requires_shared_directory_on_cluster():
    assert (
        get_checkpoint_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///work/"})
        )
        == "hdfs:///work"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(make_fake_cluster_session({}))
