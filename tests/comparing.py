"""Helpers for comparing results as multisets of rows, with timestamps as epoch seconds."""

import math
from collections import Counter
from fractions import Fraction
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from bandwatch.catalog import Query, load_expected_sql, with_shared_relations
from bandwatch.sources.tables import SCHEMAS, table_path


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        return connection.sql(sql).to_arrow_table()


@cache
def expected_table(query: Query, data_dir: str) -> pa.Table:
    """Return the result of the query's reference SQL on the tables in ``data_dir``."""
    return run_sql(data_dir, load_expected_sql(query))


def expected_rows(query: Query, data_dir: str) -> list[tuple]:
    return collect_sorted_rows(expected_table(query, data_dir))


def query_shared_relations(data_dir: str, sql: str) -> list[tuple]:
    """Run SQL that may use the reference queries' shared relations and return the sorted rows."""
    return collect_sorted_rows(run_sql(data_dir, with_shared_relations(sql)))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows in a deterministic order, converting timestamps to exact epoch seconds."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(
        zip(*map(_normalise_values, table.columns), strict=True), key=_sort_key
    )


def _normalise_values(column: pa.ChunkedArray) -> list:
    if not pa.types.is_timestamp(column.type):
        return column.to_pylist()
    micros = column.cast(pa.int64()).to_pylist()
    return [
        ts and (Fraction(ts, 10**6) if ts % 10**6 else ts // 10**6) for ts in micros
    ]


def _sort_key(row: tuple) -> tuple:
    non_floats = [None if isinstance(value, float) else value for value in row]
    floats = [value if isinstance(value, float) else None for value in row]
    return tuple((0,) if value is None else (1, value) for value in non_floats + floats)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-8)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    extra = sorted((Counter(actual) - Counter(expected)).elements(), key=_sort_key)
    missing = sorted((Counter(expected) - Counter(actual)).elements(), key=_sort_key)
    assert len(extra) == len(
        missing
    ), f"extra rows {extra[:5]}, missing rows {missing[:5]}"
    for row, expected_row in zip(extra, missing, strict=True):
        assert len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"


def assert_matches_sql(result: pa.Table, query: Query, data_dir: str) -> None:
    """Assert that the columns and rows match the query's reference SQL on the same tables."""
    expected = expected_table(query, data_dir)
    assert result.column_names == expected.column_names
    assert_same_rows(collect_sorted_rows(result), collect_sorted_rows(expected))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
