"""Registry of built-in queries. Each takes a SparkSession and a directory of Parquet tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE_DIR = Path(__file__).parent
_QUERY_PACKAGES = ("maintenance", "models", "plans", "reports", "streaming")
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register a function by name for the ``list`` and ``run`` commands."""
    _queries[function.__name__] = function
    return function


def get_all_queries() -> dict[str, Query]:
    """Import the query modules and return all sensor data queries, keyed by name."""
    for package in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules([str(_PACKAGE_DIR / package)]):
            importlib.import_module(f"{__package__}.{package}.{module.name}")
    return dict(sorted(_queries.items()))


def load_expected_sql(function: Query) -> str | None:
    """Return the DuckDB SQL for a query's expected result, or None if it has no SQL equivalent.

    The SQL file is in the ``sql`` directory next to the query and may use the relations in
    ``shared_relations.sql``. It is written for clarity, and only tests run it.
    """
    sql_path = (
        Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    )
    if not sql_path.exists():
        return None
    return with_shared_relations(sql_path.read_text(encoding="utf-8"))


def with_shared_relations(statement: str) -> str:
    shared_sql = (_PACKAGE_DIR / "shared_relations.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{statement})"
