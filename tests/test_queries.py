"""Compare catalog queries with their reference SQL on realistic, edge-case and empty tables."""

import pytest

from bandwatch.catalog import get_all_queries, load_expected_sql
from tests.comparing import assert_matches_sql
from tests.side_by_side import side_by_side

QUERIES = get_all_queries()
QUERY_NAMES_WITH_SQL = [
    name for name, query in QUERIES.items() if load_expected_sql(query)
]


@pytest.fixture(scope="module")
def data_folders(medium_data, awkward_data, empty_data):
    return {"realistic": medium_data, "awkward": awkward_data, "empty": empty_data}


@pytest.fixture(scope="module")
def query_results(request, spark, data_folders):
    def run_query(session, name, tables):
        if tables == "awkward":
            # Split groups across partitions so partial results must be merged, as on a cluster.
            session.conf.set("spark.sql.files.maxPartitionBytes", "32k")
            session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        return QUERIES[name](session, data_folders[tables]).toArrow()

    with side_by_side(request, spark, run_query) as results:
        yield results


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_query_matches_reference_sql(
    request, query_results, data_folders, name, tables
):
    result = query_results[request.node.nodeid].result()
    assert_matches_sql(result, QUERIES[name], data_folders[tables])
    assert result.num_rows > 0 or tables == "empty"


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {*QUERY_NAMES_WITH_SQL, "printed_alerts"})
)
def test_query_without_sql_accepts_empty_tables(request, query_results, name, tables):
    assert query_results[request.node.nodeid].result().num_rows == 0


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
