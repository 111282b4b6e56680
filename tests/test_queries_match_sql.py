"""Run registered queries on sample, edge-case and empty tables, checking any reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from navflow.operators.skew import ROWS_PER_SHARD_SETTING
from navflow.registry import discover_queries
from tests.odd_tables import make_edge_case_tables
from tests.support import assert_same_rows, rows, run_sql

QUERIES = discover_queries()
PARALLEL_QUERIES = 4


def get_reference_sql(name):
    module = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if not get_reference_sql(name)]


@pytest.fixture(scope="module")
def folders(sample_dir, make_inputs):
    return {
        "sample": sample_dir,
        "odd": make_inputs(**make_edge_case_tables()).folder,
        "empty": make_inputs().folder,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""
    # Plan the edge-case tables as if they were large, to exercise the salted and shuffle joins.
    large_table_session = spark.newSession()
    large_table_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    large_table_session.conf.set(ROWS_PER_SHARD_SETTING, "5")

    def run_query(tables, name):
        result = QUERIES[name](
            large_table_session if tables == "odd" else spark, folders[tables]
        )
        return result.columns, rows(result)

    cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(PARALLEL_QUERIES)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(results, folders, tables, name):
    columns, actual = results[tables, name].result()
    expected_columns, expected = run_sql(folders[tables], get_reference_sql(name))
    assert columns == expected_columns
    assert_same_rows(actual, expected)
    assert (
        actual or tables != "odd"
    ), "the odd tables should give every query something to find"


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_query_without_sql_returns_rows_unless_input_is_empty(results, tables, name):
    _, actual = results[tables, name].result()
    assert bool(actual) == (tables == "odd")
