"""Test every deterministic query against its DuckDB reference SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from holdfast.queries.catalog import all_queries
from tests.support import assert_same_rows, data_dir, run_sql, session_config


def get_reference_sql(query) -> str | None:
    module_name = f"{query.__module__}_sql"
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


parametrize_queries = pytest.mark.parametrize(
    "query",
    [query for query in all_queries().values() if get_reference_sql(query)],
    ids=lambda query: query.__name__,
)


@parametrize_queries
def test_matches_sql_on_sample_tables(spark, query):
    folder = data_dir("sf0.001")
    assert_same_rows(query(spark, folder), run_sql(get_reference_sql(query), folder))


@parametrize_queries
def test_matches_sql_on_edge_case_tables_in_non_utc_time_zone(
    spark, query, awkward_dir, as_if_large
):
    expected = run_sql(get_reference_sql(query), awkward_dir)
    assert expected.num_rows
    with session_config(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_same_rows(query(spark, awkward_dir), expected)


@parametrize_queries
def test_matches_sql_on_empty_tables(spark, query, empty_dir):
    assert_same_rows(
        query(spark, empty_dir), run_sql(get_reference_sql(query), empty_dir)
    )
