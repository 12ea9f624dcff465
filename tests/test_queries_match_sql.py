"""Check that every query with a reference SQL statement matches that statement's result in DuckDB."""

from __future__ import annotations

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import riskcube.queries
from tests.comparing import assert_matches_sql

MODULES = [
    importlib.import_module(module_info.name)
    for module_info in pkgutil.iter_modules(
        riskcube.queries.__path__, "riskcube.queries."
    )
]
QUERIES_WITH_SQL = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in MODULES
    for name, query in vars(module).items()
    if callable(query)
    and query.__module__ == module.__name__
    and hasattr(module, f"{name.upper()}_SQL")
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_data, awkward_data):
    """Yield a future for each selected comparison. They run concurrently, as a query on small tables uses only one core."""
    data_dirs = {"sample": sample_data, "awkward": awkward_data}

    def compare(name: str, tables: str) -> None:
        query, sql = QUERIES_WITH_SQL[name]
        assert_matches_sql(query(spark, data_dirs[tables]), sql, data_dirs[tables])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query_matches_sql"
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(comparisons, name, tables):
    comparisons[name, tables].result()


def test_every_sql_constant_has_matching_query():
    constants = {
        name for module in MODULES for name in vars(module) if name.endswith("_SQL")
    }
    assert constants == {f"{name.upper()}_SQL" for name in QUERIES_WITH_SQL}


@pytest.mark.parametrize(
    "name",
    [
        "merged_patients",
        "refreshed_cube",
        "all_codes_cube",
        "top_groups_against_scores",
        "roc_curves",
        "drift_by_site",
    ],
)
def test_large_table_plan_matches_sql(spark, awkward_data, large_table_plans, name):
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, awkward_data), sql, awkward_data)
