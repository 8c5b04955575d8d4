"""Check each plan's output against its reference SQL, where one is defined."""

import pytest

from tallyframe.plans.catalog import PLANS, get_reference_sql
from tests.compare import assert_matches_sql

WITH_SQL = [name for name in PLANS if get_reference_sql(name)]
# Single-step plans are covered by the operator tests, and streaming plans by the restart tests.
BATCH_REPORTS = [
    name
    for name in WITH_SQL
    if not PLANS[name].__module__.endswith("_steps") and not name.endswith("_stream")
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_sql_on_sample_tables(spark, small_tables, name):
    assert_matches_sql(
        PLANS[name](spark, small_tables), get_reference_sql(name), small_tables
    )


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_plan_matches_sql_on_edge_cases_with_large_data_conf(
    spark, awkward_tables, as_if_large, name
):
    assert_matches_sql(
        PLANS[name](spark, awkward_tables), get_reference_sql(name), awkward_tables
    )


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT 2 AS a, 0.5e0 AS b",
        "SELECT 1 AS a, 0.50001e0 AS b",
        "SELECT 1 AS a, NULL::DOUBLE AS b",
        "SELECT 1::BIGINT AS a, 0.5e0 AS b",
        "SELECT 1 AS a, 0.5e0 AS b FROM range(2)",
    ],
)
def test_assert_matches_sql_detects_mismatches(spark, small_tables, sql):
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.sql("SELECT 1 AS a, 0.5D AS b"), sql, small_tables)
