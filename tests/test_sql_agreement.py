"""Test that each query expressible in SQL matches its reference SQL statement."""

from importlib.resources import files

import pytest

from hazeline.plans.catalog import all_queries
from hazeline.plans.sql import load_statement
from tests.support import assert_matches_sql

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: name
    for name in QUERIES
    if files("hazeline.plans.sql").joinpath(f"{name}.sql").is_file()
} | {
    "station_aqi_stream": "station_aqi_hourly",
}
FORBIDDEN_PLAN_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


def test_sql_comparison_detects_single_value_mismatch(spark, awkward_data):
    mismatched_df = QUERIES["census_providers"](spark, awkward_data).replace(
        1, 9, "list_position"
    )
    with pytest.raises(AssertionError):
        assert_matches_sql(
            mismatched_df, load_statement("census_providers"), awkward_data
        )
