"""Test that every job with reference SQL exactly matches that query's result in DuckDB."""

import inspect

import pytest

from askonce.catalog import jobs
from askonce.expected_sql import load_expected_sql
from tests.support import to_multiset, run_expected_sql, get_physical_plan

JOBS = jobs()


def assert_matches_expected_sql(result_df, name, data_dir):
    expected_columns, expected_rows = run_expected_sql(name, data_dir)
    assert result_df.columns == expected_columns
    assert to_multiset(result_df) == to_multiset(expected_rows)
    assert "CartesianProduct" not in get_physical_plan(result_df)
    assert "NestedLoopJoin" not in get_physical_plan(result_df)
    return expected_rows


@pytest.mark.parametrize("name", load_expected_sql())
def test_matches_sql_on_recorded_tables(side_by_side, small_dir, name):
    def check(spark, name):
        assert_matches_expected_sql(JOBS[name](spark, small_dir), name, small_dir)

    side_by_side(check)


@pytest.mark.parametrize("name", load_expected_sql())
def test_matches_sql_on_edge_cases_with_restarts_and_no_auto_broadcast(
    side_by_side, awkward_dir, name
):
    def check(spark, name):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        job = JOBS[name]
        restart_kwargs = (
            {"deliveries": 3}
            if "deliveries" in inspect.signature(job).parameters
            else {}
        )
        assert assert_matches_expected_sql(
            job(spark, awkward_dir, **restart_kwargs), name, awkward_dir
        )

    side_by_side(check)
