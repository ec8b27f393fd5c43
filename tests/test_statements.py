"""Every job with a reference SQL statement returns the same result as that statement."""

import pytest

from tests.support import assert_same_table, run_named_statement
from tidewatt import sqlfiles
from tidewatt.jobs import all_jobs

JOBS = all_jobs()
SQL_JOBS = sorted(JOBS.keys() & set(sqlfiles.list_statement_names()))


@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_sql_on_edge_cases(spark, generated, name):
    expected = run_named_statement(generated, name)
    assert expected.num_rows
    assert_same_table(JOBS[name](spark, generated).toArrow(), expected)


@pytest.mark.parametrize(
    "name",
    [
        "prepare_features",
        "merge_daily_files",
        "forecast_store_upsert",
        "stream_demand_trend",
    ],
)
def test_job_matches_sql_on_sample_tables(spark, data_dir, name):
    folder = str(data_dir / "sf0.01")
    assert_same_table(
        JOBS[name](spark, folder).toArrow(), run_named_statement(folder, name)
    )
