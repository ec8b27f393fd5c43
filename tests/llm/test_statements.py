"""Tests that jobs return the same results as their equivalent SQL statements."""

import pytest

from tests.support import assert_same_table, run_sql
from tidewatt.llm import queries, statements


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.filter_interactions, statements.FILTER_INTERACTIONS),
        (queries.hard_negative_triples, statements.HARD_NEGATIVE_TRIPLES),
    ],
    ids=["filter_interactions", "hard_negative_triples"],
)
def test_job_matches_sql_statement(spark, data_dir, job, statement):
    input_dir = str(data_dir / "sf0.01")
    assert_same_table(job(spark, input_dir).toArrow(), run_sql(input_dir, statement))
