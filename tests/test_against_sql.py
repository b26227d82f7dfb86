"""Test that every job with a reference SQL query matches it on sample and edge-case tables."""

import re

import pytest

from chainwright.catalog import JOBS
from chainwright.crosscheck import SQL_FILES
from tests.helpers import assert_same_rows, get_physical_plan, stated

JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if name in SQL_FILES]
UNSCALABLE_OPERATOR_PATTERN = "CartesianProduct|NestedLoopJoin|BatchEvalPython"


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(spark, data_dir, name):
    expected = stated(data_dir, name)
    assert expected.num_rows > 0
    result = JOBS[name](spark, data_dir)
    assert not re.search(UNSCALABLE_OPERATOR_PATTERN, get_physical_plan(result))
    assert_same_rows(result, expected)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(spark, empty_dir, name):
    result = JOBS[name](spark, empty_dir)
    if name in SQL_FILES:
        assert_same_rows(result, stated(empty_dir, name))
    else:
        assert result.count() == (1 if "grain" in result.columns else 0)
