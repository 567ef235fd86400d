"""Every job with a reference SQL query returns the same result as that query."""

import pytest

from blotter import expected
from blotter.jobs import JOBS
from tests.support import assert_same_table, expected_result, sample_dir

JOBS_WITH_REFERENCE_SQL = list(expected.find_sql_files())

# Streaming jobs cover the edge-case rows in their own tests, across multiple input batches.
BATCH_JOBS = [job for job in JOBS_WITH_REFERENCE_SQL if not job.startswith("stream_")]


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_matches_sql_on_sample_tables(spark, job):
    data_dir = sample_dir("sf0.001")
    assert_same_table(JOBS[job](spark, data_dir), expected_result(data_dir, job))


@pytest.mark.parametrize("job", BATCH_JOBS)
def test_matches_sql_on_edge_cases_with_large_data_plans(
    spark, as_if_large, awkward_dir, job
):
    expected_table = expected_result(awkward_dir, job)
    assert len(expected_table) > 1
    assert_same_table(JOBS[job](spark, awkward_dir), expected_table)
