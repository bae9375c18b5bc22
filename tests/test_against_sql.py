"""Tests that every job expressible in SQL matches DuckDB's results on the same input files."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.expected import REFERENCE_SQL_BY_JOB
from tests.support import assert_same_rows, query_duckdb, sample_dir

_MAX_CONCURRENT_JOBS = 6


def compare(spark, job, data_dir):
    try:
        assert_same_rows(
            job(spark, data_dir), query_duckdb(data_dir, REFERENCE_SQL_BY_JOB[job])
        )
    except Exception as error:
        error.add_note(f"with the tables in {data_dir}")
        raise


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir):
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""
    no_broadcast_session = spark.newSession()
    no_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    inputs = [
        (spark, sample_dir("sf0.01")),
        (no_broadcast_session, awkward_dir),
        (spark, empty_dir),
    ]
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    yield {
        job: [
            pool.submit(compare, session, job, data_dir) for session, data_dir in inputs
        ]
        for job in (item.callspec.params["job"] for item in selected_tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_matches_reference_sql_on_sample_edge_case_and_empty_tables(job, comparisons):
    for future in comparisons[job]:
        future.result()
