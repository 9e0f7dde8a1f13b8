"""Test that every job with a DuckDB reference query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from civicmart.cli import get_all_jobs
from tests.compare import STATEMENTS, assert_same_rows, expected

JOBS = {name: job for name, job in get_all_jobs().items() if name in STATEMENTS}


@pytest.fixture(scope="module")
def folders(sample_data, messy_dir):
    return {"sample": str(sample_data / "sf0.01"), "messy": messy_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases in a thread pool, because Spark query planning dominates the runtime of small jobs."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    @inheritable_thread_target(spark)
    def run_job(name, tables):
        return JOBS[name](spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_job_matches_reference_query(results, folders, name, tables):
    assert_same_rows(results[name, tables].result(), expected(name, folders[tables]))
