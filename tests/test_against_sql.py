"""Check that every job with a reference SQL query returns the same rows as that query."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from salescast.cli import discover_jobs
from salescast.sources.folders import TABLES
from tests.support import assert_same_rows, run_duckdb, write_table


def get_reference_sql(job):
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), job.__name__.upper(), None)
    return None


JOBS_WITH_REFERENCE_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        write_table(folder, name, [])
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, request):
    """Submit the selected cases to a thread pool, since jobs this small mostly wait on Spark."""

    def run_job(job, folder):
        return job(spark, folder).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            run_job,
            JOBS_WITH_REFERENCE_SQL[case["name"]],
            request.getfixturevalue(case["tables"]),
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
@pytest.mark.parametrize("tables", ["small", "awkward", "empty"])
def test_job_matches_reference_sql(results, request, tables, name):
    expected = run_duckdb(
        request.getfixturevalue(tables),
        get_reference_sql(JOBS_WITH_REFERENCE_SQL[name]),
    )
    assert_same_rows(results[tables, name].result(), expected)
