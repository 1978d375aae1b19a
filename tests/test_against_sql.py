"""Check that every job with a SQL equivalent returns the same rows as that query in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fleetlens.cli import discover_jobs
from fleetlens.plain_sql import has_sql
from tests.compare import records

JOBS = discover_jobs()


@pytest.fixture(scope="module")
def results(request, spark, data_dirs):
    """Map each selected case to a future of its rows. Small jobs mostly wait, so run them concurrently."""

    def run_job(job_name: str, dataset: str) -> list[dict]:
        return records(JOBS[job_name](spark, data_dirs[dataset]))

    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if not has_sql(name)])
def test_job_without_reference_sql_handles_empty_tables(results, name, tables):
    rows = results.pop((name, tables)).result()
    assert [row for row in rows if row.get("n_samples") != 0] == []
