"""Every job with a reference SQL query matches DuckDB's result for that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from ratingspark import plans, streaming
from ratingspark.cli import discover_jobs
from tests.support.compare import assert_same_table
from tests.support.dataset import read_reference_sql

TABLES = ["awkward", "sf0.001"]

JOBS_WITH_REFERENCE_SQL = [
    discover_jobs()[name.removesuffix(".sql")]
    for package in (plans, streaming)
    for name in sorted(
        file.name for file in (resources.files(package) / "sql").iterdir()
    )
]


@pytest.fixture(scope="module")
def results(request, spark, dataset):
    """Futures for the selected jobs, run concurrently because each is mostly idle on small tables."""
    selected = [item for item in request.session.items if item.module is request.module]
    jobs = dict.fromkeys(item.callspec.params["job"] for item in selected)

    def run_job(job):
        return job(spark, dataset.folder).toArrow()

    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(run_job, job) for job in jobs}


@pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(dataset, results, job):
    assert_same_table(results[job].result(), dataset.query(read_reference_sql(job)))
