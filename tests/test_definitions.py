"""Test that every job with an exact result matches its reference SQL definition."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ingot.cli import discover_jobs
from ingot.definitions import load_sql_definition
from ingot.plans import queries as plans
from ingot.quality import queries as quality
from ingot.reports import queries as reports
from ingot.streaming import queries as streams
from tests.comparison import assert_matches_sql

DEFINED_JOBS = {
    name: job
    for module in (plans, quality, reports, streams)
    for name, job in discover_jobs(module).items()
    if Path(module.__file__).with_name("sql").joinpath(f"{name}.sql").exists()
}


@pytest.fixture(scope="module", params=["small", "awkward", "empty"])
def comparisons(request, spark, folders):
    """Yield a comparison future per selected job for one data folder. They run concurrently because each mostly waits."""
    folder = folders[request.param]

    def compare(name: str) -> None:
        assert_matches_sql(
            DEFINED_JOBS[name](spark, folder), load_sql_definition(name), folder
        )

    selected_jobs = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, name) for name in dict.fromkeys(selected_jobs)
        }


@pytest.mark.parametrize("name", DEFINED_JOBS)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()
