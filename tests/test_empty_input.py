"""Test that every job handles empty input tables, as in a month with no data."""

import pytest

from tests.support.running import run_selected_jobs
from tests.support.tables import write_tables
from tieout.jobs import JOBS

# These jobs return a grand total row even when the input is empty.
SINGLE_ROW_JOBS = ("approx_distinct_counts", "credit_at_risk_rollup")


@pytest.fixture(scope="module")
def empty_results(request, tmp_path_factory):
    return run_selected_jobs(request, write_tables(tmp_path_factory.mktemp("empty")))


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(empty_results, name):
    assert len(empty_results[name].result()) == (name in SINGLE_ROW_JOBS)
