"""Test that every job with a reference SQL definition returns the same rows as that SQL."""

import pytest

from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.running import (
    LOW_HOT_GROUP_THRESHOLD_CONF,
    override_spark_conf,
    run_selected_jobs,
)
from tieout.definitions import has_definition
from tieout.jobs import JOBS

pytestmark = pytest.mark.parametrize(
    "name", [name for name in JOBS if has_definition(name)]
)


@pytest.fixture(scope="module")
def sample_results(request, medium_dir):
    return run_selected_jobs(request, medium_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with override_spark_conf(spark, LOW_HOT_GROUP_THRESHOLD_CONF):
        return run_selected_jobs(request, awkward_dir)


def test_job_matches_sql_on_sample_tables(sample_results, medium_dir, name):
    expected = run_reference_sql(name, medium_dir)
    assert expected
    assert_same_rows(sample_results[name].result(), expected)


def test_job_matches_sql_on_edge_case_tables_with_hot_groups(
    awkward_results, awkward_dir, name
):
    expected = run_reference_sql(name, awkward_dir)
    assert expected
    assert_same_rows(awkward_results[name].result(), expected)
