"""Helpers for overriding Spark configuration and running jobs concurrently."""

from collections.abc import Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from tests.support.compare import collect_rows
from tieout.jobs import JOBS
from tieout.operators.groups import HOT_GROUP_SETTING

# Treat groups of over 12 rows as hot, so small inputs exercise both the skewed and regular paths.
LOW_HOT_GROUP_THRESHOLD_CONF = {HOT_GROUP_SETTING: 12}


@contextmanager
def override_spark_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in reversed(original_conf.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_selected_jobs(
    request: pytest.FixtureRequest, data_dir: str
) -> dict[str, Future]:
    """Run the jobs needed by the selected tests and return futures of their rows, keyed by job name.

    Job names come from the ``name`` parameter of each selected test that uses the calling fixture.
    Query planning dominates the runtime on small tables, so the jobs run concurrently.
    """
    spark = request.getfixturevalue("spark")
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    job_names = [test.callspec.params["name"] for test in tests]

    def run_job(name: str) -> list[dict]:
        return collect_rows(JOBS[name](spark, data_dir))

    # PySpark initializes foreachBatch callbacks lazily and not thread-safely, so trigger that first.
    spark.readStream.format("rate").load().writeStream.foreachBatch(print)
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}
