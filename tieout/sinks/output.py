"""Paths and tables in a job's output directory."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from tieout.scratch import new_scratch_path
from tieout.sinks.stored_table import StoredTable


class JobOutput:
    """A job's output directory. Defaults to a new directory under ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None) -> None:
        self.spark = spark
        self.root = out_dir or new_scratch_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the output directory."""
        return f"{self.root}/{name}"

    def new_edition(self, name: str) -> str:
        """Return a unique path under ``name`` for an export or model version, sortable by time."""
        return self.path(
            f"{name}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        )

    def table(
        self, name: str, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> StoredTable:
        """Return the stored table ``name`` in the output directory."""
        return StoredTable(self.spark, self.path(name), key, partition_by)
