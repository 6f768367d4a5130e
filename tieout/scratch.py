"""Materialize intermediate results in the cluster's shared checkpoint directory.

Used for DataFrames that are read more than once or built iteratively. Writing them out truncates
lineage, survives executor loss, and gives the planner accurate sizes for choosing a join strategy.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tieout.session import is_local_mode

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tieout-"))
        root = context.getCheckpointDir()
    return (
        f"{root.rstrip('/')}/tieout-{context.applicationId}/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a DataFrame backed by the written files."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
