"""Helpers for running streaming queries that write to stored tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tieout.operators.joins import get_parallelism
from tieout.scratch import new_scratch_path
from tieout.sinks.stored_table import StoredTable

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_batches(
    stream: DataFrame,
    target: StoredTable,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
    output_mode: str = "append",
) -> DataFrame:
    """Call ``process_batch`` on each micro-batch, then return the contents of ``target``.

    The checkpoint is stored in the target table's directory. On restart, an incomplete batch is
    replayed with the same batch ID, so ``process_batch`` must be idempotent.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    with _limit_listing_parallelism(stream.sparkSession):
        _run_query(writer, f"{target.path}/stream", interval)
    if not target.exists():
        # No input files yet. Process an empty batch (ID -1) to initialize the table schemas.
        process_batch(stream.sparkSession.createDataFrame([], stream.schema), -1)
    return target.read()


def upsert_aggregate(
    aggregate: DataFrame, target: StoredTable, interval: str | None
) -> DataFrame:
    """Upsert each micro-batch's updated rows from a streaming aggregation into ``target``."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        target.replace(batch_df)

    return run_batches(aggregate, target, upsert_batch, interval, output_mode="update")


def run_on_schedule(
    spark: SparkSession, action: Callable[[], None], interval: str | None
) -> None:
    """Call ``action`` once, or every ``interval`` if set. It must track its own progress."""
    rate_stream = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    writer = rate_stream.writeStream.foreachBatch(lambda _batch_df, _batch_id: action())
    _run_query(writer, new_scratch_path(spark, "clock"), interval)


def _run_query(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> None:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option("checkpointLocation", checkpoint_path).trigger(**trigger).start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap file listing at one task per core instead of one task per file."""
    original_value = spark.conf.get(_LISTING_PARALLELISM_KEY)
    spark.conf.set(
        _LISTING_PARALLELISM_KEY, min(int(original_value), get_parallelism(spark))
    )
    try:
        yield
    finally:
        spark.conf.set(_LISTING_PARALLELISM_KEY, original_value)
