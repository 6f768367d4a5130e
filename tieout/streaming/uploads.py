"""Incremental ingestion of uploaded files.

Spark's file source lists the whole directory on the driver, tracks every path there, and skips
empty files. The stream is therefore used only as a trigger: the executors list the directory once
per trigger, and previously seen files are tracked in a table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, expr, lit

from tieout.operators.joins import union_all
from tieout.rules import SCOPE
from tieout.scratch import materialize
from tieout.sinks.output import JobOutput
from tieout.sinks.stored_table import StoredTable, scope_partition_columns
from tieout.sources.decoding import decode_uploads, raw_rows, undecodable_files
from tieout.sources.uploads import (
    UPLOAD_KEY_COLUMNS,
    list_uploads,
    get_latest_uploads,
    resolve_uploads_dir,
)
from tieout.streaming.runner import run_on_schedule

__all__ = ["stream_workbook_intake"]


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Poll the uploads directory and decode the latest file per business, month and kind.

    Raw rows are written to ``current_rows``, and files with none to ``undecodable_uploads``.
    The returned table, ``current_uploads``, lists each file with its sheet and row counts. A
    late-arriving older file is counted in ``files_seen`` but never read.
    """
    output = JobOutput(spark, out_dir)
    uploads_dir = resolve_uploads_dir(spark, data_dir)
    current_table = output.table(
        "current_uploads", UPLOAD_KEY_COLUMNS, scope_partition_columns(SCOPE)
    )
    seen_table = output.table(
        "uploads_seen", [*SCOPE, "file_id"], scope_partition_columns(SCOPE)
    )

    def ingest_new_uploads() -> None:
        # current_table is written last, so it holds the previous state until this batch commits.
        batch = current_table.progress().get("batch", -1) + 1
        new_uploads = _filter_unprocessed_uploads(
            list_uploads(spark, uploads_dir, output), seen_table, batch
        )
        if batch and new_uploads.isEmpty():
            return
        affected_keys = seen_table.replace(
            new_uploads.withColumn("batch", lit(batch))
        ).select(*UPLOAD_KEY_COLUMNS)
        latest_uploads = to_decode = materialize(
            get_latest_uploads(seen_table.read_matching(affected_keys))
        )
        count_dfs = []
        if batch:
            count_dfs.append(
                current_table.read_matching(affected_keys).select(
                    "file_id", "sheets", "raw_rows"
                )
            )
            to_decode = latest_uploads.join(count_dfs[0], "file_id", "left_anti")

        decoded = materialize(decode_uploads(to_decode, uploads_dir))
        output.table("current_rows", UPLOAD_KEY_COLUMNS, ["tax_period"]).replace(
            raw_rows(decoded), keys=to_decode
        )
        output.table("undecodable_uploads", UPLOAD_KEY_COLUMNS).replace(
            undecodable_files(decoded), keys=to_decode
        )
        count_dfs.append(
            decoded.groupBy("file_id").agg(
                count_distinct("sheet_index").alias("sheets"),
                expr("count_if(src_row >= 1) as raw_rows"),
            )
        )
        uploads_with_counts = latest_uploads.join(union_all(count_dfs), "file_id")
        columns = (*UPLOAD_KEY_COLUMNS, "file_id", "files_seen", "sheets", "raw_rows")
        current_table.replace(uploads_with_counts.select(*columns), batch=batch)

    run_on_schedule(spark, ingest_new_uploads, interval)
    return current_table.read()


def _filter_unprocessed_uploads(
    uploads: DataFrame, seen_table: StoredTable, batch: int
) -> DataFrame:
    """Return the uploads that have not been ingested by a committed batch."""
    if not batch:
        return uploads
    processed_ids = seen_table.read().where(col("batch") < batch).select("file_id")
    return materialize(uploads.join(processed_ids, "file_id", "left_anti"))
