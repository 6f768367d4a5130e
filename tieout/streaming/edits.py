"""Merge the register edit change feed into the stored register and an audit trail."""

from pyspark.sql import DataFrame, SparkSession

from tieout.purchases import edits
from tieout.scratch import materialize
from tieout.sinks.output import JobOutput
from tieout.sources.tables import stream_tables
from tieout.streaming.runner import run_batches

__all__ = ["apply_register_edits", "stream_edit_history"]


def apply_register_edits(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Upsert each micro-batch of bookkeeper edits into ``corrected_register``.

    The base register files are part of the stream, so each is read only once, and a micro-batch
    reads only the stored line ranges it affects. Returns the corrected register.
    """
    register_table = JobOutput(spark, out_dir).table(
        "corrected_register", ["line_id"], ["line_shard"]
    )

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        edits.upsert_versions(register_table, edits.get_latest_versions(batch_df))

    register_df, edits_df = stream_tables(
        spark, data_dir, "purchase_register", "register_edits"
    )
    versions_df = edits.register_to_versions(register_df).union(
        edits.edits_to_versions(edits_df)
    )
    return edits.get_active_lines(
        run_batches(versions_df, register_table, upsert_batch, interval)
    )


def stream_edit_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each register line's edits, numbered chronologically, in ``edit_history``.

    Each micro-batch renumbers the edits of the lines it affects, so late-arriving edits are ordered
    correctly and repeated edits are deduplicated.
    """
    history_table = JobOutput(spark, out_dir).table(
        "edit_history", ["line_id"], ["line_shard"]
    )

    def update_history(batch_df: DataFrame, _batch_id: int) -> None:
        entries_df = edits.build_audit_entries(batch_df)
        if history_table.exists():
            existing_df = history_table.read_matching(entries_df.select("line_id"))
            entries_df = existing_df.select(*entries_df.columns).union(entries_df)
        history_table.replace(edits.edit_history(materialize(entries_df)))

    [edits_df] = stream_tables(spark, data_dir, "register_edits")
    return run_batches(edits_df, history_table, update_history, interval)
