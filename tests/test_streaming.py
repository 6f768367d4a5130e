"""Test that streaming jobs reach the same final state regardless of batching and failures."""

from datetime import timedelta
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    collect_sorted_tuples,
)
from tests.support.tables import JUNE, LOADED_AT, read_rows, write_tables
from tieout.jobs import JOBS
from tieout.sinks.stored_table import StoredTable
from tieout.sources.tables import PURCHASE_TABLES, SALES_TABLES
from tieout.streaming.runner import run_on_schedule

# Job name -> (source tables, output table after whose commit a failure is injected).
STREAMS = {
    "stream_supplier_totals": (PURCHASE_TABLES, "live_supplier_totals"),
    "stream_daily_intake": (PURCHASE_TABLES, "daily_intake"),
    "stream_purchase_exceptions": (PURCHASE_TABLES, "live_purchase_rows"),
    "stream_sales_overdue": (SALES_TABLES, "overdue_sales"),
    "stream_edit_history": (["register_edits"], "edit_history"),
}


def shuffle_into_batches(
    data_dir: str, tables: list[str], num_batches: int
) -> list[dict]:
    rows_by_table = {name: read_rows(data_dir, name) for name in tables}
    for rows in rows_by_table.values():
        Random(1).shuffle(rows)
    return [
        {name: rows[i::num_batches] for name, rows in rows_by_table.items()}
        for i in range(num_batches)
    ]


def inject_failure_after_commit(patch: pytest.MonkeyPatch, table_name: str) -> None:
    original_commit = StoredTable._commit

    def commit_then_fail(table, *args):
        original_commit(table, *args)
        if table.path.endswith(table_name):
            raise InterruptedError("stopped by the test")

    patch.setattr(StoredTable, "_commit", commit_then_fail)


@pytest.mark.parametrize("name", STREAMS)
def test_result_is_unaffected_by_batching_and_restart(
    spark, awkward_dir, tmp_path, out_dir, name
):
    tables, failing_table = STREAMS[name]
    first_batch, second_batch, third_batch = shuffle_into_batches(
        awkward_dir, tables, 3
    )
    source_dir = write_tables(tmp_path / "feed", **first_batch)
    assert_same_rows(
        JOBS[name](spark, source_dir, out_dir), run_reference_sql(name, source_dir)
    )

    write_tables(source_dir, **second_batch)
    with pytest.MonkeyPatch.context() as patch:
        inject_failure_after_commit(patch, failing_table)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            JOBS[name](spark, source_dir, out_dir)

    write_tables(source_dir, **third_batch)
    assert_same_rows(
        JOBS[name](spark, source_dir, out_dir), run_reference_sql(name, awkward_dir)
    )


def test_run_on_schedule_triggers_repeatedly(spark):
    calls = []

    def on_trigger() -> None:
        calls.append(None)
        if len(calls) == 3:
            raise InterruptedError("stopped by the test")

    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_on_schedule(spark, on_trigger, "100 milliseconds")


def test_edit_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path, out_dir
):
    register = read_rows(awkward_dir, "purchase_register")
    source_dir = write_tables(tmp_path / "feed", purchase_register=register)
    first_batch, second_batch = shuffle_into_batches(awkward_dir, ["register_edits"], 2)
    for batch in (first_batch, second_batch, first_batch):
        corrected_df = JOBS["apply_register_edits"](
            spark, write_tables(source_dir, **batch), out_dir
        )
    assert_same_rows(
        corrected_df, run_reference_sql("apply_register_edits", awkward_dir)
    )


def test_overdue_alert_is_raised_updated_and_retracted(spark, tmp_path, out_dir):
    def ingest_filing(invoice_no: str, day: int) -> list[tuple]:
        filing = {
            "line_id": day,
            "invoice_no": invoice_no,
            "loaded_at": LOADED_AT + timedelta(day),
        }
        write_tables(source_dir, portal_sales=[filing])
        alerts_df = JOBS["stream_sales_overdue"](spark, source_dir, out_dir)
        return collect_sorted_tuples(alerts_df, "invoice_no", "filed_at")

    source_dir = write_tables(tmp_path / "feed", sales_register=[{"invoice_no": "S1"}])
    assert ingest_filing("other", day=30) == []
    assert ingest_filing("other", day=31) == [("S1", None)]
    assert ingest_filing("S1", day=40) == [("S1", LOADED_AT + timedelta(40))]
    assert ingest_filing("S1", day=29) == []


@pytest.mark.parametrize(
    "name, tables",
    [
        ("stream_purchase_exceptions", ["purchase_register"]),
        ("stream_sales_overdue", SALES_TABLES),
        ("stream_edit_history", ["register_edits"]),
        ("apply_register_edits", ["purchase_register", "register_edits"]),
    ],
)
def test_batch_prunes_unaffected_partitions(spark, tmp_path, out_dir, name, tables):
    def run_batch(*rows: dict) -> None:
        rows_by_table = {
            table: [row | {"invoice_no": table} for row in rows] for table in tables
        }
        JOBS[name](spark, write_tables(tmp_path / "feed", **rows_by_table), out_dir)

    row = {"gstin": "A", "taxable_value": 50, "edited_at": LOADED_AT}
    run_batch(
        row | {"line_id": 1, "business_id": 5_000},
        row | {"line_id": 2, "tax_period": JUNE},
    )
    # Deliberately corrupt the existing files so that reading any of them would fail the job.
    existing_files = list(Path(out_dir).rglob("*_shard=*/*.parquet"))
    assert existing_files
    for file in existing_files:
        file.write_bytes(b"made up" * 9)
    run_batch(row | {"line_id": 9_000_000, "loaded_at": LOADED_AT + timedelta(1)})
