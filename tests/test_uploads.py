"""Tests for ingesting uploaded files into raw rows, typed tables and reports."""

import os
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import golden
from tests.support import workbooks as files
from tests.support.compare import report_path, collect_sorted_tuples
from tests.support.uploads import ReferenceIngestion
from tests.support.workbooks import write_upload
from tieout import PurchaseRules
from tieout.plans import ingest, month_end, upload_checks
from tieout.sinks.stored_table import StoredTable
from tieout.sources.decoding import decode_uploads
from tieout.sources.uploads import list_uploads, get_latest_uploads
from tieout.streaming.uploads import stream_workbook_intake

GOLDEN_FILES = {
    "purchase_portal": (
        "gov.xlsx",
        files.build_portal_workbook(golden.INVOICES, golden.NOTES),
    ),
    "purchase_local": ("local.xlsx", files.build_register_workbook(golden.REGISTER)),
    "sales_portal": ("gov.xlsx", files.build_portal_sales_workbook(golden.FILED_SALES)),
    "sales_local": ("local.csv", files.build_sales_csv(golden.BOOKED_SALES)),
}


@pytest.fixture(scope="module")
def expected(medium_dir, tmp_path_factory):
    return ReferenceIngestion(medium_dir, tmp_path_factory.mktemp("intake"))


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "in box"


def upload_golden_files(inbox: Path, business_id: int) -> None:
    for index, (kind, (name, content)) in enumerate(GOLDEN_FILES.items()):
        write_upload(
            inbox, kind, content, business_id * 10 + index, business_id, name=name
        )


def read_stored_rows(spark, out_dir: str, name: str, *columns: str) -> list[tuple]:
    return collect_sorted_tuples(
        StoredTable(spark, f"{out_dir}/{name}").read(), *columns
    )


def read_reports(out_dir: str) -> dict[str, tuple[str, int]]:
    """Return each report's text and modification time, keyed by relative path."""
    paths = Path(out_dir).rglob("*.txt")
    return {
        str(p.relative_to(out_dir)): (p.read_text(), p.stat().st_mtime_ns)
        for p in paths
    }


def test_latest_upload_falls_back_to_mtime_without_receipt_in_file_name(spark, inbox):
    upload_dir = inbox / "2022-04/7/sales_local"
    upload_dir.mkdir(parents=True)
    for name, mtime in (("b old.csv", 100), ("a new.csv", 200), (".hidden.csv", 300)):
        (upload_dir / name).touch()
        os.utime(upload_dir / name, (mtime, mtime))
    (inbox / "2022-04/7/notes.txt").touch()
    latest_df = get_latest_uploads(list_uploads(spark, str(inbox)))
    assert collect_sorted_tuples(
        latest_df, "business_id", "file_name", "files_seen"
    ) == [(7, "a new.csv", 2)]


def test_decoded_sample_workbooks_match_manually_verified_cells(spark, small_dir):
    """One workbook uses shared strings; the other uses inline strings and the 1904 date system."""
    decoded_df = ingest.decode_workbooks(spark, small_dir)
    decoded_df = decoded_df.where("file_id in (1000002, 1000005) and src_row in (0, 2)")
    supplier_cells = ["Payido Steels Private Limited", "29YEMQI6098I1ZA"]
    purchase_cells = [
        "2022-05-05",
        "PV",
        "00B-2",
        *supplier_cells,
        "19650",
        "0",
        "0",
        "3537",
    ]
    sale_cells = [
        "27CTFQS8466B1Z9",
        "खावजु Stores",
        "1",
        "4-May-22",
        "36331.3",
        "5",
        "34601.24",
    ]
    assert [(*row[:4], row[4][:9]) for row in collect_sorted_tuples(decoded_df)] == [
        (1000002, 0, "P&L input", 2, purchase_cells),
        (1000002, 1, "Sheet2", 0, []),
        (1000005, 0, "b2b", 2, [*sale_cells, "Regular"]),
    ]


def test_every_skipped_file_is_reported(spark, inbox, out_dir):
    bad_layout_reason = "its place is not <yyyy-MM>/<business_id>/<kind>/"
    misplaced = {
        "2022-04/7/sales_local/.hidden.csv": "its name starts with a dot",
        "2022-04/7/sales_lcoal/a.csv": "'sales_lcoal' is not a kind",
        "2022-04/seven/sales_local/a.csv": "'seven' is not a business id",
        "2022-13/7/sales_local/a.csv": "'2022-13' is not a month",
    } | dict.fromkeys(
        ["a.csv", "2022-04/a.csv", "2022-04/7/sales_local/old/a.csv"], bad_layout_reason
    )
    for path in [*misplaced, "2022-04/7/sales_local/_april.csv"]:
        (inbox / path).parent.mkdir(parents=True, exist_ok=True)
        (inbox / path).write_text(Path(path).stem)
    decoded_df = ingest.decode_workbooks(spark, str(inbox), out_dir)
    assert collect_sorted_tuples(decoded_df, "cells") == [(["_april"],)]
    assert read_stored_rows(spark, out_dir, "misplaced_files") == sorted(
        misplaced.items()
    )


def test_decoding_large_file_is_all_or_nothing(spark, inbox):
    valid_csv = files.build_csv([[i] for i in range(50)])
    write_upload(inbox, "sales_local", valid_csv, 1, name="whole.csv")
    write_upload(inbox, "sales_local", valid_csv + b'"cut short', 2, name="damaged.csv")
    decoded_df = decode_uploads(
        list_uploads(spark, str(inbox)), str(inbox), rows_held=7
    )
    assert collect_sorted_tuples(decoded_df, "file_id", "src_row") == [
        *((1, n) for n in range(1, 51)),
        (2, None),
    ]


def test_csv_files_that_cannot_be_loaded_are_reported(spark, inbox, out_dir):
    write_upload(
        inbox,
        "sales_local",
        files.build_csv([files.SALES_HEADER[:4], ["A"]]),
        1,
        name="a.csv",
    )
    write_upload(inbox, "sales_local", b"", 2, name="b.csv")
    assert ingest.load_sales_csv(spark, str(inbox), out_dir).isEmpty()
    undecodable = read_stored_rows(
        spark, out_dir, "undecodable_files", "file_id", "problem"
    )
    assert undecodable == [(2, "the file is empty")]
    assert read_stored_rows(
        spark, out_dir, "incomplete_files", "file_id", "problem", "src_row"
    ) == [(1, "no column 'rate'; no column 'taxable value'", 1)]


def test_month_end_runs_incrementally_and_withdraws_stale_reports(
    spark, inbox, out_dir
):
    def run_month_end(**options):
        status_df = month_end.month_end_run(spark, str(inbox), out_dir, **options)
        return collect_sorted_tuples(
            status_df, "business_id", "job", "status", "local_only", "gov_only"
        )

    done_rows = [(1, "purchase", "done", 4, 5), (1, "sales", "done", 5, 4)]
    upload_golden_files(inbox, 1)
    upload_golden_files(inbox, 2)
    assert run_month_end()[:2] == done_rows
    purchase_report = report_path(out_dir, "purchase_report")
    assert purchase_report.read_text().startswith(golden.FIRST_PURCHASE_BLOCK)
    assert report_path(out_dir, "sales_report").read_text() == golden.SALES_REPORT
    initial_reports = read_reports(out_dir)
    equivalent_rules = PurchaseRules(tolerance=Decimal("10.00"))
    assert (
        run_month_end(purchase_rules=equivalent_rules)[:2] == done_rows
        and read_reports(out_dir) == initial_reports
    )

    bad_amount_workbook = files.build_register_workbook(
        [{"gstin": "A"}, {"gstin": "A", "cgst": "1,250.00"}]
    )
    write_upload(inbox, "purchase_local", bad_amount_workbook, 5, business_id=2, day=2)
    write_upload(
        inbox,
        "sales_local",
        b"\xd0\xcf\x11\xe0",
        6,
        business_id=2,
        day=2,
        name="local.xls",
    )
    write_upload(
        inbox, "purchase_portal", files.build_xlsx({"B2B": []}), 7, business_id=3
    )
    assert run_month_end() == [
        *done_rows,
        (2, "purchase", "invalid", None, None),
        (2, "sales", "undecodable", None, None),
        (3, "purchase", "missing_file", None, None),
        (3, "sales", "missing_file", None, None),
    ]
    rejected_files = read_stored_rows(
        spark, out_dir, "refused_files", "file_id", "problem", "sheet_name", "src_row"
    )
    assert rejected_files == [
        (5, "cgst '1,250.00' cannot be read", "Purchases", 2),
        (
            6,
            "legacy .xls cannot be read; convert the file to .xlsx or .csv",
            None,
            None,
        ),
        (7, "no sheet 'B2B-CDNR'", None, None),
    ]
    changed_texts = {
        text
        for text, _ in set(read_reports(out_dir).values())
        - set(initial_reports.values())
    }
    assert changed_texts == {
        "Report withdrawn: invalid\n",
        "Report withdrawn: undecodable\n",
    }
    assert read_reports(out_dir).keys() == initial_reports.keys()
    for table in ("purchase_exceptions", "sales_exceptions"):
        assert set(read_stored_rows(spark, out_dir, table, "business_id")) == {(1,)}

    assert run_month_end(purchase_rules=PurchaseRules(tolerance=1_000))[0] == (
        1,
        "purchase",
        "done",
        0,
        0,
    )
    assert purchase_report.read_text() == ""


def test_month_end_resumes_after_interruption(spark, inbox, out_dir, monkeypatch):
    for business_id in range(1, 5):
        upload_golden_files(inbox, business_id)
    original_write_reports = upload_checks.write_reports
    calls = []

    def fail_in_second_batch(*args):
        calls.append(args)
        if len(calls) == 3:
            raise InterruptedError
        original_write_reports(*args)

    monkeypatch.setattr(upload_checks, "write_reports", fail_in_second_batch)
    with pytest.raises(InterruptedError):
        month_end.month_end_run(spark, str(inbox), out_dir, checks_per_wave=4)
    completed_reports = read_reports(out_dir)
    assert 0 < len(completed_reports) < 8

    status_df = month_end.month_end_run(spark, str(inbox), out_dir)
    assert collect_sorted_tuples(status_df, "status") == [("done",)] * 8
    assert completed_reports.items() < read_reports(out_dir).items()
    assert sorted(
        Counter(text for text, _ in read_reports(out_dir).values()).values()
    ) == [4, 4]
    assert len(read_stored_rows(spark, out_dir, "purchase_exceptions")) == 4 * 9


def test_intake_tracks_latest_file_across_restarts(spark, inbox, out_dir):
    def upload_and_ingest(num_rows: int, file_id: int, day: int) -> list[tuple]:
        content = files.build_csv([["cell"]] * num_rows)
        write_upload(
            inbox, "sales_local", content, file_id, day=day, name="my sales.csv"
        )
        current_df = stream_workbook_intake(spark, str(inbox), out_dir)
        return collect_sorted_tuples(
            current_df, "file_id", "files_seen", "sheets", "raw_rows"
        )

    assert upload_and_ingest(2, file_id=1, day=5) == [(1, 1, 1, 2)]
    assert upload_and_ingest(3, file_id=2, day=4) == [(1, 2, 1, 2)]
    assert read_stored_rows(spark, out_dir, "current_rows", "file_id") == [(1,), (1,)]
    assert upload_and_ingest(0, file_id=3, day=5) == [(3, 3, 0, 0)]
    assert read_stored_rows(spark, out_dir, "current_rows") == []
    assert read_stored_rows(spark, out_dir, "undecodable_uploads", "file_id") == [(3,)]
    assert upload_and_ingest(1, file_id=4, day=6) == [(4, 4, 1, 1)]
    assert read_stored_rows(spark, out_dir, "undecodable_uploads") == []


def test_intake_handles_empty_inbox_then_empty_misplaced_and_duplicate_files(
    spark, inbox, out_dir
):
    inbox.mkdir()
    assert stream_workbook_intake(spark, str(inbox), out_dir).isEmpty()
    write_upload(inbox, "sales_local", b"a", file_id=1, day=1, name="sales.csv")
    write_upload(
        inbox, "sales_local", b"a\n,,\n,b,", file_id=1, day=2, name="sales.csv"
    )
    write_upload(inbox, "sales_portal", b"", file_id=2)
    write_upload(
        inbox, "sales_local", b"a", file_id=3, business_id=None, name="sales.csv"
    )
    current_df = stream_workbook_intake(spark, str(inbox), out_dir)
    actual = collect_sorted_tuples(
        current_df, "file_id", "files_seen", "sheets", "raw_rows"
    )
    assert actual == [(1, 2, 1, 2), (2, 1, 0, 0)]
    assert len(read_stored_rows(spark, out_dir, "misplaced_files")) == 1
