"""Test jobs on small inputs against hand-computed results."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import workbooks as files
from tests.support.compare import collect_sorted_tuples
from tests.support.tables import (
    APRIL,
    JUNE,
    LOADED_AT,
    MAY,
    parse_csv_rows,
    write_tables,
)
from tieout.jobs import JOBS
from tieout.sinks.stored_table import StoredTable

AUGUST = date(2022, 8, 1)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: JOBS[name](spark, write_tables(tmp_path, **tables))


def parse_monthly_rows(text: str) -> list[dict]:
    """Parse CSV rows, converting the ``month`` column to a ``tax_period`` in 2022."""
    rows = parse_csv_rows(text)
    return [{"tax_period": date(2022, int(row.pop("month")), 1)} | row for row in rows]


def make_raw_sheet_rows(
    file_id: int, *rows: list[str], name: str = "b2b", index: int = 0
) -> list[dict]:
    """Build raw rows for a sales register received ``file_id`` days after ``LOADED_AT``."""
    metadata = {
        "file_id": file_id,
        "kind": "sales_local",
        "received_at": LOADED_AT + timedelta(file_id),
    }
    metadata |= {"sheet_index": index, "sheet_name": name}
    return [
        metadata | {"src_row": row_number, "cells": cells}
        for row_number, cells in enumerate(rows, 1)
    ]


def test_purchase_exception_causes(run):
    causes_df = run(
        "purchase_exception_causes",
        purchase_register=parse_monthly_rows("""
            month,gstin,ref_no,taxable_value
            4,A,inv-1,100
            4,A,2,200
            4,A,3,300
            4,A,,400
            4,B,9,500
        """),
        portal_invoices=parse_monthly_rows("""
            month,gstin,invoice_no,taxable_value
            4,A,INV/1,150
            6,A,2,200
        """),
    )
    assert collect_sorted_tuples(
        causes_df, "source", "line_id", "cause", "other_period"
    ) == [
        ("invoice", 1, "amount_differs", None),
        ("invoice", 2, "other_month", APRIL),
        ("register", 1, "amount_differs", None),
        ("register", 2, "other_month", JUNE),
        ("register", 3, "document_absent", None),
        ("register", 4, "no_number", None),
        ("register", 5, "supplier_absent", None),
    ]


def test_ineligible_credit_claims(run):
    """Invoice 2 is partly ineligible, 3 has only its eligible part booked, and 4 is not booked."""
    claims_df = run(
        "ineligible_credit_claims",
        purchase_register=parse_csv_rows(
            "gstin,ref_no,igst \n A,1,18 \n A,2,30 \n A,3,10"
        ),
        portal_invoices=parse_csv_rows("""
            gstin,invoice_no,igst,itc_availability,reason
            A,1,20,No,late
            A,2,18,Yes,
            A,2,12,No,place
            A,3,10,Yes,
            A,3,5,No,place
            A,4,7,No,late
        """),
    )
    assert collect_sorted_tuples(claims_df) == [
        (1, "A", "1", APRIL, 18, 18, "late"),
        (1, "A", "2", APRIL, 30, 12, "place"),
    ]


def test_sales_date_order(run):
    raw_dates = [
        (1, "04/05/2022"),
        (1, "13/05/2022"),
        (2, "05/04/2022"),
        (3, "01/02/2022"),
    ]
    date_order_df = run(
        "sales_date_order",
        sales_register=[
            {"business_id": business, "invoice_date": text}
            for business, text in raw_dates
        ],
        portal_sales=[
            {"business_id": business, "invoice_date": "04-May-2022"}
            for business in (1, 2, 3)
        ],
    )
    assert collect_sorted_tuples(date_order_df) == [
        (1, 1, 0, 1, "day_first"),
        (2, 1, 1, 0, "month_first"),
        (3, 1, 0, 0, "unclear"),
    ]


def test_supplier_scorecard(run):
    scores_df = run(
        "supplier_scorecard",
        purchase_register=[
            *parse_monthly_rows(
                "month,gstin,taxable_value \n 4,A,100 \n 5,A,100 \n 4,B,5"
            ),
            {"business_id": 2, "gstin": "A", "taxable_value": 70},
        ],
        portal_invoices=parse_monthly_rows("""
            month,gstin,taxable_value,invoice_date,filing_date
            4,A,60,1/4/2022,11/4/2022
            4,A,50,5/4/2022,3/4/2022
            5,A,10,1/5/2022,31/5/2022
            5,A,10,1/5/2022,21/5/2022
            5,A,10,someday,21/5/2022
        """),
    )
    assert collect_sorted_tuples(scores_df) == [
        ("A", 2, 3, 2, 1, 10, 30),
        ("B", 1, 1, 0, 1, None, None),
    ]


def test_counterparty_cross_check(run):
    def make_purchase(v_code: str, value: int, month: date = APRIL) -> dict:
        keys = {"business_id": 2, "tax_period": month, "gstin": "S"}
        return keys | {"v_code": v_code, "taxable_value": value}

    totals_df = run(
        "counterparty_cross_check",
        businesses=[{"gstin": "S"}, {"gstin": "B"}, {"gstin": "B"}],
        sales_register=parse_csv_rows(
            "gstin,taxable_value \n B,100.50 \n B,9.50 \n S,7 \n X,8"
        ),
        purchase_register=[
            make_purchase("PV", 100),
            make_purchase("PR", -40),
            make_purchase("PV", 11, MAY),
        ],
    )
    assert collect_sorted_tuples(totals_df) == [
        (1, 2, APRIL, 110, 100, "Yes"),
        (1, 2, MAY, 0, 11, "No"),
    ]


def test_period_tax_position(run):
    """Two tax amounts of 0.125 are summed before rounding."""
    position_df = run(
        "period_tax_position",
        sales_register=parse_csv_rows(
            "taxable_value,tax_rate\n2.50,5\n2.50,5\n100,18\n100,18%"
        ),
        portal_sales=[{"taxable_value": 100, "tax_rate": 12}],
        purchase_register=[{"cgst": 2, "sgst": 2, "cess": 50}],
        portal_invoices=[{"igst": 9}],
        portal_notes=[{"igst": 4, "doc_type": "Credit Note"}],
    )
    expected_amounts = map(Decimal, ["18.25", "12", "4", "5", "14.25", "7", "7.25"])
    assert collect_sorted_tuples(position_df) == [(1, APRIL, *expected_amounts)]


def test_cross_period_matches(run):
    """Ties between equally close months go to the later one; a four-month gap is out of range."""
    matches_df = run(
        "cross_period_matches",
        purchase_register=parse_monthly_rows(
            "month,gstin,taxable_value \n 5,A,101 \n 4,A,700"
        ),
        portal_invoices=parse_monthly_rows(
            "month,gstin,taxable_value \n 4,A,99 \n 6,A,104 \n 8,A,700"
        ),
    )
    assert collect_sorted_tuples(matches_df) == [
        (1, 1, MAY, "A", "invoice", 2, JUNE, 1),
        (2, 1, APRIL, "A", None, None, None, None),
    ]


def test_running_supplier_gap(run):
    gaps_df = run(
        "running_supplier_gap",
        purchase_register=parse_monthly_rows(
            "month,gstin,taxable_value,igst\n4,A,5,0\n5,A,50,0\n6,A,0,20"
        ),
        portal_invoices=parse_monthly_rows(
            "month,gstin,taxable_value,igst \n 8,A,40,3"
        ),
    )
    assert collect_sorted_tuples(gaps_df.drop("business_id", "gstin")) == [
        (APRIL, 5, 0, 5, 0, 0),
        (MAY, 50, 0, 55, 0, 1),
        (JUNE, 0, 20, 55, 20, 2),
        (AUGUST, -40, -3, 15, 17, 1),
    ]


def test_reupload_differences(run):
    rows = make_raw_sheet_rows(1, ["a"], ["a"], ["b"]) + make_raw_sheet_rows(
        2, ["c"], ["a"], ["b"], ["b"]
    )
    rows += make_raw_sheet_rows(3, ["b"], ["b"], ["a"], ["c"]) + make_raw_sheet_rows(
        3, ["x"], name="notes", index=1
    )
    differences_df = run("reupload_differences", sheet_rows=rows)
    assert collect_sorted_tuples(
        differences_df.drop("business_id", "tax_period", "kind")
    ) == [
        (2, 1, 2, 2, 1, False),
        (3, 2, 4, 0, 0, True),
    ]


def test_sales_number_gaps(run):
    booked_numbers = [
        "INV-007",
        " inv/10 ",
        "INV10",
        "INV11",
        "5",
        "9" * 18,
        "1" * 19,
        "A1x",
        None,
    ]
    gaps_df = run(
        "sales_number_gaps",
        sales_register=[{"invoice_no": number} for number in booked_numbers],
        portal_sales=[
            {"invoice_no": number} for number in ("INV8", "INV-08", "INV20", "B9")
        ],
    )
    assert collect_sorted_tuples(gaps_df) == [
        (1, "", 6, 10**18 - 2, 0, 10**18 - 7),
        (1, "INV", 8, 9, 1, 1),
    ]


def test_infer_sales_date_formats(run, hot_groups):
    expected = {
        "1/2/2022 24:00": (None, "unreadable"),
        " ": (None, "blank"),
        None: (None, "blank"),
        "13/05/2022": (datetime(2022, 5, 13), "ok"),
        " 04/05/2022 ": (datetime(2022, 5, 4), "ok"),
        "04/05/2022 12:30am": (datetime(2022, 5, 4, 0, 30), "ok"),
        "04/05/2022T1:02:03.1234569 PM": (
            datetime(2022, 5, 4, 13, 2, 3, 123_456),
            "ok",
        ),
        "05/13/2022": (datetime(2022, 5, 13), "other_form"),
        "5-OCT-22T23:59": (datetime(2022, 10, 5, 23, 59), "other_form"),
        "2023-03-12 2:30:00": (datetime(2023, 3, 12, 2, 30), "other_form"),
        "04/05/2022 13:00 PM": (None, "unreadable"),
        "04/05/2022 0:10 AM": (None, "unreadable"),
        "04/05/2022  1:00": (None, "unreadable"),
        "31/04/2022": (None, "unreadable"),
    }
    dates_df = run(
        "infer_sales_date_formats",
        sales_register=[{"invoice_date": text} for text in expected],
        portal_sales=[
            {"invoice_date": "04/05/2022"},
            {"business_id": 2, "invoice_date": "?"},
        ],
    )
    assert collect_sorted_tuples(dates_df.drop("business_id", "tax_period")) == [
        ("gov", 1, "M/d/yyyy", datetime(2022, 4, 5), "ok"),
        ("gov", 2, None, None, "unreadable"),
        *(
            ("local", line_id, "d/M/yyyy", *parsed)
            for line_id, parsed in enumerate(expected.values(), 1)
        ),
    ]


def test_consolidated_ledger_applies_late_rows_and_newer_files(
    spark, tmp_path, out_dir
):
    def consolidate(**tables: list[dict]) -> list[tuple]:
        ledger_df = JOBS["consolidated_ledger"](
            spark, write_tables(tmp_path, **tables), out_dir
        )
        return collect_sorted_tuples(
            ledger_df, "origin", "ledger", "file_id", "row_id", "taxable_value"
        )

    def make_workbook_row(file_id: int, content: bytes) -> dict:
        metadata = {
            "file_id": file_id,
            "kind": "purchase_portal",
            "file_name": "gov.xlsx",
        }
        return metadata | {"content": content}

    def make_sales_rows(file_id: int, value: str) -> list[dict]:
        return make_raw_sheet_rows(
            file_id, files.SALES_HEADER, ["A", "1", "2022-04-01", "118", "18", value]
        )

    notes = [{"gstin": "A", "doc_type": "Credit Note", "taxable_value": "30"}]
    assert consolidate(
        purchase_register=[{"taxable_value": 10}],
        workbooks=[make_workbook_row(1, files.build_portal_workbook([], notes))],
        sheet_rows=make_sales_rows(1, "100.99"),
    ) == [
        ("sheet_rows", "sales_register", 1, 2, Decimal("100.99")),
        ("table", "purchase_register", None, 1, 10),
        ("workbooks", "portal_notes", 1, 7, -30),
    ]
    assert consolidate(
        purchase_register=[{"line_id": 2, "taxable_value": 20}],
        workbooks=[make_workbook_row(2, b"")],
        sheet_rows=make_sales_rows(2, "7"),
    ) == [
        ("sheet_rows", "sales_register", 2, 2, 7),
        ("table", "purchase_register", None, 1, 10),
        ("table", "purchase_register", None, 2, 20),
    ]
    rejected_df = StoredTable(spark, f"{out_dir}/refused_deliveries").read()
    assert collect_sorted_tuples(rejected_df, "origin", "problem") == [
        ("workbooks", "the file is empty")
    ]
