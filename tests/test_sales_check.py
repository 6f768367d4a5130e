"""Test sales reconciliation and its exports on small, hand-verifiable ledgers."""

import csv
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import golden
from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    report_path,
    collect_sorted_tuples,
)
from tests.support.tables import write_tables
from tests.support.workbooks import SALES_COLUMNS, SALES_HEADER
from tieout import SalesRules
from tieout.plans import sales as jobs
from tieout.plans.inputs import read_sales
from tieout.sales.check import sales_exceptions
from tieout.sales.ledger import sales_ledger
from tieout.sales.mismatches import find_mismatch_reasons
from tieout.sinks.stored_table import StoredTable
from tieout.sources.tables import SALES_TABLES, read_tables


@pytest.fixture
def golden_dir(tmp_path):
    return write_tables(tmp_path / "golden", **golden.TABLES)


def test_stored_exceptions_are_sorted_by_date_and_invoice_number(
    spark, golden_dir, out_dir
):
    jobs.reconcile_sales(spark, golden_dir, out_dir)
    stored_rows = pq.read_table(f"{out_dir}/sales_exceptions/rows").to_pylist()
    for side, invoice_numbers in (
        ("local_only", "S3 S4 S7 S7 s9"),
        ("gov_only", "S3 S4 S8 S9"),
    ):
        assert [
            row["invoice_no"] for row in stored_rows if row["side"] == side
        ] == invoice_numbers.split()


def test_report_is_overwritten_with_empty_tables_when_scope_reconciles(
    spark, golden_dir, tmp_path, out_dir
):
    jobs.sales_report(spark, golden_dir, out_dir)
    assert report_path(out_dir, "sales_report").read_text() == golden.SALES_REPORT

    matching_tables = dict.fromkeys(SALES_TABLES, golden.FILED_SALES)
    jobs.sales_report(
        spark, write_tables(tmp_path / "clean", **matching_tables), out_dir
    )
    lines = report_path(out_dir, "sales_report").read_text().splitlines()
    assert len(lines) == 9
    assert "Local but not gov - 0" in lines[2] and "Gov but not local - 0" in lines[6]
    assert (
        lines[3] == lines[7] == "GSTIN I-Number I-Date I-Value Tax-Rate Taxable-Value"
    )


def test_empty_scope_writes_single_report(spark, golden_dir, out_dir):
    jobs.sales_report(spark, golden_dir, out_dir, SalesRules(scope=()))
    assert Path(out_dir, "sales_report.txt").read_text() == golden.SALES_REPORT


def test_custom_date_formats_parse_day_first_dates(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        sales_register=[{"invoice_date": "05/04/2022"}],
        portal_sales=[{"invoice_date": "05-Apr-2022"}],
    )
    assert jobs.reconcile_sales(spark, data_dir).count() == 2
    day_first_rules = SalesRules(date_formats=("d/M/yyyy", "d-MMM-yyyy"))
    assert jobs.reconcile_sales(spark, data_dir, rules=day_first_rules).isEmpty()


def test_unparseable_values_are_reported(spark, tmp_path, out_dir):
    data_dir = write_tables(
        tmp_path,
        sales_register=[
            {"invoice_date": " ", "invoice_value": "1,250.00", "tax_rate": "18%"}
        ],
        portal_sales=[{}, {"invoice_date": "31-Feb-2023"}],
    )
    jobs.reconcile_sales(spark, data_dir, out_dir)
    unparseable_df = StoredTable(spark, f"{out_dir}/unreadable_sales_values").read()
    assert collect_sorted_tuples(
        unparseable_df, "table_name", "line_id", "column_name", "raw_value"
    ) == [
        ("portal_sales", 2, "invoice_date", "31-Feb-2023"),
        ("sales_register", 1, "invoice_value", "1,250.00"),
        ("sales_register", 1, "tax_rate", "18%"),
    ]


def test_schema_validation_ignores_case_and_order_but_requires_all_columns(
    spark, golden_dir
):
    register, portal = read_tables(spark, golden_dir, *SALES_TABLES)
    reordered_df = register.select(
        *(name.upper() for name in reversed(register.columns))
    )
    renamed_df = portal.withColumnsRenamed(dict(zip(SALES_COLUMNS, SALES_HEADER)))
    assert sales_exceptions(sales_ledger(reordered_df, renamed_df)).count() == 9
    with pytest.raises(ValueError, match="portal sales: column tax_rate is missing"):
        sales_ledger(register, portal.drop("tax_rate"))


def test_worklist_is_sorted_by_position_across_files(
    spark, awkward_dir, out_dir, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    jobs.sales_exception_worklist(spark, awkward_dir, out_dir)
    files = sorted(Path(out_dir).glob("sales_worklist/*/*.csv"))
    exported = []
    for file in files:
        with file.open(newline="", encoding="utf-8") as stream:
            exported += [
                (int(row["position"]), row["gstin"]) for row in csv.DictReader(stream)
            ]
    expected = run_reference_sql("sales_exception_worklist", awkward_dir)
    assert len(files) > 1
    assert exported == sorted((row["position"], row["gstin"] or "") for row in expected)


@pytest.mark.parametrize("compare_up_to", [0, 10_000])
def test_both_best_match_strategies_agree_with_reference(
    spark, awkward_dir, compare_up_to
):
    exceptions_df = sales_exceptions(read_sales(spark, awkward_dir, SalesRules()))
    reasons_df = find_mismatch_reasons(exceptions_df, compare_up_to=compare_up_to)
    assert_same_rows(
        reasons_df, run_reference_sql("sales_mismatch_reasons", awkward_dir)
    )
