"""Test purchase reconciliation on small, hand-verifiable ledgers and check its invariants."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from tests.support import golden
from tests.support.compare import (
    assert_same_rows,
    run_reference_sql,
    report_path,
    collect_rows,
    collect_sorted_tuples,
)
from tests.support.tables import MAY, read_rows, write_tables
from tieout import PurchaseRules
from tieout.plans import purchases as jobs
from tieout.plans.inputs import read_purchases
from tieout.purchases.check import purchase_exceptions
from tieout.purchases.ledger import purchase_ledger
from tieout.sinks.stored_table import StoredTable
from tieout.sources.tables import PURCHASE_TABLES, read_tables

CLEAN_ROW = {"gstin": "B", "taxable_value": 5}


@pytest.fixture
def golden_dir(tmp_path):
    return write_tables(tmp_path / "golden", **golden.TABLES)


def test_supplier_totals_include_match_status_and_name(spark, golden_dir):
    totals_df = jobs.reconcile_supplier_totals(spark, golden_dir)
    assert collect_sorted_tuples(
        totals_df, "gstin", "is_same", "name", "taxable_local", "taxable_gov"
    ) == [
        ("A", "Yes", "Alpha", 1000, 1010),
        ("B", "No", "Beta", 1000, Decimal("1010.01")),
        ("C", "No", "Gamma New", 300, 370),
        ("D", "No", "", 600, 0),
        ("E", "No", "Epsilon", 200, 100),
        ("F", "No", "Zeta", Decimal("174.90"), Decimal("1075.10")),
        ("G", "No", "Eta", 400, 400),
        ("H", "No", "Theta", 0, 800),
        ("I", "No", "Iota", 50, 0),
        ("J", "Yes", "", 400, 400),
    ]


def test_stored_exceptions_are_sorted_by_gstin_and_value(spark, golden_dir, out_dir):
    jobs.reconcile_purchases(spark, golden_dir, out_dir)
    stored_rows = pq.read_table(f"{out_dir}/purchase_exceptions/rows").to_pylist()
    assert [(row["gstin"], row["side"], row["invoice_no"]) for row in stored_rows] == [
        ("B", "local_only", "PV/2"),
        ("B", "gov_only", "b1/a-long-number"),
        ("C", "gov_only", "dn1"),
        ("D", "local_only", "PV/5"),
        ("F", "local_only", "PV/10"),
        ("F", "gov_only", "f3"),
        ("F", "gov_only", "f4"),
        ("H", "gov_only", "h1"),
        ("I", "local_only", "PV/13"),
    ]


@pytest.mark.parametrize(
    ("rules", "suppliers"),
    [
        (PurchaseRules(tolerance=70), "DFFFH"),
        (PurchaseRules(tolerance=Decimal("9.99")), "AABBCDFFFHI"),
        (PurchaseRules(rounding_step=100), "CDFHI"),
        (PurchaseRules(credit_label="CN"), "BBCCCDFFFHI"),
    ],
)
def test_custom_rules_change_exceptions(spark, golden_dir, rules, suppliers):
    exceptions_df = purchase_exceptions(read_purchases(spark, golden_dir, rules), rules)
    assert (
        "".join(gstin for (gstin,) in collect_sorted_tuples(exceptions_df, "gstin"))
        == suppliers
    )


def test_empty_scope_reconciles_across_all_months(spark, tmp_path, out_dir):
    may_invoices = [row | {"tax_period": MAY} for row in golden.INVOICES]
    data_dir = write_tables(
        tmp_path, **golden.TABLES | {"portal_invoices": may_invoices}
    )
    jobs.purchase_report(spark, data_dir, out_dir, PurchaseRules(scope=()))
    report = (tmp_path / "out/purchase_report.txt").read_text()
    assert report.startswith(golden.FIRST_PURCHASE_BLOCK)


def test_run_overwrites_only_its_input_scopes(spark, tmp_path, out_dir):
    register = [*golden.REGISTER, CLEAN_ROW | {"business_id": 2, "taxable_value": 50}]
    initial_dir = write_tables(
        tmp_path / "first", **golden.TABLES | {"purchase_register": register}
    )
    clean_dir = write_tables(
        tmp_path / "clean", purchase_register=[CLEAN_ROW], portal_invoices=[CLEAN_ROW]
    )
    for job in (jobs.reconcile_purchases, jobs.purchase_report):
        job(spark, initial_dir, out_dir)
    report_file = report_path(out_dir, "purchase_report")
    assert report_file.read_text().startswith(golden.FIRST_PURCHASE_BLOCK)

    for job in (jobs.reconcile_purchases, jobs.purchase_report):
        assert job(spark, clean_dir, out_dir).isEmpty()
    stored_df = StoredTable(spark, f"{out_dir}/purchase_exceptions").read()
    assert collect_sorted_tuples(stored_df, "business_id", "invoice_no") == [(2, "/")]
    assert report_file.read_text() == ""
    assert "50.00" in report_path(out_dir, "purchase_report", business_id=2).read_text()


def test_schema_validation_rejects_missing_columns_and_wrong_types(spark, golden_dir):
    register, invoices, notes = read_tables(spark, golden_dir, *PURCHASE_TABLES)
    invalid_notes = notes.drop("doc_type").withColumn("igst", lit("9"))
    with pytest.raises(
        ValueError, match="notes: column igst is string.*doc_type is missing"
    ):
        purchase_ledger(register, invoices, invalid_notes)


def test_exceptions_are_symmetric_when_sides_are_swapped(spark, awkward_dir):
    ledger = read_purchases(spark, awkward_dir, PurchaseRules())
    swapped_ledger = ledger.withColumn("is_local", ~col("is_local"))
    opposite_side = expr("if(side = 'gov_only', 'local_only', 'gov_only')")
    actual_df = purchase_exceptions(swapped_ledger.repartition(5)).withColumn(
        "side", opposite_side
    )
    assert_same_rows(actual_df, purchase_exceptions(ledger))
    assert purchase_exceptions(ledger.union(swapped_ledger)).isEmpty()


def test_read_followup_list_preserves_order(spark, golden_dir, out_dir):
    jobs.supplier_followup_lists(spark, golden_dir, out_dir)
    followup_rows = collect_rows(jobs.read_followup_list(spark, out_dir, "F"))
    assert [row["invoice_no"] for row in followup_rows] == ["PV/10", "f3", "f4"]


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_incremental_rerun_equals_full_recompute(
    spark, request, tables, tmp_path, out_dir
):
    data_dir = request.getfixturevalue(tables)
    portal_tables = {name: read_rows(data_dir, name) for name in PURCHASE_TABLES[1:]}
    corrected_rows = run_reference_sql("apply_register_edits", data_dir)
    corrected_dir = write_tables(
        tmp_path / "corrected", purchase_register=corrected_rows, **portal_tables
    )
    before, after = (
        run_reference_sql("reconcile_purchases", d) for d in (data_dir, corrected_dir)
    )
    expected = [
        row | {"status": "open" if row in after else "resolved"} for row in before
    ]
    expected += [row | {"status": "new"} for row in after if row not in before]
    assert {row["status"] for row in expected} == {"open", "resolved", "new"}

    assert_same_rows(jobs.rerun_corrected_scopes(spark, data_dir, out_dir), expected)
    assert_same_rows(StoredTable(spark, f"{out_dir}/purchase_exceptions").read(), after)


def test_rerun_writes_only_affected_scopes(spark, tmp_path, out_dir):
    bookings = [
        {"business_id": business_id, "gstin": "A", "taxable_value": 50}
        for business_id in (1, 2)
    ]
    moved_booking = bookings[0] | {"line_id": 1, "business_id": 3}
    data_dir = write_tables(
        tmp_path, purchase_register=bookings, register_edits=[moved_booking]
    )
    changes_df = jobs.rerun_corrected_scopes(spark, data_dir, out_dir)
    assert collect_sorted_tuples(changes_df, "business_id", "status") == [
        (1, "resolved"),
        (2, "open"),
        (3, "new"),
    ]
    second_write = pq.read_table(f"{out_dir}/purchase_exceptions/rows/write=000000002")
    assert second_write["business_id"].to_pylist() == [3]


def test_rerun_is_idempotent_after_failure_with_existing_output(
    spark, tmp_path, out_dir
):
    def raise_interrupted(*_):
        raise InterruptedError

    bookings = [
        {"business_id": business_id, "gstin": "A", "taxable_value": 50}
        for business_id in (1, 2)
    ]
    unrelated_bookings = [bookings[0] | {"business_id": 9}]
    jobs.reconcile_purchases(
        spark, write_tables(tmp_path, purchase_register=unrelated_bookings), out_dir
    )
    moved_booking = bookings[0] | {"line_id": 1, "business_id": 3}
    data_dir = write_tables(
        tmp_path / "own", purchase_register=bookings, register_edits=[moved_booking]
    )
    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(jobs.edits, "exception_changes", raise_interrupted)
        jobs.rerun_corrected_scopes(spark, data_dir, out_dir)
    expected = [(1, "resolved"), (2, "open"), (3, "new")]
    for _ in range(2):
        changes_df = jobs.rerun_corrected_scopes(spark, data_dir, out_dir)
        assert collect_sorted_tuples(changes_df, "business_id", "status") == expected
