"""Test incremental updates to the supplier name history (SCD Type 2)."""

import pytest

from tests.support.compare import collect_sorted_tuples
from tests.support.tables import APRIL, JUNE, MAY, write_tables
from tieout.plans.suppliers import supplier_name_history


def test_new_months_are_merged_into_stored_history(spark, tmp_path_factory, out_dir):
    def merge_filings(*filings: tuple, after=None) -> list[tuple]:
        rows = [
            dict(zip(("gstin", "tax_period", "trade_name"), filing))
            for filing in filings
        ]
        data_dir = write_tables(tmp_path_factory.mktemp("month"), portal_invoices=rows)
        return collect_sorted_tuples(
            supplier_name_history(spark, data_dir, out_dir, after)
        )

    unchanged_row = ("B", 1, "Beta", APRIL, None)
    assert merge_filings(("A", APRIL, "Alpha"), ("B", APRIL, "Beta")) == [
        ("A", 1, "Alpha", APRIL, None),
        unchanged_row,
    ]
    may_filings = [("A", MAY, "ALPHA"), ("B", MAY, "Beta")]
    assert merge_filings(*may_filings, ("A", JUNE, "Alpha"), ("C", JUNE, " ")) == [
        ("A", 1, "Alpha", APRIL, MAY),
        ("A", 2, "ALPHA", MAY, JUNE),
        ("A", 3, "Alpha", JUNE, None),
        unchanged_row,
    ]
    assert merge_filings(("C", MAY, "Gamma"), after=APRIL) == [
        ("A", 1, "Alpha", APRIL, None),
        unchanged_row,
        ("C", 1, "Gamma", MAY, None),
    ]


def test_late_arriving_rows_are_merged_automatically(spark, tmp_path_factory, out_dir):
    def merge_filings(*filings: tuple) -> list[tuple]:
        columns = ("business_id", "gstin", "tax_period", "trade_name")
        rows = [dict(zip(columns, filing)) for filing in filings]
        data_dir = write_tables(tmp_path_factory.mktemp("month"), portal_invoices=rows)
        return collect_sorted_tuples(supplier_name_history(spark, data_dir, out_dir))

    initial_filings = [(1, "A", month, "Alpha") for month in (APRIL, MAY, JUNE)]
    assert merge_filings(*initial_filings) == [("A", 1, "Alpha", APRIL, None)]
    late_filing = (1, "A", MAY, "ALPHA")
    new_business_filing = (2, "B", APRIL, "Beta")
    with pytest.raises(ValueError, match="must also hold .*2022-06-01"):
        merge_filings(late_filing)
    assert merge_filings(*initial_filings, late_filing, new_business_filing) == [
        ("A", 1, "Alpha", APRIL, MAY),
        ("A", 2, "ALPHA", MAY, JUNE),
        ("A", 3, "Alpha", JUNE, None),
        ("B", 1, "Beta", APRIL, None),
    ]
