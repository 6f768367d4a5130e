"""Test that estimates and samples stay within their stated error bounds of the exact results."""

import re
from collections import Counter
from math import sqrt
from statistics import mean

import pytest

from tests.support import brute_force
from tests.support.brute_force import group_rows
from tests.support.compare import run_reference_sql, collect_rows, collect_sorted_tuples
from tests.support.tables import read_rows, write_tables
from tieout.jobs import JOBS
from tieout.sources.tables import PURCHASE_TABLES


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_merge_across_runs(spark, data_dir, tmp_path, out_dir):
    for year in (2022, 2023):
        tables = {
            name: [
                row
                for row in read_rows(data_dir, name)
                if row["tax_period"].year == year
            ]
            for name in PURCHASE_TABLES
        }
        year_dir = write_tables(tmp_path / str(year), **tables)
        estimates = collect_rows(
            JOBS["approx_distinct_counts"](spark, year_dir, out_dir)
        )

    ledger = run_reference_sql("purchase_rows", data_dir)
    rows_by_period = group_rows(ledger, "tax_period") | {(None,): ledger}
    assert len(estimates) == len(rows_by_period)
    for estimate in estimates:
        rows = [
            row
            for row in rows_by_period[estimate["tax_period"],]
            if row["gstin"] is not None
        ]
        local, gov = brute_force.split_local_and_gov(rows)
        with_invoice_no = [row for row in gov if row["invoice_no"] is not None]
        invoices = [row for row in with_invoice_no if row["source"] == "invoice"]
        for name, groups in {
            "local_suppliers": group_rows(local, "gstin"),
            "gov_suppliers": group_rows(gov, "gstin"),
            "all_suppliers": group_rows(rows, "gstin"),
            "gov_invoices": group_rows(invoices, "gstin", "invoice_no"),
        }.items():
            assert estimate[name] == pytest.approx(len(groups), rel=0.02)


def test_gap_quantiles_are_within_rank_error(spark, data_dir):
    failing_rows = [
        row for row in run_reference_sql("supplier_months", data_dir) if row["fails"]
    ]
    rows_by_period = group_rows(failing_rows, "tax_period")
    estimates = collect_sorted_tuples(JOBS["approx_gap_quantiles"](spark, data_dir))
    assert len(estimates) == 4 * len(rows_by_period)
    for period, percentile, gap in estimates:
        gaps = [
            max(abs(row["taxable_gap"]), abs(row["tax_gap"]))
            for row in rows_by_period[period,]
        ]
        assert gap in gaps
        assert (
            sum(other < gap for other in gaps)
            <= (percentile / 100 + 0.001) * len(gaps) + 1
        )
        assert (
            sum(other <= gap for other in gaps)
            >= (percentile / 100 - 0.001) * len(gaps) - 1
        )


def test_heavy_hitter_suppliers_match_exact_counts(spark, data_dir):
    counts = Counter(
        row["gstin"] for row in run_reference_sql("unmatched_purchases", data_dir)
    )
    heavy_hitters = sorted(
        item for item in counts.items() if item[1] >= 0.002 * counts.total()
    )
    assert (
        collect_sorted_tuples(JOBS["approx_heavy_suppliers"](spark, data_dir))
        == heavy_hitters
    )


def test_sales_screen_has_no_false_positives_and_high_recall(spark, data_dir):
    exact_keys = set(
        group_rows(run_reference_sql("reconcile_sales", data_dir), "side", "line_id")
    )
    flagged_keys = collect_sorted_tuples(
        JOBS["approx_sales_screen"](spark, data_dir), "side", "line_id"
    )
    assert set(flagged_keys) <= exact_keys
    assert 0.99 * len(exact_keys) <= len(flagged_keys) == len(set(flagged_keys))


def test_similar_supplier_names_match_brute_force(spark, data_dir):
    def read_normalized_names(table: str, column: str) -> set[str]:
        names = {row[column] or "" for row in read_rows(data_dir, table)}
        cleaned_names = (
            re.sub(r"[^0-9A-Za-z\x80-\U0010ffff]", "", name) for name in names
        )
        return {
            name.encode().upper().decode() for name in cleaned_names if len(name) >= 3
        }

    portal_names = read_normalized_names(
        "portal_invoices", "trade_name"
    ) | read_normalized_names("portal_notes", "trade_name")
    best_scores = (
        (
            name,
            max(brute_force.trigram_similarity(name, other) for other in portal_names),
        )
        for name in read_normalized_names("purchase_register", "particulars")
        - portal_names
    )
    expected = sorted(pair for pair in best_scores if pair[1] >= 0.6)
    assert expected
    matches_df = JOBS["similar_supplier_names"](spark, data_dir)
    assert collect_sorted_tuples(matches_df, "local_name", "similarity") == expected


def test_audit_sample_is_uniform_and_deterministic(spark, medium_dir, tmp_path):
    outcomes = run_reference_sql("purchase_row_outcomes", medium_dir)
    eligible_rows = group_rows(outcomes, "source", "outcome")[
        "register", "totals_agree"
    ]
    sample = collect_rows(JOBS["audit_sample"](spark, medium_dir))
    sample_by_business = group_rows(sample, "business_id")
    relative_ranks = []
    for business, rows in group_rows(eligible_rows, "business_id").items():
        eligible_ids = sorted(row["line_id"] for row in rows)
        indices = {
            eligible_ids.index(row["line_id"])
            for row in sample_by_business.pop(business)
        }
        assert len(indices) == min(len(eligible_ids), 20)
        relative_ranks += [
            (i + 0.5) / len(eligible_ids) for i in indices if len(eligible_ids) > 20
        ]
    assert not sample_by_business
    assert abs(mean(relative_ranks) - 0.5) <= 1.2 / sqrt(len(relative_ranks))

    reversed_tables = {
        name: read_rows(medium_dir, name)[::-1] for name in PURCHASE_TABLES
    }
    reversed_dir = write_tables(tmp_path, **reversed_tables)
    line_ids = sorted((row["line_id"],) for row in sample)
    assert (
        collect_sorted_tuples(JOBS["audit_sample"](spark, reversed_dir), "line_id")
        == line_ids
    )
    assert (
        collect_sorted_tuples(
            JOBS["audit_sample"](spark, medium_dir, seed=2), "line_id"
        )
        != line_ids
    )
