"""Jobs that audit, explain and summarize the results of the purchase check."""

from pyspark.sql import DataFrame, SparkSession

from tieout.plans.inputs import read_portal_purchases, read_purchases
from tieout.purchases import (
    audit,
    documents,
    estimates,
    explain,
    register_checks,
    trends,
)
from tieout.purchases.closest_pairs import match_closest_pairs
from tieout.purchases.one_to_one import match_one_to_one
from tieout.purchases.split_bookings import find_split_bookings
from tieout.rules import PurchaseRules
from tieout.sinks.output import JobOutput
from tieout.sources.tables import read_table

__all__ = [
    "annual_reconciliation",
    "approx_distinct_counts",
    "approx_gap_quantiles",
    "approx_heavy_suppliers",
    "audit_sample",
    "bucket_match_pairs",
    "closest_first_pairing",
    "credit_at_risk_rollup",
    "cross_period_matches",
    "duplicate_purchase_entries",
    "exception_ageing",
    "hidden_offsetting_errors",
    "ineligible_credit_claims",
    "invoice_number_reconciliation",
    "missing_gstin_purchases",
    "mistyped_gstin_pairs",
    "near_amount_matches",
    "one_to_one_purchase_match",
    "purchase_exception_causes",
    "purchase_row_outcomes",
    "running_supplier_gap",
    "split_and_merged_bookings",
    "tax_arithmetic_check",
    "tolerance_sweep",
    "top_suppliers_at_risk",
    "unlisted_failed_suppliers",
    "wrong_tax_head",
]


def purchase_row_outcomes(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Classify every purchase row as dropped, passed on totals, matched or unmatched."""
    return audit.classify_row_outcomes(read_purchases(spark, data_dir, rules), rules)


def bucket_match_pairs(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """List the pairs of book and portal rows that matched on rounded amount, for auditing."""
    return audit.build_bucket_pairs(read_purchases(spark, data_dir, rules), rules)


def unlisted_failed_suppliers(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Find suppliers that fail the totals check but have no exception rows in the report."""
    return audit.find_unreported_failures(read_purchases(spark, data_dir, rules), rules)


def hidden_offsetting_errors(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Find unmatched rows that go unreported because they cancel out in the supplier's totals."""
    return audit.find_offsetting_errors(read_purchases(spark, data_dir, rules), rules)


def wrong_tax_head(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Find suppliers whose total tax matches but is booked under the wrong tax head."""
    return audit.find_tax_head_mismatches(read_purchases(spark, data_dir, rules), rules)


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failing suppliers and exceptions at several tolerances and rounding steps."""
    return audit.tolerance_sweep(read_purchases(spark, data_dir, PurchaseRules()))


def audit_sample(
    spark: SparkSession,
    data_dir: str,
    rules: PurchaseRules = PurchaseRules(),
    seed: int = 1,
) -> DataFrame:
    """Sample 20 bookings per business from those that passed on totals alone, for manual review."""
    return audit.audit_sample(read_purchases(spark, data_dir, rules), rules, seed=seed)


def one_to_one_purchase_match(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Match rows one-to-one on rounded amount, exposing bookings that share a portal row."""
    return match_one_to_one(read_purchases(spark, data_dir, rules), rules)


def closest_first_pairing(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Match each failing supplier's rows one-to-one by smallest unrounded amount difference."""
    return match_closest_pairs(read_purchases(spark, data_dir, rules), rules)


def split_and_merged_bookings(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Find exceptions where one row was entered as two or three rows on the other side."""
    return find_split_bookings(read_purchases(spark, data_dir, rules), rules)


def near_amount_matches(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Find exceptions with nearly equal amounts on opposite sides of a rounding boundary."""
    return explain.near_amount_matches(read_purchases(spark, data_dir, rules), rules)


def cross_period_matches(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Find exceptions that match a portal row in a nearby month."""
    return explain.cross_period_matches(read_purchases(spark, data_dir, rules), rules)


def mistyped_gstin_pairs(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Find suppliers reported once per side because their GSTIN is mistyped in the books."""
    return explain.mistyped_gstin_pairs(read_purchases(spark, data_dir, rules), rules)


def invoice_number_reconciliation(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Reconcile purchases by the supplier's invoice number, across all months."""
    ledger = read_purchases(spark, data_dir, rules, keep=["ref_no"])
    return documents.reconcile_by_invoice_number(ledger, rules)


def purchase_exception_causes(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Classify unmatched rows by cause: the invoice differs, is in another month or is missing."""
    ledger = read_purchases(spark, data_dir, rules, keep=["ref_no"])
    return documents.classify_exception_causes(ledger, rules)


def ineligible_credit_claims(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Find booked invoices the portal marks ineligible for tax credit, with the tax to reverse."""
    ledger = read_purchases(
        spark, data_dir, rules, keep=["ref_no", "itc_availability", "reason"]
    )
    return documents.find_ineligible_credit(ledger)


def duplicate_purchase_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find supplier invoices that were booked more than once, with the duplicate tax claimed."""
    return register_checks.find_duplicate_entries(
        read_table(spark, data_dir, "purchase_register")
    )


def missing_gstin_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bookings with no supplier GSTIN and suggest one based on the portal's supplier names."""
    register = read_table(spark, data_dir, "purchase_register")
    return register_checks.missing_gstin_purchases(
        register, read_portal_purchases(spark, data_dir)
    )


def tax_arithmetic_check(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Find bookings whose tax is inconsistent with their taxable value and rate."""
    register = read_table(spark, data_dir, "purchase_register")
    return register_checks.find_tax_arithmetic_faults(register, rules.tolerance)


def annual_reconciliation(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Compare supplier totals over each financial year."""
    return trends.annual_reconciliation(read_purchases(spark, data_dir, rules), rules)


def running_supplier_gap(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Compute each supplier's running difference and failure streak by month."""
    return trends.compute_running_gaps(read_purchases(spark, data_dir, rules), rules)


def credit_at_risk_rollup(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Roll up tax credit missing from the portal, and unclaimed credit, at four levels."""
    return trends.compute_credit_at_risk(read_purchases(spark, data_dir, rules), rules)


def top_suppliers_at_risk(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Return each business's top ten suppliers by booked tax missing from the portal."""
    return trends.top_suppliers_at_risk(read_purchases(spark, data_dir, rules), rules)


def exception_ageing(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Summarize each business's exceptions by age, with the tax amount affected."""
    return trends.exception_ageing(read_purchases(spark, data_dir, rules), rules)


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct supplier and portal invoice counts, per month and across all months.

    Replaces the input's months in ``count_sketches``, then computes all estimates from that table.
    """
    table = JobOutput(spark, out_dir).table("count_sketches", ["tax_period"])
    ledger = read_purchases(spark, data_dir, PurchaseRules())
    table.replace(estimates.build_distinct_count_sketches(ledger))
    return estimates.estimate_distinct_counts(table.read())


def approx_gap_quantiles(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Estimate monthly quantiles of failing suppliers' differences, to help choose a tolerance."""
    return estimates.estimate_gap_quantiles(
        read_purchases(spark, data_dir, rules), rules
    )


def approx_heavy_suppliers(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Find the heavy hitters: suppliers that account for a large share of all unmatched rows."""
    return estimates.find_heavy_hitter_suppliers(
        read_purchases(spark, data_dir, rules), rules
    )
