"""Audit the purchase check: per-row outcomes and the discrepancies it does not report."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    row_number,
    stack,
    when,
    xxhash64,
)

from tieout.functions.money import MONEY, round_to_bucket, total, within_tolerance
from tieout.operators.joins import lookup, union_all
from tieout.operators.pairs import build_matched_pairs
from tieout.purchases.check import (
    deduplicate_exceptions,
    max_abs_gap,
    compute_supplier_gaps,
    with_counterpart_counts,
    drop_null_gstins,
    with_tolerance_check,
)
from tieout.purchases.ledger import ROW_ID, TAX_HEADS, local_minus_gov
from tieout.rules import PurchaseRules
from tieout.sides import DIRECTIONS, direction_counts


def classify_row_outcomes(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Classify every row as 'no_gstin', 'totals_agree', 'matched' or 'unmatched'.

    ``counterparts`` counts the other side's rows in the same bucket, even if the totals agree.
    """
    outcome = expr(
        "case when not fails then 'totals_agree'"
        " when counterparts > 0 then 'matched' else 'unmatched' end"
    )
    checked_rows = with_counterpart_counts(
        with_tolerance_check(ledger, rules), rules.bucket_key
    ).rows()
    null_gstin_rows = ledger.where("gstin is null").withColumn(
        "outcome", lit("no_gstin")
    )
    return union_all(
        [checked_rows.withColumn("outcome", outcome), null_gstin_rows]
    ).select(*ROW_ID, *rules.bucket_key, "counterparts", "outcome")


def build_bucket_pairs(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Return every pair of local and gov rows that share a bucket in a failing supplier-month.

    A bucket of m local and n gov rows yields m * n pairs. The check itself never builds them;
    :func:`classify_row_outcomes` summarizes the same matches in one row per input row.
    """
    failing = with_tolerance_check(ledger, rules).where("fails")
    rows = with_counterpart_counts(failing, rules.bucket_key).rows()
    return build_matched_pairs(
        rows, rules.bucket_key, [*ROW_ID, "taxable_value"]
    ).selectExpr(
        "local.line_id as local_line_id",
        "gov.source as gov_source",
        "gov.line_id as gov_line_id",
        *rules.bucket_key,
        f"cast(local.taxable_value - gov.taxable_value as {MONEY}) as difference",
    )


def find_unreported_failures(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Return supplier-months that fail on totals but go unreported because every bucket matches.

    ``cause`` is 'tax_only' if the taxable values agree, else 'row_count' if one side has more rows,
    else 'amounts'.
    """
    unmatched_suppliers = (
        drop_null_gstins(ledger)
        .groupBy(*rules.bucket_key)
        .agg(expr("min(is_local) = max(is_local) as one_sided"))
        .where("one_sided")
        .select(*rules.supplier_key)
        .distinct()
    )
    cause = (
        when(within_tolerance(rules.tolerance, "taxable_gap"), "tax_only")
        .when(expr("local_rows != gov_rows"), "row_count")
        .otherwise("amounts")
    )
    failing = compute_supplier_gaps(ledger, rules).where("fails").drop("fails")
    return lookup(
        failing, unmatched_suppliers, rules.supplier_key, "left_anti"
    ).withColumn("cause", cause)


def find_offsetting_errors(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Return unmatched rows that go unreported because their supplier's totals agree."""
    passing = with_tolerance_check(ledger, rules).where("not fails")
    return (
        with_counterpart_counts(passing, rules.bucket_key)
        .rows()
        .where("counterparts = 0")
        .select(*ROW_ID, *rules.supplier_key, "taxable_value", "bucket")
    )


def find_tax_head_mismatches(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Return supplier-months that pass only because the three tax heads are summed together.

    ``booked_as`` describes how the register differs from the portal: 'inter_state' (more igst),
    'in_state' (less igst) or 'uneven_split' (a different split between cgst and sgst).
    """
    head_gaps = {f"{head}_gap": total(local_minus_gov(head)) for head in TAX_HEADS}
    booked_as = (
        when(within_tolerance(rules.tolerance, "igst_gap"), "uneven_split")
        .when(expr("igst_gap > 0"), "inter_state")
        .otherwise("in_state")
    )
    return (
        compute_supplier_gaps(
            ledger, rules, [gap.alias(name) for name, gap in head_gaps.items()]
        )
        .where("not fails")
        .where(~within_tolerance(rules.tolerance, *head_gaps))
        .select(*rules.supplier_key, *head_gaps, booked_as.alias("booked_as"))
    )


def tolerance_sweep(
    ledger: DataFrame,
    tolerances: Sequence[int] = (0, 1, 10, 100),
    rounding_steps: Sequence[int] = (1, 10, 100),
) -> DataFrame:
    """Count failing suppliers and exceptions per month, tolerance and rounding step.

    A supplier-month fails at every tolerance below its larger gap, so totals are compared once
    and rows are matched once per step, not once per combination.
    """
    strictest_rules = PurchaseRules(tolerance=min(tolerances))
    step_buckets = [
        (lit(step), round_to_bucket("taxable_value", step)) for step in rounding_steps
    ]
    buckets = stack(lit(len(step_buckets)), *chain(*step_buckets)).alias(
        "rounding_step", "bucket"
    )

    def find_unmatched_buckets(rows: DataFrame) -> DataFrame:
        return (
            deduplicate_exceptions(
                rows.withColumn("gap", max_abs_gap()), *strictest_rules.scope, "gap"
            )
            .select(*strictest_rules.supplier_key, "gap", "side", buckets)
            .groupBy(*strictest_rules.bucket_key, "rounding_step", "gap")
            .agg(*direction_counts())
            .where("local_only = 0 or gov_only = 0")
        )

    exceptions = (
        with_tolerance_check(ledger, strictest_rules)
        .where("fails")
        .transform(find_unmatched_buckets)
        .rows()
    )
    suppliers = compute_supplier_gaps(ledger, strictest_rules).select(
        "tax_period", max_abs_gap().alias("gap"), lit(1).alias("failed_suppliers")
    )
    suppliers_by_step = union_all(
        [suppliers, ledger.select("tax_period").distinct()]
    ).withColumn("rounding_step", explode(lit(list(rounding_steps))))
    counts = [
        expr(f"coalesce(sum(if(gap > tolerance_rupees, {name}, 0)), 0) as {name}")
        for name in ("failed_suppliers", *DIRECTIONS)
    ]
    return (
        union_all([exceptions, suppliers_by_step])
        .withColumn("tolerance_rupees", explode(lit(list(tolerances))))
        .groupBy("tax_period", "tolerance_rupees", "rounding_step")
        .agg(*counts)
    )


def audit_sample(
    ledger: DataFrame,
    rules: PurchaseRules = PurchaseRules(),
    sample_size: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` local rows per business that passed on totals alone.

    Rows are ordered by a seeded hash of their id, so the sample is independent of storage layout.
    Spark applies the limit within each task before the shuffle, so large businesses cause no skew.
    """
    sample_window = Window.partitionBy("business_id").orderBy(
        xxhash64(lit(seed), "line_id"), "line_id"
    )
    return (
        with_tolerance_check(ledger, rules)
        .rows()
        .where("is_local and not fails")
        .withColumn("drawn", row_number().over(sample_window))
        .where(col("drawn") <= sample_size)
        .select("line_id", *rules.supplier_key, "taxable_value")
    )
