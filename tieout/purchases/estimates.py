"""Statistics across all businesses, computed from small, mergeable sketches and aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_union,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from tieout.operators.joins import lookup, union_all
from tieout.purchases.check import (
    max_abs_gap,
    compute_supplier_gaps,
    find_unmatched_rows,
)
from tieout.rules import PurchaseRules
from tieout.scratch import materialize

# A sketch has 2 ** 15 registers: at most 32 KiB, with a standard error of 0.6%.
_SKETCH_BITS = 15

# Sketch name -> (row filter, columns whose distinct values are counted).
_SKETCHES = {
    "local_suppliers": ("is_local and gstin is not null", "gstin"),
    "gov_suppliers": ("not is_local and gstin is not null", "gstin"),
    "gov_invoices": (
        "source = 'invoice' and gstin is not null and invoice_no is not null",
        "gstin, invoice_no",
    ),
}

# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2_000


def build_distinct_count_sketches(ledger: DataFrame) -> DataFrame:
    """Build monthly HyperLogLog sketches of each side's suppliers and of the portal's invoices."""
    # Hash first so that empty strings are counted; a sketch of the raw strings would ignore them.
    sketches = [
        hll_sketch_agg(
            expr(f"if({condition}, xxhash64({columns}), null)"), _SKETCH_BITS
        ).alias(name)
        for name, (condition, columns) in _SKETCHES.items()
    ]
    return ledger.groupBy("tax_period").agg(*sketches)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, plus an overall row with a null ``tax_period``."""
    overall = sketches.agg(
        *(hll_union_agg(name, True).alias(name) for name in _SKETCHES)
    )
    sketch_columns = (
        "local_suppliers",
        "gov_suppliers",
        "all_suppliers",
        "gov_invoices",
    )
    estimates = (
        f"coalesce(hll_sketch_estimate({name}), 0) as {name}" for name in sketch_columns
    )
    return (
        union_all([sketches, overall])
        .withColumn(
            "all_suppliers", hll_union("local_suppliers", "gov_suppliers", True)
        )
        .selectExpr("tax_period", *estimates)
    )


def estimate_gap_quantiles(
    ledger: DataFrame,
    rules: PurchaseRules = PurchaseRules(),
    percentiles: Sequence[int] = (25, 50, 90, 99),
) -> DataFrame:
    """Estimate monthly percentiles of ``gap``, each failing supplier's larger absolute gap."""
    gaps = materialize(
        compute_supplier_gaps(ledger, rules)
        .where("fails")
        .select(
            "tax_period",
            max_abs_gap().alias("gap"),
            max_abs_gap().cast("double").alias("size"),
        )
    )
    quantiles = percentile_approx(
        "size", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    percentile_map = map_from_arrays(lit(list(percentiles)), "sizes")
    estimates = gaps.groupBy("tax_period").agg(quantiles.alias("sizes"))
    estimates = estimates.select(
        "tax_period", explode(percentile_map).alias("percentile", "size")
    )
    # percentile_approx works in doubles, so join back to recover each exact decimal amount.
    return (
        lookup(gaps, estimates, ["tax_period", "size"])
        .groupBy("tax_period", "percentile")
        .agg(F.min("gap").alias("gap"))
    )


def find_heavy_hitter_suppliers(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules(), min_share: float = 0.002
) -> DataFrame:
    """Return the suppliers with at least ``min_share`` of all unmatched rows, and their counts.

    Partial aggregation shuffles only one counter per supplier per task, so no sketch is needed and
    the counts are exact.
    """
    unmatched = find_unmatched_rows(ledger, rules)
    counts = unmatched.groupBy("gstin").agg(count("*").alias("unmatched_rows"))
    total_unmatched = counts.agg(F.sum("unmatched_rows")).scalar()
    return counts.where(col("unmatched_rows") >= total_unmatched * min_share)
