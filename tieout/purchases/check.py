"""The purchase check: compare totals per supplier, then match rows by rounded amount.

A supplier-month passes if its taxable value and its combined tax each agree within the tolerance;
row matching is then skipped. In one that fails, a row is an exception if no row of the other side
has the same bucket. Matching is many-to-many and null-safe: a null amount matches a null amount.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, expr

from tieout.functions.money import to_yes_no, total, total_where, within_tolerance
from tieout.functions.text import null_to_empty
from tieout.operators.groups import SkewSplitGroups, split_hot_groups
from tieout.operators.joins import is_broadcastable, lookup
from tieout.purchases.ledger import AMOUNTS, last_portal_name, local_minus_gov
from tieout.rules import PurchaseRules
from tieout.sides import (
    DIRECTIONS,
    SIDES,
    direction_counts,
    exception_side,
    side_counts,
)

EXCEPTION_COLUMNS = ("side", "gstin", "invoice_no", "invoice_date", *AMOUNTS)

# Sort order for exceptions within one supplier and direction.
_SORT_COLUMNS = ("taxable_value", "invoice_no", "invoice_date", "cgst", "sgst", "igst")


def compute_supplier_totals(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Return each side's four sums, the ``is_same`` flag and the portal name per supplier-month."""
    sums = [
        total_where(condition, amount).alias(f"{amount.removesuffix('_value')}_{side}")
        for side, condition in SIDES.items()
        for amount in AMOUNTS
    ]
    totals = drop_null_gstins(ledger).groupBy(*rules.supplier_key)
    totals = totals.agg(*sums, last_portal_name().alias("name"))
    totals_match = within_tolerance(
        rules.tolerance,
        expr("taxable_local - taxable_gov"),
        expr("cgst_local + sgst_local + igst_local - (cgst_gov + sgst_gov + igst_gov)"),
    )
    return totals.select(
        *totals.columns[:-1], to_yes_no(totals_match).alias("is_same"), "name"
    )


def compute_supplier_gaps(
    ledger: DataFrame,
    rules: PurchaseRules = PurchaseRules(),
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Return each side's row count, the two gaps and the ``fails`` flag per supplier-month.

    ``taxable_gap`` and ``tax_gap`` are local minus gov. ``extra_aggs`` run in the same aggregation.
    """
    return (
        drop_null_gstins(ledger)
        .groupBy(*rules.supplier_key)
        .agg(
            *(count.alias(name) for name, count in side_counts().items()),
            *gap_aggregates(),
            *extra_aggs,
        )
        .withColumn("fails", exceeds_tolerance(rules))
    )


def purchase_exceptions(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Return the distinct unmatched rows of failing supplier-months, each with its ``side``."""
    unmatched = find_unmatched_groups(ledger, rules)
    return unmatched.transform(
        lambda rows: deduplicate_exceptions(rows, *rules.scope)
    ).rows()


def find_unmatched_rows(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """The ledger rows behind :func:`purchase_exceptions`, repeats included."""
    return find_unmatched_groups(ledger, rules).rows()


def find_unmatched_groups(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> SkewSplitGroups:
    """Like :func:`find_unmatched_rows`, but still grouped by supplier-month for later steps."""
    failing = with_tolerance_check(ledger, rules).where("fails")
    return with_counterpart_counts(failing, rules.bucket_key).where("counterparts = 0")


def with_tolerance_check(ledger: DataFrame, rules: PurchaseRules) -> SkewSplitGroups:
    """Return the rows that have a gstin, with their supplier-month's gaps and ``fails`` flag."""
    return (
        split_hot_groups(drop_null_gstins(ledger), rules.supplier_key)
        .with_hot_written()
        .with_totals(
            rules.supplier_key,
            taxable_gap=F.sum(local_minus_gov("taxable_value")),
            tax_gap=F.sum(local_minus_gov("tax")),
        )
        .with_columns(fails=exceeds_tolerance(rules))
    )


def with_counterpart_counts(
    groups: SkewSplitGroups, bucket_key: Sequence[str]
) -> SkewSplitGroups:
    """Add each side's row count in the row's bucket, and the other side's as ``counterparts``."""
    return groups.with_totals(bucket_key, **side_counts()).with_columns(
        counterparts=expr("if(is_local, gov_rows, local_rows)")
    )


def drop_null_gstins(ledger: DataFrame) -> DataFrame:
    """Drop rows with a null gstin. Empty or malformed gstins are kept."""
    return ledger.where("gstin is not null")


def gap_aggregates() -> list[Column]:
    """Return the ``taxable_gap`` and ``tax_gap`` aggregate expressions (local minus gov)."""
    return [
        total(local_minus_gov("taxable_value")).alias("taxable_gap"),
        total(local_minus_gov("tax")).alias("tax_gap"),
    ]


def exceeds_tolerance(rules: PurchaseRules) -> Column:
    """Return whether ``taxable_gap`` or ``tax_gap`` exceeds the tolerance in absolute value."""
    return max_abs_gap() > rules.tolerance


def max_abs_gap() -> Column:
    """Return the larger absolute gap, which is the minimum tolerance at which both gaps pass."""
    return expr("greatest(abs(taxable_gap), abs(tax_gap))")


def deduplicate_exceptions(unmatched: DataFrame, *leading_cols: str) -> DataFrame:
    """Project unmatched rows to ``leading_cols`` and the exception columns, then deduplicate."""
    exceptions = unmatched.withColumn("side", exception_side()).select(
        *leading_cols, *EXCEPTION_COLUMNS
    )
    return exceptions.distinct()


def exception_sort_order() -> list[Column]:
    """Return the display order for a supplier's exceptions: by unrounded value, nulls last."""
    return [asc_nulls_last(name) for name in _SORT_COLUMNS]


def sort_exceptions(
    exceptions: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Order each scope's exceptions by gstin and taxable value."""
    return exceptions.orderBy(*rules.supplier_key, *exception_sort_order(), "side")


def count_by_supplier(
    exceptions: DataFrame, ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Count and sum exceptions per supplier-month and direction, and add the supplier's name.

    ``exceptions`` is read more than once. If it is small enough to broadcast, the name lookup is
    restricted to its suppliers.
    """
    key = rules.supplier_key
    counts = exceptions.groupBy(*key).agg(
        *direction_counts(),
        *(
            total_where(f"side = '{side}'", "taxable_value").alias(f"{side}_value")
            for side in DIRECTIONS
        ),
    )
    portal_rows = drop_null_gstins(ledger).where("not is_local")
    if is_broadcastable(exceptions):
        portal_rows = portal_rows.join(
            broadcast(exceptions.select(*key)), key, "left_semi"
        )
    names = portal_rows.groupBy(*key).agg(last_portal_name().alias("name"))
    return lookup(counts, names, key, "left").select(
        *key, null_to_empty("name").alias("name"), *counts.columns[len(key) :]
    )
