"""Likely causes of purchase exceptions: rounding boundaries, timing and mistyped GSTINs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, struct

from tieout.functions.money import TOTAL, from_paise, to_paise, total
from tieout.functions.text import normalize_identifier
from tieout.operators.edit_distance import edit_distance_join
from tieout.operators.groups import salted_lookup
from tieout.operators.joins import band_join
from tieout.purchases.check import find_unmatched_rows, drop_null_gstins
from tieout.purchases.ledger import ROW_ID
from tieout.rules import PurchaseRules
from tieout.scratch import materialize


def near_amount_matches(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Match each unmatched booking to the nearest unmatched portal amount within the tolerance.

    114.90 and 115.10 fall into different buckets although they are 20 paise apart. ``candidates``
    counts the portal rows within the tolerance; ties prefer invoices, then the smallest
    ``line_id``. Amounts are deduplicated before the join, so duplicates add no pairs.
    """
    key = rules.supplier_key
    unmatched = materialize(
        find_unmatched_rows(ledger, rules)
        .where("taxable_value is not null")
        .select(*key, *ROW_ID, "is_local", to_paise("taxable_value").alias("paise"))
    )
    local = unmatched.where("is_local")
    gov_amounts = (
        unmatched.where("not is_local")
        .groupBy(*key, col("paise").alias("gov_paise"))
        .agg(count("*").alias("copies"), F.min(struct(*ROW_ID)).alias("first"))
    )
    local_amounts = local.select(*key, "paise").distinct()
    nearest = (
        band_join(
            local_amounts, gov_amounts, key, "paise", "gov_paise", rules.tolerance_paise
        )
        .groupBy(*key, "paise")
        .agg(
            expr(
                "min(struct(abs(paise - gov_paise) as distance, first, gov_paise)) as nearest"
            ),
            F.sum("copies").alias("candidates"),
        )
    )
    return salted_lookup(local, nearest, [*key, "paise"], "line_id").select(
        col("line_id").alias("local_line_id"),
        *key,
        col("nearest.first.source").alias("gov_source"),
        col("nearest.first.line_id").alias("gov_line_id"),
        from_paise("paise - nearest.gov_paise").alias("difference"),
        "candidates",
    )


def cross_period_matches(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules(), max_months: int = 3
) -> DataFrame:
    """Left join each unmatched booking to an unmatched portal row of its bucket in a nearby month.

    Prefers the nearest month, then the later month, then invoices, then the smallest ``line_id``.
    """
    key = ["business_id", "gstin", "bucket", "tax_period"]
    unmatched = materialize(
        find_unmatched_rows(ledger, rules).select(*key, *ROW_ID, "is_local")
    )
    offsets = [months for months in range(-max_months, max_months + 1) if months]
    best_matches = (
        unmatched.where("not is_local and bucket is not null")
        .groupBy(*key)
        .agg(F.min(struct(*ROW_ID)).alias("first"))
        .withColumn("months_later", explode(lit(offsets)))
        .withColumn("tax_period", expr("add_months(tax_period, -months_later)"))
        .groupBy(*key)
        .agg(
            expr(
                "min(struct(abs(months_later), -months_later, months_later, first)) as best"
            )
        )
    )
    return salted_lookup(
        unmatched.where("is_local"), best_matches, key, "line_id", "left"
    ).selectExpr(
        "line_id as local_line_id",
        "business_id",
        "tax_period",
        "gstin",
        "best.first.source as gov_source",
        "best.first.line_id as gov_line_id",
        "add_months(tax_period, best.months_later) as gov_period",
        "best.months_later as months_later",
    )


def mistyped_gstin_pairs(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules(), max_edits: int = 2
) -> DataFrame:
    """Pair register-only GSTINs with portal-only GSTINs within an edit distance of ``max_edits``.

    A ``taxable_gap`` near 0 confirms that both refer to the same supplier.
    """
    one_sided = materialize(
        drop_null_gstins(ledger)
        .groupBy(*rules.supplier_key)
        .agg(
            expr("bool_or(is_local) as in_books"),
            expr("bool_or(not is_local) as on_portal"),
            total("taxable_value").alias("taxable"),
        )
        .where("in_books != on_portal")
        .withColumn("folded", normalize_identifier("gstin"))
    )

    def select_side(prefix: str, condition: str) -> DataFrame:
        renamed = (
            f"{column} as {prefix}_{column}"
            for column in ("gstin", "folded", "taxable")
        )
        return one_sided.where(condition).selectExpr(*rules.scope, *renamed)

    local = select_side("local", "in_books")
    gov = select_side("gov", "on_portal")
    pairs = edit_distance_join(
        local, gov, rules.scope, "local_folded", "gov_folded", max_edits
    )
    return pairs.selectExpr(
        *rules.scope,
        "local_gstin",
        "gov_gstin",
        "distance",
        f"cast(local_taxable - gov_taxable as {TOTAL}) as taxable_gap",
    )
