"""Data quality checks on a business's own register, independent of reconciliation."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    count_distinct,
    explode,
    expr,
    struct,
    when,
)

from tieout.functions.money import (
    TOTAL,
    from_paise,
    sum_tax_components,
    within_tolerance,
)
from tieout.functions.text import normalize_identifier, is_blank
from tieout.operators.groups import salted_lookup, split_hot_groups
from tieout.rules import SCOPE, TOLERANCE


def find_duplicate_entries(register: DataFrame) -> DataFrame:
    """Return bookings that duplicate an earlier one in any month, with the tax claimed again.

    Duplicates share the business, normalized GSTIN, normalized supplier invoice number and taxable
    value. The original is the first by month and ``line_id``. ``same_voucher`` distinguishes a row
    that was exported twice from an invoice that was entered twice.
    """
    coarse_key = ["business_id", "taxable_value"]
    bookings = register.select(
        "line_id",
        *SCOPE,
        "taxable_value",
        normalize_identifier("gstin").alias("supplier"),
        normalize_identifier("ref_no").alias("document"),
        struct("v_code", "bill_no").alias("voucher"),
        sum_tax_components().cast(TOTAL).alias("tax"),
    )
    original = F.min(struct("tax_period", "line_id", "voucher"))
    return (
        split_hot_groups(bookings.where("taxable_value is not null"), coarse_key)
        .where("supplier is not null and document is not null")
        .with_totals([*coarse_key, "supplier", "document"], original=original)
        .rows()
        .where("line_id != original.line_id")
        .selectExpr(
            "line_id",
            *SCOPE,
            "original.line_id as first_line_id",
            "original.tax_period as first_period",
            "voucher <=> original.voucher as same_voucher",
            "tax as tax_claimed_again",
        )
    )


def missing_gstin_purchases(register: DataFrame, portal: DataFrame) -> DataFrame:
    """Return bookings without a GSTIN, suggesting one by name from the business's portal rows.

    ``candidates`` counts the GSTINs found for the normalized name. ``suggested_gstin`` is set only
    if there is exactly one.
    """
    join_key = ["business_id", "name"]
    gstins_by_name = (
        portal.where(~is_blank("gstin"))
        .select("business_id", "trade_name", "gstin")
        .distinct()
        .withColumn("name", normalize_identifier("trade_name"))
        .groupBy(*join_key)
        .agg(
            count_distinct("name", "gstin").alias("candidates"),
            F.min("gstin").alias("gstin"),
        )
    )
    missing_gstin = register.where(is_blank("gstin")).select(
        "line_id",
        *SCOPE,
        "taxable_value",
        sum_tax_components().cast(TOTAL).alias("tax"),
        normalize_identifier("particulars").alias("name"),
    )
    return salted_lookup(
        missing_gstin, gstins_by_name, join_key, "line_id", "left"
    ).selectExpr(
        "line_id",
        *SCOPE,
        "taxable_value",
        "tax",
        "coalesce(candidates, 0) as candidates",
        "if(candidates = 1, gstin, null) as suggested_gstin",
    )


def with_tax_faults(
    register: DataFrame, tolerance: Decimal | int = TOLERANCE
) -> DataFrame:
    """Add ``booked_tax``, ``expected_tax`` and ``faults``, the array of rules that a row violates.

    'rate': the tax is not value times rate. 'total': ``total_gst`` is not the sum of the tax heads.
    'split': CGST and SGST differ. 'mixed_heads': the row has both intra-state and inter-state tax.
    """
    gaps = {
        "rate": "expected_tax - booked_tax",
        "total": "total_gst - booked_tax",
        "split": "coalesce(cgst, 0) - coalesce(sgst, 0)",
    }
    faults = array(
        *(
            when(~within_tolerance(tolerance, expr(gap)), rule)
            for rule, gap in gaps.items()
        ),
        when(expr("igst != 0 and (cgst != 0 or sgst != 0)"), "mixed_heads"),
    )
    return register.withColumns(
        {
            "booked_tax": sum_tax_components().cast(TOTAL),
            "expected_tax": from_paise("taxable_value * tax_rate", TOTAL),
        }
    ).withColumn("faults", array_compact(faults))


def find_tax_arithmetic_faults(
    register: DataFrame, tolerance: Decimal | int = TOLERANCE
) -> DataFrame:
    """Return one row per booking and violated rule. See :func:`with_tax_faults` for the rules."""
    return with_tax_faults(register, tolerance).select(
        "line_id", explode("faults").alias("rule"), *SCOPE, "booked_tax", "expected_tax"
    )
