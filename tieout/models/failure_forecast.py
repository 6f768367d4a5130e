"""Features for predicting supplier-month failures before the portal statement is available."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from tieout.functions.dates import month_index, parse_purchase_date
from tieout.functions.gstin import validate_gstin
from tieout.models.logistic import feature_array
from tieout.operators.joins import lookup
from tieout.purchases.register_checks import with_tax_faults
from tieout.rules import PurchaseRules

# Entities that history features are computed for, and their key columns.
_HISTORY_KEYS = {
    "supplier": ["gstin"],
    "business": ["business_id"],
    "account": ["business_id", "gstin"],
}

# Failure rates are smoothed toward a prior of 1/3, which matters most for short histories.
FEATURES = {
    "rows": "ln(booked_rows)",
    "bad_gstin": "verdict != 'valid'",
    "tax_faults": "faulty_rows > 0",
    "missing_amounts": "blank_rows > 0",
    "booked_late": "late_rows > 0",
    "other_vouchers": "other_vouchers > 0",
    "supplier_fails": "ln((supplier_failed + 1) / (supplier_months - supplier_failed + 2))",
    "supplier_absent": "supplier_absent / (supplier_months + 1)",
    "supplier_new": "supplier_months = 0",
    "business_fails": "ln((business_failed + 1) / (business_months - business_failed + 2))",
    "account_fails": "ln((account_failed + 1) / (account_months - account_failed + 2))",
    "account_absent": "account_absent / (account_months + 1)",
    "portal_behind": "account_behind > 0",
}


def build_forecast_examples(
    gaps: DataFrame, register: DataFrame, rules: PurchaseRules
) -> DataFrame:
    """Build ``features`` and ``outcome`` for each supplier-month in ``gaps`` with booked rows.

    Features use only the month's own bookings and the results of strictly earlier months, so portal
    rows from that month or later cannot leak into them.
    """
    supplier_key = rules.supplier_key
    booked_months = gaps.where("local_rows > 0")
    booking_stats = (
        with_tax_faults(register, rules.tolerance)
        .groupBy(*supplier_key)
        .agg(
            count("*").alias("booked_rows"),
            expr("count_if(size(faults) > 0) as faulty_rows"),
            expr("count_if(taxable_value is null) as blank_rows"),
            count_if(parse_purchase_date("ref_date") < col("tax_period")).alias(
                "late_rows"
            ),
            expr("count_if(v_code != 'PV') as other_vouchers"),
        )
        .withColumn("verdict", validate_gstin("gstin"))
    )
    examples = lookup(booked_months, booking_stats, supplier_key)
    for entity, keys in _HISTORY_KEYS.items():
        examples = lookup(
            examples,
            _compute_history_features(booked_months, entity, keys),
            [*keys, "tax_period"],
        )
    return examples.select(
        *supplier_key, feature_array(FEATURES), col("fails").alias("outcome")
    )


def _compute_history_features(
    booked_months: DataFrame, entity: str, keys: list[str]
) -> DataFrame:
    """Count the outcomes of earlier supplier-months for each entity and month.

    Rows are pre-aggregated so that each window holds one row per month. ``behind`` counts the
    previous month's failures where the portal showed less than the books, because the missing
    amounts tend to appear in the current month.
    """
    by_month = Window.partitionBy(*keys).orderBy(month_index("tax_period"))
    earlier_months = by_month.rangeBetween(Window.unboundedPreceding, -1)
    previous_month = by_month.rangeBetween(-1, -1)
    metrics = {
        "months": ("true", earlier_months),
        "failed": ("fails", earlier_months),
        "absent": ("gov_rows = 0", earlier_months),
        "behind": ("fails and taxable_gap > 0", previous_month),
    }
    monthly = booked_months.groupBy(*keys, "tax_period").agg(
        *(
            expr(f"count_if({condition}) as {metric}")
            for metric, (condition, _) in metrics.items()
        )
    )
    window_sums = (
        coalesce(F.sum(metric).over(window), lit(0)).alias(f"{entity}_{metric}")
        for metric, (_, window) in metrics.items()
    )
    return monthly.select(*keys, "tax_period", *window_sums)
