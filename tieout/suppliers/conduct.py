"""Supplier compliance metrics, aggregated across all of a supplier's customers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, datediff, expr

from tieout.functions.dates import parse_purchase_date
from tieout.purchases.check import compute_supplier_gaps
from tieout.rules import PurchaseRules

# Maps each failure rate column to the SQL predicate for the supplier-months it counts.
FAILURE_RATE_CONDITIONS = {
    "absent_share": "gov_rows = 0",
    "unbooked_share": "local_rows = 0",
    "differing_share": "local_rows > 0 and gov_rows > 0 and fails",
}


def build_scorecard(
    ledger: DataFrame, invoices: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Summarize customers, failed checks, missing portal filings and filing lag per GSTIN."""
    supplier_stats = (
        compute_supplier_gaps(ledger, rules)
        .groupBy("gstin")
        .agg(
            count_distinct("business_id").alias("businesses"),
            count("*").alias("supplier_months"),
            count_if("fails").alias("failed"),
            expr("count_if(gov_rows = 0) as not_on_portal"),
        )
    )
    return supplier_stats.join(compute_filing_lags(invoices), "gstin", "left")


def compute_filing_lags(invoices: DataFrame) -> DataFrame:
    """Compute the lower median and maximum days from invoice to filing per GSTIN.

    The median is exact. It is computed from a histogram, so each window partition holds one row
    per distinct lag.
    """
    lag = datediff(
        parse_purchase_date("filing_date"), parse_purchase_date("invoice_date")
    )
    window = Window.partitionBy("gstin")
    non_null_count = F.sum(expr("if(lag is null, 0, count)"))
    reaches_median = 2 * non_null_count.over(
        window.orderBy("lag")
    ) >= non_null_count.over(window)
    return (
        invoices.groupBy("gstin", lag.alias("lag"))
        .count()
        .withColumn("past_half", reaches_median)
        .groupBy("gstin")
        .agg(
            expr("min(if(past_half, lag, null)) as median_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )


def compute_failure_rates(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules(), min_months: int = 3
) -> DataFrame:
    """Compute the rates in :data:`FAILURE_RATE_CONDITIONS` per GSTIN.

    GSTINs with fewer than ``min_months`` supplier-months are excluded.
    """
    rates = [
        expr(f"avg(double({condition})) as {name}")
        for name, condition in FAILURE_RATE_CONDITIONS.items()
    ]
    return (
        compute_supplier_gaps(ledger, rules)
        .groupBy("gstin")
        .agg(count("*").alias("months"), *rates)
        .where(col("months") >= min_months)
        .drop("months")
    )
