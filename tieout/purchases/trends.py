"""Purchase discrepancies over time and across businesses, including tax at risk by supplier."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    equal_null,
    expr,
    isnull,
    lag,
    last_day,
    lit,
    row_number,
    when,
)

from tieout.functions.dates import financial_year, month_index
from tieout.functions.money import (
    TOTAL,
    to_yes_no,
    sum_tax_components,
    total,
    total_where,
)
from tieout.operators.groups import split_hot_groups
from tieout.operators.joins import lookup, union_all
from tieout.purchases.check import (
    exceeds_tolerance,
    purchase_exceptions,
    compute_supplier_gaps,
)
from tieout.purchases.ledger import AMOUNTS, TAX_HEADS
from tieout.rules import SCOPE, PurchaseRules
from tieout.scratch import materialize

# Age band name -> maximum age in days, inclusive. Older rows are 'over_180'.
AGE_BANDS = {"0-30": 30, "31-90": 90, "91-180": 180}

_ROLLUP_LEVELS = {"business": ["business_id"], "period": ["tax_period"], "all": []}


def annual_reconciliation(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Sum supplier gaps per financial year, so timing differences between months cancel out."""
    return (
        compute_supplier_gaps(ledger, rules)
        .groupBy(
            "business_id", financial_year("tax_period").alias("financial_year"), "gstin"
        )
        .agg(
            count("*").alias("months"),
            count_if("fails").alias("failed_months"),
            total("taxable_gap").alias("taxable_gap"),
            total("tax_gap").alias("tax_gap"),
        )
        .withColumn("is_same", to_yes_no(~exceeds_tolerance(rules)))
    )


def compute_running_gaps(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Compute cumulative gaps and the number of consecutive failing months per supplier-month.

    A month without rows ends a streak. Each window partition holds only one row per month.
    """
    supplier_window = Window.partitionBy("business_id", "gstin").orderBy("tax_period")
    month = month_index("tax_period")
    failed_month = when(col("fails"), month)
    prev_month_failed = equal_null(lag(failed_month).over(supplier_window), month - 1)
    streak = month - F.max("streak_start").over(supplier_window) + 1
    return (
        compute_supplier_gaps(ledger, rules)
        .withColumn("streak_start", when(~prev_month_failed, month))
        .select(
            *rules.supplier_key,
            "taxable_gap",
            "tax_gap",
            F.sum("taxable_gap")
            .over(supplier_window)
            .cast(TOTAL)
            .alias("running_taxable_gap"),
            F.sum("tax_gap").over(supplier_window).cast(TOTAL).alias("running_tax_gap"),
            when(col("fails"), streak)
            .otherwise(0)
            .cast("long")
            .alias("failing_streak"),
        )
    )


def compute_credit_at_risk(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Sum the tax credit claimed but missing from the portal (``at_risk``) and left ``unclaimed``.

    Returns one row per scope, per business, per month and overall. ``level`` is the rollup level.
    """
    scope_totals = (
        compute_supplier_gaps(ledger, rules)
        .groupBy(*SCOPE)
        .agg(
            count("*").alias("supplier_months"),
            count_if("fails").alias("failed"),
            total_where("fails and tax_gap > 0", "tax_gap").alias("at_risk"),
            total_where("fails and tax_gap < 0", "-tax_gap").alias("unclaimed"),
        )
    )
    sums = [
        expr("coalesce(sum(supplier_months), 0) as supplier_months"),
        expr("coalesce(sum(failed), 0) as failed"),
        total("at_risk").alias("at_risk"),
        total("unclaimed").alias("unclaimed"),
    ]
    levels = {"scope": scope_totals}
    levels |= {
        level: scope_totals.groupBy(*keys).agg(*sums)
        for level, keys in _ROLLUP_LEVELS.items()
    }
    return union_all(
        df.select(lit(name).alias("level"), "*") for name, df in levels.items()
    )


def top_suppliers_at_risk(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules(), top_n: int = 10
) -> DataFrame:
    """Return each business's ``top_n`` suppliers by booked tax that is missing from the portal.

    ``share`` is the fraction of the business's total tax at risk. Spark applies the limit within
    each task before shuffling, so a business with very many suppliers does not cause skew.
    """
    suppliers = materialize(
        purchase_exceptions(ledger, rules)
        .where("side = 'local_only'")
        .groupBy("business_id", "gstin")
        .agg(
            count("*").alias("exceptions"),
            total(sum_tax_components()).alias("tax_at_risk"),
        )
        .where("tax_at_risk > 0")
    )
    rank_window = Window.partitionBy("business_id").orderBy(
        desc("tax_at_risk"), "gstin"
    )
    ranked = suppliers.withColumn("position", row_number().over(rank_window))
    totals = suppliers.groupBy("business_id").agg(
        F.sum("tax_at_risk").alias("business_total")
    )
    return lookup(
        ranked.where(col("position") <= top_n), totals, ["business_id"]
    ).selectExpr(
        "business_id",
        "position",
        "gstin",
        "exceptions",
        "tax_at_risk",
        "double(tax_at_risk) / double(business_total) as share",
    )


def exception_ageing(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Aggregate exceptions by business, side and age band as of the end of the latest month."""
    as_of_date = ledger.agg(last_day(F.max("tax_period"))).scalar()
    age_band = when(isnull("invoice_date"), "undated")
    for name, max_age in AGE_BANDS.items():
        age_band = age_band.when(col("age") <= max_age, name)
    return (
        purchase_exceptions(ledger, rules)
        .withColumn("age", datediff(as_of_date, "invoice_date"))
        .groupBy(
            "business_id", "side", age_band.otherwise("over_180").alias("age_band")
        )
        .agg(
            count("*").alias("exceptions"),
            count_distinct("gstin").alias("suppliers"),
            total("taxable_value").alias("taxable_value"),
            total(sum_tax_components()).alias("tax"),
        )
    )


def build_followup_lists(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Number each supplier's exceptions across all businesses and months.

    Bookings that the supplier has not filed come first. Each side is sorted by ascending value.
    """
    tiebreakers = [
        "tax_period",
        "business_id",
        "invoice_no",
        "invoice_date",
        *TAX_HEADS,
    ]
    order = [desc("side"), *map(asc_nulls_last, ["taxable_value", *tiebreakers])]
    return (
        split_hot_groups(materialize(purchase_exceptions(ledger, rules)), ["gstin"])
        .numbered(["gstin"], order, "position")
        .rows()
        .select(
            "gstin", "position", "side", *SCOPE, "invoice_no", "invoice_date", *AMOUNTS
        )
    )
