"""Reconcile purchases by the supplier's invoice number, which the purchase check itself ignores.

The ledger must include the register's ``ref_no``. A document is identified by business, gstin and
normalized invoice number, and may span several months.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, isnotnull, isnull, when

from tieout.functions.money import TOTAL, total, total_where
from tieout.functions.text import normalize_identifier
from tieout.operators.groups import salted_lookup
from tieout.purchases.check import (
    gap_aggregates,
    exceeds_tolerance,
    with_counterpart_counts,
    drop_null_gstins,
    with_tolerance_check,
)
from tieout.purchases.ledger import ROW_ID
from tieout.rules import PurchaseRules
from tieout.scratch import materialize
from tieout.sides import side_counts

_DOCUMENT_KEY = ["business_id", "gstin", "doc_no"]


def reconcile_by_invoice_number(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Compare the two sides' totals and earliest month for each document.

    ``status`` is 'local_only', 'gov_only', 'amount_differs', 'period_differs' or 'matched'.
    """
    status = (
        when(isnull("gov_period"), "local_only")
        .when(isnull("local_period"), "gov_only")
        .when(exceeds_tolerance(rules), "amount_differs")
        .when(expr("local_period != gov_period"), "period_differs")
        .otherwise("matched")
    )
    return (
        _with_doc_no(ledger)
        .where("doc_no is not null")
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            expr("min(if(is_local, tax_period, null)) as local_period"),
            expr("min(if(is_local, null, tax_period)) as gov_period"),
            *gap_aggregates(),
        )
        .withColumn("status", status)
    )


def classify_exception_causes(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Assign a cause to each unmatched row by looking up its invoice number on the other side.

    ``cause`` is the first that applies:

    * 'amount_differs': the other side has the document in the same month;
    * 'other_month': the other side has it only in other months, the earliest being ``other_period``;
    * 'supplier_absent': the other side has no rows for this supplier in this month;
    * 'no_number': the row has no invoice number to look up;
    * 'document_absent'.
    """
    join_key = [*_DOCUMENT_KEY, "is_local"]
    document_rows = _with_doc_no(ledger)
    other_side_periods = (
        document_rows.where("doc_no is not null")
        .withColumn("is_local", ~col("is_local"))
        .groupBy(*join_key)
        .agg(collect_set("tax_period").alias("other_periods"))
    )
    failing = with_tolerance_check(document_rows, rules).where("fails")
    failing = failing.with_totals(rules.supplier_key, **side_counts())
    failing = failing.with_columns(
        supplier_absent=expr("local_rows = 0 or gov_rows = 0")
    )
    unmatched = (
        with_counterpart_counts(failing, rules.bucket_key)
        .rows()
        .where("counterparts = 0")
    )
    output_cols = [*ROW_ID, *rules.supplier_key, "doc_no", "taxable_value"]
    unmatched = materialize(
        unmatched.select(*output_cols, "is_local", "supplier_absent")
    )
    cause = (
        when(expr("array_contains(other_periods, tax_period)"), "amount_differs")
        .when(isnotnull("other_periods"), "other_month")
        .when(col("supplier_absent"), "supplier_absent")
        .when(isnull("doc_no"), "no_number")
        .otherwise("document_absent")
    )
    other_period_sql = (
        "if(cause = 'other_month', array_min(other_periods), null) as other_period"
    )
    return (
        salted_lookup(unmatched, other_side_periods, join_key, "line_id", "left")
        .withColumn("cause", cause)
        .selectExpr(*output_cols, "cause", other_period_sql)
    )


def find_ineligible_credit(ledger: DataFrame) -> DataFrame:
    """Return documents whose tax was booked although the portal marks them ineligible for credit.

    These documents reconcile exactly, so the check never reports them. The ledger must also include
    ``itc_availability`` and ``reason``. ``tax_to_reverse`` is the booked tax in excess of what the
    portal allows on the document, capped at the ineligible amount.
    """
    rows = _with_doc_no(ledger)
    is_ineligible = "not is_local and itc_availability <=> 'No'"
    ineligible = (
        rows.where(f"{is_ineligible} and doc_no is not null")
        .groupBy(*_DOCUMENT_KEY)
        .agg(total("tax").alias("tax_refused"), F.min("reason").alias("reason"))
    )
    document_totals = rows.groupBy(*_DOCUMENT_KEY).agg(
        expr("min(if(is_local, tax_period, null)) as booked_period"),
        total_where("is_local", "tax").alias("tax_booked"),
        total_where(f"not is_local and not ({is_ineligible})", "tax").alias(
            "tax_allowed"
        ),
    )
    tax_to_reverse = expr(
        f"cast(least(tax_booked - tax_allowed, tax_refused) as {TOTAL})"
    )
    return (
        ineligible.join(
            document_totals.where("booked_period is not null"), _DOCUMENT_KEY
        )
        .withColumn("tax_to_reverse", tax_to_reverse)
        .select(
            *_DOCUMENT_KEY, "booked_period", "tax_booked", "tax_to_reverse", "reason"
        )
        .where("tax_to_reverse > 0")
    )


def _with_doc_no(ledger: DataFrame) -> DataFrame:
    doc_no = normalize_identifier(expr("if(is_local, ref_no, invoice_no)"))
    return drop_null_gstins(ledger).withColumn("doc_no", doc_no)
