"""Infer whether a business writes its sales dates day first or month first.

A date such as 04/05/2022 is ambiguous. Parsing it in the wrong order produces two false exceptions
for a valid sale. The portal's dates serve as the reference for resolving the ambiguity.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from tieout.functions.dates import parse_sales_date
from tieout.rules import SalesRules
from tieout.sales.check import match_key
from tieout.sales.ledger import sales_ledger

_FORMATS_BY_DATE_ORDER = {"month_first": "M/d/yyyy", "day_first": "d/M/yyyy"}


def infer_date_order(
    register: DataFrame, portal: DataFrame, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Count, per business, the ambiguously dated sales that match the portal under each date order.

    Businesses without ambiguous dates are omitted. ``date_order`` is 'day_first' or 'month_first',
    whichever has more matches, or 'unclear' on a tie.
    """
    input_dfs = (
        df.selectExpr("*", "string(invoice_date) written") for df in (register, portal)
    )
    ledger = sales_ledger(*input_dfs, rules, keep=["written"])
    key = match_key(rules)
    key_without_date = [name for name in key if name != "invoice_date"]
    candidate_dates = {
        name: parse_sales_date("written", [fmt])
        for name, fmt in _FORMATS_BY_DATE_ORDER.items()
    }
    ambiguous_df = (
        ledger.where("is_local")
        .withColumns(candidate_dates)
        .where("month_first != day_first")
        .unpivot(
            key_without_date, list(_FORMATS_BY_DATE_ORDER), "reading", "invoice_date"
        )
    )
    filed_df = ledger.where("not is_local").select(*key, lit("filed").alias("reading"))
    date_order = (
        when(expr("day_first_matches > month_first_matches"), "day_first")
        .when(expr("day_first_matches < month_first_matches"), "month_first")
        .otherwise("unclear")
    )
    return (
        ambiguous_df.unionByName(filed_df)
        .groupBy(*key)
        .agg(
            *(
                expr(f"count_if(reading = '{name}') as {name}")
                for name in (*_FORMATS_BY_DATE_ORDER, "filed")
            )
        )
        .groupBy("business_id")
        .agg(
            F.sum("day_first").alias("ambiguous_rows"),
            *(
                expr(f"sum(if(filed > 0, {name}, 0)) as {name}_matches")
                for name in _FORMATS_BY_DATE_ORDER
            ),
        )
        .where("ambiguous_rows > 0")
        .withColumn("date_order", date_order)
    )
