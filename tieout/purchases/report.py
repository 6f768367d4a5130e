"""Render the purchase report, with one text block per supplier that has exceptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    when,
)

from tieout.functions.dates import format_purchase_date
from tieout.functions.text import align_left, align_right
from tieout.operators.groups import split_hot_groups
from tieout.operators.joins import union_all
from tieout.operators.paragraphs import number_lines, paragraph
from tieout.purchases.check import count_by_supplier, exception_sort_order
from tieout.purchases.ledger import AMOUNTS
from tieout.rules import PurchaseRules

# Static text and formatting of a supplier block.
SEPARATOR_LINE = "-" * 50
LOCAL_HEADING = "Local but not Gov -  %d"
GOV_HEADING = "Gov but not Local -  %d"
FIELD_SEPARATOR = " | "
FIELD_WIDTH = 10

# Sections of a supplier block, in output order.
_OPENING, _LOCAL_ROWS, _MIDDLE, _GOV_ROWS, _CLOSING = range(5)


def render_purchase_report(
    exceptions: DataFrame, ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Render each scope's report as one row per line. Scopes without exceptions produce no rows.

    Supplier names are looked up in ``ledger``. ``exceptions`` is read more than once.
    """
    title = concat("gstin", lit(" - "), "name")
    block_template = array(
        paragraph(
            _OPENING,
            SEPARATOR_LINE,
            title,
            SEPARATOR_LINE,
            format_string(LOCAL_HEADING, "local_only"),
        ),
        paragraph(_MIDDLE, "", "", format_string(GOV_HEADING, "gov_only")),
        paragraph(_CLOSING, "", "", ""),
    )
    paragraphs = (
        when(expr("side = 'local_only'"), array(paragraph(_LOCAL_ROWS, col("printed"))))
        .when(expr("side = 'gov_only'"), array(paragraph(_GOV_ROWS, col("printed"))))
        .otherwise(block_template)
    )
    with_date_text = exceptions.withColumn(
        "date_text", format_purchase_date("invoice_date")
    )
    formatted = with_date_text.select(
        *exceptions.columns, _format_exception_line().alias("printed")
    )
    entries = union_all([formatted, count_by_supplier(exceptions, ledger, rules)])
    reports = split_hot_groups(entries, rules.scope, sized_like=exceptions)
    return number_lines(reports, paragraphs, ["gstin", "part", *exception_sort_order()])


def _format_exception_line() -> Column:
    return concat_ws(
        FIELD_SEPARATOR,
        align_left("date_text", FIELD_WIDTH),
        align_left("invoice_no", FIELD_WIDTH),
        *(align_right(amount, FIELD_WIDTH) for amount in AMOUNTS),
    )
