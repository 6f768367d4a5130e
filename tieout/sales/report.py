"""Render the sales report: two column-aligned tables of unmatched rows, each with a row count."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    desc,
    explode,
    format_string,
    isnull,
    lit,
    when,
)

from tieout.functions.dates import format_sales_date
from tieout.functions.text import align_right
from tieout.operators.groups import split_hot_groups
from tieout.operators.joins import union_all
from tieout.operators.paragraphs import number_lines, paragraph
from tieout.rules import SalesRules
from tieout.sales.check import exception_sort_order
from tieout.sides import DIRECTIONS

# Static report text.
LABELS = {
    "gstin": "GSTIN",
    "invoice_no": "I-Number",
    "invoice_date": "I-Date",
    "invoice_value": "I-Value",
    "tax_rate": "Tax-Rate",
    "taxable_value": "Taxable-Value",
}
LOCAL_HEADING = "-" * 22 + "Local but not gov - %d" + "-" * 37
GOV_HEADING = "-" * 22 + "Gov but not local - %d" + "-" * 37
SEPARATOR_LINE = "-" * 76

# Sort order of a section's header, data rows and footer.
_OPENING, _ROWS, _CLOSING = range(3)


def render_sales_report(
    exceptions: DataFrame, scopes: DataFrame, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Return one row per report line for each scope in ``scopes``.

    A scope without exceptions gets two empty tables. ``exceptions`` is evaluated more than once.
    """
    cell_exprs = {field: field for field in LABELS} | {"invoice_date": "date_text"}
    widths = {
        f"{field}_width": F.expr(
            f"max(greatest(length(string({cell_exprs[field]})), {len(label)}))"
        )
        for field, label in LABELS.items()
    }
    table_header = _format_table_line(
        {field: f"'{label}'" for field, label in LABELS.items()}
    )
    section_header = when(
        F.expr("side = 'local_only'"),
        paragraph(
            _OPENING, "", "", format_string(LOCAL_HEADING, "row_count"), table_header
        ),
    ).otherwise(
        paragraph(_OPENING, "", format_string(GOV_HEADING, "row_count"), table_header)
    )
    header_and_footer = array(section_header, paragraph(_CLOSING, SEPARATOR_LINE))
    data_row = array(paragraph(_ROWS, _format_table_line(cell_exprs)))

    # Each section gets a placeholder row with a null line_id, which renders its header and footer.
    sections_df = scopes.select(
        *rules.scope, explode(lit(list(DIRECTIONS))).alias("side")
    )
    formatted_df = exceptions.withColumn("date_text", format_sales_date("invoice_date"))
    report_groups = split_hot_groups(
        union_all([formatted_df, sections_df]), rules.scope, sized_like=exceptions
    )
    return number_lines(
        report_groups.with_totals(
            [*rules.scope, "side"], row_count=count("line_id"), **widths
        ),
        when(isnull("line_id"), header_and_footer).otherwise(data_row),
        [desc("side"), "part", *exception_sort_order()],
    )


def _format_table_line(cell_exprs: Mapping[str, str]) -> Column:
    return concat_ws(
        " ",
        *(align_right(expr, f"{field}_width") for field, expr in cell_exprs.items()),
    )
