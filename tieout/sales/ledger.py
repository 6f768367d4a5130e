"""Combine the sales register and portal sales into one typed ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StringType

from tieout.functions.dates import parse_sales_date
from tieout.functions.money import MONEY, RATE, parse_decimal, truncate_rupees
from tieout.functions.text import is_blank
from tieout.rules import SalesRules
from tieout.sources.layouts import SALES_LABELS
from tieout.sources.tables import require_columns

# Two sales rows match only if all six of these fields are equal.
MATCH_FIELDS = (
    "gstin",
    "invoice_no",
    "invoice_date",
    "invoice_value",
    "tax_rate",
    "taxable_value",
)

# Target types of the fields that may arrive as strings.
TYPED_FIELDS = {
    "invoice_date": "timestamp_ntz",
    "invoice_value": MONEY,
    "tax_rate": RATE,
    "taxable_value": MONEY,
}

_FIELDS_BY_LABEL = {label: field for field, label in SALES_LABELS.items()}
_REQUIRED_COLUMNS = {
    "line_id": "integer",
    "gstin": "text",
    "invoice_no": "text",
    "invoice_date": "date or text",
    "invoice_value": "number or text",
    "tax_rate": "number or text",
    "taxable_value": "number or text",
}


def sales_ledger(
    register: DataFrame,
    portal: DataFrame,
    rules: SalesRules = SalesRules(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Normalize and union the two inputs, which may be batch or streaming DataFrames.

    The six match columns may use either their canonical names or their spreadsheet headers.

    Each output row has ``source`` ('local' or 'gov'), ``is_local``, ``line_id``, the scope columns
    and the six match fields. ``taxable_value`` is truncated to whole rupees; ``exact_taxable``
    keeps the paise. Unparseable values become null, and their raw text is preserved in the
    ``unreadable_text`` struct. Columns listed in ``keep`` are passed through.

    Raises:
        ValueError: if a required column is missing or has the wrong type.
    """
    required_columns = dict.fromkeys(rules.scope, "key") | _REQUIRED_COLUMNS
    parse_exprs = {field: parse_field(field, field, rules) for field in TYPED_FIELDS}

    def normalize_schema(df: DataFrame, table_name: str, source: str) -> DataFrame:
        df = require_columns(df, table_name, required_columns, _FIELDS_BY_LABEL)
        typed_cols, unparseable_cols = [], []
        for field, data_type in TYPED_FIELDS.items():
            if isinstance(df.schema[field].dataType, StringType):
                value = parse_exprs[field]
                raw_text = when(isnull(value) & ~is_blank(field), col(field))
            else:
                value = expr(f"cast({field} as {data_type})")
                raw_text = expr("string(null)")
            typed_cols.append(value.alias(field))
            unparseable_cols.append(raw_text.alias(field))
        return df.select(
            lit(source).alias("source"),
            lit(source == "local").alias("is_local"),
            expr("bigint(line_id) as line_id"),
            *rules.scope,
            "gstin",
            "invoice_no",
            *typed_cols,
            struct(*unparseable_cols).alias("unreadable_text"),
            *keep,
        )

    ledger = normalize_schema(register, "sales register", "local").union(
        normalize_schema(portal, "portal sales", "gov")
    )
    return ledger.withColumns(
        {
            "exact_taxable": col("taxable_value"),
            "taxable_value": truncate_rupees("taxable_value"),
        }
    )


def parse_field(field: str, text_col: str, rules: SalesRules) -> Column:
    """Parse ``text_col`` as one of :data:`TYPED_FIELDS`, returning null if blank or unparseable."""
    if field == "invoice_date":
        return parse_sales_date(text_col, rules.date_formats)
    return parse_decimal(text_col, TYPED_FIELDS[field])


def has_unparseable_value() -> Column:
    """Return a predicate for ledger rows with a date or number that failed to parse."""
    return isnotnull(coalesce(*(f"unreadable_text.{field}" for field in TYPED_FIELDS)))


def find_unparseable_values(
    ledger: DataFrame, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Return one row per unparseable date or number, with its table, line, column and raw value."""
    raw_values_df = ledger.selectExpr(
        "if(is_local, 'sales_register', 'portal_sales') as table_name",
        "line_id",
        *rules.scope,
        "unreadable_text.*",
    )
    return raw_values_df.unpivot(
        ["table_name", "line_id", *rules.scope],
        list(TYPED_FIELDS),
        "column_name",
        "raw_value",
    ).where("raw_value is not null")
