"""Combine the purchase register, portal invoices and portal notes into a signed, typed ledger."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    negative,
    struct,
    when,
)

from tieout.functions.dates import parse_purchase_date
from tieout.functions.money import MONEY, sum_tax_components, round_to_bucket
from tieout.functions.text import compose_invoice_no, null_to_empty
from tieout.operators.joins import union_all
from tieout.rules import PurchaseRules
from tieout.sources.tables import require_columns

TAX_HEADS = ("cgst", "sgst", "igst")
AMOUNTS = ("taxable_value", *TAX_HEADS)

# Unique key of a ledger row. Also the sort key for portal rows: 'invoice' sorts before 'note'.
ROW_ID = ("source", "line_id")

_SHARED_COLUMNS = {
    "line_id": "integer",
    "gstin": "text",
    "invoice_date": "date or text",
} | {amount: "amount" for amount in AMOUNTS}
_REGISTER_COLUMNS = _SHARED_COLUMNS | {"v_code": "text", "bill_no": "text"}
_INVOICE_COLUMNS = _SHARED_COLUMNS | {"invoice_no": "text", "trade_name": "text"}
_NOTE_COLUMNS = _INVOICE_COLUMNS | {"doc_type": "text"}


def purchase_ledger(
    register: DataFrame,
    invoices: DataFrame,
    notes: DataFrame,
    rules: PurchaseRules = PurchaseRules(),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a ledger with one row per input row. Inputs may be batch or streaming DataFrames.

    Besides the scope, ``line_id``, ``gstin``, ``trade_name``, ``invoice_no``, ``invoice_date`` and
    the four signed amounts, each row has its ``source`` ('register', 'invoice' or 'note'),
    ``is_local``, its total ``tax`` and its ``bucket``, the rounded amount used for matching.
    Columns listed in ``keep`` are passed through from the inputs that have them.

    Raises:
        ValueError: if an input is missing a column or has a column of the wrong type.
    """

    def validate_and_cast(
        df: DataFrame, table_name: str, columns: dict[str, str]
    ) -> DataFrame:
        required = dict.fromkeys(rules.scope, "key") | columns
        df = require_columns(df, table_name, required)
        types = {"line_id": "bigint", "invoice_date": "string"} | dict.fromkeys(
            AMOUNTS, MONEY
        )
        return df.selectExpr(
            *(
                f"cast({name} as {types[name]})" if name in types else name
                for name in required
            ),
            *(name for name in keep if name in df.columns and name not in required),
        )

    local = validate_and_cast(
        register, "purchase register", _REGISTER_COLUMNS
    ).withColumns(
        {
            "source": lit("register"),
            "invoice_no": compose_invoice_no("v_code", "bill_no"),
        }
    )
    gov = union_portal_purchases(
        validate_and_cast(invoices, "portal invoices", _INVOICE_COLUMNS),
        sign_credit_notes(
            validate_and_cast(notes, "portal notes", _NOTE_COLUMNS), rules.credit_label
        ),
    )
    return union_all([local, gov]).select(
        *ROW_ID,
        *rules.supplier_key,
        "trade_name",
        "invoice_no",
        parse_purchase_date("invoice_date").alias("invoice_date"),
        *AMOUNTS,
        expr("source = 'register'").alias("is_local"),
        sum_tax_components().alias("tax"),
        round_to_bucket("taxable_value", rules.rounding_step).alias("bucket"),
        *keep,
    )


def sign_credit_notes(notes: DataFrame, credit_label: str) -> DataFrame:
    """Negate the amounts of credit notes, which the portal reports unsigned.

    ``doc_type`` must match the label exactly. An amount that is already negative becomes positive.
    """
    is_credit = col("doc_type") == credit_label
    return notes.withColumns(
        {name: coalesce(when(is_credit, negative(name)), name) for name in AMOUNTS}
    )


def union_portal_purchases(invoices: DataFrame, notes: DataFrame) -> DataFrame:
    """Union invoices and notes, tagging each row with its ``source``."""
    return union_all(
        [
            invoices.withColumn("source", lit("invoice")),
            notes.withColumn("source", lit("note")),
        ]
    )


def local_minus_gov(amount: str) -> Column:
    """Sign a ledger amount so that it sums to the register total minus the portal total."""
    return expr(f"coalesce(if(is_local, {amount}, -{amount}), 0)")


def last_portal_name() -> Column:
    """Aggregate to the trade name of the last portal row (notes after invoices), or '' if none."""
    portal_order = when(expr("not is_local"), struct(*ROW_ID))
    return null_to_empty(max_by("trade_name", portal_order))
