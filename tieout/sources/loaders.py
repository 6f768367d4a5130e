"""Load typed DataFrames from raw sheet rows, preserving ``file_id`` and ``src_row``.

Parsing is permissive: unparseable values become null. File validation is handled separately in
:mod:`tieout.sources.validation`.
"""

from pyspark.sql import DataFrame

from tieout.functions.dates import parse_purchase_date
from tieout.functions.money import truncate_rupees
from tieout.functions.text import compose_invoice_no
from tieout.purchases.ledger import union_portal_purchases, sign_credit_notes
from tieout.rules import PurchaseRules, SalesRules
from tieout.sales.ledger import TYPED_FIELDS, parse_field
from tieout.sources.layouts import (
    PORTAL_INVOICES,
    PORTAL_NOTES,
    PURCHASE_REGISTER,
    SheetLayout,
)
from tieout.sources.sheets import scan_by_label, scan_by_position


def load_portal_purchases(
    raw_df: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Load the union of portal invoices and notes, with credit note amounts negated.

    The result includes all columns from both sheets except ``note_supply_type``.
    """
    notes_df = scan_by_position(raw_df, PORTAL_NOTES).drop("note_supply_type")
    return union_portal_purchases(
        scan_by_position(raw_df, PORTAL_INVOICES),
        sign_credit_notes(notes_df, rules.credit_label),
    ).withColumn("invoice_date", parse_purchase_date("invoice_date"))


def load_purchase_register(raw_df: DataFrame) -> DataFrame:
    """Load purchase registers, deriving ``invoice_no`` from the voucher code and bill number."""
    return scan_by_position(raw_df, PURCHASE_REGISTER).withColumns(
        {
            "invoice_no": compose_invoice_no("v_code", "bill_no"),
            "invoice_date": parse_purchase_date("invoice_date"),
        }
    )


def load_sales(
    raw_df: DataFrame, layout: SheetLayout, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Load the six sales columns for a layout, truncating ``taxable_value`` to whole rupees."""
    return (
        scan_by_label(raw_df, layout)
        .withColumns(
            {field: parse_field(field, field, rules) for field in TYPED_FIELDS}
        )
        .withColumn("taxable_value", truncate_rupees("taxable_value"))
    )
