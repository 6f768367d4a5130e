"""Layouts of the five sheet types used in reconciliation: selection rules and column schemas."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from tieout.functions.money import MONEY, RATE

TEXT = "string"

# Purchase sheet schemas, in column order.
_REGISTER_COLUMNS = {
    "invoice_date": TEXT,
    "v_code": TEXT,
    "bill_no": TEXT,
    "particulars": TEXT,
    "gstin": TEXT,
    "taxable_value": MONEY,
    "cgst": MONEY,
    "sgst": MONEY,
    "igst": MONEY,
    "total_gst": MONEY,
    "cess": MONEY,
    "ref_no": TEXT,
    "tax_rate": RATE,
    "ref_date": TEXT,
}
_PORTAL_FIRST_COLUMNS = {
    "gstin": TEXT,
    "trade_name": TEXT,
    "invoice_no": TEXT,
    "doc_type": TEXT,
}
_INVOICE_MIDDLE_COLUMNS = {"invoice_date": TEXT, "invoice_value": MONEY}
_NOTE_MIDDLE_COLUMNS = {
    "note_supply_type": TEXT,
    "invoice_date": TEXT,
    "note_value": MONEY,
}
_PORTAL_LAST_COLUMNS = {
    "place_of_supply": TEXT,
    "reverse_charge": TEXT,
    "tax_rate": RATE,
    "taxable_value": MONEY,
    "igst": MONEY,
    "cgst": MONEY,
    "sgst": MONEY,
    "cess": MONEY,
    "filing_period": TEXT,
    "filing_date": TEXT,
    "itc_availability": TEXT,
    "reason": TEXT,
    "applicable_pct": TEXT,
    "filing_source": TEXT,
    "irn": TEXT,
    "irn_date": TEXT,
}

# Lowercase header labels of the sales sheets. Any order is accepted, as are extra columns.
SALES_LABELS = {
    "gstin": "gstin/uin of recipient",
    "invoice_no": "invoice number",
    "invoice_date": "invoice date",
    "invoice_value": "invoice value",
    "tax_rate": "rate",
    "taxable_value": "taxable value",
}


@dataclass(frozen=True)
class SheetLayout:
    """Selection rule and schema for one sheet type.

    Attributes:
        name: Layout identifier, describing the sheet's contents.
        kind: Upload kind that requires this sheet.
        title: Display name used in messages.
        candidates: SQL predicate on ``sheet_name`` and ``sheet_index``. If several sheets match,
            the last one is read.
        first_data_row: 1-based row number; the header, if any, is the preceding row.
        columns: Column names and types in order; empty if columns are resolved by header label.
    """

    name: str
    kind: str
    title: str
    candidates: str
    first_data_row: int
    columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def is_candidate(self) -> str:
        """SQL predicate matching the raw rows of this layout's candidate sheets."""
        return f"kind = '{self.kind}' and {self.candidates}"

    def position(self, column: str) -> int:
        """Return the 1-based position of a column."""
        return list(self.columns).index(column) + 1


PORTAL_INVOICES = SheetLayout(
    name="portal_invoices",
    kind="purchase_portal",
    title="sheet 'B2B'",
    candidates="sheet_name = 'B2B'",
    first_data_row=7,
    columns=_PORTAL_FIRST_COLUMNS | _INVOICE_MIDDLE_COLUMNS | _PORTAL_LAST_COLUMNS,
)
PORTAL_NOTES = SheetLayout(
    name="portal_notes",
    kind="purchase_portal",
    title="sheet 'B2B-CDNR'",
    candidates="sheet_name = 'B2B-CDNR'",
    first_data_row=7,
    columns=_PORTAL_FIRST_COLUMNS | _NOTE_MIDDLE_COLUMNS | _PORTAL_LAST_COLUMNS,
)
PURCHASE_REGISTER = SheetLayout(
    name="purchase_register",
    kind="purchase_local",
    title="first sheet",
    candidates="sheet_index = 0",
    first_data_row=1,
    columns=_REGISTER_COLUMNS,
)
PORTAL_SALES = SheetLayout(
    name="portal_sales",
    kind="sales_portal",
    title="sheet whose name contains 'b2b'",
    candidates="contains(sheet_name, 'b2b')",
    first_data_row=5,
)
SALES_REGISTER = SheetLayout(
    name="sales_register",
    kind="sales_local",
    title="sheet 'b2b'",
    candidates="sheet_name = 'b2b'",
    first_data_row=2,
)

PURCHASE_LAYOUTS = (PURCHASE_REGISTER, PORTAL_INVOICES, PORTAL_NOTES)
SALES_LAYOUTS = (SALES_REGISTER, PORTAL_SALES)
LAYOUTS = PURCHASE_LAYOUTS + SALES_LAYOUTS
UPLOAD_KINDS = tuple(dict.fromkeys(layout.kind for layout in LAYOUTS))
