"""Helpers for building XLSX and CSV test files and writing them to an uploads directory."""

import csv
import io
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

SALES_HEADER = [
    "GSTIN/UIN of Recipient",
    "Invoice Number",
    "Invoice date",
    "Invoice Value",
    "Rate",
    "Taxable Value",
]
SALES_COLUMNS = (
    "gstin invoice_no invoice_date invoice_value tax_rate taxable_value".split()
)
REGISTER_COLUMNS = (
    "invoice_date v_code bill_no - gstin taxable_value cgst sgst igst".split()
)
INVOICE_COLUMNS = (
    "gstin trade_name invoice_no doc_type invoice_date - - - tax_rate taxable_value igst cgst sgst"
).split()
NOTE_COLUMNS = [*INVOICE_COLUMNS[:4], "-", *INVOICE_COLUMNS[4:]]

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Cell styles: 0 general, 1 built-in date, 2 custom date, 3 currency format containing letters.
_STYLES = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
    '<numFmt numFmtId="165" formatCode="&quot;Rs.&quot; 0.00;[Red]-0.00"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/>'
    '<xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def build_xlsx(
    sheets: Mapping[str, Sequence | str], shared: str = "", from_1904: bool = False
) -> bytes:
    """Build an XLSX workbook from sheets given as lists of rows or as raw row XML.

    Worksheet files in the archive are numbered in reverse tab order.
    """
    numbered_sheets = list(zip(range(len(sheets), 0, -1), sheets))
    tabs_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{n}"/>' for n, name in numbered_sheets
    )
    relationships = {
        f"r{n}": ("worksheet", f"worksheets/sheet{n}.xml") for n, _ in numbered_sheets
    }
    relationships |= {
        "styled": ("styles", "/xl/styles.xml"),
        "texts": ("sharedStrings", "strings.xml"),
    }
    parts = {
        "xl/workbook.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/><sheets>{tabs_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        + "".join(
            f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for rel_id, (rel_type, target) in relationships.items()
        )
        + "</Relationships>",
        "xl/styles.xml": f"<styleSheet {_MAIN_XMLNS}>{_STYLES}</styleSheet>",
        "xl/strings.xml": f"<sst {_MAIN_XMLNS}>{shared}</sst>",
    }
    for n, name in numbered_sheets:
        rows_xml = (
            sheets[name]
            if isinstance(sheets[name], str)
            else _rows_to_xml(sheets[name])
        )
        sheet_xml = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>"
        )
        parts[f"xl/worksheets/sheet{n}.xml"] = sheet_xml
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for member, text in parts.items():
            archive.writestr(member, text)
    return buffer.getvalue()


def build_csv(rows: Sequence[Sequence]) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer).writerows(rows)
    return buffer.getvalue().encode()


def rows_to_cells(rows: Sequence[dict], columns: Sequence[str]) -> list[list]:
    return [[row.get(column) for column in columns] for row in rows]


def build_register_workbook(purchases: Sequence[dict]) -> bytes:
    return build_xlsx(
        {
            "Purchases": rows_to_cells(purchases, REGISTER_COLUMNS),
            "Notes": [["not read"]],
        }
    )


def build_portal_workbook(
    invoices: Sequence[dict], notes: Sequence[dict] = ()
) -> bytes:
    header_rows = [
        ["Statement"],
        [],
        ["Taxable inward supplies"],
        [],
        [],
        ["any", "labels"],
    ]
    return build_xlsx(
        {
            "About": [["not read"]],
            "B2B": header_rows + rows_to_cells(invoices, INVOICE_COLUMNS),
            "B2B-CDNR": header_rows + rows_to_cells(notes, NOTE_COLUMNS),
        }
    )


def build_sales_csv(sales: Sequence[dict]) -> bytes:
    return build_csv([SALES_HEADER, *rows_to_cells(sales, SALES_COLUMNS)])


def build_portal_sales_workbook(sales: Sequence[dict]) -> bytes:
    header = [label.upper() for label in reversed(SALES_HEADER)]
    rows = [["Summary"], [], [], header, *rows_to_cells(sales, SALES_COLUMNS[::-1])]
    return build_xlsx({"b2b": [["an earlier sheet"]], "b2b,sez": rows, "B2B-X": []})


def write_upload(
    uploads_dir: Path,
    kind: str,
    content: bytes,
    file_id: int,
    business_id: int = 1,
    day: int = 1,
    name: str = "file.xlsx",
    tax_period: date = date(2022, 4, 1),
) -> None:
    """Write a file to the uploads directory, timestamped as received on ``day`` of May 2022."""
    target_dir = uploads_dir / f"{tax_period:%Y-%m}" / str(business_id) / kind
    target_dir.mkdir(parents=True, exist_ok=True)
    (
        target_dir / f"{datetime(2022, 5, day):%Y%m%dT%H%M%S.%f}Z_{file_id}_{name}"
    ).write_bytes(content)


def _rows_to_xml(rows: Sequence[Sequence]) -> str:
    def cell_to_xml(address: str, value: object) -> str:
        if isinstance(value, int | float | Decimal):
            return f'<c r="{address}"><v>{value}</v></c>'
        return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'

    return "".join(
        f'<row r="{row_number}">'
        + "".join(
            cell_to_xml(f"{chr(ord('A') + column_index)}{row_number}", value)
            for column_index, value in enumerate(row)
            if value is not None
        )
        + "</row>"
        for row_number, row in enumerate(rows, start=1)
        if row
    )
