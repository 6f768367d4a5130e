"""Helpers for building Parquet test data directories from Python rows."""

import uuid
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

APRIL, MAY, JUNE = (date(2022, month, 1) for month in (4, 5, 6))
LOADED_AT = datetime(2022, 7, 1, tzinfo=UTC)

_ID = pa.int64()
_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_MONEY = pa.decimal128(18, 2)
_RATE = pa.decimal128(7, 3)
_SCOPE_FIELDS = {"business_id": _ID, "tax_period": pa.date32()}
_LINE_FIELDS = {"line_id": _ID, **_SCOPE_FIELDS, "loaded_at": _INSTANT}
_FILE_FIELDS = {"file_id": _ID, **_SCOPE_FIELDS, "kind": _TEXT, "received_at": _INSTANT}
_AMOUNT_FIELDS = dict.fromkeys(["taxable_value", "cgst", "sgst", "igst"], _MONEY)
_REGISTER_FIELDS = {
    **dict.fromkeys(
        ["invoice_date", "v_code", "bill_no", "particulars", "gstin"], _TEXT
    ),
    **_AMOUNT_FIELDS,
    "total_gst": _MONEY,
    "cess": _MONEY,
    "ref_no": _TEXT,
    "tax_rate": _RATE,
    "ref_date": _TEXT,
}
_PORTAL_FIELDS = {
    **dict.fromkeys(
        ["gstin", "trade_name", "invoice_no", "doc_type", "invoice_date"], _TEXT
    ),
    **dict.fromkeys(["filing_date", "itc_availability", "reason", "source"], _TEXT),
    **_AMOUNT_FIELDS,
    "tax_rate": _RATE,
}
_SALES_FIELDS = {
    **dict.fromkeys(["gstin", "invoice_no", "invoice_date"], _TEXT),
    "taxable_value": _MONEY,
}

SCHEMAS = {
    "businesses": {"business_id": _ID, "gstin": _TEXT},
    "purchase_register": _LINE_FIELDS | _REGISTER_FIELDS,
    "portal_invoices": _LINE_FIELDS | _PORTAL_FIELDS,
    "portal_notes": _LINE_FIELDS | _PORTAL_FIELDS,
    "sales_register": _LINE_FIELDS
    | _SALES_FIELDS
    | {"invoice_value": _TEXT, "tax_rate": _TEXT},
    "portal_sales": _LINE_FIELDS
    | _SALES_FIELDS
    | {"invoice_value": _MONEY, "tax_rate": _RATE},
    "register_edits": {"edit_id": _ID, "deleted": pa.bool_(), "edited_at": _INSTANT}
    | _LINE_FIELDS
    | _REGISTER_FIELDS,
    "match_reviews": {
        "review_id": _ID,
        "register_line_id": _ID,
        "portal_line_id": _ID,
        "same_invoice": pa.bool_(),
        "reviewed_at": _INSTANT,
    },
    "workbooks": _FILE_FIELDS | {"file_name": _TEXT, "content": pa.binary()},
    "sheet_rows": _FILE_FIELDS
    | {
        "sheet_index": pa.int32(),
        "sheet_name": _TEXT,
        "src_row": pa.int32(),
        "cells": pa.list_(_TEXT),
    },
}

_DEFAULTS = {
    "business_id": 1,
    "tax_period": APRIL,
    "loaded_at": LOADED_AT,
    "received_at": LOADED_AT,
    "deleted": False,
}


def write_tables(data_dir: Path | str, **tables: list[dict]) -> str:
    """Append one Parquet file to each given table, and create any other missing tables as empty.

    Rows only need the columns relevant to the test. A row's id defaults to its 1-based position.
    """
    for name, schema in SCHEMAS.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        if table_dir.exists() and name not in tables:
            continue
        table_dir.mkdir(parents=True, exist_ok=True)
        rows = [
            _coerce_row_types(
                _DEFAULTS | {next(iter(schema)): row_number} | row, schema
            )
            for row_number, row in enumerate(tables.get(name, []), start=1)
        ]
        table = pa.Table.from_pylist(rows, pa.schema(schema))
        pq.write_table(table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(data_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read the named table from ``data_dir`` as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parse_csv_rows(text: str) -> list[dict]:
    """Parse comma-separated text with a header line into rows. Empty fields become null."""
    header, *lines = (line.strip().split(",") for line in text.strip().splitlines())
    return [
        {name: value or None for name, value in zip(header, line)} for line in lines
    ]


def _coerce_row_types(row: dict, schema: dict) -> dict:
    return {
        name: (
            Decimal(str(value))
            if pa.types.is_decimal(schema.get(name, _TEXT))
            else value
        )
        for name, value in row.items()
        if value is not None
    }
