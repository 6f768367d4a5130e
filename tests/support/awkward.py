"""Small edge-case tables with nulls, duplicates, ties and extremes. All names and ids are synthetic.

Values are sampled from short lists so that keys collide often. The data is also skewed: one
supplier-month and one sales invoice number each account for about a third of their ledger.
"""

from datetime import UTC, date, datetime, timedelta
from random import Random

from tests.support.workbooks import SALES_HEADER

_PERIODS = [
    *(date(2022, n, 1) for n in (9, 10, 11, 12)),
    date(2023, 3, 1),
    date(2023, 4, 1),
]
_HOT_KEY = {"business_id": 1, "tax_period": _PERIODS[1], "gstin": "27AGPQI4854H1ZY"}
_GSTINS = [
    *(
        "27AGPQI4854H1ZY",
        "27agpqi4854h1zy",
        "27AGPQI4845H1ZY",
        "29AGPQI4854H2ZA",
        "27AGPQI4854H1Z",
    ),
    *("33XQWZD5573H1ZB", " 33XQWZD5573H1ZB", "33XQWZD5573H1ZÉ", "33XQWZD5573H1ZB\n"),
    *("URP", "U", "", "  ", None),
]
_NAMES = [
    *(
        "Kestrel Mills Private Limited",
        "KESTREL MILLS PVT. LTD.",
        "Kestrel Mill Private Limited",
    ),
    *(
        "Plover & Co",
        "plover co",
        "Plover Company",
        "खरीद Traders",
        "खरीदी Traders",
        "𝒜corn",
    ),
    *("--", " ", "", None),
]
_MISSPELT_NAMES = ["Kestral Mills Private Limited", "खरीद Trader", "Plover"]
_NUMBERS = [
    "A/1",
    "a-1",
    "A/01",
    "9",
    "10",
    "S9",
    "s9",
    "𝒜/7",
    "A/VERY/LONG/NUMBER",
    "/",
    "",
    None,
]
_VALUES = [
    *(
        "100",
        "100",
        "100",
        "200",
        "300",
        "104.99",
        "105",
        "114.90",
        "115",
        "115.10",
        "124.90",
    ),
    *("25", "35", "16", "-25", "-100", "-200", "-100.99", "0", "0.01", "150", "250"),
    *("9999999999999999.99", "-9999999999999999.99", None),
]
_TAXES = ["0", "0", "0", "0", "9", "9", "18", "-9", "10", "10.01", None]
_RATES = ["18", "18", "5", "0.125", "9999.999", None]
_PURCHASE_DATES = [
    *(
        "01/10/2022",
        "1/10/2022",
        "2022-10-01",
        " 2023-03-12 02:30:00 ",
        "28/02/2023",
        "2023-05-09",
    ),
    *("31/02/2023", "01.10.2022", "2022-10-01\n", "", None),
]
_SALES_DATES = [
    *("2022-04-05", "05-Apr-2022", "5-APR-22", "04/05/2022", "13/05/2022", "5-Apr-99"),
    *("2023-03-12 02:30:00", " 2022-04-05 00:00:00"),
    *("31-Feb-2023", "2022-04-05 23:59:61", " ", None),
]
_NUMBER_TEXTS = [
    *("118", " 118.00 ", "1.18e2", "117.995", "+118"),
    *("1,250.00", "18%", ".5", "1e30", "", None),
]
_SHEET_NAMES = {
    "purchase_portal": [
        ["B2B", "B2B-CDNR"],
        ["About", "B2B-CDNR", "B2B"],
        ["B2B", "b2b-cdnr"],
    ],
    "purchase_local": [["Sheet1"], ["खरीद", "Sheet2"]],
    "sales_portal": [
        ["b2b"],
        ["help", "b2b", "b2ba", "B2B-X"],
        ["out_b2b", "b2cs"],
        ["B2B"],
    ],
    "sales_local": [["b2b"], ["b2b old", "b2b"], ["b2b", "b2ba"], ["b2b "]],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every table except ``workbooks``."""
    rng = Random(seed)
    choice = rng.choice

    def make_timestamp() -> datetime:
        return datetime(2022, 11, 1, tzinfo=UTC) + timedelta(
            days=15 * rng.randrange(12)
        )

    def make_group_key() -> dict:
        scope = {"business_id": choice([1, 1, 2, -3]), "tax_period": choice(_PERIODS)}
        return _HOT_KEY if rng.random() < 1 / 3 else scope | {"gstin": choice(_GSTINS)}

    def make_purchase() -> dict:
        return make_group_key() | {
            **{name: choice(_TAXES) for name in ("cgst", "sgst", "igst", "total_gst")},
            **{
                name: choice(_PURCHASE_DATES)
                for name in ("invoice_date", "ref_date", "filing_date")
            },
            "trade_name": choice(_NAMES),
            "particulars": choice(_NAMES + _MISSPELT_NAMES),
            **dict.fromkeys(["ref_no", "invoice_no"], choice(_NUMBERS)),
            "taxable_value": choice(
                _VALUES + [f"{rng.randrange(60_000) / 100:.2f}"] * 12
            ),
            "tax_rate": choice(_RATES),
            "v_code": choice(["PV", "PV", "PR", None]),
            "bill_no": choice(["1", "002", None]),
            "doc_type": choice(
                ["Credit Note", "Credit Note", "credit note", "Debit Note", None]
            ),
            "itc_availability": choice(["Yes", "Yes", "No", None]),
            "reason": choice(["Filed late", "Other state", None]),
        }

    def make_sale() -> dict:
        group_key = make_group_key()
        return group_key | {
            "invoice_no": "A/1" if group_key is _HOT_KEY else choice(_NUMBERS),
            "invoice_date": choice(_SALES_DATES),
            "invoice_value": choice(["118", "118", "236.50", None]),
            "tax_rate": choice(_RATES),
            "taxable_value": choice(_VALUES),
        }

    def build_ledger(shared_rows: list[dict], extra_rows: list[dict]) -> list[dict]:
        rows = [
            row for row in shared_rows for _ in range(choice([0, 1, 1, 1, 1, 2]))
        ] + extra_rows
        ids = rng.sample(range(-50, 5_000), len(rows))
        return [
            row | {"line_id": line_id, "loaded_at": make_timestamp()}
            for row, line_id in zip(rows, ids)
        ]

    sequence_gap_row = _HOT_KEY | {"line_id": 5_000, "invoice_no": "A/9"}

    def maybe_swap_taxes(row: dict) -> dict:
        return (
            row | {"cgst": row["igst"], "igst": row["cgst"]}
            if rng.random() < 0.3
            else row
        )

    purchases = [make_purchase() for _ in range(220)]
    purchases += [
        make_purchase() | {"gstin": f"ONE{n}", "cgst": "18", "igst": "0"}
        for n in range(30)
    ]
    sales = [make_sale() for _ in range(150)] + [make_sale()] * 20
    malformed_sales = [
        make_sale()
        | {"invoice_value": choice(_NUMBER_TEXTS), "tax_rate": choice(_NUMBER_TEXTS)}
        for _ in range(150)
    ]
    register = build_ledger(
        list(map(maybe_swap_taxes, purchases)), [make_purchase() for _ in range(150)]
    )
    edited_ids = (
        [row["line_id"] for row in register[:25]]
        + [register[0]["line_id"]] * 12
        + [9_001]
    )
    edits = [
        make_purchase()
        | {
            "edit_id": edit_id,
            "line_id": choice(edited_ids),
            "edited_at": make_timestamp(),
        }
        | {"deleted": rng.random() < 0.3}
        for edit_id in range(70)
    ]
    invoices = build_ledger(purchases, [make_purchase() for _ in range(110)])
    reviews = [
        {
            "register_line_id": choice(edited_ids),
            "portal_line_id": choice(invoices[:9])["line_id"],
        }
        | {"same_invoice": choice([True, False, None]), "reviewed_at": make_timestamp()}
        for _ in range(60)
    ]
    business_gstins = {
        1: "33XQWZD5573H1ZB",
        2: _HOT_KEY["gstin"],
        -3: "  ",
        4: _HOT_KEY["gstin"],
        5: None,
    }
    return {
        "businesses": [
            {"business_id": key, "gstin": gstin}
            for key, gstin in business_gstins.items()
        ],
        "purchase_register": register,
        "portal_invoices": invoices,
        "portal_notes": build_ledger([], [make_purchase() for _ in range(50)]),
        "sales_register": build_ledger(
            sales, [*malformed_sales, make_sale() | {"business_id": 4}]
        )
        + [sequence_gap_row],
        "portal_sales": build_ledger(sales, [make_sale() for _ in range(260)]),
        "register_edits": edits + edits[::9],
        "match_reviews": reviews,
        "sheet_rows": [
            row
            for file_id in range(70)
            for row in _generate_file_rows(rng, file_id, make_timestamp())
        ],
    }


def _generate_file_rows(rng: Random, file_id: int, received_at: datetime) -> list[dict]:
    kind = rng.choice(list(_SHEET_NAMES))
    file_fields = dict(
        file_id=file_id, business_id=file_id % 2, kind=kind, received_at=received_at
    )
    cell_values = (
        ["118", None]
        if file_id % 3
        else _NUMBER_TEXTS + _SALES_DATES + ["Credit Note"] * 9
    )
    rows = []
    for sheet_index, sheet_name in enumerate(rng.choice(_SHEET_NAMES[kind])):
        row_numbers = [row_number for row_number in range(1, 11) if rng.random() < 0.9]
        cells = {
            n: [*rng.choices(cell_values, k=rng.choice([0, 1, 6, 24])), "1"]
            for n in row_numbers
        }
        header_row = {"sales_portal": 4, "sales_local": 1}.get(kind)
        if header_row in cells:
            headers = [
                *SALES_HEADER[:-1],
                rng.choice(["TAXABLE VALUE"] * 5 + ["Taxable Value "]),
            ]
            cells[header_row] = [*rng.sample([*headers, "rate", None], 8), "Remarks"]
        sheet_fields = file_fields | {
            "sheet_index": sheet_index,
            "sheet_name": sheet_name,
        }
        content = cells if rng.random() < 0.9 else {0: []}
        rows += [
            sheet_fields | {"src_row": row_number, "cells": row}
            for row_number, row in content.items()
        ]
    return rows
