"""Expected ingestion results for a table of uploads, computed per file with the reference SQL."""

import io
from contextlib import suppress
from pathlib import Path

from tests.support.brute_force import group_rows
from tests.support.compare import run_reference_sql
from tests.support.tables import read_rows, write_tables
from tieout.sources.spreadsheets import CORRUPT_FILE_ERRORS, sheet_rows

SCOPE = ("business_id", "tax_period")
ROW_COLUMNS = ("sheet_index", "sheet_name", "src_row", "cells")


class ReferenceIngestion:
    """Decode a data directory's uploads into raw rows and load the ledger tables without Spark."""

    def __init__(self, data_dir: str, work_dir: Path) -> None:
        self.files = read_rows(data_dir, "workbooks")
        self.files.sort(key=lambda file: (file["received_at"], file["file_id"]))
        self.raw_rows = [row for file in self.files for row in _decode_file(file)]
        self.sheets_dir = write_tables(work_dir / "sheets", sheet_rows=self.raw_rows)
        validation_rows = run_reference_sql("validate_sheets", self.sheets_dir)
        self.verdicts = {row["file_id"]: row["status"] for row in validation_rows}
        self.tasks = [
            self._task(files, job)
            for files in group_rows(self.files, *SCOPE).values()
            for job in ("purchase", "sales")
        ]
        self.ledgers_dir = write_tables(work_dir / "ledgers", **self._ledgers())

    def _task(self, files: list[dict], job: str) -> dict:
        latest_ids = {file["kind"]: file["file_id"] for file in files}
        file_ids = {
            f"{side}_file_id": latest_ids.get(f"{job}_{side}")
            for side in ("portal", "local")
        }
        file_statuses = {self.verdicts.get(file_id) for file_id in file_ids.values()}
        if None in file_ids.values():
            status = "missing_file"
        elif None in file_statuses:
            status = "undecodable"
        else:
            status = "done" if file_statuses == {"ok"} else "invalid"
        return {name: files[0][name] for name in SCOPE} | {
            "job": job,
            **file_ids,
            "status": status,
        }

    def _ledgers(self) -> dict[str, list[dict]]:
        done_tasks = [task for task in self.tasks if task["status"] == "done"]
        accepted_ids = {
            task[f"{side}_file_id"]
            for task in done_tasks
            for side in ("portal", "local")
        }

        def load_rows(name: str, *string_columns: str) -> list[dict]:
            rows = sorted(
                run_reference_sql(name, self.sheets_dir), key=lambda row: row["src_row"]
            )
            rows = [row for row in rows if row["file_id"] in accepted_ids]
            return [
                row | {c: str(row[c]) for c in string_columns if row[c] is not None}
                for row in rows
            ]

        portal_rows = load_rows("load_portal_purchases", "invoice_date")
        sales_rows = load_rows(
            "load_sales_register", "invoice_date", "invoice_value", "tax_rate"
        )
        # Add a blank sale to both sides so that scopes whose files have no rows still get a report.
        blank_sales = [task for task in done_tasks if task["job"] == "sales"]
        return {
            "purchase_register": [
                row | dict(zip(("v_code", "bill_no"), row["invoice_no"].split("/", 1)))
                for row in load_rows("load_purchase_register", "invoice_date")
            ],
            "portal_invoices": [
                row for row in portal_rows if row["source"] == "invoice"
            ],
            # Loaded notes are already signed; clear doc_type so credit notes are not negated twice.
            "portal_notes": [
                row | {"doc_type": None}
                for row in portal_rows
                if row["source"] == "note"
            ],
            "sales_register": sales_rows + blank_sales,
            "portal_sales": load_rows("load_portal_sales", "invoice_date")
            + blank_sales,
        }


def _decode_file(file: dict) -> list[dict]:
    with suppress(*CORRUPT_FILE_ERRORS):
        if file["content"]:
            rows = sheet_rows(io.BytesIO(file["content"]), file["file_name"])
            return [file | dict(zip(ROW_COLUMNS, row)) for row in rows]
    return []
