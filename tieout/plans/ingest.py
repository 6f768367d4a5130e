"""Jobs that ingest uploaded files or raw sheet rows into validated, typed tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tieout.purchases.ledger import AMOUNTS
from tieout.rules import SCOPE, PurchaseRules, SalesRules
from tieout.scratch import materialize
from tieout.sinks.output import JobOutput
from tieout.sources import loaders, sheets, validation
from tieout.sources.decoding import decode_uploads, raw_rows, undecodable_files
from tieout.sources.layouts import PORTAL_SALES, SALES_REGISTER, SheetLayout
from tieout.sources.tables import read_table
from tieout.sources.uploads import UPLOAD_KEY_COLUMNS, list_uploads, resolve_uploads_dir

__all__ = [
    "decode_workbooks",
    "load_portal_purchases",
    "load_portal_sales",
    "load_purchase_register",
    "load_sales_csv",
    "load_sales_register",
    "quarantine_bad_cells",
    "reupload_differences",
    "sheet_inventory",
    "validate_sheets",
]


def decode_workbooks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode every upload into ``raw_rows``, recording failures in ``undecodable_files``."""
    output = JobOutput(spark, out_dir)
    uploads_dir = resolve_uploads_dir(spark, data_dir)
    raw_df = _decode(list_uploads(spark, uploads_dir, output), uploads_dir, output)
    stored_df = output.table("raw_rows", ["file_id"]).replace(raw_df)
    return stored_df.select("file_id", "sheet_index", "sheet_name", "src_row", "cells")


def sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file's sheets and flag those used in reconciliation."""
    return sheets.sheet_inventory(read_table(spark, data_dir, "sheet_rows"))


def validate_sheets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Validate each file for reconciliation; ``file_validation`` also records what is missing."""
    parsed_df = validation.parse_raw_rows(
        read_table(spark, data_dir, "sheet_rows"), rules
    )
    results_df = validation.validate_files(parsed_df)
    stored_df = (
        JobOutput(spark, out_dir)
        .table("file_validation", ["file_id"])
        .replace(results_df)
    )
    return stored_df.select(
        "file_id", *UPLOAD_KEY_COLUMNS, "status", "data_rows", "bad_cells"
    )


def quarantine_bad_cells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """List every cell that would abort reconciliation; ``quarantine`` also stores its full row."""
    raw_df = read_table(spark, data_dir, "sheet_rows")
    quarantine_table = JobOutput(spark, out_dir).table("quarantine", ["file_id"])
    stored_df = quarantine_table.replace(
        validation.find_bad_cells(raw_df, rules), keys=raw_df
    )
    return stored_df.select(
        *sheets.SHEET_KEY, "src_row", "column_name", "sheet_name", "raw_value"
    )


def reupload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what changed in each re-uploaded file, so unchanged files can skip reconciliation."""
    return sheets.reupload_differences(read_table(spark, data_dir, "sheet_rows"))


def load_portal_purchases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: PurchaseRules = PurchaseRules(),
) -> DataFrame:
    """Load the portal's full invoice and note sheets into ``portal_purchases`` with signed amounts.

    Returns the columns needed for reconciliation. Files missing a sheet go to ``incomplete_files``.
    """
    output = JobOutput(spark, out_dir)
    raw_df = _read_raw_rows(spark, data_dir, "purchase_portal")
    _write_incomplete_files(raw_df, output)
    purchases_df = loaders.load_portal_purchases(raw_df, rules)
    stored_df = output.table("portal_purchases", ["file_id"]).replace(
        purchases_df, keys=raw_df
    )
    document_cols = ("gstin", "trade_name", "invoice_no", "doc_type", "invoice_date")
    value_cols = ("invoice_value", "note_value", *AMOUNTS)
    return stored_df.select(
        "file_id", "source", "src_row", *SCOPE, *document_cols, *value_cols
    )


def load_purchase_register(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the headerless purchase registers into ``purchase_register``."""
    raw_df = _read_raw_rows(spark, data_dir, "purchase_local")
    table = JobOutput(spark, out_dir).table("purchase_register", ["file_id"])
    stored_df = table.replace(loaders.load_purchase_register(raw_df), keys=raw_df)
    document_cols = ("gstin", "particulars", "invoice_no", "invoice_date")
    value_cols = (*AMOUNTS, "total_gst", "cess", "ref_no", "tax_rate")
    return stored_df.select("file_id", "src_row", *SCOPE, *document_cols, *value_cols)


def load_portal_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Load each portal export's sales sheet into ``portal_sales``, or record it as incomplete."""
    raw_df = _read_raw_rows(spark, data_dir, PORTAL_SALES.kind)
    return _load_sales(raw_df, PORTAL_SALES, rules, JobOutput(spark, out_dir))


def load_sales_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Load each business's own sales sheet into ``sales_register``, or record it as incomplete."""
    raw_df = _read_raw_rows(spark, data_dir, SALES_REGISTER.kind)
    return _load_sales(raw_df, SALES_REGISTER, rules, JobOutput(spark, out_dir))


def load_sales_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Load the sales registers uploaded as CSV files into ``sales_register``.

    Spark's CSV source applies one header to all files; here each file is parsed with its own.
    """
    output = JobOutput(spark, out_dir)
    uploads_dir = resolve_uploads_dir(spark, data_dir)
    csv_uploads = list_uploads(spark, uploads_dir, output).where(
        (col("kind") == SALES_REGISTER.kind) & col("file_name").endswith(".csv")
    )
    raw_df = _decode(csv_uploads, uploads_dir, output)
    return _load_sales(raw_df, SALES_REGISTER, rules, output).drop("src_row")


def _read_raw_rows(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, "sheet_rows").where(col("kind") == kind)


def _decode(uploads: DataFrame, uploads_dir: str, output: JobOutput) -> DataFrame:
    decoded_df = materialize(decode_uploads(uploads, uploads_dir))
    output.table("undecodable_files", ["file_id"]).replace(
        undecodable_files(decoded_df), keys=decoded_df
    )
    return raw_rows(decoded_df)


def _load_sales(
    raw_df: DataFrame, layout: SheetLayout, rules: SalesRules, output: JobOutput
) -> DataFrame:
    _write_incomplete_files(raw_df, output)
    sales_df = loaders.load_sales(raw_df, layout, rules)
    return output.table(layout.name, ["file_id"]).replace(sales_df, keys=raw_df)


def _write_incomplete_files(raw_df: DataFrame, output: JobOutput) -> None:
    incomplete_df = validation.incomplete_files(raw_df)
    output.table("incomplete_files", ["file_id"]).replace(incomplete_df, keys=raw_df)
