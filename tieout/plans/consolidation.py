"""Consolidate purchases and sales from every input format into one up-to-date ledger."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tieout.functions.text import fingerprint
from tieout.operators.joins import semi_join, union_all
from tieout.purchases.ledger import AMOUNTS, purchase_ledger
from tieout.rules import SCOPE
from tieout.sales.ledger import sales_ledger
from tieout.scratch import materialize
from tieout.sinks.output import JobOutput
from tieout.sources.decoding import decode_uploads, raw_rows, undecodable_files
from tieout.sources.layouts import LAYOUTS
from tieout.sources.tables import PURCHASE_TABLES, SALES_TABLES, read_table
from tieout.sources.uploads import (
    FILE_COLUMNS,
    UPLOAD_KEY_COLUMNS,
    list_uploads,
    get_latest_uploads,
    resolve_uploads_dir,
)
from tieout.sources.validation import (
    validate_files,
    extract_ledger_lines,
    parse_raw_rows,
)

__all__ = ["consolidated_ledger"]

# A delivery is the unit of ingestion and replacement: one kind of data for one scope and origin.
_DELIVERY_KEY = ("origin", *UPLOAD_KEY_COLUMNS)
_VALUE_COLUMNS = (
    "gstin",
    "invoice_no",
    "invoice_date",
    "invoice_value",
    "tax_rate",
    *AMOUNTS,
)
# Maps each ``source`` value in a purchase or sales ledger to its table layout.
_LEDGER_LAYOUTS = dict(zip(("register", "invoice", "note", "local", "gov"), LAYOUTS))


def consolidated_ledger(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge purchases and sales from tables, workbooks and sheet rows into one ledger with lineage.

    Only the latest file for each scope and kind is used; if it is invalid, it contributes no rows
    and is listed in ``refused_deliveries``. ``consolidated_ledger`` is partitioned by month.
    ``deliveries`` is written last and records the ingested version of each delivery, so later runs
    reprocess only those with a newer file or changed rows.
    """
    output = JobOutput(spark, out_dir)
    uploads_dir = resolve_uploads_dir(spark, data_dir)
    ledger_table = output.table("consolidated_ledger", _DELIVERY_KEY, ["tax_period"])
    deliveries_table = output.table("deliveries", _DELIVERY_KEY)
    null_file_id = lit(None).cast("long")
    tables = {
        layout.name: read_table(spark, data_dir, layout.name).withColumn(
            "file_id", null_file_id
        )
        for layout in LAYOUTS
    }
    table_rows = _union_ledger_tables(tables, "table")
    sheet_rows = read_table(spark, data_dir, "sheet_rows")
    files_by_origin = {
        "workbooks": list_uploads(spark, uploads_dir, output),
        "sheet_rows": sheet_rows.select(*FILE_COLUMNS).distinct(),
    }

    versions = [
        table_rows.groupBy(*_DELIVERY_KEY).agg(
            fingerprint("ledger", "row_id", *_VALUE_COLUMNS)
        )
    ]
    for origin, files in files_by_origin.items():
        version_cols = {
            "origin": lit(origin),
            "fingerprint": col("file_id").cast("string"),
        }
        versions.append(get_latest_uploads(files).withColumns(version_cols))
    changed_df = union_all(versions)
    if deliveries_table.exists():
        changed_df = changed_df.join(
            deliveries_table.read(), [*_DELIVERY_KEY, "fingerprint"], "left_anti"
        )
    changed_df = materialize(changed_df)
    if deliveries_table.exists():
        table_rows = semi_join(table_rows, changed_df.select(*_DELIVERY_KEY))

    decoded_df = materialize(
        decode_uploads(changed_df.where("origin = 'workbooks'"), uploads_dir)
    )
    changed_sheet_rows = semi_join(
        sheet_rows, changed_df.where("origin = 'sheet_rows'").select("file_id")
    )
    undecodable_cols = {"origin": lit("workbooks"), "status": lit("undecodable")}
    ledger_dfs = [table_rows]
    rejected_dfs = [undecodable_files(decoded_df).withColumns(undecodable_cols)]
    for origin, raw_df in {
        "workbooks": raw_rows(decoded_df),
        "sheet_rows": changed_sheet_rows,
    }.items():
        parsed_df = materialize(parse_raw_rows(raw_df).drop("cells"))
        invalid_files = materialize(validate_files(parsed_df).where("status != 'ok'"))
        valid_df = parsed_df.join(
            invalid_files.select("file_id"), "file_id", "left_anti"
        )
        ledger_dfs.append(
            _union_ledger_tables(
                {
                    layout.name: extract_ledger_lines(valid_df, layout)
                    for layout in LAYOUTS
                },
                origin,
            )
        )
        rejected_dfs.append(invalid_files.withColumn("origin", lit(origin)))

    rejections = union_all(rejected_dfs).select(
        *_DELIVERY_KEY, "file_id", "status", "problem"
    )
    output.table("refused_deliveries", _DELIVERY_KEY).replace(
        rejections, keys=changed_df
    )
    ledger_table.replace(
        union_all(ledger_dfs).hint("rebalance", "tax_period"), keys=changed_df
    )
    deliveries_table.replace(changed_df.select(*_DELIVERY_KEY, "fingerprint"))
    return ledger_table.read().drop("kind")


def _union_ledger_tables(tables: Mapping[str, DataFrame], origin: str) -> DataFrame:
    """Union the five ledger tables, each with a ``file_id``, into one signed and typed schema."""
    purchases = purchase_ledger(*map(tables.get, PURCHASE_TABLES), keep=["file_id"])
    sales = sales_ledger(*map(tables.get, SALES_TABLES), keep=["file_id"])
    combined_df = union_all(
        [
            purchases.withColumn(
                "invoice_date", col("invoice_date").cast("timestamp_ntz")
            ),
            sales.withColumn("taxable_value", col("exact_taxable")),
        ]
    )

    def layout_field_expr(field: str) -> str:
        cases = (
            f"when '{source}' then '{getattr(layout, field)}'"
            for source, layout in _LEDGER_LAYOUTS.items()
        )
        return f"case source {' '.join(cases)} end"

    return combined_df.selectExpr(
        f"'{origin}' as origin",
        f"{layout_field_expr('name')} as ledger",
        "file_id",
        "line_id as row_id",
        *SCOPE,
        *_VALUE_COLUMNS,
        f"{layout_field_expr('kind')} as kind",
    )
