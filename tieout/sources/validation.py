"""Validate that each file has the sheets, columns and parseable values needed for reconciliation.

Only values used for matching are validated: the four purchase amounts, and the date and three
numeric fields of a sale. Blank cells are allowed, and purchase dates are never validated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    format_string,
    inline_outer,
    size,
    when,
)

from tieout.functions.money import parse_decimal
from tieout.operators.groups import salted_lookup
from tieout.operators.joins import lookup
from tieout.purchases.ledger import AMOUNTS, TAX_HEADS
from tieout.rules import SalesRules
from tieout.sales.ledger import TYPED_FIELDS, parse_field
from tieout.sources.layouts import LAYOUTS, SALES_LABELS, SALES_LAYOUTS, SheetLayout
from tieout.sources.sheets import (
    HAS_ALL_LABELS_SQL,
    SHEET_KEY,
    first_data_row,
    label_position_sql,
    select_sheets,
)
from tieout.sources.uploads import UPLOAD_KEY_COLUMNS

# Purchase sheet fields that are passed through as strings, without parsing.
_TEXT_FIELDS = (
    "gstin",
    "invoice_no",
    "invoice_date",
    "v_code",
    "bill_no",
    "trade_name",
    "doc_type",
)


def parse_raw_rows(
    raw_df: DataFrame,
    rules: SalesRules = SalesRules(),
    layouts: Sequence[SheetLayout] = LAYOUTS,
) -> DataFrame:
    """Join each raw row to its sheet's ``layout`` and parse it for validation and ledger building.

    Where ``is_data`` is true, the fields needed for reconciliation are populated, and ``bad`` lists
    the ``column_name`` and ``raw_value`` of any that fail to parse. ``invoice_date`` remains a
    string; for sales rows it is also parsed into ``sale_date``.
    """
    positions_by_layout = {
        layout.name: _field_position_exprs(layout) for layout in layouts
    }
    fields = list(
        dict.fromkeys(
            field for positions in positions_by_layout.values() for field in positions
        )
    )

    def build_cell_sql(field: str) -> str:
        cases = (
            f"when '{name}' then {positions[field]}"
            for name, positions in positions_by_layout.items()
            if field in positions
        )
        return f"if(is_data, try_element_at(cells, case layout {' '.join(cases)} end), null)"

    parse_exprs = {
        field: parse_field(field, f"text_{field}", rules) for field in TYPED_FIELDS
    }
    parse_exprs |= {field: parse_decimal(f"text_{field}") for field in TAX_HEADS}
    parsed_columns = {
        field: expr for field, expr in parse_exprs.items() if field in fields
    }
    is_sale = "label_positions is not null" if "tax_rate" in fields else "false"
    parsed_columns = {
        "sale_date": when(F.expr(is_sale), parsed_columns.pop("invoice_date"))
    } | parsed_columns

    def build_parse_error_sql(column: str) -> str:
        field, should_validate = (
            ("invoice_date", is_sale) if column == "sale_date" else (column, "true")
        )
        is_invalid = (
            f"{should_validate} and {column} is null and trim(text_{field}) != ''"
        )
        error_struct = f"struct('{field}' as column_name, text_{field} as raw_value)"
        return f"if({is_invalid}, array({error_struct}), array())"

    joined_df = salted_lookup(
        raw_df, select_sheets(raw_df, layouts), SHEET_KEY, "src_row", "left"
    )
    joined_df = joined_df.withColumn("is_data", col("src_row") >= first_data_row())
    text_columns = {f"text_{field}": field for field in fields}
    return (
        joined_df.selectExpr(
            "*",
            *(
                f"{build_cell_sql(field)} as {alias}"
                for alias, field in text_columns.items()
            ),
        )
        .withColumns(parsed_columns)
        .selectExpr(
            *joined_df.columns,
            *(
                f"{alias} as {field}"
                for alias, field in text_columns.items()
                if field not in parsed_columns
            ),
            *parsed_columns,
            f"concat({', '.join(map(build_parse_error_sql, parsed_columns))}) as bad",
        )
    )


def extract_ledger_lines(parsed_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Extract one layout's data rows from :func:`parse_raw_rows` output as a ledger table.

    Each scope has only one such sheet at a time, so the source row number serves as ``line_id``.
    """
    lines_df = parsed_df.where(f"is_data and layout = '{layout.name}'")
    if layout in SALES_LAYOUTS:
        lines_df = lines_df.withColumn("invoice_date", col("sale_date"))
    return lines_df.withColumnRenamed("src_row", "line_id")


def find_bad_cells(raw_df: DataFrame, rules: SalesRules = SalesRules()) -> DataFrame:
    """Return one row per unparseable cell: the raw row plus ``column_name`` and ``raw_value``."""
    cells_df = parse_raw_rows(raw_df, rules).select(
        *raw_df.columns, inline_outer("bad")
    )
    return cells_df.where("column_name is not null")


def validate_files(parsed_df: DataFrame) -> DataFrame:
    """Return the validation status of each file in :func:`parse_raw_rows` output.

    ``status`` is 'missing_sheet', 'missing_column', 'bad_cell' or 'ok'. ``problem`` describes what
    is missing or the first bad cell, whose location is given by ``sheet_name`` and ``src_row``.
    ``data_rows`` and ``bad_cells`` are null if a sheet or column is missing.
    """
    bad_cell_sql = "struct(sheet_index, src_row, sheet_name, bad[0] as cell)"
    # Hash-aggregate valid rows into per-sheet counts before any sort or collect aggregation.
    sheet_stats_df = parsed_df.groupBy(
        "file_id",
        *UPLOAD_KEY_COLUMNS,
        "sheet_name",
        "layout",
        "label_positions",
        F.expr(f"if(size(bad) > 0, {bad_cell_sql}, null)").alias("first_bad"),
    ).agg(count_if("is_data").alias("data_rows"), F.sum(size("bad")).alias("bad_cells"))
    file_stats_df = sheet_stats_df.groupBy("file_id", *UPLOAD_KEY_COLUMNS).agg(
        *_structure_aggregates(),
        F.sum("data_rows").alias("data_rows"),
        F.sum("bad_cells").alias("bad_cells"),
        F.min("first_bad").alias("first_bad"),
    )
    error_message = format_string(
        "%s '%s' cannot be read",
        "first_bad.cell.column_name",
        "first_bad.cell.raw_value",
    )
    return _with_structure_status(file_stats_df).select(
        "file_id",
        *UPLOAD_KEY_COLUMNS,
        F.expr("coalesce(status, if(bad_cells > 0, 'bad_cell', 'ok')) as status"),
        F.expr("if(status is null, data_rows, null) as data_rows"),
        F.expr("if(status is null, bad_cells, null) as bad_cells"),
        coalesce("problem", when(F.expr("bad_cells > 0"), error_message)).alias(
            "problem"
        ),
        F.expr("if(status is null, first_bad.sheet_name, sheet_name) as sheet_name"),
        F.expr("if(status is null, first_bad.src_row, src_row) as src_row"),
    )


def incomplete_files(raw_df: DataFrame) -> DataFrame:
    """Return files missing a required sheet or column, with their ``status`` and ``problem``."""
    sheets_df = raw_df.select(*SHEET_KEY, "sheet_name", *UPLOAD_KEY_COLUMNS).distinct()
    grouped_by_file = lookup(
        sheets_df, select_sheets(raw_df), SHEET_KEY, "left"
    ).groupBy("file_id", *UPLOAD_KEY_COLUMNS)
    return (
        _with_structure_status(grouped_by_file.agg(*_structure_aggregates()))
        .where("status is not null")
        .select(
            "file_id", *UPLOAD_KEY_COLUMNS, "status", "problem", "sheet_name", "src_row"
        )
    )


def _field_position_exprs(layout: SheetLayout) -> dict[str, int | str]:
    """Map each required field to a SQL expression for its position in a selected sheet."""
    if layout in SALES_LAYOUTS:
        return {
            name: f"if({HAS_ALL_LABELS_SQL}, {label_position_sql(name)}, null)"
            for name in SALES_LABELS
        }
    return {
        name: layout.position(name)
        for name in (*_TEXT_FIELDS, *AMOUNTS)
        if name in layout.columns
    }


def _structure_aggregates() -> list[Column]:
    """Return per-file aggregates: the layouts present, and the sales sheet's name and labels."""
    return [
        F.expr("collect_set(layout) as layouts"),
        F.expr("max(if(layout is null, null, sheet_name)) as picked_name"),
        F.expr("max(label_positions) as label_positions"),
    ]


def _with_structure_status(files_df: DataFrame) -> DataFrame:
    """Add ``status``, ``problem``, ``sheet_name`` and ``src_row``, null if nothing is missing."""
    sheet_errors = (
        when(
            F.expr(
                f"kind = '{layout.kind}' and not array_contains(layouts, '{layout.name}')"
            ),
            f"no {layout.title}",
        )
        for layout in LAYOUTS
    )
    label_errors = (
        when(
            F.expr(f"coalesce(label_positions[{index}], 0) = 0"), f"no column '{label}'"
        )
        for index, label in enumerate(SALES_LABELS.values())
    )
    checked_df = files_df.withColumns(
        {
            "no_sheets": concat_ws("; ", *sheet_errors),
            "no_labels": when(_is_sales_file(), concat_ws("; ", *label_errors)),
            "layout": F.expr("get(layouts, 0)"),
        }
    )
    is_missing_sheet = F.expr("no_sheets != ''")
    is_missing_label = F.expr("no_labels != ''")
    return checked_df.withColumns(
        {
            "status": when(is_missing_sheet, "missing_sheet").when(
                is_missing_label, "missing_column"
            ),
            "problem": F.expr("coalesce(nullif(no_sheets, ''), nullif(no_labels, ''))"),
            "sheet_name": when(is_missing_label, col("picked_name")),
            "src_row": when(is_missing_label, first_data_row() - 1),
        }
    )


def _is_sales_file() -> Column:
    return col("kind").isin([layout.kind for layout in SALES_LAYOUTS])
