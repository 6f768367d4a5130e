"""Select the sheets used in reconciliation from raw rows and map their cells to named columns.

Raw rows contain the file metadata, ``sheet_index``, ``sheet_name``, ``src_row`` and ``cells``. Each
file has its own header, so column positions are resolved per file with a join, not globally.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, transform, when

from tieout.functions.money import parse_decimal
from tieout.functions.text import lower_ascii
from tieout.operators.groups import salted_lookup, split_hot_groups
from tieout.operators.joins import lookup
from tieout.rules import SCOPE
from tieout.scratch import materialize
from tieout.sources.layouts import (
    LAYOUTS,
    SALES_LABELS,
    SALES_LAYOUTS,
    TEXT,
    SheetLayout,
)
from tieout.sources.uploads import FILE_COLUMNS, UPLOAD_KEY_COLUMNS

SHEET_KEY = ("file_id", "sheet_index")

# SQL predicate matching a selected sales sheet whose header contains all six labels.
HAS_ALL_LABELS_SQL = "array_min(label_positions) > 0"


def select_sheets(
    raw_df: DataFrame, layouts: Sequence[SheetLayout] = LAYOUTS
) -> DataFrame:
    """Return one row per sheet selected for reconciliation, with its ``layout`` name.

    ``label_positions`` holds the position of each of the six sales labels' first occurrence in the
    header, or 0 if the label is missing. It is null for sheets without a labeled header.
    """
    cases = " ".join(
        f"when {layout.is_candidate} then '{layout.name}'" for layout in layouts
    )
    header_row = value_for_layout(
        {layout.name: layout.first_data_row - 1 for layout in SALES_LAYOUTS}
    )
    header = when(col("src_row") == header_row, transform("cells", lower_ascii))
    positions_sql = ", ".join(
        f"int(array_position(header, '{label}'))" for label in SALES_LABELS.values()
    )
    # Nulls sort first, so max(struct) selects the last sheet, along with its header if present.
    return (
        raw_df.withColumns({"layout": F.expr(f"case {cases} end"), "header": header})
        .where("layout is not null")
        .withColumn(
            "label_positions",
            F.expr(f"if(header is null, null, array({positions_sql}))"),
        )
        .groupBy("file_id", "layout")
        .agg(F.expr("max(struct(sheet_index, label_positions)) as sheet"))
        .select("file_id", "layout", "sheet.*")
    )


def value_for_layout(values_by_layout: Mapping[str, int]) -> Column:
    """Map the ``layout`` column to its value in ``values_by_layout``, or null if there is none."""
    cases = " ".join(
        f"when '{name}' then {value}" for name, value in values_by_layout.items()
    )
    return F.expr(f"case layout {cases} end")


def first_data_row() -> Column:
    """Return the first data row number for each row's ``layout``."""
    return value_for_layout({layout.name: layout.first_data_row for layout in LAYOUTS})


def sheet_inventory(raw_df: DataFrame) -> DataFrame:
    """List each file's sheets with their row count and whether they are used in reconciliation."""
    sheets_df = raw_df.groupBy(*SHEET_KEY, "kind", "sheet_name").agg(
        F.expr("count_if(src_row >= 1) as row_count")
    )
    return lookup(sheets_df, select_sheets(raw_df), SHEET_KEY, "left").selectExpr(
        *sheets_df.columns, "layout is not null as picked"
    )


def scan_by_position(raw_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Read a purchase sheet's data rows across all files, mapping cells to columns by position.

    Amounts and rates are parsed as decimals, or null if invalid. Other cells remain strings.
    """

    def build_column(name: str, data_type: str) -> Column:
        cell_sql = f"try_element_at(cells, {layout.position(name)})"
        return (
            F.expr(cell_sql)
            if data_type == TEXT
            else parse_decimal(cell_sql, data_type)
        ).alias(name)

    data_df = raw_df.where(layout.is_candidate).where(
        f"src_row >= {layout.first_data_row}"
    )
    return data_df.select(
        "file_id",
        "src_row",
        *SCOPE,
        *(build_column(*spec) for spec in layout.columns.items()),
    )


def scan_by_label(raw_df: DataFrame, layout: SheetLayout) -> DataFrame:
    """Read a sales sheet's six columns as strings, skipping files that lack any of them."""
    candidates_df = raw_df.where(layout.is_candidate)
    valid_sheets_df = select_sheets(candidates_df, [layout]).where(HAS_ALL_LABELS_SQL)
    data_df = candidates_df.where(f"src_row >= {layout.first_data_row}")
    cell_exprs = (
        f"try_element_at(cells, {label_position_sql(name)}) as {name}"
        for name in SALES_LABELS
    )
    return salted_lookup(data_df, valid_sheets_df, SHEET_KEY, "src_row").selectExpr(
        "file_id", "src_row", *SCOPE, *cell_exprs
    )


def label_position_sql(column: str) -> str:
    """Return the SQL expression for a sales column's position in a selected sheet."""
    return f"label_positions[{list(SALES_LABELS).index(column)}]"


def reupload_differences(raw_df: DataFrame) -> DataFrame:
    """Diff each re-upload against the previous file for the same business, month and kind.

    Only sheets used in reconciliation are compared. Duplicate rows count; row order is ignored.
    """
    files_df = materialize(raw_df.select(*FILE_COLUMNS).distinct())
    versions_df = materialize(
        split_hot_groups(files_df, UPLOAD_KEY_COLUMNS)
        .with_totals(UPLOAD_KEY_COLUMNS, editions=count("*"))
        .where("editions > 1")
        .numbered(UPLOAD_KEY_COLUMNS, ["received_at", "file_id"], "edition")
        .rows()
    )
    # A file is in up to two diffs: as the new side of its own and as the old side of the next.
    diff_sides_df = versions_df.selectExpr(
        *UPLOAD_KEY_COLUMNS,
        "file_id",
        "editions",
        "stack(2, edition, true, edition + 1, false) (step, is_new)",
    ).where("step between 2 and editions")
    diff_key = [*UPLOAD_KEY_COLUMNS, "step"]
    file_pairs_df = diff_sides_df.groupBy(*diff_key).agg(
        F.expr("max(if(is_new, file_id, null)) as file_id"),
        F.expr("max(if(is_new, null, file_id)) as previous_file_id"),
        F.expr("max(step = editions) as is_current"),
    )
    sheets_df = lookup(select_sheets(raw_df), diff_sides_df, ["file_id"]).select(
        *SHEET_KEY, "step", "is_new"
    )
    metric_exprs = {
        "rows_kept": "least(old, new)",
        "rows_added": "greatest(new - old, 0)",
        "rows_removed": "greatest(old - new, 0)",
    }
    counts_df = (
        salted_lookup(raw_df.where("src_row >= 1"), sheets_df, SHEET_KEY, "src_row")
        .groupBy(*diff_key, "sheet_name", "cells")
        .agg(F.expr("count_if(is_new) as new"), F.expr("count_if(not is_new) as old"))
        .groupBy(*diff_key)
        .agg(*(F.expr(f"sum({expr}) as {name}") for name, expr in metric_exprs.items()))
    )
    return lookup(file_pairs_df, counts_df, diff_key, "left").selectExpr(
        "file_id",
        "previous_file_id",
        *UPLOAD_KEY_COLUMNS,
        *(f"coalesce({name}, 0) as {name}" for name in metric_exprs),
        "is_current",
    )
