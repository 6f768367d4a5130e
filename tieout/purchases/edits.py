"""Apply bookkeepers' corrections to the purchase register.

An edit is either a full replacement row or a deletion. Edits can arrive late, out of order or
duplicated; for each line, the edit with the greatest ``edited_at``, then ``edit_id``, takes effect.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from tieout.operators.groups import split_hot_groups
from tieout.operators.joins import union_all
from tieout.rules import SCOPE
from tieout.sinks.stored_table import StoredTable
from tieout.sources.layouts import PURCHASE_REGISTER

LINE_COLUMNS = ("line_id", *SCOPE, *PURCHASE_REGISTER.columns)

_AUDITED_COLUMNS = ("deleted", *SCOPE, "gstin", "taxable_value")


def register_to_versions(register: DataFrame) -> DataFrame:
    """Convert register rows to initial line versions, which sort before any edit."""
    return register.selectExpr(
        *LINE_COLUMNS,
        "cast(null as bigint) as last_edit_id",
        "cast(null as timestamp) as edited_at",
        "false as deleted",
    )


def edits_to_versions(edits: DataFrame) -> DataFrame:
    """Convert edits to line versions."""
    return edits.selectExpr(
        *LINE_COLUMNS, "edit_id as last_edit_id", "edited_at", "deleted"
    )


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each line. Each task deduplicates locally before the shuffle."""
    latest_first = (desc("edited_at"), desc("last_edit_id"))
    row_number = F.row_number().over(
        Window.partitionBy("line_id").orderBy(*latest_first)
    )
    return (
        versions.withColumn("recency", row_number).where("recency = 1").drop("recency")
    )


def get_active_lines(versions: DataFrame) -> DataFrame:
    """Return the non-deleted register lines, given one version per line."""
    return versions.where("not deleted").select(*LINE_COLUMNS, "last_edit_id")


def corrected_register(register: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the register with all edits applied, without persisting anything."""
    latest_edits = get_latest_versions(edits_to_versions(edits))
    unedited = register_to_versions(register).join(
        latest_edits.select("line_id"), "line_id", "left_anti"
    )
    return get_active_lines(unedited.unionByName(latest_edits))


def upsert_versions(table: StoredTable, versions: DataFrame) -> None:
    """Upsert one version per line into a register table keyed by ``line_id``.

    A version only replaces an older one, and deletions are kept as tombstones. Batches can thus be
    merged in any order or replayed after an interruption, and a late edit never undoes a newer one.
    """
    if table.exists():
        version_key = struct("edited_at", "last_edit_id")
        current = table.read_matching(versions.select("line_id"))
        current = current.select("line_id", version_key.alias("stored_age"))
        versions = (
            versions.join(current, "line_id", "left")
            .where(isnull("stored_age") | (version_key > col("stored_age")))
            .drop("stored_age")
        )
    table.replace(versions)


def find_affected_scopes(register: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the scopes in which the edits add, remove or change lines."""
    edited_lines = register.join(
        edits.select("line_id").distinct(), "line_id", "left_semi"
    )
    return edited_lines.select(*SCOPE).union(edits.select(*SCOPE)).distinct()


def exception_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff the exceptions of two runs. ``status`` is 'open' (in both), 'resolved' or 'new'."""
    status = (
        when(~F.max("is_after"), "resolved")
        .when(F.min("is_after"), "new")
        .otherwise("open")
    )
    runs = [
        before.withColumn("is_after", lit(False)),
        after.withColumn("is_after", lit(True)),
    ]
    return union_all(runs).groupBy(*before.columns).agg(status.alias("status"))


def build_audit_entries(edits: DataFrame) -> DataFrame:
    """Select the edit columns that are recorded in the audit trail."""
    return edits.selectExpr(
        "edit_id", "line_id", "edited_at as valid_from", *_AUDITED_COLUMNS
    )


def edit_history(entries: DataFrame) -> DataFrame:
    """Deduplicate audit entries and add each line's ``version`` and ``valid_to`` (SCD Type 2)."""
    versioned = (
        split_hot_groups(entries, ["line_id"])
        .transform(DataFrame.distinct)
        .numbered(["line_id"], ["valid_from", "edit_id"], "version")
        .rows()
    )
    # Self-join on version to find each successor, so a heavily edited line does not skew one task.
    successors = versioned.selectExpr(
        "line_id", "version - 1 as version", "valid_from as valid_to"
    )
    return versioned.join(successors, ["line_id", "version"], "left").selectExpr(
        "edit_id",
        "line_id",
        "int(version) as version",
        "valid_from",
        "valid_to",
        *_AUDITED_COLUMNS,
    )
