"""Jobs that run the purchase check on ledger tables and write its results and reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tieout.functions.dates import format_purchase_date
from tieout.functions.text import fingerprint
from tieout.operators.joins import lookup, semi_join
from tieout.plans.inputs import read_purchases
from tieout.plans.months import plan_resume
from tieout.purchases import carry_forward, check, edits, trends
from tieout.purchases import ledger as ledgers
from tieout.purchases.ledger import AMOUNTS, ROW_ID
from tieout.purchases.report import render_purchase_report
from tieout.rules import PurchaseRules, to_canonical_string
from tieout.scratch import materialize
from tieout.sinks.output import JobOutput
from tieout.sinks.report_files import write_reports
from tieout.sources.tables import PURCHASE_TABLES, read_table, read_tables

__all__ = [
    "carry_forward_open_items",
    "purchase_ledger",
    "purchase_report",
    "reconcile_purchases",
    "reconcile_supplier_totals",
    "rerun_corrected_scopes",
    "supplier_exception_counts",
    "supplier_followup_lists",
]


def purchase_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: PurchaseRules = PurchaseRules(),
) -> DataFrame:
    """Write the purchase tables as one signed, typed ``purchase_ledger``, partitioned by month."""
    ledger = read_purchases(spark, data_dir, rules).select(
        *ROW_ID,
        *rules.supplier_key,
        "invoice_no",
        "invoice_date",
        format_purchase_date("invoice_date").alias("date_text"),
        *AMOUNTS,
        "bucket",
    )
    table = JobOutput(spark, out_dir).table(
        "purchase_ledger", rules.scope, ["tax_period"]
    )
    return table.replace(ledger)


def reconcile_supplier_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: PurchaseRules = PurchaseRules(),
) -> DataFrame:
    """Compare each supplier's book and portal totals and write them to ``supplier_totals``."""
    ledger = read_purchases(spark, data_dir, rules)
    table = JobOutput(spark, out_dir).table("supplier_totals", rules.scope)
    return table.replace(check.compute_supplier_totals(ledger, rules), keys=ledger)


def reconcile_purchases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: PurchaseRules = PurchaseRules(),
) -> DataFrame:
    """List the rows that explain the suppliers whose totals disagree, into ``purchase_exceptions``.

    Every scope of the input is replaced, so one that has become clean loses its earlier exceptions.
    """
    ledger = read_purchases(spark, data_dir, rules)
    exceptions = materialize(check.purchase_exceptions(ledger, rules))
    table = JobOutput(spark, out_dir).table("purchase_exceptions", rules.scope)
    return table.replace(check.sort_exceptions(exceptions, rules), keys=ledger)


def purchase_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: PurchaseRules = PurchaseRules(),
) -> DataFrame:
    """Write each scope's report under ``purchase_report`` and return the report lines.

    A scope with no exceptions gets an empty report.
    """
    ledger = read_purchases(spark, data_dir, rules)
    exceptions = materialize(check.purchase_exceptions(ledger, rules))
    lines = materialize(render_purchase_report(exceptions, ledger, rules))
    scopes = ledger.select(*rules.scope).distinct()
    write_reports(lines, scopes, JobOutput(spark, out_dir).root, "purchase_report")
    return lines


def supplier_exception_counts(
    spark: SparkSession, data_dir: str, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Return the exception count and value per direction for each supplier in each report."""
    ledger = read_purchases(spark, data_dir, rules)
    exceptions = materialize(check.purchase_exceptions(ledger, rules))
    return check.count_by_supplier(exceptions, ledger, rules)


def rerun_corrected_scopes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: PurchaseRules = PurchaseRules(),
) -> DataFrame:
    """Recheck only the corrected scopes and classify exceptions as resolved, open or new.

    The result replaces those scopes in ``purchase_exceptions``. It is compared with a separately
    stored baseline of exceptions from the uncorrected books, so the comparison is idempotent even
    if other jobs have written to the output directory. The diff goes to ``exception_changes``.
    """
    register, invoices, notes = read_tables(spark, data_dir, *PURCHASE_TABLES)
    corrections = read_table(spark, data_dir, "register_edits")
    output = JobOutput(spark, out_dir)
    before = _refresh_baseline_exceptions(
        ledgers.purchase_ledger(register, invoices, notes, rules), output, rules
    )

    affected_scopes = materialize(
        edits.find_affected_scopes(register, corrections)
    ).select(*rules.scope)
    corrected = edits.corrected_register(register, corrections)
    ledger = semi_join(
        ledgers.purchase_ledger(corrected, invoices, notes, rules), affected_scopes
    )
    table = output.table("purchase_exceptions", rules.scope)
    rechecked = table.replace(
        check.purchase_exceptions(ledger, rules), keys=affected_scopes
    )
    after = lookup(before, affected_scopes, rules.scope, "left_anti").union(rechecked)
    return output.table("exception_changes").overwrite(
        edits.exception_changes(before, after)
    )


def _refresh_baseline_exceptions(
    ledger: DataFrame, output: JobOutput, rules: PurchaseRules
) -> DataFrame:
    """Refresh stale scopes in ``uncorrected_exceptions`` and return the ledger's exceptions.

    ``uncorrected_scopes`` records the input fingerprint and rules used for each scope, and is
    written last. A scope is recomputed if its entry there is missing or differs.
    """
    baseline_table = output.table("uncorrected_exceptions", rules.scope)
    state_table = output.table("uncorrected_scopes", rules.scope)
    input_fingerprint = fingerprint(
        *ROW_ID, "gstin", "invoice_no", "invoice_date", *AMOUNTS
    )
    scopes = ledger.groupBy(*rules.scope).agg(
        input_fingerprint, lit(to_canonical_string(rules)).alias("rules")
    )
    scopes = stale_scopes = materialize(scopes)
    if state_table.exists():
        stale_scopes = materialize(scopes.subtract(state_table.read()))
        ledger = semi_join(ledger, stale_scopes.select(*rules.scope))
    if not (state_table.exists() and stale_scopes.isEmpty()):
        exceptions = baseline_table.replace(
            check.purchase_exceptions(ledger, rules), keys=stale_scopes
        )
        output.table("purchase_exceptions", rules.scope).replace(
            exceptions, keys=stale_scopes
        )
        state_table.replace(stale_scopes)
    return lookup(baseline_table.read(), scopes, rules.scope, "left_semi")


def carry_forward_open_items(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: PurchaseRules = PurchaseRules(),
    after: date | None = None,
) -> DataFrame:
    """Clear rows in FIFO order, carrying open items forward for up to three months.

    ``open_items`` holds a snapshot per month of the rows still open and those that cleared or
    expired in that month. A run resumes from the open rows of the last stored month before any
    new, late or changed rows, or of ``after`` if that is earlier, and processes all later months
    in the input. Returns the final status of each row.
    """
    ledger = read_purchases(spark, data_dir, rules)
    table = JobOutput(spark, out_dir).table("open_items", ["as_of"], ["as_of"])
    items = ledger.select(*carry_forward.ITEM_COLUMNS)
    plan = plan_resume(table, items, after)
    items = check.drop_null_gstins(items)
    after = plan.after
    through = plan.through
    stale_rows = None
    if after:
        open_items = table.read().where(
            (col("as_of") == after) & (col("status") == "open")
        )
        items = items.where(col("tax_period") > after).union(
            open_items.select(*items.columns)
        )
        stale_rows = table.read().where(col("as_of") > after)

    cleared = carry_forward.clear_fifo(items)
    statements = carry_forward.build_monthly_statements(cleared, after, through)
    table.replace(statements, keys=stale_rows, months=plan.months)
    is_final = (col("status") != "open") | (col("as_of") == through)
    return table.read().where(is_final).drop("bucket", "as_of")


def supplier_followup_lists(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: PurchaseRules = PurchaseRules(),
) -> DataFrame:
    """Write a sorted, numbered list of exceptions per supplier to ``followup_lists``."""
    followup_lists = trends.build_followup_lists(
        read_purchases(spark, data_dir, rules), rules
    )
    table = JobOutput(spark, out_dir).table("followup_lists")
    return table.overwrite(followup_lists.orderBy("gstin", "position"))


def read_followup_list(spark: SparkSession, out_dir: str, gstin: str) -> DataFrame:
    """Read one supplier's follow-up list. Files are sorted by ``gstin``, so most are skipped."""
    followup_lists = JobOutput(spark, out_dir).table("followup_lists").read()
    return followup_lists.where(col("gstin") == gstin).orderBy("position")
