"""End-to-end purchase and sales checks, from uploaded files to exception tables and reports."""

from collections.abc import Mapping
from datetime import date
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, pmod, when, xxhash64

from tieout.operators.joins import lookup, union_all
from tieout.plans.upload_checks import (
    TASK_KEY,
    CheckResult,
    check_purchases,
    check_sales,
    plan_tasks,
    ingest_task_files,
)
from tieout.rules import SCOPE, PurchaseRules, SalesRules, to_canonical_string
from tieout.scratch import materialize
from tieout.sides import DIRECTIONS, direction_counts
from tieout.sinks.output import JobOutput
from tieout.sources.layouts import PURCHASE_LAYOUTS, SALES_LAYOUTS
from tieout.sources.uploads import add_upload, list_uploads, resolve_uploads_dir

__all__ = ["month_end_run", "purchase_workbooks_to_report", "sales_workbooks_to_report"]

# A task is skipped if its stored status row matches on all of these columns.
_TASK_FINGERPRINT_COLUMNS = (*TASK_KEY, "portal_file_id", "local_file_id", "rules")

# Each batch has a fixed overhead, so cap the count and use larger batches for a very large backlog.
_MOST_WAVES = 32


class RejectedFilesError(ValueError):
    """Raised when input files cannot be checked. The message lists the reasons."""


def purchase_workbooks_to_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: PurchaseRules = PurchaseRules(),
) -> DataFrame:
    """Run the purchase check on each scope's two workbooks and return the report lines.

    Writes ``purchase_exceptions``, ``refused_files`` and the reports under ``purchase_report``.
    """
    output = JobOutput(spark, out_dir)
    uploads_dir = resolve_uploads_dir(spark, data_dir)
    tasks = plan_tasks(list_uploads(spark, uploads_dir, output), "purchase")
    ingested = ingest_task_files(tasks, uploads_dir, output, layouts=PURCHASE_LAYOUTS)
    return check_purchases(ingested, rules).report_lines


def sales_workbooks_to_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Run the sales check on each scope's two files and return the report lines.

    Writes ``sales_exceptions``, ``refused_files`` and the reports under ``sales_report``.
    """
    output = JobOutput(spark, out_dir)
    uploads_dir = resolve_uploads_dir(spark, data_dir)
    tasks = plan_tasks(list_uploads(spark, uploads_dir, output), "sales")
    ingested = ingest_task_files(tasks, uploads_dir, output, rules, SALES_LAYOUTS)
    return check_sales(ingested, rules).report_lines


def month_end_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    purchase_rules: PurchaseRules = PurchaseRules(),
    sales_rules: SalesRules = SalesRules(),
    checks_per_wave: int = 2_000_000,
) -> DataFrame:
    """Run both checks on all uploads and return each scope's status from ``month_end_status``.

    ``status`` is 'done', 'missing_file', 'undecodable' or 'invalid'. Scopes are processed in
    batches (waves), and a status is committed only after the scope's exceptions and report are
    written. A rerun therefore processes only tasks that are unfinished, have newer files or were
    run with different rules.
    """
    output = JobOutput(spark, out_dir)
    uploads_dir = resolve_uploads_dir(spark, data_dir)
    status_table = output.table("month_end_status", TASK_KEY)
    is_sales = expr("job = 'sales'")
    rules_col = when(is_sales, to_canonical_string(sales_rules)).otherwise(
        to_canonical_string(purchase_rules)
    )
    tasks = plan_tasks(list_uploads(spark, uploads_dir, output), "purchase", "sales")
    tasks = tasks.withColumn("rules", rules_col)
    if status_table.exists():
        tasks = lookup(
            tasks, status_table.read(), _TASK_FINGERPRINT_COLUMNS, "left_anti"
        )
    tasks = materialize(tasks)

    num_batches = min(ceil(tasks.count() / checks_per_wave), _MOST_WAVES)
    if not status_table.exists():
        num_batches = max(num_batches, 1)
    elif num_batches:
        # Delete stale statuses first so these tasks don't look finished if this run is interrupted.
        status_table.remove(tasks)
    tasks = tasks.withColumn("wave", pmod(xxhash64(*SCOPE), lit(num_batches)))
    for batch_id in range(num_batches):
        ingested = ingest_task_files(
            tasks.where(col("wave") == batch_id), uploads_dir, output, sales_rules
        )
        results_by_job = {
            "purchase": check_purchases(ingested, purchase_rules),
            "sales": check_sales(ingested, sales_rules),
        }
        status_table.replace(_build_task_statuses(ingested.tasks, results_by_job))
    return status_table.read().drop("rules")


def compare_files(
    spark: SparkSession,
    portal_file: str,
    local_file: str,
    rules: PurchaseRules | SalesRules,
) -> DataFrame:
    """Return the report for a single pair of files as ordered ``line_no`` and ``line`` rows.

    The type of ``rules`` determines which check runs.

    Raises:
        RejectedFilesError: if a file cannot be decoded or fails validation.
    """
    if isinstance(rules, SalesRules):
        job = "sales"
        run_check = sales_workbooks_to_report
    else:
        job = "purchase"
        run_check = purchase_workbooks_to_report
    output = JobOutput(spark)
    files = {f"{job}_portal": portal_file, f"{job}_local": local_file}
    for kind, file in files.items():
        add_upload(spark, output.path("uploads"), file, 0, date.today(), kind)
    lines = run_check(spark, output.path("uploads"), output.root, rules)

    location_sql = "nvl(' in row ' || src_row || ' of sheet ' || sheet_name, '')"
    reasons = (
        output.table("refused_files")
        .read()
        .selectExpr(f"kind || ': ' || problem || {location_sql}")
    )
    if rejections := reasons.take(len(files)):
        raise RejectedFilesError("\n".join(reason for (reason,) in rejections))
    return lines.select("line_no", "line").orderBy("line_no")


def _build_task_statuses(
    tasks: DataFrame, results_by_job: Mapping[str, CheckResult]
) -> DataFrame:
    """Build status rows for finished tasks, with exception counts per direction."""
    exceptions = union_all(
        result.exceptions.select(*SCOPE, lit(job).alias("job"), "side")
        for job, result in results_by_job.items()
    )
    counts = exceptions.groupBy(*TASK_KEY).agg(*direction_counts())
    return lookup(tasks, counts, TASK_KEY, "left").selectExpr(
        *_TASK_FINGERPRINT_COLUMNS,
        "status",
        *(
            f"if(status = 'done', nvl({side}, 0), null) as {side}"
            for side in DIRECTIONS
        ),
    )
