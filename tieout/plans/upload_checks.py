"""Pipeline from a folder of uploads to the stored results of the purchase and sales checks.

A task is one check ('purchase' or 'sales', its ``job``) for one scope. It runs on the latest upload
of each side. If either is missing, cannot be decoded or fails validation, the task is rejected;
there is no fallback to an older file, and other tasks are unaffected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, inline, lit, substring_index, when

from tieout.operators.joins import is_broadcastable, lookup, union_all
from tieout.purchases.check import purchase_exceptions
from tieout.purchases.ledger import purchase_ledger
from tieout.purchases.report import render_purchase_report
from tieout.rules import SCOPE, PurchaseRules, SalesRules
from tieout.sales.check import sales_exceptions
from tieout.sales.ledger import sales_ledger
from tieout.sales.report import render_sales_report
from tieout.scratch import materialize
from tieout.sinks.output import JobOutput
from tieout.sinks.report_files import write_reports
from tieout.sources.decoding import decode_uploads, raw_rows, undecodable_files
from tieout.sources.layouts import LAYOUTS, PURCHASE_LAYOUTS, SALES_LAYOUTS, SheetLayout
from tieout.sources.validation import (
    validate_files,
    extract_ledger_lines,
    parse_raw_rows,
)

TASK_KEY = (*SCOPE, "job")


class CheckResult(NamedTuple):
    """The persisted exceptions and report lines of one check."""

    exceptions: DataFrame
    report_lines: DataFrame


@dataclass(frozen=True)
class IngestedTasks:
    """Tasks with their ``status``, the parsed rows of their files, and the output destination."""

    tasks: DataFrame
    rows: DataFrame
    output: JobOutput


def plan_tasks(uploads: DataFrame, *jobs: str) -> DataFrame:
    """Return the latest ``portal`` and ``local`` upload structs and file ids per scope and job."""

    def latest_upload_sql(kind: str) -> str:
        return (
            f"max(if(kind = '{kind}', struct(received_at, file_id, kind, path), null))"
        )

    job_structs = ", ".join(
        f"struct('{job}' job, {latest_upload_sql(job + '_portal')} portal, {latest_upload_sql(job + '_local')} local)"
        for job in jobs
    )
    return (
        uploads.groupBy(*SCOPE)
        .agg(expr(f"array({job_structs}) as jobs"))
        .select(*SCOPE, inline("jobs"))
        .selectExpr(
            "*", "portal.file_id as portal_file_id", "local.file_id as local_file_id"
        )
    )


def ingest_task_files(
    tasks: DataFrame,
    uploads_dir: str,
    output: JobOutput,
    rules: SalesRules = SalesRules(),
    layouts: Sequence[SheetLayout] = LAYOUTS,
) -> IngestedTasks:
    """Decode, parse and validate the tasks' files once, recording rejects in ``refused_files``."""
    files = tasks.selectExpr(*SCOPE, "inline(array_compact(array(portal, local)))")
    decoded = materialize(decode_uploads(files, uploads_dir))
    parsed_rows = materialize(
        parse_raw_rows(raw_rows(decoded), rules, layouts).drop("cells")
    )
    invalid = validate_files(parsed_rows).where("status != 'ok'")
    undecodable = undecodable_files(decoded).withColumn("status", lit("undecodable"))
    rejected_files = union_all([invalid, undecodable.drop("received_at")])
    rejected_files = rejected_files.withColumn("job", substring_index("kind", "_", 1))
    rejected_files = output.table("refused_files", TASK_KEY).replace(
        rejected_files, keys=tasks
    )

    rejected_tasks = rejected_files.groupBy(*TASK_KEY).agg(
        expr("bool_or(status = 'undecodable') as undecodable")
    )
    status = (
        when(expr("portal is null or local is null"), "missing_file")
        .when(expr("undecodable"), "undecodable")
        .when(expr("not undecodable"), "invalid")
        .otherwise("done")
    )
    task_statuses = lookup(tasks, rejected_tasks, TASK_KEY, "left").withColumn(
        "status", status
    )
    task_statuses = materialize(task_statuses.drop("portal", "local", "undecodable"))
    return IngestedTasks(task_statuses, parsed_rows, output)


def check_purchases(ingested: IngestedTasks, rules: PurchaseRules) -> CheckResult:
    """Run the purchase tasks, overwriting their exceptions and reports."""
    tasks = ingested.tasks.where("job = 'purchase'")
    sheets = (
        extract_ledger_lines(ingested.rows, layout) for layout in PURCHASE_LAYOUTS
    )
    ledger = _exclude_rejected_scopes(purchase_ledger(*sheets, rules), tasks)
    exceptions_table = ingested.output.table("purchase_exceptions", SCOPE)
    exceptions = exceptions_table.replace(
        purchase_exceptions(ledger, rules), keys=tasks
    )
    report_lines = materialize(render_purchase_report(exceptions, ledger, rules))
    write_reports(
        report_lines,
        _with_rejection_notice(tasks),
        ingested.output.root,
        "purchase_report",
    )
    return CheckResult(exceptions, report_lines)


def check_sales(ingested: IngestedTasks, rules: SalesRules) -> CheckResult:
    """Run the sales tasks, overwriting their exceptions and reports."""
    tasks = ingested.tasks.where("job = 'sales'")
    sheets = (extract_ledger_lines(ingested.rows, layout) for layout in SALES_LAYOUTS)
    ledger = _exclude_rejected_scopes(sales_ledger(*sheets, rules), tasks)
    exceptions_table = ingested.output.table("sales_exceptions", SCOPE)
    exceptions = exceptions_table.replace(sales_exceptions(ledger, rules), keys=tasks)
    report_lines = materialize(
        render_sales_report(exceptions, tasks.where("status = 'done'"), rules)
    )
    write_reports(
        report_lines,
        _with_rejection_notice(tasks),
        ingested.output.root,
        "sales_report",
    )
    return CheckResult(exceptions, report_lines)


def _exclude_rejected_scopes(ledger: DataFrame, tasks: DataFrame) -> DataFrame:
    rejected_scopes = tasks.where("status != 'done'").select(*SCOPE)
    if is_broadcastable(rejected_scopes):
        rejected_scopes = broadcast(rejected_scopes)
    return lookup(ledger, rejected_scopes, SCOPE, "left_anti")


def _with_rejection_notice(tasks: DataFrame) -> DataFrame:
    """Return each scope with a ``notice`` that replaces the stale report of a rejected task."""
    notice = expr("if(status = 'done', null, 'Report withdrawn: ' || status)")
    return tasks.select(*SCOPE, notice.alias("notice"))
