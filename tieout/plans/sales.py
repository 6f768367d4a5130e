"""Jobs that run and audit the sales check on ledger tables and write its results and reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tieout.operators.joins import union_all
from tieout.plans.inputs import read_purchases, read_sales
from tieout.rules import PurchaseRules, SalesRules
from tieout.sales import audit, check, screen
from tieout.sales.date_forms import parse_dates_with_inferred_format
from tieout.sales.date_order import infer_date_order
from tieout.sales.ledger import has_unparseable_value, find_unparseable_values
from tieout.sales.mismatches import find_mismatch_reasons
from tieout.sales.numbering import find_invoice_number_gaps
from tieout.sales.report import render_sales_report
from tieout.scratch import materialize
from tieout.sides import SIDES, exception_side
from tieout.sinks.output import JobOutput
from tieout.sinks.report_files import write_reports
from tieout.sources.tables import SALES_TABLES, read_tables
from tieout.tax_position import compute_tax_position

__all__ = [
    "approx_sales_screen",
    "infer_sales_date_formats",
    "period_tax_position",
    "reconcile_sales",
    "sales_copy_count_gaps",
    "sales_date_order",
    "sales_exception_counts",
    "sales_exception_worklist",
    "sales_ledger",
    "sales_match_indicator",
    "sales_mismatch_reasons",
    "sales_number_gaps",
    "sales_report",
    "sales_totals_by_rate",
]


def sales_ledger(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Write both sales tables as one typed ``sales_ledger``, partitioned by month."""
    ledger = read_sales(spark, data_dir, rules).select(
        "source",
        "line_id",
        *check.match_key(rules),
        has_unparseable_value().alias("unreadable"),
    )
    return (
        JobOutput(spark, out_dir)
        .table("sales_ledger", rules.scope, ["tax_period"])
        .replace(ledger)
    )


def reconcile_sales(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Write the sales with no exact match on the other side to ``sales_exceptions``.

    Unparseable dates and numbers are written to ``unreadable_sales_values``. Every scope in the
    input is replaced in both tables.
    """
    ledger = read_sales(spark, data_dir, rules)
    output = JobOutput(spark, out_dir)
    with_counts = check.with_side_counts(ledger, rules)
    flagged = materialize(
        with_counts.where(check.is_unmatched() | has_unparseable_value())
    )
    unparseable = find_unparseable_values(flagged, rules)
    output.table("unreadable_sales_values", rules.scope).replace(
        unparseable, keys=ledger
    )
    exceptions = check.select_exceptions(flagged, rules)
    table = output.table("sales_exceptions", rules.scope)
    return table.replace(check.sort_exceptions(exceptions, rules), keys=ledger)


def sales_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Write each scope's report under ``sales_report`` and return the report lines.

    A scope with no exceptions also gets a report.
    """
    ledger = read_sales(spark, data_dir, rules)
    scopes = ledger.select(*rules.scope).distinct()
    exceptions = materialize(check.sales_exceptions(ledger, rules))
    lines = materialize(render_sales_report(exceptions, scopes, rules))
    write_reports(lines, scopes, JobOutput(spark, out_dir).root, "sales_report")
    return lines


def sales_exception_counts(
    spark: SparkSession, data_dir: str, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Count each scope's unmatched sales per direction, including scopes with no exceptions."""
    return check.count_by_direction(read_sales(spark, data_dir, rules), rules)


def sales_exception_worklist(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Export all unmatched sales as one numbered list, in a new version under ``sales_worklist``.

    Reading the CSV files in filename order yields rows sorted by ``position``. Leading and trailing
    whitespace is preserved.
    """
    worklist = check.build_worklist(
        check.sales_exceptions(read_sales(spark, data_dir, rules), rules)
    )
    worklist.orderBy("position").write.csv(
        JobOutput(spark, out_dir).new_edition("sales_worklist"),
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return worklist


def sales_match_indicator(
    spark: SparkSession, data_dir: str, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Join every sales row to its matching rows on the other side, if any."""
    return audit.join_with_match_indicator(read_sales(spark, data_dir, rules), rules)


def sales_copy_count_gaps(
    spark: SparkSession, data_dir: str, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Find matched sales whose duplicate counts differ between sides, which the check ignores."""
    return audit.find_duplicate_count_mismatches(
        read_sales(spark, data_dir, rules), rules
    )


def sales_mismatch_reasons(
    spark: SparkSession, data_dir: str, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Report why each booked sale is unmatched: missing from the portal, or which fields differ."""
    exceptions = check.sales_exceptions(read_sales(spark, data_dir, rules), rules)
    return find_mismatch_reasons(exceptions, rules)


def sales_totals_by_rate(
    spark: SparkSession, data_dir: str, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Compare booked and filed taxable sales per tax rate."""
    return audit.compute_totals_by_rate(read_sales(spark, data_dir, rules), rules)


def sales_date_order(
    spark: SparkSession, data_dir: str, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Infer which businesses use day-first dates and need different date formats in the check."""
    return infer_date_order(*read_tables(spark, data_dir, *SALES_TABLES), rules)


def infer_sales_date_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each monthly sales ledger's date format from its values and parse its dates with it."""
    return parse_dates_with_inferred_format(
        *read_tables(spark, data_dir, *SALES_TABLES)
    )


def sales_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in invoice numbering, which reveal unbooked sales even if not on the portal."""
    return find_invoice_number_gaps(read_sales(spark, data_dir, SalesRules()))


def approx_sales_screen(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rules: SalesRules = SalesRules(),
) -> DataFrame:
    """Find sales that are definitely unmatched, using a Bloom filter of the other side.

    Writes each side's filter to ``<side>_sales_filter`` and the rows to ``screened_sales``. Filter
    false positives hide about 0.1% of exceptions; a matched row is never reported.
    """
    ledger = read_sales(spark, data_dir, rules)
    output = JobOutput(spark, out_dir)
    slices = screen.plan_month_slices(ledger)
    bloom_filters = {
        side: output.table(f"{side}_sales_filter").overwrite(
            screen.build_bloom_filters(ledger.where(side_predicate), slices, rules)
        )
        for side, side_predicate in SIDES.items()
    }
    unmatched = union_all(
        screen.find_definitely_unmatched(
            ledger.where(~expr(side_predicate)), bloom_filters[side], slices, rules
        )
        for side, side_predicate in SIDES.items()
    ).select(exception_side().alias("side"), "line_id", *rules.scope)
    return output.table("screened_sales").overwrite(unmatched)


def period_tax_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each scope's tax on sales net of tax on purchases, for the books and the portal."""
    sales = read_sales(spark, data_dir, SalesRules())
    return compute_tax_position(sales, read_purchases(spark, data_dir, PurchaseRules()))
