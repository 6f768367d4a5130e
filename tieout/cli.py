"""Command-line interface: ``python -m tieout <job> DATA_DIR OUT_DIR``, plus utility commands."""

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tieout.jobs import JOBS
from tieout.plans.month_end import RejectedFilesError, compare_files
from tieout.plans.purchases import read_followup_list
from tieout.rules import SALES_DATE_FORMATS, PurchaseRules, SalesRules
from tieout.session import build_session
from tieout.sinks.output import JobOutput
from tieout.sinks.stored_table import StoredTable


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.purchase_rules = PurchaseRules(
            args.tolerance, args.rounding_step, args.credit_label
        )
        args.sales_rules = SalesRules(tuple(args.date_formats or SALES_DATE_FORMATS))
    except ValueError as error:
        parser.error(str(error))
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except (RejectedFilesError, FileNotFoundError) as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "tieout", description="Reconcile ledgers with tax-portal records."
    )
    parser.set_defaults(**vars(PurchaseRules()), date_formats=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, doc_source: Callable, *arguments: str
    ) -> ArgumentParser:
        description = inspect.getdoc(doc_source).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=handler, name=name)
        for argument in arguments:
            subparser.add_argument(argument)
        return subparser

    compare_parser = add_command("compare", _run_compare, _run_compare)
    compare_parser.add_argument("check", choices=["purchase", "sales"])
    compare_parser.add_argument("portal_file")
    compare_parser.add_argument("local_file")
    _add_purchase_options(compare_parser)
    _add_sales_options(compare_parser)
    export_parser = add_command(
        "export", _run_export, _run_export, "table_dir", "destination"
    )
    export_parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    add_command("compact", _run_compact, _run_compact, "table_dir")
    add_command("followup", _run_followup, _run_followup, "out_dir", "gstin")

    for name, job in JOBS.items():
        job_parser = add_command(name, _run_job, job, "data_dir", "out_dir")
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation is PurchaseRules:
                _add_purchase_options(job_parser)
            elif parameter.annotation is SalesRules:
                _add_sales_options(job_parser)
            elif parameter.name in _JOB_OPTIONS:
                option_kwargs = _JOB_OPTIONS[parameter.name]
                job_parser.add_argument(
                    f"--{parameter.name}", default=parameter.default, **option_kwargs
                )
    return parser


def _add_purchase_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tolerance", type=rupees, help="by how much totals may differ (10)"
    )
    parser.add_argument(
        "--rounding-step", type=int, help="what amounts are rounded to (10)"
    )
    parser.add_argument("--credit-label", help="the document type of credit notes")
    parser.set_defaults(**vars(PurchaseRules()))


def _add_sales_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--date-format",
        action="append",
        dest="date_formats",
        metavar="PATTERN",
        help="a pattern of sales dates, such as d/M/yyyy; repeat it to try several in order",
    )


def rupees(text: str) -> Decimal:
    """Parse an option value as a rupee amount with two decimal places."""
    return Decimal(f"{float(text):.2f}")


def month(text: str) -> date:
    """Parse a yyyy-MM option value as the first day of that tax period."""
    return date.fromisoformat(f"{text}-01")


_JOB_OPTIONS = {
    "after": {
        "type": month,
        "help": "redo the months after this one, given as yyyy-MM",
    },
    "interval": {
        "help": "keep running and look for new files this often, such as '5 minutes'"
    },
    "seed": {"type": int, "help": "another seed gives another draw"},
}


def _run_job(spark: SparkSession, args: Namespace) -> None:
    job = JOBS[args.name]
    parameters = inspect.signature(job).parameters
    rules_by_type = {PurchaseRules: args.purchase_rules, SalesRules: args.sales_rules}
    job_kwargs = {
        name: value for name, value in vars(args).items() if name in parameters
    }
    if "rules" in parameters:
        job_kwargs["rules"] = rules_by_type[parameters["rules"].annotation]
    result_df = job(spark, **job_kwargs)
    if "out_dir" not in parameters:
        result_df = JobOutput(spark, args.out_dir).table(args.name).overwrite(result_df)
    result_df.show(truncate=False)


def _run_compare(spark: SparkSession, args: Namespace) -> None:
    """Reconcile one portal export against one register and print the report."""
    rules = args.purchase_rules if args.check == "purchase" else args.sales_rules
    _print_rows(
        compare_files(spark, args.portal_file, args.local_file, rules).select("line")
    )


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export a stored table's current rows to a new directory as Parquet, CSV or JSON."""
    df = StoredTable(spark, args.table_dir).read()
    df.write.format(args.format).option("header", True).save(args.destination)


def _run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a frequently updated stored table to restore read performance."""
    StoredTable(spark, args.table_dir).compact()


def _run_followup(spark: SparkSession, args: Namespace) -> None:
    """Print one supplier's stored follow-up list."""
    followup_df = read_followup_list(spark, args.out_dir, args.gstin)
    print(*followup_df.columns, sep="\t")
    _print_rows(followup_df)


def _print_rows(df: DataFrame) -> None:
    for row in df.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")
