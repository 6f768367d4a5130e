"""The sales check: every row must have an identical row on the other side.

Rows are identical if their scope and all six match fields are equal. The comparison is null-safe
and sensitive to case and whitespace. One row matches any number of duplicates on the other side;
unmatched duplicates are all reported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc

from tieout.operators.groups import with_distributed_row_number, split_hot_groups
from tieout.rules import SalesRules
from tieout.sales.ledger import MATCH_FIELDS
from tieout.scratch import materialize
from tieout.sides import exception_side, side_counts

# Sort order of the exceptions within one scope and side.
_SORT_COLUMNS = (
    "invoice_date",
    "invoice_no",
    "gstin",
    "invoice_value",
    "tax_rate",
    "taxable_value",
    "line_id",
)


def match_key(rules: SalesRules) -> list[str]:
    """Return the key columns on which sales rows are matched."""
    return [*rules.scope, *MATCH_FIELDS]


def with_side_counts(ledger: DataFrame, rules: SalesRules = SalesRules()) -> DataFrame:
    """Add ``local_rows`` and ``gov_rows``, the number of identical rows on each side."""
    # Size groups by their string match fields only, so that scan avoids parsing dates and numbers.
    groups = split_hot_groups(ledger, [*rules.scope, "gstin", "invoice_no"])
    return groups.with_totals(match_key(rules), **side_counts()).rows()


def count_by_match_key(
    ledger: DataFrame, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Return one row per match key, with its ``local_rows`` and ``gov_rows`` counts."""
    counts = [count.alias(name) for name, count in side_counts().items()]
    return ledger.groupBy(*match_key(rules)).agg(*counts)


def sales_exceptions(ledger: DataFrame, rules: SalesRules = SalesRules()) -> DataFrame:
    """Return the rows without an identical row on the other side, each with its ``side``."""
    return select_exceptions(with_side_counts(ledger, rules), rules)


def select_exceptions(counted: DataFrame, rules: SalesRules) -> DataFrame:
    """Select the unmatched rows from the output of :func:`with_side_counts`."""
    unmatched = counted.where(is_unmatched())
    return unmatched.select(
        exception_side().alias("side"), "line_id", *match_key(rules)
    )


def is_unmatched() -> Column:
    """Return a predicate that is true when either side's row count is zero."""
    return F.expr("local_rows = 0 or gov_rows = 0")


def exception_sort_order() -> list[Column]:
    """Return the sort order for exceptions: by date, then invoice number, nulls last."""
    return [asc_nulls_last(name) for name in _SORT_COLUMNS]


def sort_exceptions(
    exceptions: DataFrame, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Sort each scope's exceptions by invoice date and number."""
    return exceptions.orderBy(*rules.scope, *exception_sort_order(), "side")


def count_by_direction(
    ledger: DataFrame, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Count each side's total and unmatched rows per scope, including scopes with no exceptions."""
    counts = {
        "local_rows": "local_rows",
        "gov_rows": "gov_rows",
        "local_only": "if(gov_rows = 0, local_rows, 0)",
        "gov_only": "if(local_rows = 0, gov_rows, 0)",
    }
    sums = [
        F.expr(f"coalesce(sum({expr}), 0) as {name}") for name, expr in counts.items()
    ]
    return count_by_match_key(ledger, rules).groupBy(*rules.scope).agg(*sums)


def build_worklist(exceptions: DataFrame) -> DataFrame:
    """Add a global 1-based ``position``, ordering unfiled sales first, then by oldest invoice."""
    order = [
        desc("side"),
        *map(asc_nulls_last, ("invoice_date", "invoice_no", "line_id")),
    ]
    numbered = with_distributed_row_number(
        materialize(exceptions), [], order, "position"
    )
    return numbered.select("position", *exceptions.columns)
