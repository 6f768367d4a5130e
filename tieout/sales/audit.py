"""Audit views of the sales check: matched rows and discrepancies that it does not flag."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tieout.functions.money import TOTAL, to_yes_no, total_where, within_tolerance
from tieout.operators.joins import union_all
from tieout.operators.pairs import build_matched_pairs
from tieout.rules import TOLERANCE, SalesRules
from tieout.sales.check import count_by_match_key, match_key, with_side_counts
from tieout.sides import SIDES, side_counts


def join_with_match_indicator(
    ledger: DataFrame, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Left join each row to identical rows on the other side, flagged 'both' or 'left_only'.

    m local and n gov duplicates produce 2 * m * n rows. The check itself never builds these pairs.
    """
    counted = with_side_counts(ledger, rules)
    both_directions = expr(
        "stack(2, 'local', local.line_id, gov.line_id, 'gov', gov.line_id, local.line_id)"
        " as (source, line_id, other_line_id)"
    )
    matched = build_matched_pairs(counted, match_key(rules), ["line_id"]).select(
        both_directions, *rules.scope, lit("both").alias("indicator")
    )
    unmatched = counted.where("local_rows = 0 or gov_rows = 0").selectExpr(
        "if(is_local, 'local', 'gov') as source",
        "line_id",
        *rules.scope,
        "'left_only' as indicator",
    )
    return union_all([matched, unmatched])


def find_duplicate_count_mismatches(
    ledger: DataFrame, rules: SalesRules = SalesRules()
) -> DataFrame:
    """Return matched keys whose row counts differ between sides, with the surplus taxable value."""
    return (
        count_by_match_key(ledger, rules)
        .where("local_rows > 0 and gov_rows > 0 and local_rows != gov_rows")
        .selectExpr(
            *match_key(rules),
            "local_rows as local_copies",
            "gov_rows as gov_copies",
            "(local_rows - gov_rows) * taxable_value as surplus_taxable",
        )
    )


def compute_totals_by_rate(
    ledger: DataFrame,
    rules: SalesRules = SalesRules(),
    tolerance: Decimal | int = TOLERANCE,
) -> DataFrame:
    """Sum booked and filed taxable sales per scope and tax rate, as in a monthly tax return."""
    return (
        ledger.groupBy(*rules.scope, "tax_rate")
        .agg(
            *(count.alias(name) for name, count in side_counts().items()),
            *(
                total_where(condition, "exact_taxable").alias(f"taxable_{side}")
                for side, condition in SIDES.items()
            ),
        )
        .withColumn("gap", expr("taxable_local - taxable_gov").cast(TOTAL))
        .withColumn("is_same", to_yes_no(within_tolerance(tolerance, "gap")))
    )
