"""Monetary expressions. Amounts are always decimals, so sums do not depend on row order."""

from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, when

MONEY = "decimal(18,2)"
RATE = "decimal(7,3)"
TOTAL = "decimal(28,2)"

_DIGITS = r"[0-9]+(\.[0-9]+)?"
_NUMBER_PATTERN = rf"^ *[+-]?{_DIGITS}([eE][+-]?0*[0-9]{{1,4}})? *\z"
# Casting expands the exponent digit by digit, so a single value like 1e-999999999 would stall a task.
_ROUNDS_TO_ZERO_PATTERN = (
    rf"^ *[+-]?(0+(\.0+)?[eE][+-]?[0-9]+|{_DIGITS}[eE]-0*[1-9][0-9]{{4,}}) *\z"
)


def parse_decimal(text: str, data_type: str = MONEY) -> Column:
    """Parse plain or scientific notation, rounding half away from zero to the type's scale.

    Returns null for any other format, such as '1,250.00' or '18%', and on overflow.
    """
    number_sql = f"try_cast(if({text} rlike r'{_NUMBER_PATTERN}', trim({text}), null) as {data_type})"
    zero_sql = (
        f"cast(if({text} rlike r'{_ROUNDS_TO_ZERO_PATTERN}', 0, null) as {data_type})"
    )
    return expr(f"coalesce({number_sql}, {zero_sql})")


def round_to_bucket(amount: str, step: int) -> Column:
    """Round half to even to a multiple of ``step``: with step 10, 25 gives 20 and 35 gives 40."""
    exponent = len(str(step)) - 1
    if step == 10**exponent:
        return expr(f"bigint(bround({amount}, {-exponent}))")
    return expr(f"bigint(bround(({amount}) / {step})) * {step}")


def truncate_rupees(amount: str) -> Column:
    """Truncate toward zero to whole rupees: -100.99 gives -100."""
    return expr(f"bigint({amount})")


def to_paise(amount: str) -> Column:
    """Convert a rupee amount to integer paise."""
    return expr(f"bigint(({amount}) * 100)")


def from_paise(paise: str, data_type: str = MONEY) -> Column:
    """Convert paise to rupees, rounding fractional paise half away from zero.

    Rupees multiplied by a percentage rate give paise, so this also converts that product to tax.
    """
    return expr(f"cast(round({paise}) * 0.01 as {data_type})")


def sum_tax_components() -> Column:
    """Add a row's ``cgst``, ``sgst`` and ``igst``, treating nulls as 0."""
    return expr("coalesce(cgst, 0) + coalesce(sgst, 0) + coalesce(igst, 0)")


def total(amount: Column | str) -> Column:
    """Aggregate function: sum the amounts, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def total_where(condition: str, amount: str) -> Column:
    """Aggregate function: like :func:`total`, but only over rows matching a SQL condition."""
    return expr(f"cast(coalesce(sum(if({condition}, {amount}, null)), 0) as {TOTAL})")


def within_tolerance(tolerance: Decimal | int, *diffs: Column | str) -> Column:
    """Return true if every absolute difference is at most ``tolerance``."""
    return reduce(and_, (F.abs(diff) <= tolerance for diff in diffs))


def to_yes_no(condition: Column) -> Column:
    """Return 'Yes' if the condition is true, otherwise 'No'."""
    return when(condition, "Yes").otherwise("No")
