"""Helpers for a ledger's two sides, the books and the portal, distinguished by ``is_local``."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Maps each side to the SQL predicate that selects its rows.
SIDES = {"local": "is_local", "gov": "not is_local"}

# Values of an exception's ``side`` column, in report order.
DIRECTIONS = ("local_only", "gov_only")


def side_counts() -> dict[str, Column]:
    """Return row count aggregates for each side, keyed ``local_rows`` and ``gov_rows``."""
    return {
        f"{side}_rows": expr(f"count(if({predicate}, 1, null))")
        for side, predicate in SIDES.items()
    }


def exception_side() -> Column:
    """Return the ``side`` label of an unmatched row: 'local_only' or 'gov_only'."""
    return expr("if(is_local, 'local_only', 'gov_only')")


def direction_counts() -> list[Column]:
    """Return exception count aggregates, aliased ``local_only`` and ``gov_only``."""
    return [expr(f"count_if(side = '{side}') as {side}") for side in DIRECTIONS]
