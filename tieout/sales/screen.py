"""Screen sales against Bloom filters of the other side, using one filter per slice of months.

Matching rows always share a month, so months are grouped by row count into slices whose filter is
small enough to broadcast. Rows in those slices are screened without a shuffle. A month too large
for a broadcast filter gets its own slice, for which only hashes and row ids are shuffled.
"""

from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from tieout.operators import bloom
from tieout.operators.joins import union_all
from tieout.rules import SalesRules
from tieout.sales.check import match_key
from tieout.sides import side_counts


class MonthSlice(NamedTuple):
    """A group of ``months`` (empty means all) and an upper bound on the ``rows`` per side."""

    months: list[date]
    rows: int

    @property
    def blocks(self) -> int:
        """The number of blocks in each of this slice's Bloom filters."""
        return bloom.required_block_count(self.rows)

    def holds_row(self) -> Column:
        """Return a predicate that selects the ledger rows in this slice."""
        return col("tax_period").isin(self.months) if self.months else lit(True)


def plan_month_slices(ledger: DataFrame) -> list[MonthSlice]:
    """Group consecutive months into the fewest slices whose filters can be broadcast.

    A month that exceeds the broadcast limit by itself gets its own slice.
    """
    max_side_count = greatest(*side_counts().values())
    if "tax_period" not in ledger.columns:
        return [MonthSlice([], ledger.agg(max_side_count).first()[0])]
    slices = [MonthSlice([], 0)]
    for month, row_count in sorted(
        ledger.groupBy("tax_period").agg(max_side_count).collect()
    ):
        extended_slice = MonthSlice(
            [*slices[-1].months, month], slices[-1].rows + row_count
        )
        if slices[-1].months and not bloom.is_broadcastable(extended_slice.blocks):
            slices.append(MonthSlice([month], row_count))
        else:
            slices[-1] = extended_slice
    return slices


def build_bloom_filters(
    df: DataFrame, slices: list[MonthSlice], rules: SalesRules
) -> DataFrame:
    """Build one side's Bloom filters, tagging each block with its ``slice`` and ``months``."""
    key = match_key(rules)
    return union_all(
        bloom.build_filter(
            df.where(month_slice.holds_row()), key, month_slice.blocks
        ).withColumns(
            {
                "slice": lit(slice_id),
                "months": lit(month_slice.months).cast("array<date>"),
            }
        )
        for slice_id, month_slice in enumerate(slices)
    )


def find_definitely_unmatched(
    df: DataFrame, filters_df: DataFrame, slices: list[MonthSlice], rules: SalesRules
) -> DataFrame:
    """Return the rows that are definitely absent from the other side's Bloom filters."""
    key = match_key(rules)
    return union_all(
        bloom.filter_definitely_absent(
            df.where(month_slice.holds_row()),
            key,
            filters_df.where(col("slice") == slice_id),
            month_slice.blocks,
        )
        for slice_id, month_slice in enumerate(slices)
    )
