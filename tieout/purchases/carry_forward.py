"""Open items: purchase rows carried forward until a row with the same rounded amount clears them.

A supplier may file an invoice months after it was booked, so each row stays open for up to three
months. Matching is one-to-one and FIFO: a row clears the oldest open row of the other side.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from tieout.functions.dates import month_index
from tieout.operators.groups import split_hot_groups
from tieout.purchases.ledger import ROW_ID
from tieout.purchases.one_to_one import partner_columns
from tieout.rules import SCOPE
from tieout.sides import side_counts

# Number of months after its own tax period in which a row can still be cleared.
MAX_CARRY_FORWARD_MONTHS = 3

ITEM_COLUMNS = (*ROW_ID, *SCOPE, "gstin", "bucket")

_QUEUE_KEY = ["business_id", "gstin", "bucket"]

# Appends each month's opening backlog: positive for local rows and negative for gov rows, since
# only one side can have a backlog. It is capped at the recent row count, as older rows have expired.
_MONTHLY_FOLD_SQL = """
    (so_far, this) -> array_append(
        so_far,
        greatest(
            -this.recent_gov,
            least(this.recent_local, coalesce(try_element_at(so_far, -1), 0) + this.last_surplus)
        )
    )
"""


def clear_fifo(items: DataFrame) -> DataFrame:
    """Match each month's new and carried-forward rows against the other side in FIFO order.

    ``items`` has :data:`ITEM_COLUMNS`. The result adds ``cleared_period``, ``partner_source`` and
    ``partner_line_id``, which are null for a row that is never cleared.

    Each business, supplier and bucket has two queues, local and gov. The monthly row counts alone
    determine which queue positions clear in which month, so only those counts are processed
    sequentially. Rows then look up their position, so any number of months takes a single pass.
    """
    items = items.withColumn("is_local", expr("source = 'register'"))
    queued = split_hot_groups(items, _QUEUE_KEY).numbered(
        [*_QUEUE_KEY, "is_local"], ["tax_period", *ROW_ID], "place"
    )
    clearing_ranks_sql = """
        transform(clearings, clearing -> struct(
            clearing.tax_period,
            clearing.pairs,
            place - if(is_local, clearing.local_gone, clearing.gov_gone) as turn
        ))
    """
    row_clearing = expr(
        f"get(filter({clearing_ranks_sql}, own -> own.turn between 1 and own.pairs), 0)"
    )
    assigned = (
        queued.with_summary(_compute_monthly_clearings)
        .rows()
        .withColumn("own", row_clearing)
    )
    # Give each uncleared row a unique ``turn`` so that these rows do not skew a single partition.
    assigned = assigned.withColumns(
        {
            "cleared_period": col("own.tax_period"),
            "turn": expr("coalesce(own.turn, if(is_local, place, -place))"),
        }
    )
    partner_cols = partner_columns([*_QUEUE_KEY, "cleared_period", "turn"])
    return assigned.withColumns(partner_cols).select(
        *ITEM_COLUMNS, "cleared_period", *partner_cols
    )


def build_monthly_statements(
    cleared: DataFrame, after: date | None, through: date | None
) -> DataFrame:
    """Expand the output of :func:`clear_fifo` into one status row per item and ``as_of`` month.

    A row is 'open' at the end of each month in which it is outstanding, and last appears in the
    month in which it is 'cleared' or 'expired'. Months up to and including ``after`` are excluded.
    """
    expiry = add_months("tax_period", MAX_CARRY_FORWARD_MONTHS + 1)
    last_month = least("cleared_period", expiry, lit(through))
    month_offsets = sequence(
        lit(0), month_index(last_month) - month_index("tax_period")
    )
    is_cleared = expr("as_of = cleared_period")
    status = (
        when(is_cleared, "cleared")
        .when(col("waited") > MAX_CARRY_FORWARD_MONTHS, "expired")
        .otherwise("open")
    )
    clearing_cols = ("cleared_period", "partner_source", "partner_line_id")
    return (
        cleared.withColumn("waited", explode(month_offsets))
        .withColumn("as_of", add_months("tax_period", "waited"))
        .where(col("as_of") > after if after else "true")
        .select(
            *ITEM_COLUMNS,
            status.alias("status"),
            *(when(is_cleared, col(name)).alias(name) for name in clearing_cols),
            "as_of",
        )
    )


def _compute_monthly_clearings(items: DataFrame) -> DataFrame:
    """Return the months in which rows clear for each queue.

    In each month, the ``pairs`` local positions after offset ``local_gone`` are matched with the
    same number of gov positions after offset ``gov_gone``.
    """
    month_window = Window.partitionBy(*_QUEUE_KEY).orderBy("month")
    earlier_window = month_window.rangeBetween(Window.unboundedPreceding, -1)
    recent_window = month_window.rangeBetween(-MAX_CARRY_FORWARD_MONTHS, -1)
    history_cols = {
        f"{prefix}_{side}": coalesce(F.sum(f"{side}_rows").over(window), lit(0))
        for prefix, window in (("earlier", earlier_window), ("recent", recent_window))
        for side in ("local", "gov")
    }
    history_cols["last_surplus"] = lag(expr("local_rows - gov_rows"), 1, 0).over(
        month_window
    )
    month_struct = struct("tax_period", "local_rows", "gov_rows", *history_cols)
    clearings_sql = f"""
        zip_with(
            months,
            aggregate(months, cast(array() as array<bigint>), {_MONTHLY_FOLD_SQL}),
            (this, waiting) -> struct(
                this.tax_period,
                this.earlier_local - greatest(waiting, 0) as local_gone,
                this.earlier_gov - greatest(-waiting, 0) as gov_gone,
                least(
                    this.local_rows + greatest(waiting, 0), this.gov_rows + greatest(-waiting, 0)
                ) as pairs
            )
        )
    """
    return (
        items.groupBy(*_QUEUE_KEY, "tax_period")
        .agg(*(count.alias(name) for name, count in side_counts().items()))
        .withColumn("month", month_index("tax_period"))
        .withColumns(history_cols)
        .groupBy(*_QUEUE_KEY)
        .agg(sort_array(collect_list(month_struct)).alias("months"))
        .selectExpr(
            *_QUEUE_KEY,
            f"filter({clearings_sql}, clearing -> clearing.pairs > 0) as clearings",
        )
    )
