"""One-to-one matching by rounded amount.

In the purchase check, one portal row can match any number of bookings. Here it matches at most one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, lag, lead

from tieout.operators.groups import split_hot_groups
from tieout.purchases.check import drop_null_gstins
from tieout.purchases.ledger import ROW_ID
from tieout.rules import PurchaseRules


def match_one_to_one(
    ledger: DataFrame, rules: PurchaseRules = PurchaseRules()
) -> DataFrame:
    """Pair the k-th smallest local row of each bucket with its k-th smallest gov row.

    Returns every row with a GSTIN, regardless of its supplier's totals. Unpaired rows have null
    partner columns.
    """
    rows = drop_null_gstins(ledger).select(
        *ROW_ID, *rules.bucket_key, "is_local", "taxable_value"
    )
    ranked = split_hot_groups(rows, rules.bucket_key).numbered(
        [*rules.bucket_key, "is_local"], ["taxable_value", *ROW_ID], "turn"
    )
    pair_key = [*rules.bucket_key, "turn"]
    partner_exprs = partner_columns(pair_key)
    paired = ranked.spread_hot(pair_key).with_columns(**partner_exprs)
    return paired.rows().select(*ROW_ID, *rules.bucket_key, *partner_exprs)


def partner_columns(pair_key: Sequence[str]) -> dict[str, Column]:
    """Return ID columns of the other row with the same ``pair_key``, which is unique per side."""
    pair_window = Window.partitionBy(*pair_key).orderBy("is_local")
    return {
        f"partner_{name}": coalesce(
            lag(name).over(pair_window), lead(name).over(pair_window)
        )
        for name in ROW_ID
    }
