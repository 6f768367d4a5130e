"""Anomaly detection for bookings, relative to a business's other purchases from the same supplier.

Reconciling against the portal cannot catch an error present on both sides, such as an invoice
raised for ten times the usual amount. Each booking is therefore compared with the rest of its
account (business and gstin) on amount, rate and timing. To make these components comparable, each
deviation is scored by its rarity across the whole register: a score of 3 means that one booking in
a thousand deviates at least as much.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    desc,
    expr,
    greatest,
    lit,
    log10,
    log1p,
    nullif,
    try_divide,
)

from tieout.functions.dates import parse_purchase_date
from tieout.operators.groups import split_hot_groups
from tieout.operators.joins import broadcast_if_small
from tieout.rules import SCOPE
from tieout.scratch import materialize

# Prior standard deviation of each measure, which dominates until an account has enough history. The
# measures are the log of the value, days from invoice to booking, and days from month start to booking.
_PRIOR_STDDEVS = {"size": 0.7, "delay": 5.0, "day": 10.0}
# Weight of the prior, as a number of pseudo-observations.
_PRIOR_ROWS = 4
# Deviations up to this value are normal: |z| <= 2, or a tax rate on at least one in four bookings.
_BASELINE_DEVIATION = 4
# Larger deviations are binned geometrically by this ratio, giving at most a few thousand bins.
_BIN_RATIO = 1.02

_ACCOUNT_KEY = ["business_id", "gstin"]
_SCORE_COMPONENTS = ("amount", "rate", "timing")
_OUTPUT_COLUMNS = ("line_id", *SCOPE, "gstin", "taxable_value", "tax_rate")


def score_purchases(register: DataFrame) -> DataFrame:
    """Return each booking with ``amount_score``, ``rate_score``, ``timing_score`` and their sum.

    ``reason`` is the highest-scoring component, and ``position`` ranks bookings within a business,
    most anomalous first. Normal and missing values score 0, as does an account's only booking.
    """
    scored = binned = materialize(_bin_deviations(register))
    rarity_scores = broadcast_if_small(_compute_rarity_scores(binned))
    for component in _SCORE_COMPONENTS:
        bin_scores = rarity_scores.where(col("aspect") == component)
        scored = scored.join(
            bin_scores.selectExpr(f"step {component}", f"score {component}_score"),
            component,
        )

    score_cols = [f"{component}_score" for component in _SCORE_COMPONENTS]
    score_structs = ", ".join(
        f"struct({component}_score score, '{component}' aspect)"
        for component in _SCORE_COMPONENTS
    )
    scored = scored.selectExpr(
        *_OUTPUT_COLUMNS,
        *score_cols,
        f"round({' + '.join(score_cols)}, 3) as score",
        f"if(score > 0, greatest({score_structs}).aspect, null) as reason",
    )
    by_business = split_hot_groups(scored, ["business_id"], sized_like=binned)
    return by_business.numbered(
        ["business_id"], [desc("score"), "line_id"], "position"
    ).rows()


def _bin_deviations(register: DataFrame) -> DataFrame:
    """Compute each booking's deviation from its account as a zero-based bin index per component."""
    booking_date = parse_purchase_date("invoice_date")
    bookings = register.select(
        *_OUTPUT_COLUMNS,
        log1p(F.abs("taxable_value")).alias("size"),
        datediff(booking_date, parse_purchase_date("ref_date")).alias("delay"),
        datediff(booking_date, "tax_period").alias("day"),
    )
    moments = {
        f"{measure}_{moment}": expr(f"{moment}({measure})")
        for measure in _PRIOR_STDDEVS
        for moment in ("count", "avg", "var_pop")
    }
    deviations = {
        "amount": _squared_z_score("size"),
        "rate": try_divide("any_rate", "same_rate"),
        "timing": greatest(_squared_z_score("delay"), _squared_z_score("day")),
    }
    bin_exprs = (
        f"floor(log({_BIN_RATIO}, greatest({name} / {_BASELINE_DEVIATION}, 1))) as {name}"
        for name in _SCORE_COMPONENTS
    )
    return (
        split_hot_groups(bookings, _ACCOUNT_KEY)
        .with_totals(_ACCOUNT_KEY, any_rate=count("tax_rate"), **moments)
        .with_totals([*_ACCOUNT_KEY, "tax_rate"], same_rate=count("tax_rate"))
        .rows()
        .withColumns(deviations)
        .selectExpr(*_OUTPUT_COLUMNS, *bin_exprs)
    )


def _squared_z_score(measure: str) -> Column:
    """Return the squared leave-one-out z-score of a row's measure within its account.

    Excluding the row keeps an outlier from inflating the variance that it is scored against.
    """
    row_count = nullif(f"{measure}_count", lit(1))
    row_sum_sq = (
        F.pow(col(measure) - col(f"{measure}_avg"), 2) * row_count / (row_count - 1)
    )
    other_sum_sq = greatest(row_count * col(f"{measure}_var_pop") - row_sum_sq, lit(0))
    prior_sum_sq = _PRIOR_ROWS * _PRIOR_STDDEVS[measure] ** 2
    variance = (other_sum_sq + prior_sum_sq) / (row_count - 2 + _PRIOR_ROWS)
    return row_sum_sq / variance


def _compute_rarity_scores(binned: DataFrame) -> DataFrame:
    """Compute ``score`` per component and bin: -log10 of the fraction of bookings at or above it."""
    by_component = Window.partitionBy("aspect")
    inverse_tail_prob = F.sum("count").over(by_component) / F.sum("count").over(
        by_component.orderBy(desc("step"))
    )
    unpivoted = binned.unpivot([], list(_SCORE_COMPONENTS), "aspect", "step")
    histogram = unpivoted.groupBy("aspect", "step").count()
    return histogram.select(
        "aspect", "step", F.round(log10(inverse_tail_prob), 3).alias("score")
    )
