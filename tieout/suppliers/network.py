"""Counterparty reconciliation and supply chain exposure among the businesses in the dataset."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tieout.functions.money import to_yes_no, total, within_tolerance
from tieout.functions.text import is_blank
from tieout.operators.graphs import (
    find_nearest_sources,
    select_shortest_paths,
    extend_paths,
)
from tieout.operators.joins import lookup, union_all
from tieout.rules import SCOPE, TOLERANCE
from tieout.scratch import materialize

# Voucher code for a regular purchase, as opposed to a return or a debit note.
PURCHASE_VOUCHER = "PV"


def compute_counterparty_totals(
    businesses: DataFrame,
    sales: DataFrame,
    purchases: DataFrame,
    tolerance: Decimal | int = TOLERANCE,
) -> DataFrame:
    """Compare sales (``sold``) with purchases (``booked``) per seller, buyer and month.

    A GSTIN shared by several businesses is assigned to the one with the smallest ID.
    """
    owners = businesses.where(~is_blank("gstin")).groupBy("gstin")
    owners = owners.agg(F.min("business_id").alias("partner_id"))

    def sum_by_partner(
        df: DataFrame, own_col: str, partner_col: str, amount_col: str
    ) -> DataFrame:
        totals = df.groupBy(*SCOPE, "gstin").agg(
            total("taxable_value").alias(amount_col)
        )
        return lookup(totals, owners, ["gstin"]).withColumnsRenamed(
            {"business_id": own_col, "partner_id": partner_col}
        )

    regular_purchases = purchases.where(col("v_code") == PURCHASE_VOUCHER)
    sales_totals = sum_by_partner(sales, "seller_id", "buyer_id", "sold")
    purchase_totals = sum_by_partner(
        regular_purchases, "buyer_id", "seller_id", "booked"
    )
    return (
        union_all([sales_totals, purchase_totals])
        .where("seller_id != buyer_id")
        .groupBy("seller_id", "buyer_id", "tax_period")
        .agg(total("sold").alias("sold"), total("booked").alias("booked"))
        .withColumn(
            "is_same", to_yes_no(within_tolerance(tolerance, expr("sold - booked")))
        )
    )


def unfiled_return_exposure(
    businesses: DataFrame,
    purchases: DataFrame,
    sales: DataFrame,
    portal_sales: DataFrame,
) -> DataFrame:
    """Find businesses that buy, directly or indirectly, from a business with an unfiled return.

    A defaulter has booked sales in a month with no portal sales. ``hops`` is the length of the
    shortest purchase path to a defaulter (0 for defaulters themselves), and ``origin_id`` is the
    smallest defaulter ID at that distance.
    """
    booked, filed = (df.select(*SCOPE).distinct() for df in (sales, portal_sales))
    unfiled = (
        booked.join(filed, list(SCOPE), "left_anti").select("business_id").distinct()
    )
    defaulters = materialize(
        unfiled.selectExpr("business_id", "0 hops", "business_id as origin")
    )
    owners = businesses.where(~is_blank("gstin")).selectExpr(
        "business_id", "gstin as own_gstin"
    )
    purchase_edges = purchases.selectExpr("business_id", "gstin as head").distinct()
    sellers = owners.selectExpr("own_gstin as head").distinct()
    purchase_edges = materialize(lookup(purchase_edges, sellers, ["head"]))

    # Use GSTINs as graph nodes to avoid join fan-out when many businesses share one GSTIN.
    exposed_gstins = find_nearest_sources(
        defaulters.join(owners, "business_id").withColumnRenamed("own_gstin", "node"),
        purchase_edges.join(owners, "business_id").withColumnRenamed(
            "own_gstin", "tail"
        ),
    )
    buyers = extend_paths(
        exposed_gstins, purchase_edges.withColumnRenamed("business_id", "tail")
    )
    return select_shortest_paths(buyers.union(defaulters)).toDF(
        "business_id", "hops", "origin_id"
    )
