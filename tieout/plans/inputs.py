"""Readers that load the jobs' input ledgers from a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tieout.purchases.ledger import union_portal_purchases, purchase_ledger
from tieout.rules import PurchaseRules, SalesRules
from tieout.sales.ledger import sales_ledger
from tieout.sources.tables import PURCHASE_TABLES, SALES_TABLES, read_tables


def read_purchases(
    spark: SparkSession, data_dir: str, rules: PurchaseRules, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the purchase tables and build the purchase ledger."""
    return purchase_ledger(*read_tables(spark, data_dir, *PURCHASE_TABLES), rules, keep)


def read_sales(spark: SparkSession, data_dir: str, rules: SalesRules) -> DataFrame:
    """Read the sales tables and build the sales ledger."""
    return sales_ledger(*read_tables(spark, data_dir, *SALES_TABLES), rules)


def read_portal_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the portal's invoices and notes, as filed, into one DataFrame."""
    return union_portal_purchases(
        *read_tables(spark, data_dir, "portal_invoices", "portal_notes")
    )
