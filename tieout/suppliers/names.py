"""Supplier names: current directory, change history and fuzzy matching of books to portal.

``portal`` is the union of portal invoices and notes, distinguished by the ``source`` column.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    equal_null,
    lag,
    lead,
    max_by,
    row_number,
    struct,
)

from tieout.functions.text import normalize_identifier, is_blank, null_to_empty
from tieout.operators.similarity import find_most_similar
from tieout.purchases.ledger import ROW_ID
from tieout.scratch import materialize


def build_supplier_directory(portal: DataFrame) -> DataFrame:
    """Return each GSTIN's latest portal name, even if blank, and its distinct spelling count."""
    return (
        _aggregate_name_usage(portal.where("gstin is not null"))
        .groupBy("gstin")
        .agg(
            null_to_empty(max_by("trade_name", struct("tax_period", *ROW_ID))).alias(
                "name"
            ),
            F.max("tax_period").alias("last_period"),
            count_distinct("trade_name").alias("spellings"),
            F.sum("uses").alias("portal_rows"),
        )
    )


def get_monthly_names(portal: DataFrame) -> DataFrame:
    """Return the latest non-blank ``name`` per GSTIN and month (``valid_from``)."""
    return (
        _aggregate_name_usage(
            portal.where("gstin is not null").where(~is_blank("trade_name"))
        )
        .groupBy("gstin", col("tax_period").alias("valid_from"))
        .agg(max_by("trade_name", struct(*ROW_ID)).alias("name"))
    )


def build_name_history(monthly_names: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history from the output of :func:`get_monthly_names`.

    Each numbered version is valid until the name changes. An existing history can be passed in
    place of the months it covers. Each window partition holds at most one row per month.
    """
    window = Window.partitionBy("gstin").orderBy("valid_from")
    return (
        monthly_names.withColumn(
            "changed", ~equal_null("name", lag("name").over(window))
        )
        .where("changed")
        .select(
            "gstin",
            row_number().over(window).alias("version"),
            "name",
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
        )
    )


def suggest_portal_names(
    register: DataFrame, portal: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """Find the most similar portal name for each normalized name that appears only in the books."""

    def normalize_names(df: DataFrame, column: str) -> DataFrame:
        return (
            df.select(column)
            .distinct()
            .select(normalize_identifier(column).alias("text"))
        )

    portal_names = materialize(normalize_names(portal, "trade_name"))
    unmatched_names = materialize(normalize_names(register, "particulars")).subtract(
        portal_names
    )
    return find_most_similar(unmatched_names, portal_names, threshold).toDF(
        "local_name", "gov_name", "similarity"
    )


def _aggregate_name_usage(portal: DataFrame) -> DataFrame:
    """Return the max ``line_id`` and row count (``uses``) per GSTIN, month, source and spelling.

    Numeric aggregates use hash aggregation, so this reduces the row count before any sort.
    """
    return portal.groupBy("gstin", "tax_period", "source", "trade_name").agg(
        F.max("line_id").alias("line_id"), count("*").alias("uses")
    )
