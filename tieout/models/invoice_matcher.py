"""Pairwise features for predicting whether a register row and a portal row are the same invoice."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, ltrim, nullif, regexp_extract, struct

from tieout.functions.dates import parse_purchase_date
from tieout.functions.money import sum_tax_components
from tieout.functions.text import normalize_identifier
from tieout.models.logistic import feature_array

# Features compare row contents only, as line ids carry no signal. Agreement and disagreement are
# separate features so that a missing value counts as neither.
FEATURES = {
    "other_business": "book.business_id != filed.business_id",
    "other_month": "book.tax_period != filed.tax_period",
    "same_supplier": "levenshtein(book.gstin, filed.gstin, 2) >= 0 or book.name = filed.name",
    "other_supplier": "levenshtein(book.gstin, filed.gstin, 2) < 0",
    "same_number": "book.number = filed.number",
    "same_serial": "book.serial = filed.serial",
    "other_serial": "book.serial != filed.serial",
    "same_characters": "sort_array(split(book.number, '')) = sort_array(split(filed.number, ''))",
    "same_day": "book.dated = filed.dated",
    "other_day": "book.dated != filed.dated",
    "days_apart": "log1p(abs(datediff(book.dated, filed.dated)))",
    "booked_before_issue": "book.booked < filed.dated",
    "booked_soon_after": "datediff(book.booked, filed.dated) between 0 and 7",
    "same_value": "book.taxable_value = filed.taxable_value",
    "near_value": "abs(book.taxable_value - filed.taxable_value) <= 10",
    "value_ratio": "abs(log1p(abs(book.taxable_value)) - log1p(abs(filed.taxable_value)))",
    "same_tax": "abs(book.tax - filed.tax) <= 1",
    "other_rate": "book.tax_rate != filed.tax_rate",
}


def with_pair_features(
    pairs: DataFrame, register: DataFrame, invoices: DataFrame
) -> DataFrame:
    """Add ``features`` to pairs of ``register_line_id`` and ``portal_line_id``.

    A line id with no matching row is treated as a line whose fields are all null.
    """
    register_fields = _select_comparison_fields(
        register, pairs, "register_line_id", "particulars", "ref_no", "ref_date"
    )
    portal_fields = _select_comparison_fields(
        invoices, pairs, "portal_line_id", "trade_name", "invoice_no", "invoice_date"
    )
    return (
        pairs.join(
            register_fields.withColumnRenamed("fields", "book"),
            "register_line_id",
            "left",
        )
        .join(
            portal_fields.withColumnRenamed("fields", "filed"), "portal_line_id", "left"
        )
        .select(*pairs.columns, feature_array(FEATURES))
    )


def _select_comparison_fields(
    df: DataFrame,
    pairs: DataFrame,
    id_col: str,
    name_col: str,
    number_col: str,
    date_col: str,
) -> DataFrame:
    """Return a ``fields`` struct of normalized values for each line referenced by ``pairs``."""
    last_digits = regexp_extract(number_col, r"(?<![0-9])([0-9]++)[^0-9]*+\z", 1)
    fields = struct(
        "business_id",
        "tax_period",
        "taxable_value",
        "tax_rate",
        sum_tax_components().alias("tax"),
        normalize_identifier("gstin").alias("gstin"),
        normalize_identifier(name_col).alias("name"),
        normalize_identifier(number_col).alias("number"),
        nullif(ltrim(last_digits, lit("0")), lit("")).alias("serial"),
        parse_purchase_date(date_col).alias("dated"),
        parse_purchase_date("invoice_date").alias("booked"),
    )
    referenced_ids = pairs.select(id_col).distinct()
    lines = df.withColumnRenamed("line_id", id_col).join(referenced_ids, id_col)
    return lines.select(id_col, fields.alias("fields"))
