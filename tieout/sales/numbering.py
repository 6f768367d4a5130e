"""Detect gaps in a business's sales invoice number sequences."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, lit, regexp_replace, regexp_substr, trim

from tieout.functions.text import normalize_identifier, null_to_empty
from tieout.operators.groups import split_hot_groups

_SERIES_KEY = ["business_id", "series"]
# Matches all trailing digits of an invoice number, provided they fit in a long.
_SERIAL_PATTERN = r"(?<![0-9])[0-9]{1,18}\z"


def find_invoice_number_gaps(ledger: DataFrame) -> DataFrame:
    """Return the serial ranges missing from each business's books, per series, across all months.

    An invoice number is split into a normalized series prefix and a trailing serial, so 'INV-007'
    and 'inv/10' leave a gap from 8 to 9. ``on_portal`` counts the missing serials found on the
    portal; ``unaccounted`` counts the rest.

    Ranges are never exploded into rows. Serials from both sides are ranked together, so the number
    of portal serials in a gap equals the number of ranks between its endpoints.
    """
    invoice_no = trim("invoice_no")
    series = null_to_empty(
        normalize_identifier(regexp_replace(invoice_no, _SERIAL_PATTERN, ""))
    ).alias("series")
    serial = (
        regexp_substr(invoice_no, lit(_SERIAL_PATTERN)).cast("long").alias("serial")
    )
    serials_df = ledger.select("business_id", series, serial, "is_local").where(
        "serial is not null"
    )
    distinct_df = serials_df.groupBy(*_SERIES_KEY, "serial").agg(
        bool_or("is_local").alias("is_booked")
    )
    booked_df = (
        split_hot_groups(distinct_df, _SERIES_KEY, sized_like=serials_df)
        .numbered(_SERIES_KEY, ["serial"], "rank")
        .where("is_booked")
        .numbered(_SERIES_KEY, ["serial"], "place")
        .rows()
    )
    next_serial_df = booked_df.selectExpr(
        *_SERIES_KEY, "place - 1 as place", "struct(serial, rank) as next"
    )
    return (
        booked_df.join(next_serial_df, [*_SERIES_KEY, "place"])
        .where("next.serial > serial + 1")
        .selectExpr(
            *_SERIES_KEY,
            "serial + 1 as gap_from",
            "next.serial - 1 as gap_to",
            "next.rank - rank - 1 as on_portal",
            "(next.serial - serial) - (next.rank - rank) as unaccounted",
        )
    )
