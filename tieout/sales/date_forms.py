"""Parse invoice dates using the date format inferred for each monthly sales ledger."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    lpad,
    min_by,
    regexp_extract,
    rpad,
    trim,
    upper,
    when,
)

from tieout.functions.dates import parse_sales_date
from tieout.functions.text import is_blank
from tieout.operators.groups import split_hot_groups
from tieout.operators.joins import union_all
from tieout.rules import SCOPE

DATE_FORMATS = ["yyyy-MM-dd", "d-MMM-yyyy", "d-MMM-yy", "M/d/yyyy", "d/M/yyyy"]

_DATETIME_PARTS = ("day", "hour", "minute", "second", "decimals", "half")
_TIME_PATTERN = r"(\d\d?):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?(?: ?([AaPp])[Mm])?"
_DATETIME_PATTERN = rf"^([^ ]+?)(?:[T ]{_TIME_PATTERN})?\z"


def parse_dates_with_inferred_format(
    register: DataFrame, portal: DataFrame
) -> DataFrame:
    """Return each row's parsed ``invoice_date``, its ledger's ``date_form`` and a ``status``.

    A ledger is one source within one scope. Its format is the first of ``DATE_FORMATS`` that
    matches its first parseable row, so after 13/05/2022 it parses 04/05/2022 as 4 May.

    The status is 'ok' if the date matches the ledger's format, 'other_form' if it falls back to the
    first format that does match, and otherwise 'blank' or 'unreadable'. A time may follow the date
    after T or a space, with optional fractional seconds and AM/PM.
    """
    ledger_key = ["source", *SCOPE]
    raw_df = union_all(
        df.select(lit(source).alias("source"), "line_id", *SCOPE, "invoice_date")
        for source, df in (("local", register), ("gov", portal))
    )
    date_text = trim("invoice_date")
    parts = {
        name: regexp_extract(date_text, _DATETIME_PATTERN, i)
        for i, name in enumerate(_DATETIME_PARTS, 1)
    }
    candidate_dates = array(*(parse_sales_date("day", [fmt]) for fmt in DATE_FORMATS))
    matching_formats = (
        when(col("days")[i].isNotNull(), i) for i in range(len(DATE_FORMATS))
    )
    parsed_df = (
        raw_df.withColumns(parts)
        .withColumns({"days": candidate_dates, "micros": _micros_since_midnight()})
        .withColumn("own_form", when(isnotnull("micros"), coalesce(*matching_formats)))
    )
    inferred_format = min_by("own_form", when(isnotnull("own_form"), col("line_id")))
    parsed_df = (
        split_hot_groups(parsed_df, ledger_key, raw_df)
        .with_totals(ledger_key, form=inferred_format)
        .rows()
    )
    status = (
        when(is_blank("invoice_date"), "blank")
        .when(isnull("own_form"), "unreadable")
        .when(expr("get(days, form) is null"), "other_form")
        .otherwise("ok")
    )
    date_sql = "nvl(get(days, form), get(days, own_form))"
    return parsed_df.select(
        "source",
        "line_id",
        *SCOPE,
        get(lit(DATE_FORMATS), "form").alias("date_form"),
        expr(f"timestampadd(MICROSECOND, micros, {date_sql}) as invoice_date"),
        status.alias("status"),
    )


def _micros_since_midnight() -> Column:
    """Return microseconds since midnight: 0 if there is no time, null if the hour is invalid."""
    hour, minute, second = (
        lpad(name, 2, "0").cast("long") for name in _DATETIME_PARTS[1:4]
    )
    is_pm = (upper("half") == "P").cast("int")
    hour_24 = when((col("half") == "") & (hour < 24), hour).when(
        hour.between(1, 12), hour % 12 + 12 * is_pm
    )
    return ((hour_24 * 60 + minute) * 60 + second) * 10**6 + rpad(
        "decimals", 6, "0"
    ).cast("long")
