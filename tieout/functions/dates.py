"""Date expressions. All are independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import add_months, date_format, expr, month, year

from tieout.functions.text import null_to_empty
from tieout.rules import PURCHASE_DATE_FORMATS, SALES_DATE_FORMATS

# Regex for each supported datetime pattern field.
_FIELD_REGEXES = {
    "yyyy": "(?!0000)[0-9]{4}",
    "yy": "[0-9]{2}",
    "MMMM": "[A-Za-z]{3,9}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "M": "(?:0?[1-9]|1[0-2])",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
    "HH": "[0-9]{2}",
    "H": "[0-9]{1,2}",
    "hh": "[0-9]{2}",
    "h": "[0-9]{1,2}",
    "mm": "[0-9]{2}",
    "ss": "[0-9]{2}",
    "S": "[0-9]{1,9}",
    "a": "[AaPp][Mm]",
    "T": "T",
}
_SEPARATORS = " ,-./:"
_ISO_PATTERNS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss")
_UTC_NTZ_TEMPLATE = (
    "timestampadd(MICROSECOND, unix_micros({}), timestamp_ntz'1970-01-01')"
)


def parse_sales_date(text: str, formats: Sequence[str] = SALES_DATE_FORMATS) -> Column:
    """Parse a date and optional time, using the first pattern that yields a valid value.

    Leading and trailing spaces are ignored. Returns null if no pattern matches. Patterns support a
    literal T (quoted or not), ``h`` with ``a`` for AM/PM, and ``S`` for up to nine fractional-second
    digits, which are truncated to microseconds.
    """
    formats = [re.sub("S+", "S", pattern.replace("'T'", "T")) for pattern in formats]
    parse_exprs = (
        f"if(trim({text}) rlike r'{_pattern_to_regex(pattern)}', {_build_parse_sql(f'trim({text})', pattern)}, null)"
        for pattern in formats
    )
    return expr(f"coalesce({', '.join(parse_exprs)})")


def parse_purchase_date(text: str) -> Column:
    """Parse a day-first or ISO date, dropping any time component. Returns null for other input."""
    return parse_sales_date(text, PURCHASE_DATE_FORMATS).cast("date")


def format_purchase_date(date_col: Column | str) -> Column:
    """Format a date as dd/MM/yyyy, or '' for null."""
    return null_to_empty(date_format(date_col, "dd/MM/yyyy"))


def format_sales_date(timestamp: str) -> Column:
    """Format a ``timestamp_ntz`` as yyyy-MM-dd, including the time unless it is midnight."""
    return expr(f"replace(string({timestamp}), ' 00:00:00')")


def to_utc_timestamp_ntz(timestamp: str) -> Column:
    """Convert a timestamp to a ``timestamp_ntz`` in UTC."""
    return expr(_UTC_NTZ_TEMPLATE.format(timestamp))


def month_index(date_col: Column | str) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return year(date_col) * 12 + month(date_col)


def financial_year(date_col: Column | str) -> Column:
    """Return the starting year of the April-to-March financial year containing the date."""
    return year(add_months(date_col, -3))


def _build_parse_sql(text: str, pattern: str) -> str:
    """Build the cheapest SQL expression that parses text matching the pattern."""
    if pattern in _ISO_PATTERNS:
        return f"try_cast({text} as timestamp_ntz)"
    pattern = pattern.replace("T", r"\'T\'").replace("S", "S" * 9)
    if "H" not in pattern.upper():
        return f"cast(try_to_date({text}, '{pattern}') as timestamp_ntz)"
    # Parse as UTC so that daylight-saving transitions cannot shift the time.
    return _UTC_NTZ_TEMPLATE.format(f"try_to_timestamp({text} || 'Z', '{pattern}X')")


def _pattern_to_regex(pattern: str) -> str:
    """Convert a datetime pattern to a regex that screens input before parsing.

    The regex enforces digit counts and avoids a JVM exception for each non-matching pattern.
    """
    if ("h" in pattern) != ("a" in pattern):
        raise ValueError(f"date pattern {pattern!r} may only use h and a together")
    parts = []
    for field in (match.group() for match in re.finditer(r"(.)\1*", pattern)):
        if field not in _FIELD_REGEXES and field[0] not in _SEPARATORS:
            allowed = f"{', '.join(_FIELD_REGEXES)} and the separators {_SEPARATORS!r}"
            raise ValueError(f"date pattern {pattern!r} may only use {allowed}")
        parts.append(_FIELD_REGEXES.get(field, re.escape(field)))
    return "^" + "".join(parts) + r"\z"
