"""String expressions. Input is not trimmed or normalized unless a function says so."""

from itertools import filterfalse
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    concat_ws,
    count,
    expr,
    isnull,
    lit,
    nullif,
    translate,
    xxhash64,
)

_ASCII_NON_ALPHANUMERIC = "".join(filterfalse(str.isalnum, map(chr, range(128))))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_blank(text: str) -> Column:
    """Return true if the text is null, empty or contains only spaces."""
    return expr(f"coalesce(trim({text}), '') = ''")


def normalize_identifier(text: Column | str) -> Column:
    """Normalize a manually entered name or number for matching: 'inv/22-a' gives 'INV22A'.

    Upper-cases ASCII letters and removes non-alphanumeric ASCII characters. Non-ASCII characters
    are unchanged. Returns null if the result is empty.
    """
    normalized = translate(
        text, ascii_lowercase + _ASCII_NON_ALPHANUMERIC, ascii_uppercase
    )
    return nullif(normalized, lit(""))


def lower_ascii(text: Column | str) -> Column:
    """Lower-case ASCII letters, regardless of locale."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def fingerprint(*columns: Column | str) -> Column:
    """Aggregate function: an order-independent checksum to detect added, removed or changed rows."""
    # xxhash64 skips nulls, so without the null flags a value could shift columns undetected.
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return concat_ws(":", count("*"), bit_xor(row_hash)).alias("fingerprint")


def compose_invoice_no(voucher_code: str, bill_no: str) -> Column:
    """Build the ledger's invoice number for a voucher, such as 'PV/0012'. Null parts become empty."""
    return expr(f"coalesce({voucher_code}, '') || '/' || coalesce({bill_no}, '')")


def align_left(value: str, width: str | int) -> Column:
    """Right-pad a value to at least ``width`` characters. Never truncates; null gives spaces."""
    text = f"coalesce(string({value}), '')"
    return expr(f"{text} || space({width} - length({text}))")


def align_right(value: str, width: str | int) -> Column:
    """Like :func:`align_left`, but pad on the left."""
    text = f"coalesce(string({value}), '')"
    return expr(f"space({width} - length({text})) || {text}")
