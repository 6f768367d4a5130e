"""Format and checksum validation for GSTINs (taxpayer IDs)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    conv,
    equal_null,
    floor,
    length,
    lit,
    split,
    substring,
    transform,
    when,
)

from tieout.functions.text import normalize_identifier

# State code, ten-character PAN, registration count, 'Z', check character.
_GSTIN_PATTERN = r"^[0-9]{2}[A-Z]{5}[0-9]{4}[A-Z][1-9A-Z]Z[0-9A-Z]\z"
_GSTIN_LENGTH = 15
_CHECKSUM_BASE = 36


def validate_gstin(gstin: Column | str) -> Column:
    """Return the validation status of a GSTIN.

    'valid' if correct as is; 'needs_cleaning' if only case, spaces or punctuation are wrong;
    'bad_check' if the format is correct but the checksum fails; otherwise 'bad_format'.
    """
    normalized = normalize_identifier(gstin)
    well_formed_status = (
        when(~_has_valid_checksum(normalized), "bad_check")
        .when(equal_null(normalized, gstin), "valid")
        .otherwise("needs_cleaning")
    )
    return when(normalized.rlike(_GSTIN_PATTERN), well_formed_status).otherwise(
        "bad_format"
    )


def extract_pan(normalized_gstin: Column | str) -> Column:
    """Extract the PAN (characters 3-12 of a full-length GSTIN), shared by a firm's registrations."""
    return when(
        length(normalized_gstin) == _GSTIN_LENGTH, substring(normalized_gstin, 3, 10)
    )


def _has_valid_checksum(well_formed_gstin: Column) -> Column:
    """Apply the Luhn mod 36 check: double every second value, then sum the base-36 digits."""
    products = transform(
        split(well_formed_gstin, ""),
        lambda character, index: conv(character, _CHECKSUM_BASE, 10).cast("int")
        * (index % 2 + 1),
    )
    digit_sum = aggregate(
        products,
        lit(0).cast("long"),
        lambda acc, product: acc
        + floor(product / _CHECKSUM_BASE)
        + product % _CHECKSUM_BASE,
    )
    return digit_sum % _CHECKSUM_BASE == 0
