"""Format-preserving pseudonymisation of PII and secrets.

Candidates are detected by regex and, where possible, validated with check digits, range checks or
date parsing. Each valid value is replaced using a keyed permutation over the valid values of its
format. The mapping is one-to-one and consistent across documents and runs, and needs no lookup
table or shuffle. Only built-in Spark expressions are used.
"""

import string
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    get,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    translate,
    when,
    zip_with,
)

from tieout.llm.corpus import let
from tieout.llm.feistel import FeistelCipher, interleave

_DIGITS = (string.digits,)
# In email addresses, digits map to digits and letters map to letters of the same script.
_EMAIL_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïñòóôõöøùúûüý",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
# Use a separate alphabet for a-f so that hexadecimal secrets stay hexadecimal.
_SECRET_ALPHABETS = (string.digits, "abcdef", "ghijklmnopqrstuvwxyz")
# Secrets are detected by a cloud access key prefix or an assignment to a name such as "password".
_KEY_PREFIX = r"A[KS]IA"
_SECRET_LABEL = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:= ?["']?|: ?["'])"""
)

# A date is written back in the first of these formats that round-trips the original string exactly.
_DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "dd.MM.yyyy",
    "d.M.yyyy",
    "dd-MM-yyyy",
    "dd/MM/yyyy",
    "MM/dd/yyyy",
    "d/M/yyyy",
    "M/d/yyyy",
    "dd-MMM-yyyy",
    "d MMMM yyyy",
    "d MMM yyyy",
    "dd MMMM yyyy",
    "dd MMM yyyy",
    "MMMM d, yyyy",
    "MMM d, yyyy",
)
# The years 1900 to 2099 span 17 x 4,297 days, so a day offset is two mixed-radix digits.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4_297)

_MONTH = r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)[a-z]{0,6}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_START_BOUNDARY = r"(?<![A-Za-z0-9])(?<!\d\.)"
_END_BOUNDARY = r"(?![A-Za-z0-9]|\.\d)"


class PiiType(NamedTuple):
    """A PII type with its regex and its pseudonym function, which gives null for invalid values."""

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Encrypt an email address, preserving its top-level domain."""
    tld_pattern = r"\.[A-Za-z]+$"
    encrypted = cipher.scramble(
        regexp_replace(value, tld_pattern, ""), _EMAIL_ALPHABETS
    )
    return concat(encrypted, regexp_extract(value, tld_pattern, 0))


def _pseudonymize_secret(value: Column, cipher: FeistelCipher) -> Column:
    return _encrypt_after_prefix(
        f"{_KEY_PREFIX}|{_SECRET_LABEL}", value, cipher, _SECRET_ALPHABETS
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Encrypt a phone number, preserving the leading digits of its country code."""
    return _encrypt_after_prefix(r"\+1|\+\d\d?|1[ .-]", value, cipher, _DIGITS)


def _encrypt_after_prefix(
    prefix_pattern: str, value: Column, cipher: FeistelCipher, alphabets: Sequence[str]
) -> Column:
    encrypted = cipher.scramble(
        regexp_replace(value, f"^(?:{prefix_pattern})", ""), alphabets
    )
    return concat(regexp_extract(value, f"^(?:{prefix_pattern})", 0), encrypted)


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Encrypt a card number, preserving the first digit and recomputing the Luhn check digit."""
    encrypted = cipher.scramble(value.substr(lit(2), length(value) - 2), _DIGITS)

    def append_check_digit(payload: Column) -> Column:
        return concat(
            payload, pmod(-_luhn_sum(concat(payload, lit("0"))), 10).cast("string")
        )

    return when(
        _luhn_sum(value) % 10 == 0,
        let(concat(value.substr(1, 1), encrypted), append_check_digit),
    )


def _luhn_sum(number: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit).otherwise(
            translate(digit, "123456789", "246813579")
        )

    digits = reverse(regexp_extract_all(number, lit(r"\d"), 0))
    return aggregate(
        transform(digits, weight_digit),
        lit(0),
        lambda acc, digit: acc + digit.cast("int"),
    )


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Encrypt an IBAN, preserving the country code and letters and recomputing the check digits."""
    country = value.substr(1, 2)
    check_digits = value.substr(3, 2)
    account = substr(value, lit(5))

    def build_iban(new_account: Column) -> Column:
        new_check_digits = 98 - _modulo_97(concat(new_account, country, lit("00")))
        return format_string("%s%02d%s", country, new_check_digits, new_account)

    is_valid = _modulo_97(concat(account, country, check_digits)) == 1
    return when(is_valid, let(cipher.scramble(account, _DIGITS), build_iban))


def _modulo_97(code: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    return aggregate(regexp_extract_all(code, lit(r"\w"), 0), lit(0), update_remainder)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Encrypt an SSN within the valid ranges: area 001-899 except 666, non-zero group and serial."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("int")
        return format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, let(cipher.permute(symbols, lit([898, 99, 9_999])), format_ssn)
    )


def _pseudonymise_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Encrypt an IPv4 address, preserving the width of each octet (0-9, 10-99 or 100-255)."""
    octets = split(value, r"\.")

    def select_by_width(octet: Column, *choices: int) -> Column:
        return lit(list(choices))[length(octet) - 1]

    permuted = cipher.permute(
        transform(
            octets, lambda octet: octet.cast("int") - select_by_width(octet, 0, 10, 100)
        ),
        transform(octets, lambda octet: select_by_width(octet, 10, 90, 156)),
    )
    new_octets = zip_with(
        octets,
        permuted,
        lambda octet, symbol: symbol + select_by_width(octet, 0, 10, 100),
    )
    return array_join(new_octets.cast("array<string>"), ".")


def _pseudonymise_date(value: Column, cipher: FeistelCipher) -> Column:
    num_blocks, block_days = _DAY_RADICES

    def parse_date(fmt: Column) -> Column:
        return call_function("try_to_date", value, fmt)

    def format_date(date_col: Column, fmt: Column) -> Column:
        return call_function("date_format", date_col, fmt)

    def encrypt_date(fmt: Column) -> Column:
        def format_permuted(permuted: Column) -> Column:
            new_offset = (permuted[0] * block_days + permuted[1]).cast("int")
            return format_date(date_add(lit(_FIRST_DAY), new_offset), fmt)

        day_offset = datediff(parse_date(fmt), lit(_FIRST_DAY))
        symbols = array(floor(day_offset / block_days), day_offset % block_days)
        permuted = cipher.permute(symbols, lit([num_blocks, block_days]))
        return when(
            day_offset.between(0, num_blocks * block_days - 1),
            let(permuted, format_permuted),
        )

    matching_formats = F.filter(
        lit(list(_DATE_FORMATS)), lambda fmt: format_date(parse_date(fmt), fmt) == value
    )
    return let(get(matching_formats, 0), encrypt_date)


# If several types match at the same position, the one listed first takes precedence.
PII_TYPES = (
    PiiType(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiType(
        "secret",
        rf"""{_KEY_PREFIX}[A-Z\d]{{16}}{_END_BOUNDARY}|{_SECRET_LABEL}[^\s"']{{8,}}+""",
        _pseudonymize_secret,
    ),
    PiiType(
        "iban",
        rf"[A-Z]{{2}}\d\d(?: ?[A-Z\d]{{4}}){{2,7}}(?: ?[A-Z\d]{{1,3}})?{_END_BOUNDARY}",
        _pseudonymize_iban,
    ),
    PiiType(
        "card",
        rf"[2-6]\d{{3}}(?:\d{{9,15}}|(?:[ -]\d{{4}}){{3}}|[ -]\d{{6}}[ -]\d{{4,5}}){_END_BOUNDARY}",
        _pseudonymize_card,
    ),
    PiiType(
        "social_security", rf"\d{{3}}-\d\d-\d{{4}}{_END_BOUNDARY}", _pseudonymize_ssn
    ),
    PiiType(
        "ip_address",
        rf"(?:{_OCTET}\.){{3}}{_OCTET}{_END_BOUNDARY}",
        _pseudonymise_ip_address,
    ),
    PiiType(
        "date",
        rf"(?:\d{{4}}[-/]\d\d[-/]\d\d|\d\d?[-./]\d\d?[-./]\d{{4}}|\d\d?[ -]{_MONTH}[ -]\d{{4}}"
        rf"|{_MONTH} \d\d?, \d{{4}})(?:{_END_BOUNDARY}|(?=T\d))",
        _pseudonymise_date,
    ),
    PiiType(
        "phone",
        rf"(?:\+1[ .-]?|1[ .-])?(?:\(\d{{3}}\) ?|\d{{3}}[ .-])\d{{3}}[.-]\d{{4}}{_END_BOUNDARY}"
        rf"|\+[1-9](?:\)?[ .-]?\(?\d){{7,14}}{_END_BOUNDARY}",
        _pseudonymize_phone,
    ),
)

_CANDIDATE_PATTERN = (
    _START_BOUNDARY + "(?:" + "|".join(pii_type.pattern for pii_type in PII_TYPES) + ")"
)


def pseudonymise(docs: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """Replace every valid ``PII_TYPES`` match in the ``text`` column with a pseudonym.

    Adds a ``pseudonyms`` column listing the PII type of each replaced value, in order. Null text
    and text with no valid matches are unchanged and get an empty list. Rows are processed
    independently, including duplicates. Empty input returns an empty DataFrame.

    Lengths and punctuation are preserved by design, and in rare cases a value may map to itself.
    Setting ``inverse`` with the same ``key`` restores the original values. The exception is a date
    whose pseudonym also matches an earlier format: for example, a month-first 04/05/2001 is parsed
    as day-first. Query plans expose key hashes that are sufficient to reverse the pseudonyms, so
    treat plans as being as sensitive as the key.

    Raises:
        ValueError: If the key is empty.
    """
    if not key:
        raise ValueError("pseudonyms need a key")

    def pseudonymise_candidate(value: Column) -> Column:
        def try_pii_type(pii_type: PiiType) -> Column:
            pseudonym = pii_type.pseudonym(
                value, FeistelCipher(key, pii_type.name, inverse)
            )
            match = struct(
                lit(pii_type.name).alias("kind"),
                value.alias("old"),
                pseudonym.alias("new"),
            )
            return when(value.rlike(f"^(?:{pii_type.pattern})$"), match)

        no_match = struct(
            lit("").alias("kind"), value.alias("old"), lit(None).alias("new")
        )
        return coalesce(*map(try_pii_type, PII_TYPES), no_match)

    def apply_replacements(matches: Column) -> Column:
        replacements = transform(matches, lambda match: coalesce(match.new, match.old))
        text = when(
            size(matches) > 0,
            interleave(split("text", _CANDIDATE_PATTERN), replacements),
        )
        replaced_types = transform(
            F.filter(matches, lambda match: match.new.isNotNull()),
            lambda match: match.kind,
        )
        return struct(
            coalesce(text, "text").alias("text"),
            coalesce(replaced_types, array()).alias("kinds"),
        )

    candidates = regexp_extract_all("text", lit(_CANDIDATE_PATTERN), 0)
    result_df = docs.withColumn(
        "pseudonyms",
        let(transform(candidates, pseudonymise_candidate), apply_replacements),
    )
    result = col("pseudonyms")
    return result_df.withColumns({"text": result.text, "pseudonyms": result.kinds})
