"""Tests for the column functions that parse and format values."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pytest

from tieout.functions.dates import parse_purchase_date, parse_sales_date
from tieout.functions.gstin import validate_gstin
from tieout.functions.money import RATE, parse_decimal, round_to_bucket, truncate_rupees
from tieout.functions.text import align_left, align_right, normalize_identifier

AMOUNT_SQL = "cast(text as decimal(18,2))"


@pytest.fixture
def check(spark):
    """Return a helper that asserts an expression's result for each value of the ``text`` column."""

    def check_expression(expression, expected: dict) -> None:
        input_df = spark.createDataFrame(
            pa.table({"text": pa.array(expected, pa.string())})
        )
        assert dict(input_df.select("text", expression).collect()) == expected

    return check_expression


def test_parse_decimal_rounds_half_away_from_zero(check):
    expected = {
        " 12.5 ": "12.5",
        "+1.005": "1.01",
        "-1.005": "-1.01",
        "1.25E+2": "125",
        "007": "7",
    }
    expected |= {
        "20468.630000000001": "20468.63",
        "1e-999999999": "0",
        "0e99999": "0",
        "0e50": "0",
    }
    check(
        parse_decimal("text"),
        {text: Decimal(value) for text, value in expected.items()},
    )


def test_parse_decimal_returns_null_for_invalid_input(check):
    texts = [
        "1,250.00",
        "18%",
        ".5",
        "5.",
        "1 2",
        "\t1",
        "1\n",
        "१२",
        "NaN",
        "1d",
        "1e16",
        "",
    ]
    check(parse_decimal("text"), dict.fromkeys([*texts, None]))
    check(
        parse_decimal("text", RATE),
        {"9999.9994": Decimal("9999.999"), "9999.9995": None},
    )


def test_round_to_bucket_rounds_half_to_even(check):
    check(
        round_to_bucket(AMOUNT_SQL, 10),
        {"25": 20, "35": 40, "-25": -20, "25.01": 30, None: None},
    )
    check(
        round_to_bucket(AMOUNT_SQL, 1),
        {"0.5": 0, "1.5": 2, "9999999999999999.99": 10**16},
    )
    check(
        round_to_bucket(AMOUNT_SQL, 50), {"25": 0, "25.01": 50, "75": 100, "-125": -100}
    )


def test_truncate_rupees_rounds_toward_zero(check):
    check(truncate_rupees(AMOUNT_SQL), {"100.99": 100, "-100.99": -100, None: None})


def test_purchase_dates_are_day_first(check):
    valid = ["01/04/2022", " 1/4/2022 ", "2022-04-01", "2022-04-01 23:59:59"]
    invalid = [
        "04/13/2022",
        "31/04/2022",
        "1/4/22",
        "2022-4-1",
        "44652",
        "2022-04-01 24:00:00",
    ]
    expected = dict.fromkeys(valid, date(2022, 4, 1)) | dict.fromkeys(invalid)
    check(parse_purchase_date("text"), expected)


def test_sales_dates_use_first_matching_format(check):
    fifth_of_april = ["2022-04-05", "05-Apr-2022", "5-APR-22", "04/05/2022"]
    invalid = [
        "31-Feb-2023",
        "05-April-2022",
        "2022-04-05T10:00:00",
        "0000-01-01",
        " ",
        None,
    ]
    expected = dict.fromkeys(fifth_of_april, datetime(2022, 4, 5)) | dict.fromkeys(
        invalid
    )
    expected |= {"13/05/2022": datetime(2022, 5, 13), "1-jan-99": datetime(2099, 1, 1)}
    check(parse_sales_date("text"), expected)


def test_time_in_dst_gap_is_preserved(check):
    texts = ["2023-03-12 02:30:00", "12.3.2023 2:30"]
    parsed = parse_sales_date("text", ["yyyy-MM-dd HH:mm:ss", "d.M.yyyy H:mm"])
    check(parsed, dict.fromkeys(texts, datetime(2023, 3, 12, 2, 30)))


def test_custom_formats_support_t_separator_am_pm_and_fractional_seconds(check):
    formats = ["yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-ddTHH:mm:ss.SSS", "d/M/yyyy h:mm a"]
    expected = {
        "2023-03-12T02:30:00": datetime(2023, 3, 12, 2, 30),
        "2022-04-05T10:00:00.5": datetime(2022, 4, 5, 10, 0, 0, 500_000),
        "2022-04-05T10:00:00.1234569": datetime(2022, 4, 5, 10, 0, 0, 123_456),
        "5/4/2022 12:15 am": datetime(2022, 4, 5, 0, 15),
        "5/4/2022 1:15 PM": datetime(2022, 4, 5, 13, 15),
        "5/4/2022 13:15 PM": None,
    }
    check(parse_sales_date("text", formats), expected)


@pytest.mark.parametrize(
    "pattern", ["YYYY-MM-DD", "d/M/yyyy h:mm", "d/M/yyyy'", "%d/%m/%Y"]
)
def test_rejects_unsupported_date_patterns(spark, pattern):
    with pytest.raises(ValueError, match="may only use"):
        parse_sales_date("text", [pattern])


def test_normalize_identifier_only_changes_ascii(check):
    expected = {
        "inv/22-a": "INV22A",
        " a\tb\0\x7f": "AB",
        "straße é-खरीद𝒜": "STRAßEéखरीद𝒜",
    }
    check(normalize_identifier("text"), expected | {"--": None, "": None, None: None})


def test_alignment_counts_code_points_and_never_truncates(check):
    check(align_left("text", 3), {"𝒜": "𝒜  ", "long": "long", None: "   "})
    check(align_right("text", 3), {"𝒜": "  𝒜", "long": "long", None: "   "})


def test_gstin_validation_statuses(check):
    # These GSTINs are fictitious.
    expected = {
        "27AGPQI4854H1ZY": "valid",
        " 27agpqi-4854h1zy": "needs_cleaning",
        "27AGPQI4854H1ZY\n": "needs_cleaning",
        "27AGPQI4845H1ZY": "bad_check",
        "27AGPQI4854H0ZY": "bad_format",
        "URP": "bad_format",
        "": "bad_format",
    }
    check(validate_gstin("text"), expected)
