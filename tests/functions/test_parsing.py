from datetime import date, datetime
from decimal import Decimal

from pyspark.sql.functions import col

from tests.support import evaluate_expression
from tillhouse.functions import parsing
from tillhouse.schemas import PRICE

INVALID_NUMBERS = dict.fromkeys(
    ["", ".", "1d", "NaN", "Infinity", "0x10", "1,5", "1 0", "\t1", "٤", None]
)


def test_parse_decimal_rounds_half_away_from_zero_and_returns_null_on_overflow():
    expected = INVALID_NUMBERS | {
        "1.005": Decimal("1.01"),
        " -1.005 ": Decimal("-1.01"),
        "+.5": Decimal("0.50"),
        "5.": 5,
        "1.5E2": 150,
        "99999999.994": Decimal("99999999.99"),
        "99999999.995": None,
        "1e-999999999": 0,
        "1e999999999": None,
        "1e2147483647": None,
        "-12.5E+2147483646": None,
        "1e99999999999999999999": None,
        "1e-2147483648": 0,
        "0e999999999": 0,
        "0" * 50 + "7": 7,
        "0." + "4" * 60: Decimal("0.44"),
    }
    assert (
        evaluate_expression(parsing.parse_decimal(col("text"), PRICE), expected)
        == expected
    )


def test_parse_bigint_preserves_precision():
    expected = INVALID_NUMBERS | {
        "2.5": 3,
        "-2.5": -3,
        "1e3": 1000,
        "1e2147483647": None,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        "9223372036854775807.5": None,
    }
    assert evaluate_expression(parsing.parse_bigint(col("text")), expected) == expected


def test_parse_double_preserves_fractional_part():
    expected = INVALID_NUMBERS | {"12.5": 12.5, "1e-2": 0.01}
    assert evaluate_expression(parsing.parse_double(col("text")), expected) == expected


def test_parse_rounded_avoids_floating_point_error():
    expected = INVALID_NUMBERS | {
        "12.5": 13,
        "-4.5": -5,
        "0.49999999999999999999": 0,
        "1e60": 1e60,
    }
    assert (
        evaluate_expression(parsing.parse_rounded(col("text"), 0), expected) == expected
    )


def test_parse_date_rejects_invalid_and_partial_dates():
    invalid = [
        "2025-02-29",
        "2025-1-1",
        "2025",
        "2025-01-01 00:00:00",
        "today",
        "0000-01-01",
        None,
    ]
    expected = dict.fromkeys(invalid) | {" 2024-02-29 ": date(2024, 2, 29)}
    assert evaluate_expression(parsing.parse_date(col("text")), expected) == expected


def test_parse_timestamp_is_timezone_naive_and_truncates_to_microseconds():
    invalid = [
        "2025-01-02 03:04",
        "2025-01-02 24:00:00",
        "2025-01-02T03:04:05Z",
        "epoch",
        None,
    ]
    expected = dict.fromkeys(invalid) | {
        "2025-01-02": datetime(2025, 1, 2),
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-01-02T03:04:05.999999999999": datetime(2025, 1, 2, 3, 4, 5, 999999),
    }
    assert (
        evaluate_expression(parsing.parse_timestamp(col("text")), expected) == expected
    )
