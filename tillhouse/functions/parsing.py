"""Strict string parsers that return null on invalid input instead of failing.

Spark's casts accept many values that are not allowed in source files (``NaN``, ``1d``, ``2025``,
``epoch``, time zone offsets), so each parser validates the format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, when
from pyspark.sql.types import DecimalType

_DAY_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
NUMBER_PATTERN = r"\A *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z"
DATE_PATTERN = rf"\A *{_DAY_PATTERN} *\z"
TIMESTAMP_PATTERN = rf"\A *{_DAY_PATTERN}([ T]\d\d:\d\d:\d\d(\.\d+)?)? *\z"
_DECIMAL_OVERFLOW_THRESHOLD = 1e39


def parse_double(text: Column) -> Column:
    """Parse ``text`` as a double, keeping the fractional part."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Parse ``text`` as ``decimal_type``, rounding half away from zero; null on overflow."""
    # Casting values like 1e-999999999 or 1e2147483647 would compute a billion digits, or fail.
    magnitude = when(
        text.contains("e") | text.contains("E"), F.abs(text.try_cast("double"))
    )
    safe_text = (
        when(magnitude == 0, "0")
        .when(magnitude > _DECIMAL_OVERFLOW_THRESHOLD, None)
        .otherwise(text)
    )
    return when(text.rlike(NUMBER_PATTERN), safe_text.try_cast(decimal_type))


def parse_bigint(text: Column) -> Column:
    """Parse ``text`` as a ``bigint``, rounding half away from zero; null on overflow."""
    return parse_decimal(text, DecimalType(19, 0)).try_cast("bigint")


def parse_rounded(text: Column, scale: int) -> Column:
    """Parse ``text`` as a double, first rounding it as a decimal to ``scale`` places."""
    decimal_value = parse_decimal(text, DecimalType(38, scale))
    return coalesce(decimal_value.cast("double"), parse_double(text))


def parse_date(text: Column) -> Column:
    """Parse ``text`` as a ``yyyy-MM-dd`` date; null if it is not a valid calendar date."""
    return when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse a date with optional ``HH:mm:ss`` and fractional seconds as a ``timestamp_ntz``."""
    return when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
