"""Test CSV and JSON parsing on synthetic lines, many of them intentionally malformed."""

from datetime import date
from decimal import Decimal

from tests.support import create_df
from tillhouse import CsvFormat, JsonFormat
from tillhouse.schemas import DATE, PRICE, TEXT, TIMESTAMP, LONG, columns

PAIR_SCHEMA = columns(a=TEXT, b=TEXT)


def parsed(file_format, schema, lines):
    """Map each line to its parsed values, or to ``column: reason`` if parsing fails."""
    rows = file_format.parse(
        create_df("line_text string", *zip(lines)), schema
    ).collect()
    return {
        text: f"{column}: {reason}" if reason else tuple(values)
        for text, *values, column, reason in rows
    }


def test_csv_fields_are_trimmed_null_normalized_and_mapped_by_position():
    expected = {
        " x\t, y ": ("x", "y"),
        "NULL, null ": (None, None),
        "Null,": ("Null", None),
        "short": ("short", None),
        "x,y,extra": ("x", "y"),
        '"x,y"': ('"x', 'y"'),
    }
    assert parsed(CsvFormat(), PAIR_SCHEMA, [*expected, "", " \t"]) == expected


def test_rejected_line_reports_first_invalid_field():
    expected = {
        "1.5,2.345,": (2, Decimal("2.35"), None),
        "one,two,three": "count: bad_number",
        "1,1e9,three": "price: bad_number",
        "1,2,31/12/2025": "at: bad_timestamp",
    }
    schema = columns(count=LONG, price=PRICE, at=TIMESTAMP)
    assert parsed(CsvFormat(), schema, expected) == expected


def test_quoted_fields_can_contain_delimiters():
    expected = {
        '"x|y"|z': ("x|y", "z"),
        ' "say ""hi""" |': ('say "hi"', None),
        '12"|z': ('12"', "z"),
    }
    assert (
        parsed(CsvFormat(delimiter="|", quote='"'), PAIR_SCHEMA, expected) == expected
    )


def test_strict_width_trimming_and_null_tokens_are_configurable():
    strict_format = CsvFormat(strict_width=True, trim=False, null_tokens=("-",))
    expected = {
        " x,-": (" x", None),
        "x": "None: bad_width",
        "x,y,z": "None: bad_width",
    }
    assert parsed(strict_format, PAIR_SCHEMA, expected) == expected


def test_dates_are_parsed_day_first():
    expected = {"31-12-2025": (date(2025, 12, 31),), "12-31-2025": "day: bad_date"}
    assert parsed(CsvFormat(), columns(day=DATE), expected) == expected


def test_valid_json_lines_are_preserved_verbatim():
    expected = {
        ' {"a":  1}': (' {"a":  1}',),
        "[{}]": ("[{}]",),
        '{"a":': "raw: bad_json",
    }
    assert parsed(JsonFormat(), columns(raw=TEXT), [*expected, " "]) == expected
