"""JSON parsing helpers based on Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get_json_object,
    lit,
    lower,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)

# Matches a complete JSON string (preserved) or a number's trailing ".0" (removed).
_STRING_OR_EMPTY_FRACTION = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|\.0(?!\d)'


def parse_document(text: Column | str) -> Column:
    """Parse ``text`` as a variant; null unless it is exactly one JSON value with no duplicate keys.

    ``try_parse_json`` ignores anything after the first value. No trailing content is valid in
    both an array and an object, so the text must parse when wrapped in each.
    """
    wrapped_array = try_parse_json(concat(lit("["), text, lit("]")))
    wrapped_object = try_parse_json(concat(lit('{"value":'), text, lit("}")))
    return when(
        wrapped_array.isNotNull(), try_variant_get(wrapped_object, "$.value", "variant")
    )


def top_level_fields(text: Column | str) -> Column:
    """Return a map of field names to variants, or null if ``text`` is not a valid JSON object.

    A field set to JSON null still has a value in the map; only missing fields return SQL null.
    """
    return try_variant_get(parse_document(text), "$", "map<string,variant>")


def field_text(value: Column) -> Column:
    """Return strings unquoted, JSON null as null, and other values as compact, key-sorted JSON."""
    text = value.cast("string")
    compact_json = regexp_replace(text, _STRING_OR_EMPTY_FRACTION, "$1")
    return when(schema_of_variant(value) == "STRING", text).otherwise(compact_json)


def named_field_text(json_column: str, fields: Column, field_name: str) -> Column:
    """Return the :func:`field_text` of the named field, preserving full integer precision.

    Variants store numbers over 38 digits as doubles, so those are re-read from the raw JSON.
    """
    value = fields[field_name]
    raw_text = get_json_object(json_column, f"$.{field_name}")
    is_rounded = (schema_of_variant(value) == "DOUBLE") & raw_text.rlike(r"\A-?\d+\z")
    return when(is_rounded, raw_text).otherwise(field_text(value))


def json_type(value: Column) -> Column:
    """Return the JSON type of a field's value."""
    type_name = lower(substring_index(schema_of_variant(value), "<", 1))
    return (
        when(type_name == "void", "json_null")
        .when(type_name.isin("string", "boolean", "array", "object"), type_name)
        .otherwise("number")
    )
