from tests.support import evaluate_expression
from tillhouse.functions.documents import (
    field_text,
    json_type,
    named_field_text,
    parse_document,
    top_level_fields,
)


def test_parse_document_requires_single_valid_json_value():
    valid = ['{"a": 1}', " [1, 2]\t", '"text"', "12", "null", '{"a": {"a": 1}}']
    # Synthetic malformed documents.
    invalid = [
        '{"a": 1',
        "{'a': 1}",
        '{"a": 1, "a": 2}',
        '{"a": {"b": 1, "b": 1}}',
        '{"a": 1} tail',
        '{"a": 1}{"a": 2}',
        '{"a": 1},',
        '{"a": 1}]',
        '{"a": 1}}',
        '{"a": NaN}',
        '{"a": 01}',
        "1, 2",
        "",
        None,
    ]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate_expression(parse_document("text").isNotNull(), expected) == expected


def test_field_text_returns_unquoted_string_or_compact_json():
    expected = {
        '{"a": " 1.0 \\u00e9"}': " 1.0 é",
        '{"a": 12.50}': "12.5",
        '{"a": 100.0}': "100",
        '{"a": 1e2}': "100",
        '{"a": 0.00000012}': "0.00000012",
        '{"a": true}': "true",
        '{"a": {"z": [1.10, 2e0, null], "b": "2.0"}}': '{"b":"2.0","z":[1.1,2,null]}',
        '{"a": null}': None,
        '{"A": 1}': None,
        '[{"a": 1}]': None,
    }
    assert (
        evaluate_expression(field_text(top_level_fields("text")["a"]), expected)
        == expected
    )


def test_named_field_text_preserves_large_integer_precision():
    numbers = {
        "1" * 40: "1" * 40,
        f"-{'1' * 39}2": f"-{'1' * 39}2",
        "1e2": "100",
        "2.50": "2.5",
    }
    expected = {f'{{"a": {literal}}}': text for literal, text in numbers.items()}
    assert (
        evaluate_expression(
            named_field_text("text", top_level_fields("text"), "a"), expected
        )
        == expected
    )


def test_json_types():
    values = {
        "null": "json_null",
        '"1"': "string",
        "1": "number",
        "1.5": "number",
        "1e9": "number",
    }
    values |= {"false": "boolean", "[]": "array", '{"b": 1}': "object"}
    expected = {f'{{"a": {value}}}': type_name for value, type_name in values.items()}
    assert (
        evaluate_expression(json_type(top_level_fields("text")["a"]), expected)
        == expected
    )
