from pyspark.sql.functions import col

from tests.support import evaluate_expression
from tillhouse.functions.ids import fixed_width_id
from tillhouse.functions.text import is_blank, percent_decode, title_case, trim_padding


def test_title_case_capitalises_after_whitespace_and_punctuation():
    expected = {
        "o'kel-VAR": "O'kel-Var",
        "st.louis (OLD town)": "St.Louis (Old Town)",
        "a=b`c_d/e\tf\\g[h]i&&j": "A=b`c_D/E\tF\\G[H]I&&J",
        "émile ÖST": "Émile Öst",
        "no\u00a0break": "No\u00a0break",
        "3RD--": "3rd--",
        "": "",
        None: None,
    }
    assert evaluate_expression(title_case("text"), expected) == expected


def test_title_case_accepts_custom_delimiters():
    assert evaluate_expression(title_case("text", " "), ["ab-cd ef"]) == {
        "ab-cd ef": "Ab-cd Ef"
    }


def test_padding_is_only_spaces_and_tabs():
    expected = {" \ta b\t ": "a b", "\u00a0a": "\u00a0a", None: None}
    assert evaluate_expression(trim_padding("text"), expected) == expected
    expected_blank = {"": True, " \t": True, "\u00a0": False, ",": False}
    assert evaluate_expression(is_blank("text"), expected_blank) == expected_blank


def test_percent_decode_preserves_plus_sign():
    expected = {"a%20b+c": "a b+c", "a+b": "a+b", "%C3%A9%25": "é%"}
    assert evaluate_expression(percent_decode(col("text")), expected) == expected


def test_fixed_width_id_pads_or_truncates():
    expected = {
        "CUST-010042": "010042",
        "c10042": "010042",
        "1-2-3": "000123",
        "C1234567": "123456",
        "GUEST": "000000",
        "": "000000",
        "C٤٢": "000000",
        None: None,
    }
    assert evaluate_expression(fixed_width_id("text", 6), expected) == expected
