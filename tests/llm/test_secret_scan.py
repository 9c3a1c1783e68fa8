"""Tests for secret scanning. All keys, tokens and passwords in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, size

from tests.llm.corpus import (
    documents,
    sample_corpus,
    sample_database,
    with_conflicting_columns,
)
from tests.support import row_multiset, evaluate_expression, physical_plan
from tillhouse.llm import queries
from tillhouse.llm.secret_scan import peak_entropy, secret_spans

RANDOM_TOKEN = "q7Zp2LxV9cRt4NbK8mYw3HdF6sJg"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def scan_spans(*texts: str | None, **options: object) -> list[list[tuple]]:
    spans_by_text = evaluate_expression(secret_spans(col("text"), **options), texts)
    return [[tuple(span) for span in spans_by_text[text]] for text in texts]


def expected_pattern_spans(text: str) -> list[tuple]:
    assignments = re.finditer(ASSIGNMENT_PATTERN, text, re.IGNORECASE | re.ASCII)
    spans = [("assign", *m.span()) for m in assignments if len(m[2]) >= 12]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 18
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def entropy(window: str) -> float:
    return -sum(
        n / len(window) * math.log2(n / len(window)) for n in Counter(window).values()
    )


def test_pattern_spans_match_python_regex_code_point_offsets():
    rng = random.Random(1)
    parts = [
        "token",
        "PassWord",
        "api_key",
        "ApiKey",
        "ſecret",
        "=",
        ": ",
        " = '",
        '"',
        "AKIA",
        "\n",
    ]
    parts += [
        "0123abcd",
        "ABCDEFG7",
        "ffffffff",
        "x",
        " ",
        "é",
        "😀",
        "token=",
        "secret:",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(400)]
    expected = [expected_pattern_spans(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert scan_spans(*texts, entropy_rules=()) == expected


def test_match_below_min_length_still_consumes_input():
    assert scan_spans("token=token = zzzzzzzzzzzzzzzz") == [[]]


@pytest.mark.parametrize("window", [2, 5, 20])
def test_incremental_peak_entropy_matches_brute_force(window):
    rng = random.Random(window)
    alphabets = (string.hexdigits[: rng.randint(1, 22)] for _ in range(100))
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(window, 70)))
        for alphabet in alphabets
    ]
    expected = {
        t: max(entropy(t[i : i + window]) for i in range(len(t) - window + 1))
        for t in texts
    }
    actual = evaluate_expression(
        peak_entropy(col("text"), string.hexdigits, window), texts
    )
    assert actual == pytest.approx(expected, abs=1e-8)


def test_early_exit_at_entropy_threshold_does_not_affect_detection():
    rng, threshold = random.Random(4), 2.9
    alphabets = (string.hexdigits[: rng.randint(5, 14)] for _ in range(200))
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 90))) for alphabet in alphabets
    ]
    entropies = {t: [entropy(t[i : i + 20]) for i in range(len(t) - 19)] for t in texts}
    expected = {
        t: next((b for b in bits if b >= threshold), max(bits))
        for t, bits in entropies.items()
    }
    assert {bits >= threshold for bits in expected.values()} == {False, True}
    actual = evaluate_expression(
        peak_entropy(col("text"), string.hexdigits, 20, threshold), texts
    )
    assert actual == pytest.approx(expected, abs=1e-8)


def test_entropy_detects_token_missed_by_patterns_even_when_padded():
    padded = "z" * 300 + RANDOM_TOKEN + "z" * 300
    assert scan_spans(f"é {RANDOM_TOKEN}.", padded) == [
        [("entropy_mixed", 2, 30)],
        [("entropy_mixed", 0, 628)],
    ]


@pytest.mark.parametrize("length", [20, 24, 32])
def test_detects_random_lowercase_alphanumeric_tokens(length):
    rng = random.Random(length)
    alphabet = string.ascii_lowercase + string.digits
    tokens = ["".join(rng.choices(alphabet, k=length)) for _ in range(500)]
    assert (
        sum(("entropy_lower", 0, length) in spans for spans in scan_spans(*tokens))
        >= 490
    )


def test_flags_long_random_letter_runs_but_not_words():
    letters = "qzpxvcrtnbkmywhdfsjgleuaoi"
    assert ("entropy_lower", 0, 26) in scan_spans(letters)[0]
    assert ("entropy_upper", 0, 26) in scan_spans(letters.upper())[0]
    words = [
        "internationalization",
        "quick_brown_fox_jumps_over",
        "QUICK_BROWN_FOX_JUMPS_OVER",
    ]
    assert scan_spans(*words) == [[], [], []]


@pytest.mark.parametrize(
    "harmless",
    [
        "quickBrownFoxJumpsOverLazyDog",
        "/usr/local/share/backup_2024",
        RANDOM_TOKEN + "EXAMPLE",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert scan_spans(harmless) == [[]]
    if entropy(harmless[:20]) > 3.8:
        assert scan_spans(harmless, allow_list=()) != [[]]


def test_custom_allow_list_suppresses_entropy_but_not_pattern_matches():
    assert scan_spans(f"token: {RANDOM_TOKEN}", allow_list=["q7Zp.*"]) == [
        [("assign", 0, 35)]
    ]


def test_long_texts_and_runs_are_scanned_without_truncation():
    many_matches = "😀 aaaaaaaaaaaaaaaa " * 20_000
    long_run = "Word_" * 100_000 + " " + RANDOM_TOKEN
    assert scan_spans(many_matches, long_run) == [
        expected_pattern_spans(many_matches),
        [("entropy_mixed", 500_001, 500_029)],
    ]


def test_detects_token_at_end_of_long_low_entropy_run():
    low_entropy_run = "x9" * 25_000
    assert scan_spans(low_entropy_run, low_entropy_run + RANDOM_TOKEN) == [
        [],
        [("entropy_mixed", 0, 50_028)],
    ]


def test_handles_null_empty_and_duplicate_rows():
    assert scan_spans(None, "") == [[], []]
    docs = with_conflicting_columns(
        documents((1, "0" * 16), (1, "0" * 16), (None, None))
    )
    span_count = size(secret_spans(col("text")))
    assert row_multiset(docs.select("doc_id", span_count)) == row_multiset(
        [(1, 1), (1, 1), (None, 0)]
    )
    assert documents().select(span_count).isEmpty()


def test_sample_corpus_findings_match_reference_without_udf_or_shuffle(spark):
    findings_df = queries.secret_findings(spark, sample_corpus())
    database = sample_database()
    assert not re.search("Python|Arrow|Exchange", physical_plan(findings_df))
    rows = findings_df.collect()
    assert row_multiset(row[:4] for row in rows) == row_multiset(
        database.sql(queries.SECRET_COUNTS_SQL).fetchall()
    )
    texts = dict(database.sql("SELECT doc_id, text FROM documents").fetchall())
    for row in rows:
        expected_spans = [
            ":".join(map(str, span))
            for span in expected_pattern_spans(texts[row.doc_id])
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert set(expected_spans) <= set(row.spans.split(",")) and bool(
            expected_spans
        ) == bool(row.spans)
