"""Detect credentials in text using regex patterns and sliding-window entropy.

All logic uses per-row column expressions, so a scan needs no shuffle and no Python UDF.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    flatten,
    floor,
    get,
    instr,
    isnull,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)


@dataclass(frozen=True)
class PatternRule:
    """Flags leftmost regex matches, skipping any whose ``group`` is shorter than ``min_length``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class EntropyRule:
    """Flags runs of an ``alphabet`` where any ``window`` reaches ``min_bits`` per character."""

    kind: str
    alphabet: str
    min_bits: float
    window: int = 20


PATTERN_RULES = (
    PatternRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    PatternRule("access", "AKIA[A-Z0-9]{14,}"),
    PatternRule("hex", "[0-9a-f]{16,}"),
)

ENTROPY_RULES = (
    EntropyRule("entropy_hex", string.hexdigits, 3.0),
    EntropyRule("entropy_upper", string.digits + string.ascii_uppercase, 3.4),
    EntropyRule("entropy_lower", string.digits + string.ascii_lowercase, 3.4),
    EntropyRule("entropy_mixed", string.ascii_letters + string.digits + "+/_-", 3.8),
)

# High-entropy false positives: words, names and paths; numbers; UUIDs; placeholders.
# A run of same-case letters that fills a window is checked for entropy, not treated as a word.
ALLOW_LIST = (
    r"(?:[A-Z]?[a-z]{2,19}+(?![a-z])|(?:[A-Z]{2,19}+|[0-9]{1,4}+)(?![A-Za-z0-9])|[+/_-])++",
    r"[0-9+/_-]++",
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    r"(?i).*(?:example|placeholder|changeme|redacted|abcdefgh|01234567).*",
)

# Entropy sums are integer multiples of this fraction of a bit, to avoid floating-point drift.
_FIXED_POINT_UNIT = 2**-32


def secret_spans(
    text: Column,
    pattern_rules: Sequence[PatternRule] = PATTERN_RULES,
    entropy_rules: Sequence[EntropyRule] = ENTROPY_RULES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> Column:
    """Return all findings in a text as an array of ``kind``, ``start`` and ``end`` structs.

    Positions are zero-based code point offsets and ends are exclusive. Spans are ordered by start,
    then by rule; spans from different rules may overlap. An entropy rule's candidate is suppressed
    if it fully matches a pattern in ``allow_list``. A null or empty text has no spans.
    """
    text = coalesce(text, lit(""))

    def apply_rules(candidates: Column) -> Column:
        by_pattern = (_pattern_matches(text, rule) for rule in pattern_rules)
        by_entropy = (
            _high_entropy_runs(candidates, rule, allow_list) for rule in entropy_rules
        )
        return flatten(transform(array(*by_pattern, *by_entropy), tag_with_rule_index))

    def tag_with_rule_index(matches: Column, rule_index: Column) -> Column:
        return transform(
            matches, lambda match: array(match.start, rule_index, match.end)
        )

    kinds = lit([rule.kind for rule in (*pattern_rules, *entropy_rules)])
    return transform(
        sort_array(_let(_matches(text, _run_pattern(entropy_rules)), apply_rules)),
        lambda span: _struct(kind=kinds[span[1]], start=span[0], end=span[2]),
    )


def peak_entropy(
    candidate: Column, alphabet: str, window: int, enough: float = math.inf
) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a sliding ``window``.

    With c the count of each character, the entropy is log2(window) - sum(c log2 c) / window. Each
    step changes two counts, so the sum is updated incrementally. The first window to reach
    ``enough`` bits gives the result, which avoids counting the rest of a long string.
    """
    terms = [
        round(count * math.log2(max(count, 1)) / _FIXED_POINT_UNIT)
        for count in range(window + 1)
    ]
    term_deltas = lit([higher - lower for lower, higher in pairwise(terms)])

    def make_state(counts: Column, total: Column, lowest: Column) -> Column:
        return _struct(
            counts=counts, total=total.cast("long"), lowest=lowest.cast("long")
        )

    def to_entropy(total: Column) -> Column:
        return math.log2(window) - total * (_FIXED_POINT_UNIT / window)

    def add_count(counts: Column, symbol: Column, delta: int) -> Column:
        before = F.slice(counts, 1, symbol)
        after = F.slice(counts, symbol + 2, len(alphabet))
        updated = concat(before, array(get(counts, symbol) + delta), after)
        return when(isnull(symbol), counts).otherwise(updated)

    def find_min_total(symbols: Column) -> Column:
        def step(acc: Column, index: Column) -> Column:
            return when(to_entropy(acc.lowest) >= enough, acc).otherwise(
                slide_window(acc, index)
            )

        def slide_window(acc: Column, index: Column) -> Column:
            incoming = get(symbols, index)
            outgoing = get(symbols, index - window)
            increase = get(term_deltas, get(acc.counts, incoming))
            decrease = coalesce(get(term_deltas, get(acc.counts, outgoing) - 1), lit(0))
            total = when(incoming == outgoing, acc.total).otherwise(
                acc.total + increase - decrease
            )
            counts = _let(
                add_count(acc.counts, incoming, 1), lambda c: add_count(c, outgoing, -1)
            )
            return make_state(
                counts, total, least(acc.lowest, when(index >= window - 1, total))
            )

        initial = make_state(
            array_repeat(lit(0), len(alphabet) + 1), lit(0), lit(terms[window])
        )
        return aggregate(sequence(lit(0), size(symbols) - 1), initial, step).lowest

    # Characters outside the alphabet all map to symbol 0.
    symbols = transform(split(candidate, ""), lambda char: instr(lit(alphabet), char))
    return to_entropy(_let(symbols, find_min_total))


def _pattern_matches(text: Column, rule: PatternRule) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match.text, rule.pattern, rule.group))
            >= rule.min_length
        )

    return F.filter(_matches(text, rule.pattern), meets_min_length)


def _run_pattern(rules: Sequence[EntropyRule]) -> str:
    """Build a regex for maximal runs of the rules' characters that fill the smallest window.

    With no rules, the regex never matches.
    """
    if not rules:
        return "(?!)"
    characters = sorted({char for rule in rules for char in rule.alphabet})
    char_class = "[" + "".join(rf"\x{{{ord(char):x}}}" for char in characters) + "]"
    return f"{char_class}{{{min(rule.window for rule in rules)},}}"


def _high_entropy_runs(
    candidates: Column, rule: EntropyRule, allow_list: Sequence[str]
) -> Column:
    """Find the rule's high-entropy runs in ``candidates``, extracted once for all rules."""
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)

    def is_suspicious(run: Column) -> Column:
        entropy = peak_entropy(
            run.text, rule.alphabet, rule.window, enough=rule.min_bits
        )
        return ~run.text.rlike(rf"\A(?:{allow_pattern})\z") & (entropy >= rule.min_bits)

    def scan_candidate(candidate: Column) -> Column:
        runs = _matches(candidate.text, _run_pattern([rule]))
        offset = candidate.start
        return transform(
            F.filter(runs, is_suspicious),
            lambda run: _struct(
                text=run.text, start=run.start + offset, end=run.end + offset
            ),
        )

    return flatten(transform(candidates, scan_candidate))


def _matches(text: Column, pattern: str) -> Column:
    """Return the ``text``, ``start`` and ``end`` of each regex match.

    Spark's regex extraction returns no offsets, so they are computed as a running total of the
    lengths of the matches and the gaps before them.
    """

    def add_offsets(matches: Column) -> Column:
        gaps = F.slice(split(when(size(matches) > 0, text), pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = coalesce(_let(lengths, _prefix_sums), array().cast("array<int>"))
        return zip_with(
            matches,
            ends,
            lambda hit, end: _struct(text=hit, start=end - length(hit), end=end),
        )

    return _let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums in O(n log n) by doubling the stride.

    Appending to an array instead would copy it n times.
    """

    def add_shifted(totals: Column, stride: Column) -> Column:
        return transform(totals, lambda x, i: x + zeroifnull(get(totals, i - stride)))

    levels = sequence(lit(0), floor(log2(size(numbers))))
    return aggregate(
        transform(levels, lambda n: F.pow(2, n).cast("int")), numbers, add_shifted
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` references it inside its loops."""
    return transform(array(value), body)[0]


def _struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
