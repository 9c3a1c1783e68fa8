"""Text cleanup that Spark's own ``trim`` and ``initcap`` do not cover."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat,
    lit,
    lower,
    regexp_extract_all,
    replace,
    substr,
    substring,
    transform,
    upper,
    url_decode,
    when,
)

PADDING = " \t"

# Words are delimited by ASCII whitespace and punctuation, except apostrophe, equals and backtick.
WORD_DELIMITERS = string.whitespace + "".join(
    c for c in string.punctuation if c not in "'=`"
)


def trim_padding(text: Column | str) -> Column:
    """Trim leading and trailing spaces and tabs from ``text``."""
    return btrim(text, lit(PADDING))


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is empty or contains only spaces and tabs."""
    return trim_padding(text) == ""


def percent_decode(path: Column) -> Column:
    """Decode a percent-encoded URI path. Unlike in a query string, ``+`` is treated literally."""
    decoded = url_decode(replace(path, lit("+"), lit("%2B")))
    return when(path.contains("%"), decoded).otherwise(path)


def title_case(text: Column | str, delimiters: str = WORD_DELIMITERS) -> Column:
    """Capitalise each word: ``o'kel-VAR`` becomes ``O'kel-Var``.

    ``initcap`` would return ``O'kel-var``, as it only treats spaces as word delimiters.
    """
    escaped = re.escape(delimiters)
    words = regexp_extract_all(text, lit(f"[^{escaped}]+[{escaped}]*|[{escaped}]+"), 0)
    return array_join(transform(words, _capitalise), "")


def _capitalise(word: Column) -> Column:
    return concat(upper(substring(word, 1, 1)), lower(substr(word, lit(2))))
