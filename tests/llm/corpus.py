"""Helpers for generating synthetic documents and loading the sample corpus."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import create_df, sample_history

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row row_key row_no kept rank size name level value count node root label score weight copies "
    "copy order one band shard slot content position hash source_key _salt _slot _band _offset"
).split()


def documents(*rows: tuple) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return create_df(DOCUMENT_SCHEMA, *rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def random_prose(rng: random.Random, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate sentences of random synthetic words."""
    syllables = "ba de fi go hu ka le mi no pu ra se ti vo wu za ce di".split()

    def generate_word() -> str:
        word_id = rng.randrange(vocabulary)
        word = "".join(syllables[word_id // 18**i % 18] for i in range(1 + word_id % 3))
        return word + ("." if rng.random() < 0.1 else "")

    return " ".join(generate_word() for _ in range(num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    words = text.split()
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = [f"x{rng.random()}"][
            : rng.randrange(2)
        ]
    return " ".join(words)


def sample_corpus() -> str:
    return str(sample_history("sf0.01"))


def sample_database() -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("documents", "labels", "embeddings", "pages"):
        connection.read_parquet(f"{sample_corpus()}/{table}.parquet").create_view(table)
    return connection
