"""A text quality classifier using boosted trees over document-level features."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64

from tillhouse.llm.arrays import GOLDEN_RATIO, sorted_distinct
from tillhouse.llm.boosting import BoostingParams, Forest, fit_forest
from tillhouse.llm.rows import limit_arrow_batch_size, text_or_empty
from tillhouse.llm.words import TokenizedText, tokenize_texts

MAX_TRAINING_ROWS = 50_000

_SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
# Byte classes whose frequencies are features, in the same order as their TextFeatures fields.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:",
    b"!?",
    _SYMBOLS,
    bytes(range(128, 256)),
)
_BYTE_CLASS_MATRIX = np.array(
    [[byte in chars for chars in _BYTE_CLASSES] for byte in range(256)], float
)


class TextFeatures(NamedTuple):
    """Model features for one text. Fields from ``lower_case`` onwards are fractions from 0 to 1."""

    n_bytes: int
    n_words: int
    bytes_per_word: float
    longest_word: int
    words_per_line: float
    symbols_per_word: float
    byte_entropy: float
    lower_case: float
    upper_case: float
    digits: float
    white_space: float
    punctuation: float
    exclamations: float
    symbols: float
    beyond_ascii: float
    short_words: float
    distinct_words: float
    commonest_word: float
    doubled_words: float
    distinct_word_pairs: float
    distinct_lines: float
    finished_lines: float


def statistics_of(words: TokenizedText) -> TextFeatures:
    """Compute the features of a tokenized text. All features are zero for an empty text."""
    text, hashes, lengths = words
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    n_words = max(len(hashes), 1)
    n_lines = max(len(lines), 1)
    sorted_hashes = np.sort(hashes)
    run_ends = np.flatnonzero(sorted_hashes[1:] != sorted_hashes[:-1])
    word_counts = np.diff(np.concatenate([[-1], run_ends, [len(hashes) - 1]]))
    bigrams = sorted_distinct(hashes[:-1] * GOLDEN_RATIO + hashes[1:])
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / max(
        len(text), 1
    )
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    return TextFeatures(
        len(text),
        len(hashes),
        lengths.sum() / n_words,
        lengths.max(initial=0),
        len(hashes) / n_lines,
        (len(text) - len(text.translate(None, _SYMBOLS))) / n_words,
        -nonzero_freqs @ np.log2(nonzero_freqs),
        *(byte_freqs @ _BYTE_CLASS_MATRIX).tolist(),
        short_words=np.count_nonzero(lengths <= 3) / n_words,
        distinct_words=np.count_nonzero(word_counts) / n_words,
        commonest_word=word_counts.max() / n_words,
        doubled_words=np.count_nonzero(hashes[1:] == hashes[:-1]) / n_words,
        distinct_word_pairs=len(bigrams) / max(n_words - 1, 1),
        distinct_lines=len(set(lines)) / n_lines,
        finished_lines=sum(line[-1] in b'.!?"' for line in lines) / n_lines,
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_training_rows: int = MAX_TRAINING_ROWS,
    params: BoostingParams = BoostingParams(),
) -> Forest:
    """Train a model to predict ``label_col`` from text, joining ``labels`` on ``doc_id``.

    At most ``max_training_rows`` labels are sampled by a hash of the id. Features are extracted on
    the executors and collected to the driver for training; the texts are never collected. Null ids
    and labels other than 0 and 1 are ignored, and duplicate rows count once. With no labels, every
    text scores 0.5.
    """

    @arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(list(_extract_features(texts)), pa.list_(pa.float64()))

    def sample_rows(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .orderBy(xxhash64("doc_id"), *df.columns)
            .limit(max_training_rows)
        )

    limit_arrow_batch_size(docs.sparkSession)
    train_labels = labels.select("doc_id", col(label_col).cast("double").alias("label"))
    train_labels = sample_rows(
        train_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(train_labels), "doc_id"
    )
    table = sample_rows(
        examples.select("doc_id", "label", featurize("text").alias("row"))
    ).toArrow()
    features = (
        table["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(TextFeatures._fields))
    )
    return fit_forest(features, table["label"].to_numpy(), params)


def quality_score(model: Forest, text_col: str = "text") -> Column:
    """Return the predicted probability of label 1. Null text is scored as an empty string."""

    @arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_extract_features(texts)))

    return predict(text_or_empty(text_col))


def filter_by_quality(
    docs: DataFrame, model: Forest, min_score: float = 0.5
) -> DataFrame:
    """Return the rows scoring at least ``min_score``, unchanged. Rows are scored independently."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(quality_score(model) >= min_score)


def _extract_features(texts: pa.Array) -> np.ndarray:
    features = [statistics_of(words) for words in tokenize_texts(texts)]
    return np.array(features, dtype=float).reshape(-1, len(TextFeatures._fields))
