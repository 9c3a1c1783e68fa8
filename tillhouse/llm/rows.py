"""Helpers for joining decisions computed on narrow projections back to the full documents.

Documents have a ``doc_id`` and a ``text``. Either may be null, and ids or whole rows may repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    isnull,
    lit,
    make_valid_utf8,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tillhouse.operators.lookup import Lookup
from tillhouse.session import materialize

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    The executor and its Python worker hold several off-heap copies of a batch. At Spark's default
    size, text data uses over 100 MB per task. A row larger than the limit is still sent intact.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing null with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def valid_utf8_text(column: str = "text") -> Column:
    """Like :func:`text_or_empty`, but also replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(column))


def row_key() -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def id_sort_key() -> Column:
    """Build a sort key over ``row_key`` that puts null ids last."""
    return struct(isnull("row_key.doc_id").alias("lacks_id"), "row_key")


def wrap_in_struct(docs: DataFrame, *keys: Column) -> DataFrame:
    """Nest all document columns in a ``row`` struct to avoid name collisions, and add ``keys``."""
    return docs.select(struct("*").alias("row"), *keys)


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter documents by ``keep_flags``, which has one ``row_key`` and ``kept`` per document.

    Rows with the same id and text are deduplicated deterministically.
    """
    dropped_or_duplicate_keys = materialize(
        keep_flags.groupBy("row_key")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter("NOT kept OR rows > 1"),
        "verdicts",
    )
    rows = wrap_in_struct(docs, row_key())
    unique = (
        Lookup(dropped_or_duplicate_keys.select("row_key"))
        .not_matching(rows)
        .select("row.*")
    )
    duplicate_keys = Lookup(dropped_or_duplicate_keys.filter("kept").select("row_key"))
    if duplicate_keys.is_empty:
        return unique
    # Spark reduces each task's rows to one per key before the shuffle for this window.
    rank = row_number().over(
        Window.partitionBy("row_key").orderBy(xxhash64(to_json("row")))
    )
    deduplicated = (
        duplicate_keys.matching(rows).withColumn("rank", rank).filter("rank = 1")
    )
    return unique.union(deduplicated.select("row.*"))
