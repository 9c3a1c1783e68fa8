"""Exact deduplication using the block naming algorithm of Karp, Miller and Rosenberg (1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block an integer id
(the ``name`` column). Adjacent pairs of ids get ids in the same way, level by level, until each
text has a single id. Two texts end with the same id at the same level if and only if they are
equal: hashes are used only for partitioning, never to test equality.

The texts are normalised once and their bytes are shuffled once.
All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    dense_rank,
    explode,
    greatest,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    rank,
    replace,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from tillhouse.llm.rows import (
    filter_kept_documents,
    row_key,
    id_sort_key,
    text_or_empty,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.session import Materializer, materialize, scratch_tables

Normaliser = Callable[[Column], Column]

BLOCK_BYTES = 2048
WHITE_SPACE = " \n\t\r\x0b\x0c"

# Values are sorted within hash buckets (the ``lane`` column), each with its own id sequence.
_MAX_SALT_BUCKETS = 2**24
# Sample fraction for detecting skewed blocks, and the count a block must exceed to be treated as
# skewed, since low counts are unreliable. Sampling affects partitioning only, not the result.
_SCOUTED_SHARE, _FEWEST_SIGHTINGS = 0.02, 4
_PARTS_PER_PARTITION = 4


def without_white_space(text: Column) -> Column:
    """Remove all ASCII whitespace from the text."""
    for character in WHITE_SPACE:
        text = replace(text, lit(character))
    return text


def mark_exact_duplicates(
    docs: DataFrame,
    normalise: Normaliser = without_white_space,
    carry: Sequence[Column] = (),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group exact duplicates and flag the row to keep in each group.

    Returns one row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``row_key``.

    Texts are duplicates if they are equal after ``normalise``; null is treated as empty. Each group
    keeps the row with the longest original text, breaking ties by smallest id, nulls last. Fully
    identical rows are counted separately, and only one is kept. ``carry`` lists extra columns to
    compute from the documents; they are returned in the ``carried`` struct.
    """
    metadata = struct(
        length(text_or_empty()).alias("length"),
        struct(*(carry or ["doc_id"])).alias("carried"),
    )
    content = normalise(text_or_empty()).cast("binary").alias("content")
    sampled_blocks = _blocks(
        docs.sample(_SCOUTED_SHARE, seed=0).select(content), block_bytes
    )
    blocks = _blocks(
        docs.select(row_key(), metadata.alias("about"), content), block_bytes
    )
    blocks = blocks.withColumn("about", when(col("position") == 0, col("about")))
    with scratch_tables(docs.sparkSession, "block-names") as store:
        members = _assign_content_ids(_with_salt_counts(blocks, sampled_blocks), store)
        members = members.select(
            "*", "about.*", monotonically_increasing_id().alias("row_no")
        )
        members = materialize(members.drop("about"), "identities")

    sort_key = struct(-col("length"), id_sort_key().alias("id"), "row_no")
    duplicate_groups = (
        members.groupBy("level", "name")
        .agg(F.min(sort_key).alias("best"), count("*").alias("rows"))
        .filter("rows > 1")
        .selectExpr(
            "level", "name", "rows", "best.id.row_key.doc_id", "best.row_no AS kept_row"
        )
    )
    is_unique = isnull("rows")
    return members.join(
        materialize(duplicate_groups, "groups"), ["level", "name"], "left"
    ).select(
        "row_key.doc_id",
        when(is_unique, col("row_key.doc_id"))
        .otherwise(col("doc_id"))
        .alias("keep_id"),
        coalesce("rows", lit(1)).alias("group_size"),
        (is_unique | (col("row_no") == col("kept_row"))).alias("kept"),
        "row_key",
        "carried",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = without_white_space
) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with all columns unchanged."""
    return filter_kept_documents(docs, mark_exact_duplicates(docs, normalise))


def _blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Explode each text into one row per block, with its ``value`` and ``position``.

    ``width`` is the number of blocks in the text, and is at least 1.
    """
    num_blocks = greatest(ceil(length("content") / block_bytes), lit(1)).cast("int")
    position = explode(sequence(lit(0), col("width") - 1))
    block = substring("content", col("position") * block_bytes + 1, block_bytes)
    blocks = texts.withColumn("width", num_blocks).withColumn("position", position)
    return blocks.withColumn("value", block).drop("content")


def _with_salt_counts(blocks: DataFrame, sampled_blocks: DataFrame) -> DataFrame:
    """Add ``parts``, the number of salts each value is spread over to avoid partition skew.

    Fewer than ``_PARTS_PER_PARTITION`` values per shuffle partition can be frequent enough to be
    salted, using fewer than twice that many salts. This bounds the broadcast sizes in this module.
    """
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = sampled_blocks.groupBy(xxhash64("value").alias("hash")).count()
    target_rows = F.sum("count") / (num_partitions * _PARTS_PER_PARTITION)
    rows_per_salt = counts.agg(greatest(target_rows, lit(_FEWEST_SIGHTINGS))).scalar()
    salt_counts = counts.select(
        "hash", ceil(col("count") / rows_per_salt).alias("parts")
    )
    hashed = blocks.withColumn("hash", xxhash64("value"))
    joined = hashed.join(broadcast(salt_counts.filter("parts > 1")), "hash", "left")
    return joined.fillna({"parts": 1}).drop("hash")


def _assign_content_ids(blocks: DataFrame, store: Materializer) -> DataFrame:
    """Return each document's ``row_key`` and ``about`` with its final ``level`` and ``name``."""
    levels = [_assign_value_ids(blocks, store)]
    max_width = levels[0].agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        levels.append(
            _assign_value_ids(_adjacent_pairs(levels[-1].filter("width > 1")), store)
        )

    single_block_ids, *multi_block_ids = (
        value_ids.filter("width = 1").withColumn("level", lit(level))
        for level, value_ids in enumerate(levels)
    )
    results = [single_block_ids]
    if multi_block_ids:
        multi_block_docs = (
            levels[0].filter("position = 0 AND width > 1").select("row_key", "about")
        )
        results.append(multi_block_docs.join(union_by_name(multi_block_ids), "row_key"))
    return union_by_name(results).select("row_key", "about", "level", "name")


def _adjacent_pairs(value_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids to form the next level's values. A leftover last id is paired with null.

    A pair is at most as frequent as its rarer id, so the smaller salt count is enough.
    """
    left, right = (
        F.max(when(col("position") % 2 == side, col("name"))) for side in (0, 1)
    )
    pair = struct(left.alias("left"), right.alias("right"))
    return value_ids.groupBy(
        "row_key",
        shiftright(col("width") + 1, 1).alias("width"),
        shiftright("position", 1).alias("position"),
    ).agg(pair.alias("value"), F.min("parts").alias("parts"))


def _assign_value_ids(values: DataFrame, store: Materializer) -> DataFrame:
    """Replace each ``value`` with an integer id (``name``) that only equal values share.

    A salted value gets one id per bucket, and these are then resolved to the smallest.
    The assignment does not depend on row order, so it is deterministic across retries.
    """
    salt = pmod(xxhash64("row_key", "position", spark_partition_id()), "parts")
    bucket = pmod(xxhash64("value", salt), lit(_MAX_SALT_BUCKETS))
    window = Window.partitionBy("lane").orderBy("value")
    value_id = dense_rank().over(window).cast("long") * _MAX_SALT_BUCKETS + col("lane")
    is_first_salted = (col("parts") > 1) & (
        row_number().over(window) == rank().over(window)
    )
    value_ids = store(
        values.withColumn("lane", bucket)
        .withColumns(
            {"name": value_id, "split_value": when(is_first_salted, col("value"))}
        )
        .drop("lane", "value")
    )
    canonical_id = F.min("name").over(Window.partitionBy("split_value")).alias("least")
    id_mapping = value_ids.filter("split_value IS NOT NULL").select(
        "name", canonical_id
    )
    return (
        value_ids.join(broadcast(id_mapping), "name", "left")
        .withColumn("name", coalesce("least", "name"))
        .drop("least", "split_value")
    )
