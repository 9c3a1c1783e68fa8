"""Skew-tolerant joins between a large DataFrame and a lookup table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    to_json,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

BROADCAST_SETTING = "spark.tillhouse.broadcastBytes"
BROADCAST_BYTES = 64 * 2**20
ROWS_PER_SALT = 100_000
KEY_SLOTS = 2**22
_BYTES_PER_FIELD = 12
_FEWEST_BLOOM_WORDS = 2**10
_BLOOM_BITS_PER_KEY = 3
_KEYS_PER_BLOOM_WORD = 4
# Key sets up to this fraction of the broadcast threshold use an exact filter, not a Bloom filter.
_EXACT_FILTER_SHARE = 1 / 16


class Lookup:
    """The lookup side of a join, which has few rows per key and is cheap to scan twice.

    It is measured once and broadcast if it fits the threshold. Otherwise it uses a shuffle join
    with the hot keys salted. If ``keys`` is omitted, all columns are join keys.
    """

    def __init__(self, df: DataFrame, *keys: str) -> None:
        self.rows = df
        self.keys = keys or tuple(df.columns)
        self.size = measure_size_bytes(df)
        self.is_empty, self.is_small = (
            self.size == 0,
            self.size <= _get_broadcast_threshold(df),
        )

    def join(
        self, df: DataFrame, how: str = "inner", where: Column | None = None
    ) -> DataFrame:
        """Equi-join ``df`` to the lookup (``inner`` or ``left``), with an optional condition."""
        if self.is_small:
            return _join(df, broadcast(self.rows), self.keys, how, where)
        return self._salted_join(df, how, where)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is in the lookup (left semi join)."""
        return self.join(df, "left_semi")

    def not_matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is not in the lookup (left anti join)."""
        return self.join(df, "left_anti")

    def _salted_join(self, df: DataFrame, how: str, where: Column | None) -> DataFrame:
        """Run a shuffle join, salting each hot key in proportion to its row count.

        Keys are counted by hash slot, which bounds the broadcast list of hot slots. Only lookup
        rows in those slots are replicated. A row's salt comes from its input partition id, so
        exact duplicates are distributed too and a recomputed task assigns the same salts.
        """
        # Raise rows per salt for a huge lookup, keeping replication near one byte per joined row.
        rows_per_salt = max(ROWS_PER_SALT, self.size // KEY_SLOTS)
        slot = pmod(F.hash(*self.keys), lit(KEY_SLOTS))
        hot_slots = broadcast(
            df.groupBy(slot.alias("_slot"))
            .agg(ceil(F.count("*") / rows_per_salt).cast("int").alias("_salts"))
            .filter(col("_salts") > 1)
        )
        num_salts = coalesce("_salts", lit(1))

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            with_salt_counts = side.join(hot_slots, slot == col("_slot"), "left")
            return with_salt_counts.select(*side.columns, salt.alias("_salt"))

        salted = add_salt(df, pmod(spark_partition_id(), num_salts))
        replicated = add_salt(self.rows, explode(sequence(lit(0), num_salts - 1)))
        # Force a sort-merge join, or Catalyst would broadcast a large but well-compressed lookup.
        return _join(
            salted, replicated.hint("merge"), [*self.keys, "_salt"], how, where
        ).drop("_salt")


def measure_size_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of ``df`` with one aggregation instead of a planner estimate."""
    return df.agg(_total_bytes(df)).first()[0]


def build_key_filter(keys_df: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a shuffle-free filter for rows matching the single-column ``keys_df``.

    A min/max predicate enables Parquet file skipping. Large key sets use a Bloom filter, which is
    much faster to build and broadcast but allows false positives. Its size scales with the key
    count, up to the broadcast threshold.
    """
    (key,) = keys_df.columns
    aggregates = F.min(key), F.max(key), F.count(key), _total_bytes(keys_df)
    min_key, max_key, count, size_bytes = keys_df.agg(*aggregates).first()

    def filter_by_keys(df: DataFrame) -> DataFrame:
        in_range = df.filter(col(key).between(min_key, max_key))
        if size_bytes > _get_broadcast_threshold(keys_df) * _EXACT_FILTER_SHARE:
            return _apply_bloom_filter(keys_df, count, in_range)
        return in_range.join(broadcast(keys_df), key, "left_semi").select(*df.columns)

    return filter_by_keys


def _apply_bloom_filter(keys_df: DataFrame, count: int, df: DataFrame) -> DataFrame:
    """Filter ``df`` with a blocked Bloom filter: each key sets a few bits in one 64-bit word."""
    (key,) = keys_df.columns
    max_words = _get_broadcast_threshold(keys_df) // (2 * _BYTES_PER_FIELD)
    num_words = max(min(count // _KEYS_PER_BLOOM_WORD, max_words), _FEWEST_BLOOM_WORDS)
    word_index = pmod(xxhash64(key), lit(num_words))
    bit_exprs = (
        f"shiftleft(1L, hash(`{key}`, {n}) & 63)" for n in range(_BLOOM_BITS_PER_KEY)
    )
    key_mask = expr(" | ".join(bit_exprs))
    bloom = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(key_mask).alias("_bits")
    )
    might_match = (word_index == col("_word")) & (
        key_mask.bitwiseAND(col("_bits")) == key_mask
    )
    return df.join(broadcast(bloom), might_match, "left_semi")


def _join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return df.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))


def _total_bytes(df: DataFrame) -> Column:
    row_bytes = sum(
        map(_variable_bytes, df.schema), lit(_BYTES_PER_FIELD * len(df.schema))
    )
    return zeroifnull(F.sum(row_bytes))


def _variable_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, StringType | BinaryType):
        return zeroifnull(octet_length(field.name))
    if isinstance(field.dataType, AtomicType):
        return 0
    return zeroifnull(octet_length(to_json(field.name)))
