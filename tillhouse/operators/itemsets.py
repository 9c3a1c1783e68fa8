"""Exact, level-wise frequent itemset mining.

Candidates are generated per basket by extending the frequent itemsets it contains with items known
to co-occur, and are partially aggregated before the shuffle. Two optimizations keep a very wide
basket from causing quadratic work in a single task. Neither changes the result:

- An itemset with support n must occur in a basket outside the n - 1 widest, so those generate no
  candidates. Each is encoded as one bit in its items' bitmasks, and counts towards an itemset's
  support if all of the itemset's items have that bit set.
- Other wide baskets are split into chunks that are distributed across the cluster.

MLlib's FP-growth is not used because it recurses once per item of a basket.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bit_count,
    bit_or,
    col,
    collect_list,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import Lookup
from tillhouse.session import materialize

WIDE_BASKET = 256
_MASK_BITS = 63


def find_frequent_itemsets(
    baskets: DataFrame, min_baskets: int, max_size: int | None = None
) -> DataFrame:
    """Return every ``itemset``, as a sorted array, that occurs in at least ``min_baskets`` baskets.

    The input is scanned several times. It must have a unique numeric ``basket`` id and a sorted
    array of distinct ``items``. The output column ``baskets`` holds the support count.
    """
    with_bitmask = baskets.withColumn(
        "bits", _wide_basket_bitmask(baskets, min(min_baskets - 1, _MASK_BITS))
    )
    singletons = (
        with_bitmask.select(explode("items").alias("item"), "bits")
        .groupBy("item")
        .agg(bit_or("bits").alias("bits"), F.count("*").alias("baskets"))
        .select(array("item").alias("itemset"), "bits", "baskets")
    )
    is_frequent = col("baskets") >= min_baskets
    levels = [materialize(singletons.filter(is_frequent), "itemsets")]
    occurrences = _explode_singleton_itemsets(
        _drop_infrequent_items(with_bitmask.filter(col("bits") == 0), levels[0])
    )

    for size in count(1):
        if size == max_size:
            break
        frequent = Lookup(
            levels[-1].select("itemset", "bits").toDF("part", "part_bits"), "part"
        )
        if frequent.is_empty:
            break
        occurrences = _extend_itemsets(occurrences, frequent, size)
        support_counts = occurrences.groupBy("itemset", "bits").agg(
            (F.count("*") + bit_count("bits")).alias("baskets")
        )
        levels.append(materialize(support_counts.filter(is_frequent), "itemsets"))
    return union_by_name(levels).drop("bits")


def _wide_basket_bitmask(baskets: DataFrame, max_bits: int) -> Column:
    """Assign a unique bit to up to ``max_bits`` wide baskets, widest first, and 0 to all others."""
    width = F.size("items")
    widest = (
        baskets.filter(width > WIDE_BASKET)
        .orderBy(width.desc(), "basket")
        .select("basket")
    )
    bitmask = lit(0).cast("bigint")
    for bit_index, (basket_id,) in enumerate(widest.take(max_bits)):
        bitmask = when(col("basket") == basket_id, 1 << bit_index).otherwise(bitmask)
    return bitmask


def _drop_infrequent_items(baskets: DataFrame, singletons: DataFrame) -> DataFrame:
    """Remove items below minimum support, then drop baskets with fewer than two items."""
    frequent = Lookup(singletons.select(get("itemset", 0).alias("item")))
    items = frequent.matching(baskets.select("basket", explode("items").alias("item")))
    pruned = items.groupBy("basket").agg(
        sort_array(collect_list("item")).alias("items")
    )
    return materialize(pruned.filter(F.size("items") > 1), "baskets")


def _explode_singleton_itemsets(baskets: DataFrame) -> DataFrame:
    """Explode baskets into one singleton ``itemset`` per item, with later items in ``rest``."""
    is_wide = F.size("items") > WIDE_BASKET
    chunk_starts = sequence(lit(1), F.size("items"), lit(WIDE_BASKET))
    # Use a fixed partition count because chunks cost far more to process than their size suggests.
    num_partitions = baskets.sparkSession.sparkContext.defaultParallelism
    wide_chunks = (
        baskets.filter(is_wide)
        .select("basket", "items", explode(chunk_starts).alias("start"))
        .withColumn("items", F.slice("items", "start", F.size("items")))
        .repartition(num_partitions, "basket", "start")
    )
    chunks = baskets.filter(~is_wide).select("items").union(wide_chunks.select("items"))
    exploded = chunks.select("items", posexplode(F.slice("items", 1, WIDE_BASKET)))
    return exploded.select(
        array("col").alias("itemset"), _slice_after_pos("items").alias("rest")
    )


def _extend_itemsets(occurrences: DataFrame, frequent: Lookup, size: int) -> DataFrame:
    """Extend each occurrence by a later item if the result's prefix and suffix are frequent."""
    extendable = occurrences.filter(F.size("rest") > 0)
    prefixes = frequent.join(extendable.select(col("itemset").alias("part"), "rest"))
    if size > 1:
        # Few occurrences are frequent; materialize them so later levels don't recompute all pairs.
        prefixes = materialize(prefixes, "occurrences")
    candidates = prefixes.select("*", posexplode("rest")).select(
        array_append("part", col("col")).alias("itemset"),
        col("part_bits").alias("bits"),
        "rest",
        "pos",
    )
    return frequent.join(
        candidates.withColumn("part", F.slice("itemset", 2, size))
    ).select(
        "itemset",
        col("bits").bitwiseAND(col("part_bits")).alias("bits"),
        _slice_after_pos("rest").alias("rest"),
    )


def _slice_after_pos(array_col: str) -> Column:
    return F.slice(array_col, col("pos") + 2, F.size(array_col))
