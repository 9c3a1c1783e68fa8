"""Market basket analysis over the latest record for each line item."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    get,
    lit,
    lpad,
    monotonically_increasing_id,
    size,
    sort_array,
    transform,
    try_divide,
)

from tillhouse.functions.ids import ID_WIDTHS
from tillhouse.operators.itemsets import find_frequent_itemsets
from tillhouse.operators.lookup import Lookup
from tillhouse.session import materialize


def find_product_pairs(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with their lift."""
    baskets = _build_baskets(lines)
    frequent_itemsets = find_frequent_itemsets(baskets, min_baskets, max_size=2)
    itemset = col("itemset")
    item_counts = frequent_itemsets.filter(size(itemset) == 1).select(
        get(itemset, 0), "baskets"
    )
    pairs = frequent_itemsets.filter(size(itemset) == 2).select(
        get(itemset, 0).alias("a"), get(itemset, 1).alias("b"), "baskets"
    )
    for side in "ab":
        pairs = Lookup(item_counts.toDF(side, f"baskets_{side}"), side).join(pairs)
    lift_denominator = col("baskets_a").cast("double") * col("baskets_b")
    return pairs.select(
        _as_clean_id(col("a")).alias("product_a"),
        _as_clean_id(col("b")).alias("product_b"),
        "baskets",
        "baskets_a",
        "baskets_b",
        (col("baskets") * float(baskets.count()) / lift_denominator).alias("lift"),
    )


def find_product_sets(
    lines: DataFrame, min_baskets: int = 10, min_support: Fraction = Fraction("0.0005")
) -> DataFrame:
    """Return all itemsets of two or more products that meet ``min_baskets`` and ``min_support``."""
    baskets = _build_baskets(lines)
    basket_count = baskets.count()
    frequent_itemsets = find_frequent_itemsets(
        baskets, max(min_baskets, math.ceil(min_support * basket_count))
    )
    return frequent_itemsets.filter(size("itemset") > 1).select(
        array_join(transform("itemset", _as_clean_id), ",").alias("products"),
        size("itemset").alias("set_size"),
        "baskets",
        try_divide("baskets", lit(basket_count)).alias("support"),
    )


def _build_baskets(lines: DataFrame) -> DataFrame:
    """Collect each transaction's distinct purchased product IDs as integers.

    Partial aggregation reduces a transaction's lines to a set before the shuffle. Regardless of
    the line count, that set is bounded by the one million possible normalized product IDs.
    """
    baskets = (
        lines.filter(col("quantity") > 0)
        .dropna(subset=["transaction_id", "clean_product_id"])
        .groupBy("transaction_id")
        .agg(
            sort_array(collect_set(col("clean_product_id").cast("int"))).alias("items")
        )
        .select(monotonically_increasing_id().alias("basket"), "items")
    )
    return materialize(baskets, "baskets")


def _as_clean_id(number: Column) -> Column:
    return lpad(number.cast("string"), ID_WIDTHS["product_id"], "0")
