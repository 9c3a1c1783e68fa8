"""Approximate dashboard metrics from mergeable sketches, which avoid shuffling raw IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.functions.ids import clean_id
from tillhouse.functions.sales import sales_month
from tillhouse.schemas import AMOUNT

HLL_PRECISION = 14  # Standard error of 0.8%.
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 10_000  # Rank error is at most 0.01%.
MAX_TRACKED_PRODUCTS = 10_000  # Count error is at most 0.03% of all line items.
_SKETCHES_PER_MERGE = 512


def estimate_distinct_sales(headers: DataFrame) -> DataFrame:
    """Estimate monthly distinct transactions and customers, per store and chain-wide.

    Takes bronze headers, since duplicates do not affect a HyperLogLog sketch. Chain-wide
    estimates come from merging the per-store sketches.
    """

    def build_sketch(ids: Column) -> Column:
        # Hash the ID first, because the sketch ignores empty strings.
        return hll_sketch_agg(when(ids.isNotNull(), xxhash64(ids)), HLL_PRECISION)

    measures = {
        "transactions": col("transaction_id"),
        "customers": clean_id("customer_id"),
    }
    store_sketches = (
        headers.filter(isnotnull("transaction_id"))
        .groupBy(
            sales_month().alias("sales_month"),
            clean_id("store_id").alias("clean_store_id"),
        )
        .agg(*(build_sketch(ids).alias(name) for name, ids in measures.items()))
    )
    group_cols = ["sales_month", "clean_store_id"]
    estimates = store_sketches.groupingSets(
        [group_cols, group_cols[:1]], *group_cols
    ).agg(
        when(grouping_id() == 0, "store").otherwise("chain").alias("level"),
        *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in measures),
    )
    return estimates.select("level", *group_cols, *measures)


def estimate_order_value_quantiles(headers: DataFrame) -> DataFrame:
    """Estimate median and upper-percentile order values per store. Each is an observed amount."""
    cents = (col("total_amount") * 100).cast("bigint")
    store_quantiles = (
        headers.filter(isnotnull("total_amount"))
        .groupBy("clean_store_id")
        .agg(
            count("*").alias("transactions"),
            percentile_approx(cents, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
                "cents"
            ),
        )
    )
    quantile_cols = (
        (get("cents", index).cast("decimal(14,0)") / 100).cast(AMOUNT).alias(name)
        for index, name in enumerate(QUANTILES)
    )
    return store_quantiles.select("clean_store_id", "transactions", *quantile_cols)


def estimate_best_sellers(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the products that appear on at least ``min_share`` of the bronze line items.

    The result may include false positives just below the threshold. Frequent-item sketches are
    merged in two stages, so no single task reads the sketches of every partition.
    """
    max_items = lit(MAX_TRACKED_PRODUCTS)
    sketch = call_function("approx_top_k_accumulate", clean_id("product_id"), max_items)
    partial_sketches = (
        lines.filter(isnotnull("product_id"))
        .withColumn("merge_group", floor(spark_partition_id() / _SKETCHES_PER_MERGE))
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("lines"))
    )
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), max_items)
    # Group by a constant so that empty input yields no rows instead of failing the merge.
    totals = partial_sketches.groupBy(lit("all")).agg(
        call_function("approx_top_k_estimate", merged_sketch, max_items).alias(
            "products"
        ),
        F.sum("lines").alias("total_lines"),
    )
    error_bound = 3 / MAX_TRACKED_PRODUCTS
    product_counts = inline("products").alias("clean_product_id", "line_count")
    may_meet_threshold = col("line_count") >= col("total_lines") * (
        min_share - error_bound
    )
    return totals.select(product_counts, "total_lines").filter(may_meet_threshold)
