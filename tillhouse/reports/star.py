"""Star schema reports over the gold fact and dimension tables."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    isnotnull,
    lit,
    nvl2,
    row_number,
    trim,
    upper,
)

from tillhouse.functions.sales import line_amount, money_or_zero, money_sum, sales_month
from tillhouse.operators.lookup import Lookup
from tillhouse.session import materialize


def compute_monthly_rollup(
    headers: DataFrame, customers: DataFrame, stores: DataFrame
) -> DataFrame:
    """Roll up monthly transactions, distinct customers and revenue by store hierarchy level.

    Sales are pre-aggregated per customer and store, so only those aggregates are expanded to the
    four grouping sets: store, state, region and chain.
    """
    customer_lookup = Lookup(
        customers.select("customer_sk", "clean_customer_id"), "customer_sk"
    )
    geo_cols = ["region", "state", "clean_store_id"]
    customer_sales = (
        customer_lookup.join(headers)
        .groupBy(sales_month().alias("sales_month"), "store_sk", "clean_customer_id")
        .agg(count("*").alias("sales"), F.sum("total_amount").alias("spend"))
    )
    enriched_sales = Lookup(stores.select("store_sk", *geo_cols), "store_sk").join(
        customer_sales
    )
    grouping_sets = [
        ["sales_month", *geo_cols[:depth]] for depth in range(len(geo_cols) + 1)
    ]
    level = get(lit(["store", "state", "region", "chain"]), bit_count(grouping_id()))
    totals = enriched_sales.groupingSets(grouping_sets, "sales_month", *geo_cols).agg(
        level.alias("level"),
        F.sum("sales").alias("transactions"),
        count_distinct("clean_customer_id").alias("customers"),
        money_sum("spend").alias("revenue"),
    )
    return totals.select(
        "sales_month", "level", *geo_cols, "transactions", "customers", "revenue"
    )


def compute_category_sales(
    lines: DataFrame, headers: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute monthly units, revenue and distinct transactions per category and store region.

    Line items are pre-aggregated per transaction and category before the join to headers. This
    reduces a large transaction to one row per category and avoids a distinct count.
    """
    category_totals = (
        Lookup(products.select("product_sk", "category"), "product_sk")
        .join(lines)
        .groupBy("transaction_id", "category")
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue"))
    )
    transactions = (
        Lookup(stores.select("store_sk", "region"), "store_sk")
        .join(headers)
        .select("transaction_id", "region", sales_month().alias("sales_month"))
    )
    return (
        category_totals.join(transactions, "transaction_id")
        .groupBy("sales_month", "region", "category")
        .agg(
            F.sum("units").alias("units"),
            money_sum("revenue").alias("revenue"),
            count("*").alias("transactions"),
        )
    )


def rank_top_products_per_store(
    lines: DataFrame,
    headers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    k: int = 10,
) -> DataFrame:
    """Return each store's top ``k`` products by revenue.

    Each task emits only its local top ``k`` per store, so high-volume stores do not skew the
    ranking stage.
    """
    transactions = materialize(headers.select("transaction_id", "store_sk"), "receipts")
    sales = (
        Lookup(transactions, "transaction_id")
        .join(lines)
        .groupBy("store_sk", "product_sk")
        .agg(
            F.sum("quantity").alias("units"), money_sum(line_amount()).alias("revenue")
        )
        .filter(isnotnull("revenue"))
    )
    product_cols = ["clean_product_id", "product_name"]
    sales = sales.join(products.select("product_sk", *product_cols), "product_sk")
    sales = sales.join(stores.select("store_sk", "clean_store_id"), "store_sk")
    window = Window.partitionBy("clean_store_id").orderBy(
        desc("revenue"), "clean_product_id"
    )
    sales_rank = row_number().over(window).alias("sales_rank")
    ranked = sales.select(
        "clean_store_id", sales_rank, *product_cols, "units", "revenue"
    )
    return ranked.filter(col("sales_rank") <= k)


def compute_loyalty_points(
    headers: DataFrame, customers: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compute each customer's spend and loyalty points.

    Each sale earns the highest rate defined for the tier of the customer version it references.
    """
    rates = rules.groupBy(upper(trim("tier")).alias("loyalty_tier")).agg(
        (F.max("points_per_100") * Decimal("0.01")).alias("rate")
    )
    sales_by_version = (
        headers.groupBy("customer_sk")
        .agg(count("*").alias("sales"), F.sum("total_amount").alias("amount"))
        .join(
            customers.select("customer_sk", "clean_customer_id", "loyalty_tier"),
            "customer_sk",
        )
    )
    points = coalesce(F.sum(col("amount") * col("rate")), lit(0))
    return (
        Lookup(rates, "loyalty_tier")
        .join(sales_by_version, "left")
        .groupBy("clean_customer_id")
        .agg(
            F.sum("sales").alias("transactions"),
            F.sum(nvl2("rate", "sales", lit(0))).alias("rated_transactions"),
            money_or_zero(F.sum("amount")).alias("spend"),
            points.cast("decimal(38,6)").alias("points"),
        )
    )
