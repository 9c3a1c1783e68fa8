"""Business reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import CUSTOMERS, LINE_ITEMS, PRODUCTS, SALES_HEADER
from tillhouse.plans.dimensions import CUSTOMER, LOYALTY_RULE, PRODUCT, PROMOTION, STORE
from tillhouse.plans.facts import FACTS, HEADER_FACT, LINE_FACT
from tillhouse.plans.summaries import rank_top_products, top_products
from tillhouse.queries.inputs import resolve_layers
from tillhouse.reports import baskets, customers, estimates, star, trends
from tillhouse.sources.history import get_last_load_date


def star_sales_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Roll up monthly sales per store, with subtotals for state, region and chain."""
    gold = resolve_layers(spark, sf_dir).gold(HEADER_FACT)
    return star.compute_monthly_rollup(gold[HEADER_FACT], gold[CUSTOMER], gold[STORE])


def category_sales_by_region(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate monthly units and revenue by product category and store region."""
    gold = resolve_layers(spark, sf_dir).gold(*FACTS)
    return star.compute_category_sales(
        gold[LINE_FACT], gold[HEADER_FACT], gold[PRODUCT], gold[STORE]
    )


def top_k_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten product names by revenue."""
    layers = resolve_layers(spark, sf_dir)
    return rank_top_products(
        top_products(layers.silver(LINE_ITEMS), layers.silver(PRODUCTS))
    )


def top_products_per_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each store's top ten products by revenue."""
    gold = resolve_layers(spark, sf_dir).gold(*FACTS)
    lines = gold[LINE_FACT]
    headers = gold[HEADER_FACT]
    return star.rank_top_products_per_store(lines, headers, gold[PRODUCT], gold[STORE])


def loyalty_points_earned(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each customer's spend and the points earned under the loyalty rules."""
    gold = resolve_layers(spark, sf_dir).gold(HEADER_FACT, LOYALTY_RULE)
    return star.compute_loyalty_points(
        gold[HEADER_FACT], gold[CUSTOMER], gold[LOYALTY_RULE]
    )


def store_sales_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily revenue per store with trailing-week, prior-week and month-to-date figures."""
    return trends.compute_store_trend(
        resolve_layers(spark, sf_dir).latest(SALES_HEADER)
    )


def promotion_period_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare chain-wide sales during each promotion with the preceding period of equal length."""
    layers = resolve_layers(spark, sf_dir)
    return trends.compute_promotion_sales(
        layers.gold(PROMOTION)[PROMOTION], layers.latest(SALES_HEADER)
    )


def customer_change_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each change to a customer's city, email or tier, with the old and new values."""
    return customers.build_change_log(
        resolve_layers(spark, sf_dir).gold(CUSTOMER)[CUSTOMER]
    )


def sales_by_tier_at_sale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate monthly revenue by the customer's loyalty tier as of the sale date."""
    layers = resolve_layers(spark, sf_dir)
    return customers.sales_by_tier(
        layers.latest(SALES_HEADER), layers.gold(CUSTOMER)[CUSTOMER]
    )


def customer_rfm_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    layers = resolve_layers(spark, sf_dir)
    as_of_date = get_last_load_date(layers.bronze(SALES_HEADER))
    return customers.compute_rfm_scores(layers.latest(SALES_HEADER), as_of_date)


def customer_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first-purchase month."""
    return customers.compute_cohort_retention(
        resolve_layers(spark, sf_dir).latest(SALES_HEADER)
    )


def customer_identity_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve identities by clustering accounts transitively linked by email or phone."""
    return customers.find_identity_clusters(
        resolve_layers(spark, sf_dir).silver(CUSTOMERS)
    )


def basket_product_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find product pairs that are purchased together and compute their lift."""
    return baskets.find_product_pairs(resolve_layers(spark, sf_dir).latest(LINE_ITEMS))


def frequent_product_sets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find all frequent product itemsets as candidates for bundles."""
    return baskets.find_product_sets(resolve_layers(spark, sf_dir).latest(LINE_ITEMS))


def approx_distinct_sales(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct transactions and customers per month, by store and chain-wide."""
    return estimates.estimate_distinct_sales(
        resolve_layers(spark, sf_dir).bronze(SALES_HEADER)
    )


def approx_order_value_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per store."""
    return estimates.estimate_order_value_quantiles(
        resolve_layers(spark, sf_dir).latest(SALES_HEADER)
    )


def approx_best_sellers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find products that appear in at least 0.5% of raw line items, with approximate counts."""
    return estimates.estimate_best_sellers(
        resolve_layers(spark, sf_dir).bronze(LINE_ITEMS)
    )
