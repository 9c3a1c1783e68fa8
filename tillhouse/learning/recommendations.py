"""Product recommendations using cluster-based collaborative filtering.

Customers are clustered by purchase history, and the catalogue is ranked once per cluster. A
customer's top k unpurchased products are always within the first k + (products bought) of that
ranking. The cost therefore scales with the number of purchases, whereas scoring every product for
every customer, as matrix factorisation requires, scales with customers times products.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    struct,
    try_element_at,
    zeroifnull,
)

from tillhouse.functions.sales import sales_date
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.running import magnitude_bucket, with_running_total
from tillhouse.session import materialize

MAX_CLUSTERS = 32
# Number of hash buckets for product ids, and size of the feature vector they are then hashed into.
TRAITS, TASTE_DIMENSIONS = 2**16, 2**14
# Smooth each cluster's ranking towards global popularity by adding this many average customers.
PRIOR_CUSTOMERS = 10

_CUSTOMER = "clean_customer_id"
_PRODUCT = "clean_product_id"


def purchases_before(lines: DataFrame, headers: DataFrame, cutoff: date) -> DataFrame:
    """Return customer and product for each latest line before ``cutoff``, excluding returns."""
    buyers = (
        headers.filter(sales_date() < cutoff)
        .select("transaction_id", _CUSTOMER)
        .dropna()
    )
    purchase_lines = (
        lines.filter(col("quantity") > 0).select("transaction_id", _PRODUCT).dropna()
    )
    buyer_lookup = Lookup(materialize(buyers, "buyers"), "transaction_id")
    return buyer_lookup.join(purchase_lines).select(_CUSTOMER, _PRODUCT)


def recommend(
    purchases: DataFrame, k: int = 10, num_clusters: int = MAX_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return each customer's top ``k`` products among those bought only by other customers.

    Customers are grouped into at most ``num_clusters`` clusters (minimum two). Rankings for small
    clusters are smoothed towards global popularity.
    """
    pairs = materialize(purchases.select(_CUSTOMER, _PRODUCT).distinct(), "purchases")
    product_hashes = collect_set(pmod(F.hash(_PRODUCT), TRAITS)).alias("traits")
    profiles = pairs.groupBy(_CUSTOMER).agg(
        product_hashes, count("*").alias("products")
    )
    customers = materialize(profiles, "customers")
    if not (num_customers := customers.count()):
        return pairs.select(_CUSTOMER, lit(1).alias("pick_rank"), _PRODUCT)
    customers = materialize(_assign_clusters(customers, num_clusters, seed), "tastes")

    cluster_purchases = Lookup(customers.select(_CUSTOMER, "taste"), _CUSTOMER).join(
        pairs
    )
    candidate_ranks = explode(sequence(lit(1), col("products") + k)).alias("place")
    # Force sort-merge joins: Catalyst ignores row growth from explode and would broadcast the rows.
    candidates = (
        customers.select(_CUSTOMER, "taste", candidate_ranks)
        .join(
            _rank_products(cluster_purchases, num_clusters, num_customers).hint(
                "merge"
            ),
            ["taste", "place"],
        )
        .join(pairs.hint("merge"), [_CUSTOMER, _PRODUCT], "left_anti")
    )
    rank = row_number().over(Window.partitionBy(_CUSTOMER).orderBy("place"))
    recommendations = candidates.select(_CUSTOMER, rank.alias("pick_rank"), _PRODUCT)
    return recommendations.filter(col("pick_rank") <= k)


def _assign_clusters(customers: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Cluster purchase vectors by cosine distance, so that purchase volume does not dominate."""
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="features", numFeatures=TASTE_DIMENSIONS
    )
    vectors = hashing_tf.transform(customers)
    k_means = KMeans(
        k=num_clusters,
        predictionCol="taste",
        distanceMeasure="cosine",
        initMode="random",
        maxIter=10,
        seed=seed,
    )
    return k_means.fit(vectors).transform(vectors).drop("features", "traits")


def _rank_products(
    cluster_purchases: DataFrame, num_clusters: int, num_customers: int
) -> DataFrame:
    """Return each product's rank (``place``) per cluster, by cluster and global buyer counts.

    Each ranking has one narrow row per clean product id, so it does not grow with purchase volume.
    """
    buyer_counts = (
        cluster_purchases.groupBy(_PRODUCT, "taste")
        .count()
        .groupBy(_PRODUCT)
        .agg(
            map_from_entries(collect_list(struct("taste", "count"))).alias("by_taste"),
            F.sum("count").alias("overall"),
        )
        .withColumn("taste", explode(sequence(lit(0), lit(num_clusters - 1))))
    )
    cluster_buyers = zeroifnull(try_element_at("by_taste", "taste"))
    score = cluster_buyers + col("overall") * (PRIOR_CUSTOMERS / num_customers)
    sort_key = struct((-score).alias("key"), _PRODUCT).alias("order")
    scored = buyer_counts.select("taste", _PRODUCT, sort_key, lit(1).alias("one"))
    bucket = magnitude_bucket(col("order.key") * num_customers)
    ranked = with_running_total(scored, "taste", "order", bucket, "one")
    return ranked.select("taste", (col("total_before") + 1).alias("place"), _PRODUCT)
