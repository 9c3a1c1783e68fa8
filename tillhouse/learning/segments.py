"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, greatest, lit, log1p

from tillhouse.session import materialize

RFM_COLUMNS = ("recency_days", "frequency", "monetary")


def segment_customers(
    rfm: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add a ``segment`` column by running k-means on the customers' RFM features.

    The log transform keeps a few very large accounts from forming their own segments, and
    standardisation gives the three features equal weight.
    """
    customers = materialize(rfm, "behaviour")
    if customers.isEmpty():
        return customers.withColumn("segment", lit(0))
    log_features = array(*(log1p(greatest(name, lit(0))) for name in RFM_COLUMNS))
    vectors = customers.withColumn("logs", array_to_vector(log_features))
    scaler = StandardScaler(inputCol="logs", outputCol="features", withMean=True)
    scaled = scaler.fit(vectors).transform(vectors)
    k_means = KMeans(
        k=num_segments, predictionCol="segment", maxIter=100, tol=0.005, seed=seed
    )
    return k_means.fit(scaled).transform(scaled).select(*customers.columns, "segment")
