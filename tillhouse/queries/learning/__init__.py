"""Machine learning queries. Predictive models hold out the last four weeks for evaluation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import LINE_ITEMS, SALES_HEADER
from tillhouse.learning.forecast import forecast_store_sales
from tillhouse.learning.lapse import predict_churn
from tillhouse.learning.recommendations import purchases_before, recommend
from tillhouse.learning.segments import segment_customers
from tillhouse.queries.inputs import Layers, resolve_layers
from tillhouse.reports.customers import compute_rfm_metrics
from tillhouse.sources.history import get_last_load_date

HOLDOUT_DAYS = 28


def learned_customer_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    layers = resolve_layers(spark, sf_dir)
    as_of_date = get_last_load_date(layers.bronze(SALES_HEADER))
    return segment_customers(
        compute_rfm_metrics(layers.latest(SALES_HEADER), as_of_date)
    )


def store_sales_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return forecast and actual daily revenue per store for the four-week holdout period."""
    layers = resolve_layers(spark, sf_dir)
    return forecast_store_sales(
        layers.latest(SALES_HEADER), _get_cutoff_date(layers), HOLDOUT_DAYS
    )


def customer_lapse_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each customer's churn risk (no purchase for four weeks) and the actual outcome."""
    layers = resolve_layers(spark, sf_dir)
    return predict_churn(
        layers.latest(SALES_HEADER), _get_cutoff_date(layers), HOLDOUT_DAYS
    )


def product_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on similar customers' purchases."""
    layers = resolve_layers(spark, sf_dir)
    lines = layers.latest(LINE_ITEMS)
    headers = layers.latest(SALES_HEADER)
    return recommend(purchases_before(lines, headers, _get_cutoff_date(layers)))


def _get_cutoff_date(layers: Layers) -> date:
    return get_last_load_date(layers.bronze(SALES_HEADER)) - timedelta(HOLDOUT_DAYS)
