"""Forecast daily revenue per store as chain trend * store share * weekday share.

Daily revenue for a single store is mostly noise, so the trend and weekly seasonality are estimated
across the whole chain. Only chain-level daily totals are collected to the driver.
"""

from __future__ import annotations

import math
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    expm1,
    floor,
    get,
    greatest,
    least,
    lit,
    log1p,
    pmod,
    sequence,
    signum,
    stddev_pop,
)

from tillhouse.functions.sales import money_or_zero, money_sum
from tillhouse.reports.customers import filter_plausible_sales
from tillhouse.session import materialize

# With this many weeks of history the slope shrinks to about two thirds; with more it shrinks less.
TREND_SHRINKAGE_WEEKS = 5
HALF_LIFE_DAYS = 90
# Bulk order threshold, in standard deviations above the mean log order amount.
BULK_ORDER_DEVIATIONS = 2.5


def forecast_store_sales(
    headers: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Forecast each store's daily revenue from ``cutoff`` onwards, training on earlier sales.

    ``actual_revenue`` comes from ``headers``, which must hold the latest row per transaction.
    """
    store_day_keys = ["clean_store_id", "sales_date"]
    valid_sales = filter_plausible_sales(headers, "clean_store_id", "total_amount")
    sales = materialize(valid_sales.select(*store_day_keys, "total_amount"), "sales")
    age = datediff(lit(cutoff), "sales_date")
    training = sales.filter(age > 0).withColumn("age", age)

    # Cap bulk orders and weight recent sales more heavily when estimating shares.
    abs_amount = F.abs("total_amount").cast("double")
    log_cap = (
        avg(log1p(abs_amount)) + stddev_pop(log1p(abs_amount)) * BULK_ORDER_DEVIATIONS
    )
    (amount_cap,) = training.agg(expm1(log_cap)).first()
    capped_amount = signum("total_amount") * least(abs_amount, lit(amount_cap))
    weight = F.sum(capped_amount * F.pow(0.5, col("age") / HALF_LIFE_DAYS))
    store_weights = training.groupBy("clean_store_id").agg(weight.alias("weight"))
    daily_totals = (
        training.groupBy("age").agg(count("*"), F.sum("total_amount"), weight).collect()
    )
    history = _DailySales(
        *np.array(daily_totals, float).reshape(-1, len(_DailySales._fields)).T
    )

    shares = _weekday_shares(history)
    level, growth = _weekly_trend(history, shares)
    chain_forecast = (level + growth * floor(-age / 7)) * get(
        lit(shares.tolist()), pmod(age, 7)
    )
    store_share = greatest("weight", lit(0.0)) / (
        max(float(history.weight.sum()), 0) or 1
    )

    forecast_dates = sequence(lit(cutoff), date_add(lit(cutoff), horizon_days - 1))
    holdout = sales.filter(col("sales_date") >= cutoff)
    actuals = holdout.groupBy(*store_day_keys).agg(
        money_sum("total_amount").alias("revenue")
    )
    return (
        store_weights.withColumn("sales_date", explode(forecast_dates))
        .join(actuals, store_day_keys, "left")
        .select(
            *store_day_keys,
            money_or_zero("revenue").alias("actual_revenue"),
            (chain_forecast * store_share).alias("forecast_revenue"),
        )
    )


class _DailySales(NamedTuple):
    """Chain-level totals for each day with sales. ``age`` is in days before the cutoff."""

    age: np.ndarray
    sales: np.ndarray
    revenue: np.ndarray
    weight: np.ndarray

    def observed(self) -> np.ndarray:
        """Return the age of every day since trading began, robust to a few misdated sales."""
        has_min_volume = 10 * self.sales * len(self.sales) >= self.sales.sum()
        return np.arange(1, int(self.age[has_min_volume].max(initial=1)) + 1)


def _weekday_shares(history: _DailySales) -> np.ndarray:
    """Return shares of weekly revenue by age modulo 7, using the mean for unobserved weekdays."""
    observed_ages = history.observed()
    exposure = np.bincount(
        observed_ages % 7, 0.5 ** (observed_ages / HALF_LIFE_DAYS), 7
    )
    weights = np.bincount(history.age.astype(int) % 7, history.weight, 7)
    is_observed = exposure > 0
    observed_rates = weights[is_observed].clip(0) / exposure[is_observed]
    rates = np.full(7, observed_rates.mean())
    rates[is_observed] = observed_rates
    return rates / rates.sum() if rates.any() else np.full(7, 1 / 7)


def _weekly_trend(history: _DailySales, shares: np.ndarray) -> tuple[float, float]:
    """Estimate chain revenue for the week starting at the cutoff, and its growth per week.

    Fits a Theil-Sen line to the weekly totals, which is robust to outliers. Recent weeks have
    higher weights, and partially observed weeks are scaled up and downweighted.
    """
    observed_ages = history.observed()
    coverage = np.bincount((observed_ages - 1) // 7, shares[observed_ages % 7])
    weeks_ago = np.flatnonzero(coverage)
    weekly_totals = np.bincount(
        (history.age.astype(int) - 1) // 7, history.revenue, len(coverage)
    )
    week = -1 - weeks_ago
    revenue = weekly_totals[weeks_ago] / coverage[weeks_ago]
    weight = coverage[weeks_ago] * 0.5 ** (7 * weeks_ago / HALF_LIFE_DAYS)

    i, j = np.triu_indices(len(week), 1)
    slope = _weighted_median(
        (revenue[i] - revenue[j]) / (week[i] - week[j]), weight[i] * weight[j]
    )
    growth = slope * -math.expm1(-((coverage.sum() / TREND_SHRINKAGE_WEEKS) ** 2))
    return _weighted_median(revenue - growth * week, weight), growth


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    if not len(values):
        return 0.0
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))
