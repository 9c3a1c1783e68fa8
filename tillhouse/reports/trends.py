"""Revenue trend reports, based on the latest header of each transaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, isnotnull, trunc, unix_date, when

from tillhouse.functions.sales import money_sum, sales_date
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.running import with_running_total
from tillhouse.schemas import MONEY
from tillhouse.session import materialize

_DAYS_PER_BUCKET = 1024


def compute_store_trend(headers: DataFrame) -> DataFrame:
    """Compute daily revenue per store, with a rolling 7-day sum, 7-day lag and month-to-date sum.

    The windows run over one row per store and day, so high-volume stores do not cause skew.
    """
    daily_revenue = (
        headers.dropna(
            subset=["clean_store_id", "transaction_timestamp", "total_amount"]
        )
        .groupBy("clean_store_id", sales_date().alias("sales_date"))
        .agg(money_sum("total_amount").alias("revenue"))
    )
    day_window = Window.partitionBy("clean_store_id").orderBy(unix_date("sales_date"))
    month_window = Window.partitionBy("clean_store_id", trunc("sales_date", "month"))
    revenue = F.sum("revenue")
    return daily_revenue.withColumns(
        {
            "revenue_7_days": revenue.over(day_window.rangeBetween(-6, 0)),
            "revenue_week_before": revenue.over(day_window.rangeBetween(-7, -7)),
            "month_to_date": revenue.over(month_window.orderBy("sales_date")),
        }
    )


def compute_promotion_sales(promotions: DataFrame, headers: DataFrame) -> DataFrame:
    """Compute chain-wide sales per promotion period, and revenue in the equal-length prior period.

    A period's sales are the difference of two running totals. This avoids a range join between
    sales and promotions and makes the cost independent of the period length.
    """
    start_day = unix_date("start_date")
    end_excl = unix_date("end_date") + 1
    bounds = {"prior": start_day * 2 - end_excl, "first": start_day, "after": end_excl}
    periods = promotions.filter(
        isnotnull("promotion_id") & (end_excl > start_day)
    ).select(
        "promotion_id",
        (end_excl - start_day).alias("period_days"),
        *(day.alias(name) for name, day in bounds.items()),
    )
    bounds_df = periods.unpivot(
        ["promotion_id", "period_days"], list(bounds), "edge", "day"
    )
    totals = materialize(
        _compute_daily_running_totals(headers, bounds_df.select("day")), "timeline"
    )

    def sum_between(measure: str, start: str, end: str) -> Column:
        sign = when(col("edge") == end, 1).when(col("edge") == start, -1)
        return F.sum(when(col("measure") == measure, col("total_before") * sign))

    return (
        Lookup(totals, "day")
        .join(bounds_df)
        .groupBy("promotion_id", "period_days")
        .agg(
            sum_between("transactions", "first", "after")
            .cast("bigint")
            .alias("transactions"),
            sum_between("revenue", "first", "after").cast(MONEY).alias("revenue"),
            sum_between("revenue", "prior", "first").cast(MONEY).alias("prior_revenue"),
        )
    )


def _compute_daily_running_totals(
    headers: DataFrame, boundary_days: DataFrame
) -> DataFrame:
    """Return cumulative transactions or revenue per ``measure`` and ``day``, excluding that day."""
    sales = headers.select(
        unix_date(sales_date()).alias("day"), "total_amount", "load_date"
    )
    daily_totals = (
        union_by_name([sales.filter(isnotnull("day")), boundary_days])
        .groupBy("day")
        .agg(
            count("load_date").cast(MONEY).alias("transactions"),
            money_sum("total_amount").alias("revenue"),
        )
    )
    long_df = materialize(daily_totals, "daily").unpivot(
        "day", None, "measure", "amount"
    )
    bucket = floor(col("day") / _DAYS_PER_BUCKET)
    return with_running_total(long_df, "measure", "day", bucket, "amount")
