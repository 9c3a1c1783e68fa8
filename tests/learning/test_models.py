"""Tests for the ML models on small synthetic sales datasets, including edge cases."""

import math
from datetime import datetime, timedelta

import pytest

from tests.support import APR, MAY, row_multiset, create_df, physical_plan, sale, silver
from tillhouse.entities import SALES_HEADER
from tillhouse.learning.forecast import forecast_store_sales
from tillhouse.learning.lapse import predict_churn
from tillhouse.learning.recommendations import recommend
from tillhouse.learning.segments import segment_customers

MARCH_TIMESTAMP = datetime(2025, 3, 1)
EDGE_CASE_SALES = (
    sale("undated", MAY),
    sale("wrong clock", MAY, transaction_timestamp=datetime(1970, 1, 1), store_id="S9"),
    sale(
        "no ids",
        MAY,
        transaction_timestamp=MARCH_TIMESTAMP,
        customer_id=None,
        store_id=None,
    ),
)


def sale_on_day(days_from_cutoff, buyer=1, **overrides):
    timestamp = datetime(2025, 4, 1, 12) + timedelta(days_from_cutoff)
    transaction_id = f"{buyer} on {days_from_cutoff}"
    return sale(
        transaction_id,
        MAY,
        customer_id=f"C{buyer}",
        transaction_timestamp=timestamp,
        **overrides,
    )


def test_forecast_predicts_constant_sales_without_data_leakage():
    history = [sale_on_day(day) for day in range(-70, 0)]
    headers_df = silver(
        SALES_HEADER, *EDGE_CASE_SALES, *history, sale_on_day(0, total_amount=10**6)
    )
    forecast = sorted(forecast_store_sales(headers_df, APR, horizon_days=7).collect())
    assert [day.actual_revenue for day in forecast] == [10**6] + [0] * 6
    assert [day.forecast_revenue for day in forecast] == pytest.approx(
        [10] * 7, rel=0.05
    )


def test_forecast_follows_trend_and_ignores_outlier():
    trending_sales = [
        sale_on_day(day, total_amount=100 + day // 7) for day in range(-140, 0)
    ]
    headers_df = silver(
        SALES_HEADER, *trending_sales, sale_on_day(-2, buyer=2, total_amount=10**9)
    )
    forecast = forecast_store_sales(headers_df, APR, horizon_days=14).collect()
    assert sum(day.forecast_revenue for day in forecast) == pytest.approx(
        7 * 100 + 7 * 101
    )


@pytest.mark.parametrize("days", [3, 9, 25, 200])
def test_forecast_predicts_constant_sales_for_any_history_length(days):
    history = [
        sale_on_day(day, buyer) for day in range(-days, 0) for buyer in range(20)
    ]
    headers_df = silver(SALES_HEADER, *history, sale_on_day(-300))
    forecast = forecast_store_sales(headers_df, APR).collect()
    assert [day.forecast_revenue for day in forecast] == pytest.approx(
        [200] * 28, rel=0.01
    )


def test_forecast_is_finite_when_history_has_only_returns():
    forecast = forecast_store_sales(
        silver(SALES_HEADER, sale_on_day(-3, total_amount=-5)), APR
    ).collect()
    assert len(forecast) == 28 and all(
        math.isfinite(day.forecast_revenue) for day in forecast
    )


def test_churn_scores_increase_with_inactivity_without_data_leakage():
    active_sales = [
        sale_on_day(day, buyer) for buyer in range(5) for day in range(-84, 0, 7)
    ]
    churned_sales = [sale_on_day(-60 - buyer, buyer) for buyer in range(5, 10)]
    future_sales = [sale_on_day(27, 0), sale_on_day(28, 1), sale_on_day(0, 99)]
    scored_df = predict_churn(
        silver(
            SALES_HEADER, *EDGE_CASE_SALES, *active_sales, *churned_sales, *future_sales
        ),
        APR,
    )
    customers = sorted(scored_df.collect())
    assert [customer.lapsed for customer in customers] == [False] + [True] * 9
    assert customers[0].lapse_score == pytest.approx(customers[1].lapse_score)
    assert [customer.lapse_score > 0.5 for customer in customers] == [False] * 5 + [
        True
    ] * 5


@pytest.mark.parametrize(
    ("days", "visits"), [(3, 3), (9, 9), (25, 1), (25, 25), (200, 80)]
)
def test_churn_scores_separate_churned_customers_for_any_history_length(days, visits):
    active_sales = [
        sale_on_day(day, buyer) for buyer in range(100) for day in range(-visits, 1)
    ]
    churned_sales = [sale_on_day(-days, buyer) for buyer in range(100, 200)]
    customers = sorted(
        predict_churn(
            silver(SALES_HEADER, *active_sales, *churned_sales), APR
        ).collect()
    )
    scores = [customer.lapse_score for customer in customers]
    assert max(scores[:100]) < min(scores[100:])
    assert sum((c.lapse_score - c.lapsed) ** 2 for c in customers) < 0.25 * len(
        customers
    )


def test_equivalent_customers_share_segment_in_small_dataset():
    rows = [("a", 1, 1, -5.0), ("b", 1, 1, 0.0), ("c", 1, 90, 1e9)]
    rfm_df = create_df(
        "name string, recency_days int, frequency long, monetary double", *rows
    )
    segments = dict(segment_customers(rfm_df).select("name", "segment").collect())
    assert segments["a"] == segments["b"] != segments["c"]


def test_recommend_returns_all_candidates_when_below_limit():
    purchase_pairs = ["a1", "a1", "b1", "b3", "c1", "c2", "c3"]
    purchases_df = create_df(
        "clean_customer_id string, clean_product_id string", *map(tuple, purchase_pairs)
    )
    assert row_multiset(recommend(purchases_df)) == row_multiset(
        [("a", 1, "3"), ("a", 2, "2"), ("b", 1, "2")]
    )


def test_recommend_does_not_broadcast_candidates_or_purchases():
    purchase_pairs = ["a1", "b1", "b3", "c2"]
    purchases_df = create_df(
        "clean_customer_id string, clean_product_id string", *map(tuple, purchase_pairs)
    )
    plan_lines = physical_plan(recommend(purchases_df)).splitlines()
    joins = [
        line
        for line in plan_lines
        if "Join" in line and ("place#" in line or "LeftAnti" in line)
    ]
    assert len(joins) == 2 and all("SortMergeJoin" in join for join in joins)
