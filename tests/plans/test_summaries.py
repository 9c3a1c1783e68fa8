from datetime import date, datetime

import pytest

from tests.support import (
    FEB,
    row_multiset,
    customer,
    create_df,
    line_item,
    physical_plan,
    product,
    sale,
    silver,
    store,
)
from tillhouse.entities import CUSTOMERS, LINE_ITEMS, PRODUCTS, SALES_HEADER, STORES
from tillhouse.plans import summaries


@pytest.fixture
def headers():
    end_of_day = datetime(2025, 1, 5, 23, 59)
    versions = sale("T1", transaction_timestamp=end_of_day), sale(
        "T1", FEB, total_amount=-4
    )
    return silver(
        SALES_HEADER, *versions, sale("T2", store_id="S-1", total_amount=None)
    )


def test_total_sales_sums_all_deliveries_but_counts_distinct_transactions(headers):
    totals_df = summaries.total_sales(headers)
    assert row_multiset(totals_df) == row_multiset([(6, 2)])
    assert row_multiset(summaries.avg_order_value(totals_df)) == row_multiset([(3,)])


def test_avg_order_value_is_null_for_empty_input():
    totals_df = summaries.total_sales(silver(SALES_HEADER))
    assert row_multiset(totals_df) == row_multiset([(None, 0)])
    assert row_multiset(summaries.avg_order_value(totals_df)) == row_multiset([(None,)])


def test_sales_by_store_join_fans_out_on_duplicate_raw_store_ids(headers):
    stores_df = silver(
        STORES, store("S1", store_name="Mall"), store("S1", FEB, store_name="Mall")
    )
    assert row_multiset(summaries.sales_by_store(headers, stores_df)) == row_multiset(
        [("S1", "Mall", 12)]
    )


def test_daily_sales_are_sorted_by_date_with_nulls_last(headers):
    daily_df = summaries.DAILY_SALES.in_order(summaries.daily_sales(headers))
    assert daily_df.collect() == [(date(2025, 1, 5), 10), (None, -4)]


def test_top_products_groups_by_name_and_sorts_null_revenue_first():
    lines = (
        line_item(1),
        line_item(2, product_id="P2", quantity=2),
        line_item(3, product_id="P3", price=None),
    )
    names = {"P1": "Tea", "P2": "Tea", "P3": None}
    products_df = silver(
        PRODUCTS,
        *(product(raw_id, product_name=name) for raw_id, name in names.items()),
    )
    top_products_df = summaries.top_products(silver(LINE_ITEMS, *lines), products_df)
    assert summaries.TOP_PRODUCTS.in_order(top_products_df).collect() == [
        (None, 1, None),
        ("Tea", 3, 30),
    ]


def test_rank_top_products_breaks_ties_by_name():
    rows = (None, 1, 5), ("b", 1, 5), ("B", 1, 5), ("low", 1, -1), ("none", 1, None)
    ranked_df = summaries.rank_top_products(
        create_df(summaries.TOP_PRODUCTS.schema, *rows), k=3
    )
    assert row_multiset(ranked_df, "sales_rank", "product_name") == row_multiset(
        [(1, "B"), (2, "b"), (3, None)]
    )


def test_null_and_empty_tiers_are_separate_segments():
    tiers = ["gold", " GOLD", " ", None]
    customers_df = silver(
        CUSTOMERS, *(customer(f"C{n}", loyalty_tier=t) for n, t in enumerate(tiers))
    )
    assert row_multiset(summaries.customer_segment(customers_df)) == row_multiset(
        [("GOLD", 2), ("", 1), (None, 1)]
    )


def test_summary_scan_prunes_unused_columns(lake, headers):
    plan = physical_plan(
        summaries.total_sales(lake.silver(SALES_HEADER).append(headers, "rows"))
    )
    assert (
        "ReadSchema: struct<transaction_id:string,total_amount:decimal(12,2)>" in plan
    )
