"""Test reports on small inputs whose results can be verified by hand."""

from datetime import date, datetime

from tests.support import (
    FEB,
    MAR,
    row_multiset,
    customer,
    create_df,
    line_item,
    sale,
    silver,
)
from tillhouse.entities import CUSTOMERS, LINE_ITEMS, SALES_HEADER
from tillhouse.reports import baskets, customers, trends


def sale_on_date(month, day, amount, customer_id="C1"):
    values = {
        "transaction_timestamp": datetime(2025, month, day, 23),
        "total_amount": amount,
    }
    return sale(f"{customer_id} {month} {day}", MAR, customer_id=customer_id, **values)


def test_trend_windows_use_calendar_days_not_row_offsets():
    headers_df = silver(
        SALES_HEADER,
        sale_on_date(1, 25, 1),
        sale_on_date(1, 31, 20),
        sale_on_date(2, 1, 300),
    )
    assert row_multiset(
        trends.compute_store_trend(headers_df).drop("clean_store_id", "sales_date")
    ) == row_multiset([(1, 1, None, 1), (20, 21, None, 21), (300, 320, 1, 300)])


def test_promotion_date_range_is_inclusive_for_any_duration():
    headers_df = silver(
        SALES_HEADER,
        *(sale_on_date(1, day, 10**day) for day in range(1, 7)),
        sale("undated"),
    )
    promotions_df = create_df(
        "promotion_id string, start_date date, end_date date",
        ("short", date(2025, 1, 4), date(2025, 1, 5)),
        ("endless", date.min, date.max),
        ("backwards", MAR, FEB),
    )
    assert row_multiset(
        trends.compute_promotion_sales(promotions_df, headers_df)
    ) == row_multiset(
        [
            ("short", 2, 2, 110_000, 1_100),
            ("endless", date.max.toordinal(), 6, 1_111_110, 0),
        ]
    )


def test_tied_customers_get_equal_rfm_scores():
    amounts = {"C1": -5, "C2": 7, "C3": 7, "C4": 7, "C5": 100}
    headers_df = silver(
        SALES_HEADER,
        *(
            sale_on_date(2, 1, amount, customer_id)
            for customer_id, amount in amounts.items()
        ),
    )
    scores = row_multiset(
        customers.compute_rfm_scores(headers_df, MAR), "monetary", "m_score", "r_score"
    )
    assert scores == row_multiset([(-5, 1, 1), *[(7, 2, 1)] * 3, (100, 5, 1)])


def test_identity_clusters_link_accounts_transitively_by_valid_contacts_only():
    # All contact details are synthetic.
    accounts_df = silver(
        CUSTOMERS,
        customer("C3", email="x@shop.example"),
        customer("C2", email="X@shop.example", phone="555-0100"),
        customer("C4", email="n/a", phone="(555) 01 00"),
        customer("C5", email="n/a", phone="555"),
        customer("GUEST", email="x@shop.example"),
    )
    cluster_rows = [(f"00000{n}", "000002", 3) for n in (2, 3, 4)]
    assert row_multiset(customers.find_identity_clusters(accounts_df)) == row_multiset(
        [*cluster_rows, ("000005", "000005", 1)]
    )


def test_product_pairs_count_products_once_per_basket_and_exclude_returns():
    rows = [
        ("T1", "P1", 1),
        ("T1", "p1", 2),
        ("T1", "P2", 1),
        ("T2", "P3", 1),
        ("T2", "P2", -1),
    ]
    column_names = ("transaction_id", "product_id", "quantity")
    lines = (
        line_item(line_id, **dict(zip(column_names, row)))
        for line_id, row in enumerate(rows)
    )
    pairs_df = baskets.find_product_pairs(silver(LINE_ITEMS, *lines), min_baskets=1)
    assert row_multiset(pairs_df) == row_multiset([("000001", "000002", 1, 1, 1, 2.0)])
