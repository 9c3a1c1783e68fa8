from datetime import datetime

from tests.support import FEB, JAN, row_multiset, line_item, sale, silver, store
from tillhouse.entities import LINE_ITEMS, SALES_HEADER, STORES
from tillhouse.quality import sales


def test_reconciliation_assigns_first_matching_status():
    headers_df = silver(
        SALES_HEADER, *map(sale, ["agrees", "bare", "unpriced", "differs"])
    )
    lines_df = silver(
        LINE_ITEMS,
        line_item(1, transaction_id="agrees"),
        line_item(2, transaction_id="unpriced"),
        line_item(3, transaction_id="unpriced", price=None),
        line_item(4, transaction_id="differs", quantity=-1),
        line_item(5, transaction_id="stray", quantity=None),
        line_item(6, transaction_id=None),
    )
    assert row_multiset(
        sales.find_unreconciled_transactions(headers_df, lines_df)
    ) == row_multiset(
        [
            ("bare", "no_lines", 10, None, 0),
            ("unpriced", "unknown_amount", 10, 10, 2),
            ("differs", "mismatch", 10, -10, 1),
            ("stray", "no_header", None, None, 1),
        ]
    )


def test_sale_can_count_as_late_resent_and_stale():
    headers_df = silver(
        SALES_HEADER,
        sale("T1", JAN, transaction_timestamp=datetime(2025, 1, 2)),
        sale("T1", FEB, transaction_timestamp=datetime(2024, 12, 31)),
        sale("T2", FEB),
    )
    expected = [(JAN, 1, 0, 1, 0, 0, 0), (FEB, 2, 1, 0, 1, 1, 1)]
    assert row_multiset(sales.measure_delivery_timeliness(headers_df)) == row_multiset(
        expected
    )


def test_duplicate_sales_and_stores_overstate_revenue_through_join_fan_out():
    headers_df = silver(SALES_HEADER, sale("T1"), sale("T1", FEB))
    stores_df = silver(STORES, store("S1"), store("S1", FEB), store("S2"))
    assert row_multiset(
        sales.measure_overstated_sales(headers_df, stores_df)
    ) == row_multiset([("S1", 2, 40, 10, 30)])


def test_revenue_bridge_distinguishes_missing_from_overwritten_sales():
    merged_sale = sale("resent", FEB, total_amount=2)
    orphan_sale = sale("waiting", total_amount=4)
    other_sales = sale("resent", total_amount=1), sale("lost", total_amount=8)
    tables = ([merged_sale, orphan_sale, *other_sales], [orphan_sale], [merged_sale])
    bridge_df = sales.revenue_bridge(*(silver(SALES_HEADER, *rows) for rows in tables))
    assert row_multiset(bridge_df) == row_multiset([(None, 15, 4, 1, 2, 8)])
