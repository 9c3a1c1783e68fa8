from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import (
    FEB,
    bronze,
    customer,
    line_item,
    physical_plan,
    product,
    sale,
    store,
)
from tillhouse.entities import CUSTOMERS, LINE_ITEMS, PRODUCTS, SALES_HEADER, STORES
from tillhouse.jobs.gold import read_star
from tillhouse.plans.detail import sales_detail
from tillhouse.plans.facts import FACTS
from tillhouse.streaming.layers import refresh_gold, refresh_silver

RECORDS = {
    CUSTOMERS: [customer("C1", city="Oslo"), customer("C1", FEB, city="Rome")],
    STORES: [store("S1", store_name="Old"), store("S1", FEB, store_name="New")],
    PRODUCTS: [product("P1")],
    SALES_HEADER: [
        sale("T1", transaction_timestamp=datetime(2025, 1, 31, 23)),
        sale("T2", FEB, transaction_timestamp=datetime(2025, 2, 1)),
        sale("without lines"),
    ],
    LINE_ITEMS: [
        line_item(1),
        line_item(1, FEB, quantity=3),
        line_item(2, FEB, transaction_id="T2", source_file="bad"),
        line_item(3, transaction_id="without header", price=None),
        line_item(4, transaction_id=None),
    ],
}


@pytest.fixture(autouse=True)
def filled(lake):
    for entity, rows in RECORDS.items():
        lake.bronze(entity).append(bronze(entity, *rows), "history")
    refresh_silver(lake, list(RECORDS))
    refresh_gold(lake, FACTS)


def test_dimensions_are_broadcast_joined_after_final_shuffle(lake):
    plan = physical_plan(sales_detail(read_star(lake, FACTS)))
    post_shuffle_plan, shuffle, _ = plan.partition(
        "Exchange hashpartitioning(sales_month"
    )
    assert shuffle and post_shuffle_plan.count("BroadcastHashJoin") == 3
