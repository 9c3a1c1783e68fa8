"""Test reports and checks on a synthetic retail dataset small enough to verify by hand."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    arrow_table,
    row_multiset,
    customer,
    line_item,
    product,
    sale,
    store,
)
from tillhouse import MergeOptions
from tillhouse.entities import ENTITIES
from tillhouse.plans.facts import HEADER_FACT
from tillhouse.queries.replay import Replay

IN_JANUARY = {"transaction_timestamp": datetime(2025, 1, 10)}
SHOP_RECORDS = {
    "customers": [
        customer("C1", city="Oslo", loyalty_tier="gold"),
        customer("C1", FEB, city="Rome", loyalty_tier="silver"),
        customer("C2"),
        customer("C-2"),
        customer("C9", APR),
    ],
    "stores": [
        store("S1", store_name="Old", state="A", region="N"),
        store("S1", FEB, store_name="New", state="A", region="N"),
        store("S2", store_name="Two", state="B", region="N"),
    ],
    "products": [
        product("P1", product_name="Tea", category="Drink"),
        product("P1", FEB, product_name="Chai", category="Drink"),
        product("P2", product_name="Jam", category="Food"),
    ],
    "sales_header": [
        sale("T1", FEB, **IN_JANUARY),
        sale("T1", MAR, **IN_JANUARY, total_amount=12, source_file="b"),
        sale("T2", FEB, **IN_JANUARY, total_amount=5, customer_id="C2", store_id="S2"),
        sale("T3", MAR, transaction_timestamp=datetime(2025, 2, 5), total_amount=7),
        sale("T4", MAR, **IN_JANUARY, total_amount=100, customer_id="C9"),
        sale(None, FEB),
    ],
    "line_items": [
        line_item(1, FEB),
        line_item(1, MAR, price=12),
        line_item(2, FEB, transaction_id="T2", product_id="P2", price=5),
        line_item(3, MAR, transaction_id="T3", product_id="P2", quantity=7, price=1),
    ],
    "promotions": [
        {"raw": '{"promotion_id": 1, "promo_name": null, "end_date": "", "x": []}'}
    ],
    "loyalty_rules": [],
}


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    history_dir = tmp_path_factory.mktemp("shop")
    for entity in ENTITIES:
        rows = (
            {"source_file": "a", "load_date": JAN} | row
            for row in SHOP_RECORDS[entity.name]
        )
        table = arrow_table(entity.bronze_schema, rows)
        pq.write_table(table, history_dir / f"bronze_{entity.name}.parquet")
    return history_dir


def test_replayed_sale_passes_through_orphan_table(spark, history):
    replay = Replay(spark, str(history))
    lake = replay.merged(HEADER_FACT, merging=MergeOptions(replay_orphans=True))
    orphan_table = lake.orphans(HEADER_FACT)
    orphan_history_df = spark.read.parquet(
        f"{orphan_table.path}/appended", recursiveFileLookup=True
    )
    replayed_df = lake.gold(HEADER_FACT).read().filter("merged_on > load_date")
    assert (
        row_multiset(replayed_df, "transaction_id")
        == row_multiset(orphan_history_df, "transaction_id")
        == row_multiset([("T4",)])
    )
    assert orphan_table.read().isEmpty()
