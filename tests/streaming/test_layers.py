from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    APR,
    FEB,
    JAN,
    MAR,
    row_multiset,
    bronze,
    customer,
    append_to_silver,
    line_item,
    product,
    sale,
    store,
)
from tillhouse import MergeOptions
from tillhouse.entities import (
    CUSTOMERS,
    LINE_ITEMS,
    PRODUCTS,
    PROMOTIONS,
    SALES_HEADER,
    STORES,
)
from tillhouse.jobs.silver import build_initial_silver
from tillhouse.plans.dimensions import CUSTOMER, PRODUCT, PROMOTION
from tillhouse.plans.facts import HEADER_FACT, LINE_FACT, with_business_keys
from tillhouse.plans.ledgers import build_merge_history
from tillhouse.streaming.layers import refresh_gold, refresh_silver


def test_silver_refresh_processes_rows_exactly_once_after_crash(lake, crash_after):
    lake.bronze(STORES).append(
        bronze(STORES, store("S1"), store("S1"), store(None)), "january"
    )
    crash_after("silver/stores")
    with pytest.raises(StreamingQueryException, match="staged crash"):
        refresh_silver(lake, [STORES])
    lake.bronze(STORES).append(bronze(STORES, store("S1", FEB)), "february")
    refresh_silver(lake, [STORES])
    assert row_multiset(lake.silver(STORES).read(), "load_date") == row_multiset(
        zip([JAN, FEB])
    )
    assert row_multiset(lake.rejected_rows().read(), "reason") == row_multiset(
        zip(["superseded", "missing_id"])
    )


def test_refresh_without_new_rows_is_noop(lake):
    lake.bronze(STORES).append(bronze(STORES), "no rows")
    refresh_silver(lake)
    refresh_gold(lake)
    assert [table.path for table in lake.tables() if table.version()] == [
        lake.bronze(STORES).path
    ]


def test_bronze_compaction_does_not_reprocess_rows(lake):
    for i in range(2):
        lake.bronze(STORES).append(bronze(STORES, store(f"S{i}")), f"load-{i}")
    lake.bronze(STORES).compact(min_parts=2)
    refresh_silver(lake, [STORES])
    assert row_multiset(
        lake.silver(STORES).read(), "store_id", "bronze_rows"
    ) == row_multiset([("S0", 1), ("S1", 1)])


def test_previously_run_merge_job_picks_up_initial_silver_build(lake):
    refresh_gold(lake, [PROMOTION])
    build_initial_silver(
        lake, PROMOTIONS, bronze(PROMOTIONS, {"raw": '{"promotion_id": "A"}'})
    )
    refresh_gold(lake, [PROMOTION])
    assert row_multiset(lake.gold(PROMOTION).read(), "promotion_id") == row_multiset(
        [("A",)]
    )


def test_surrogate_keys_are_stable_across_updates(lake):
    key_mappings = []
    for load_date, raw_ids in ((JAN, ["P1", "P2"]), (FEB, ["P-2", "P3"])):
        append_to_silver(
            lake, PRODUCTS, *(product(raw_id, load_date) for raw_id in raw_ids)
        )
        refresh_gold(lake, [PRODUCT])
        key_mappings.append(
            dict(lake.gold(PRODUCT).read().select("product_sk", "product_id").collect())
        )
    assert key_mappings[0].items() < key_mappings[1].items() and sorted(
        key_mappings[1].values()
    ) == ["P1", "P2", "P3"]


def test_same_day_runs_are_merged_in_order(lake):
    for city in ("Zagreb", "Aarau"):
        append_to_silver(lake, CUSTOMERS, customer("C1", city=city))
    refresh_gold(lake, [CUSTOMER])
    versions = row_multiset(lake.gold(CUSTOMER).read(), "city", "end_date")
    assert versions == row_multiset([("Zagreb", JAN), ("Aarau", None)])


def test_merge_recovers_from_crash_after_each_write(lake, crash_after):
    append_to_silver(lake, PRODUCTS, product("P1"))
    append_to_silver(
        lake,
        LINE_ITEMS,
        line_item(1),
        line_item(1, FEB, quantity=5),
        line_item(2, product_id="P2"),
    )
    for table_name in (PRODUCT.name, "orphan_line_items", LINE_FACT.name, "merge_log"):
        crash_after(table_name)
        with pytest.raises(StreamingQueryException, match="staged crash"):
            refresh_gold(lake, [LINE_FACT])
    refresh_gold(lake, [LINE_FACT])
    assert row_multiset(
        lake.gold(LINE_FACT).read(), "line_item_id", "quantity"
    ) == row_multiset([(1, 5)])
    assert row_multiset(lake.orphans(LINE_FACT).read(), "line_item_id") == row_multiset(
        [(2,)]
    )
    assert row_multiset(build_merge_history(lake.merge_log().read())) == row_multiset(
        [
            (PRODUCT.name, JAN, 1, 1, 0, 1),
            (LINE_FACT.name, JAN, 2, 1, 0, 1),
            (LINE_FACT.name, FEB, 1, 0, 1, 1),
        ]
    )


def test_fact_arriving_before_same_day_dimension_is_not_lost(lake):
    append_to_silver(lake, LINE_ITEMS, line_item(1, JAN), line_item(2, FEB))
    refresh_gold(lake, [LINE_FACT])
    append_to_silver(lake, PRODUCTS, product("P1", FEB))
    refresh_gold(lake, [LINE_FACT])
    assert row_multiset(lake.gold(LINE_FACT).read(), "line_item_id") == row_multiset(
        [(2,)]
    )
    assert row_multiset(lake.orphans(LINE_FACT).read(), "line_item_id") == row_multiset(
        [(1,)]
    )


def test_replayed_orphan_uses_dimension_version_as_of_resolution_date(
    lake, crash_after
):
    lake = replace(lake, merging=MergeOptions(replay_orphans=True))
    append_to_silver(lake, CUSTOMERS, customer("C1"))
    append_to_silver(lake, STORES, store("S1"))
    early_sales = [
        sale(transaction_id, store_id="S2") for transaction_id in ("waits", "overtaken")
    ]
    append_to_silver(
        lake,
        SALES_HEADER,
        *early_sales,
        sale("overtaken", FEB),
        sale("hopeless", store_id=None),
    )
    refresh_gold(lake, [HEADER_FACT])

    append_to_silver(
        lake, CUSTOMERS, customer("C1", FEB, city="A"), customer("C1", APR, city="B")
    )
    append_to_silver(lake, STORES, store("S2", MAR))
    crash_after(HEADER_FACT.name)
    with pytest.raises(StreamingQueryException, match="staged crash"):
        refresh_gold(lake, [HEADER_FACT])
    refresh_gold(lake, [HEADER_FACT])

    fact_df = lake.gold(HEADER_FACT).read()
    dimensions = lake.dimensions_of(HEADER_FACT)
    columns = ["transaction_id", "clean_store_id", "customer_start_date", "merged_on"]
    assert row_multiset(
        with_business_keys(HEADER_FACT, fact_df, dimensions), *columns
    ) == row_multiset([("waits", "0002", FEB, MAR), ("overtaken", "0001", JAN, FEB)])
    assert row_multiset(
        lake.orphans(HEADER_FACT).read(), "transaction_id"
    ) == row_multiset([("hopeless",)])
