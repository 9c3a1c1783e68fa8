"""Test that gold tables are the same regardless of batch boundaries or interrupted runs."""

import time
from dataclasses import replace
from functools import partialmethod

import pytest
from pyspark.sql.functions import col

from tests.queries.messy_history import LOAD_DATES, MessyHistory
from tests.queries.runs import assert_same_rows, connect
from tillhouse import MergeOptions
from tillhouse.entities import CUSTOMERS, LINE_ITEMS, PRODUCTS, SALES_HEADER, STORES
from tillhouse.jobs.bronze import import_history
from tillhouse.operators import lookup
from tillhouse.plans.facts import HEADER_FACT, LINE_FACT, with_business_keys
from tillhouse.queries import quality
from tillhouse.queries.statements import build_statement
from tillhouse.sources import tables
from tillhouse.sources.history import History
from tillhouse.streaming.layers import refresh_gold, refresh_silver
from tillhouse.streaming.service import Service


@pytest.fixture
def folder(tmp_path_factory):
    return MessyHistory(seed=3).write(tmp_path_factory.mktemp("history"))


def fact_rows(lake, fact, *columns):
    fact_df = with_business_keys(fact, lake.gold(fact).read(), lake.dimensions_of(fact))
    return fact_df.select(fact.key, "load_date", *columns).toArrow()


def test_incremental_loads_match_duckdb_on_large_table_code_paths(
    spark, lake, folder, monkeypatch
):
    monkeypatch.setattr(tables.Table, "compact", partialmethod(tables.Table.compact, 3))
    monkeypatch.setattr(tables, "SMALL_BYTES", 0)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 2)
    history = History(spark, str(folder))
    entities = [CUSTOMERS, STORES, SALES_HEADER]
    for load_date in LOAD_DATES:
        for entity in entities:
            batch_df = history.bronze(entity).filter(col("load_date") == load_date)
            lake.bronze(entity).append(batch_df, str(load_date))
        refresh_silver(replace(lake, keep_rejected=False), entities)
        refresh_gold(lake, [HEADER_FACT])

    conn = connect(folder)
    merged = fact_rows(
        lake, HEADER_FACT, "customer_start_date", "clean_store_id", "source_file"
    )
    assert_same_rows(merged, conn.sql(build_statement("merged_headers")))
    bridge = quality.revenue_bridge(spark, lake.root).toArrow()
    assert_same_rows(bridge, conn.sql(build_statement("revenue_bridge")))


def test_interrupted_service_resumes_after_restart(spark, lake, zone, folder):
    lake = replace(lake, merging=MergeOptions(replay_orphans=True))
    import_history(lake, History(spark, str(folder)), [LINE_ITEMS, PRODUCTS])
    deadline = time.monotonic() + 120
    with Service(lake, zone, every="1 second"):
        while not lake.silver(LINE_ITEMS).version() and time.monotonic() < deadline:
            time.sleep(0.1)
    with Service(lake, zone, every="1 second") as service:
        service.settle()

    merged = fact_rows(lake, LINE_FACT, "clean_product_id", "quantity", "merged_on")
    assert_same_rows(merged, connect(folder).sql(build_statement("orphan_line_replay")))
    silver_df, rejected_df = (
        table.read() for table in (lake.silver(LINE_ITEMS), lake.rejected_rows())
    )
    processed_count = (
        silver_df.count() + rejected_df.filter("entity = 'line_items'").count()
    )
    assert processed_count == lake.bronze(LINE_ITEMS).read().count()
