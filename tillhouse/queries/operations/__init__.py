"""Queries that run the lakehouse end to end and roll back bad source files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    LINE_ITEMS,
    PRODUCTS,
    SALES_HEADER,
    STORES,
    Entity,
)
from tillhouse.functions.sales import line_amount
from tillhouse.jobs.backfill import backfill
from tillhouse.jobs.bronze import import_history
from tillhouse.jobs.gold import run_in_dependency_order, merge_batches, read_star
from tillhouse.jobs.priming import prime
from tillhouse.jobs.silver import clean_batches, compact_latest
from tillhouse.lakehouse import GoldTable, Lakehouse
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.merge import diff_snapshots
from tillhouse.plans.detail import build_fact_records, build_offer_records
from tillhouse.plans.dimensions import DOCUMENT_DIMENSIONS
from tillhouse.plans.facts import FACTS, HEADER_FACT, Fact, with_business_keys
from tillhouse.plans.ledgers import summarize_restatements
from tillhouse.plans.silver import clean_latest
from tillhouse.plans.summaries import DAILY_SALES
from tillhouse.queries.replay import Replay
from tillhouse.schemas import MONEY
from tillhouse.session import run_concurrently
from tillhouse.sources.history import get_last_load_date, get_load_dates
from tillhouse.streaming.feeds import await_all
from tillhouse.streaming.layers import (
    refresh_all_layers,
    refresh_bronze,
    refresh_gold,
    refresh_silver,
)
from tillhouse.streaming.service import Service

# All files are available up front in a replay, so there is no need for a one-minute trigger.
REPLAY_INTERVAL = "1 second"


def arrival_day_processing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return both fact tables after a backfill followed by two days of scheduled runs.

    The oldest pending files are delayed until the second day, so they arrive out of order. All
    files keep their original modification times but use their arrival date as the load date.
    """
    replay = Replay(spark, sf_dir)
    lake = replay.new_lakehouse()
    zone = replay.new_zone()
    archive = replay.landing_lines()
    import_history(lake, replay)
    backfill(lake)
    tables = [archive, *map(replay.bronze, ENTITIES)]
    last_load_date = get_last_load_date(
        union_by_name(df.select("load_date") for df in tables)
    )
    is_delayed = col("load_date").isin(get_load_dates(archive)[:1])
    for day_offset, arrival_filter in enumerate([~is_delayed, is_delayed], start=1):
        zone.restore(archive.filter(arrival_filter))
        refresh_bronze(
            lake, replace(zone, run_date=last_load_date + timedelta(day_offset))
        )
        refresh_silver(lake)
        refresh_gold(lake)
    return build_fact_records(read_star(lake, FACTS))


def first_build_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the promotion and loyalty dimensions with an initial load and an incremental update.

    The initial load covers every batch except the last, which the update then merges.
    """
    replay = Replay(spark, sf_dir)
    lake, last_batches = replay.new_lakehouse(), {}
    for entity in (dimension.entity for dimension in DOCUMENT_DIMENSIONS):
        documents = replay.bronze(entity)
        is_last_batch = col("load_date") == get_last_load_date(documents)
        lake.bronze(entity).append(documents.filter(~is_last_batch), "history")
        last_batches[entity] = documents.filter(is_last_batch)
    prime(lake)
    for entity, batch in last_batches.items():
        lake.bronze(entity).append(batch, "last-batch")
    refresh_silver(lake, list(last_batches))
    refresh_gold(lake, DOCUMENT_DIMENSIONS)
    return build_offer_records(read_star(lake, DOCUMENT_DIMENSIONS))


def sales_line_snapshot_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the line item inserts, updates and deletes caused by the last batch and rollbacks."""
    replay = Replay(spark, sf_dir)
    lines = replay.bronze(LINE_ITEMS)
    rollback_files = Lookup(replay.rollback_requests().select("source_file"))
    return diff_snapshots(
        old=clean_latest(
            LINE_ITEMS, lines.filter(col("load_date") < get_last_load_date(lines))
        ),
        new=rollback_files.not_matching(clean_latest(LINE_ITEMS, lines)),
        key="line_item_id",
        compared=["transaction_id", "clean_product_id", "quantity", "price"],
    )


def _build_rollback_lakehouse(
    replay: Replay, entities: Sequence[Entity], facts: Sequence[Fact]
) -> Lakehouse:
    """Build the bronze, silver and gold tables to run a rollback against."""
    lake = replay.new_lakehouse(keep_rejected=False)

    def load_entity(entity: Entity) -> None:
        import_history(lake, replay, [entity])
        clean_batches(lake, entity, lake.bronze(entity).read(), run_no=0)

    def merge_table(table: GoldTable) -> None:
        merge_batches(lake, table, lake.silver(table.entity).read(), run_no=0)

    run_concurrently(replay.spark, load_entity, entities)
    run_in_dependency_order(replay.spark, facts, merge_table)
    return lake
