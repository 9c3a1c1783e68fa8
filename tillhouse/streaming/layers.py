"""Incremental jobs for each layer: landing to bronze, bronze to silver, and silver to gold.

Each job runs at the trigger interval ``every`` until stopped or, if no interval is given, until it
has processed all available data. The ``start_`` functions return a running query; the ``refresh_``
functions run a whole layer and block until it finishes.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import ENTITIES, Entity
from tillhouse.jobs.bronze import load_lines
from tillhouse.jobs.gold import (
    run_in_dependency_order,
    merge_and_log,
    retry_orphans,
    with_dimensions,
)
from tillhouse.jobs.silver import clean_batches
from tillhouse.jobs.summaries import rebuild_summaries
from tillhouse.lakehouse import GOLD_TABLES, GoldTable, Lakehouse
from tillhouse.plans.facts import Fact
from tillhouse.sources.landing import LandingZone
from tillhouse.streaming.feeds import (
    Feed,
    await_all,
    bronze_feed,
    dimension_feed,
    union_entity_streams,
    silver_feed,
)


def start_loading(
    lake: Lakehouse, zone: LandingZone, entity: Entity, every: str | None = None
) -> StreamingQuery:
    """Ingest the entity's landing files into bronze, loading each path only once."""
    lines = zone.stream(lake.spark, entity)
    feed = Feed(lake, f"bronze/{entity.name}", lines, skips_withdrawn=False)
    return feed.start(partial(load_lines, lake, zone, entity), every)


def start_cleaning(
    lake: Lakehouse, entity: Entity, every: str | None = None
) -> StreamingQuery:
    """Clean the entity's new bronze rows into silver, starting with the existing backlog."""
    return bronze_feed(lake, entity).start(partial(clean_batches, lake, entity), every)


def start_merging(
    lake: Lakehouse, tables: Sequence[GoldTable] = GOLD_TABLES, every: str | None = None
) -> StreamingQuery:
    """Run the gold DAG whenever one of its silver source tables has new rows.

    This query only triggers the DAG. Each merge tracks its input with its own checkpoint.
    """
    source_entities = [table.entity for table in with_dimensions(tables)]
    consumer_suffix = (
        "all"
        if len(source_entities) == len(ENTITIES)
        else "+".join(e.name for e in source_entities)
    )
    consumer = f"gold_graph/{consumer_suffix}"
    silver_changes = union_entity_streams(
        lambda entity: lake.silver(entity).changes(), source_entities
    )
    feed = Feed(lake, consumer, silver_changes)
    return feed.start(lambda batch_df, run_no: _run_gold_graph(lake, tables), every)


def refresh_bronze(
    lake: Lakehouse,
    zone: LandingZone,
    entities: Sequence[Entity] = ENTITIES,
    every: str | None = None,
) -> None:
    """Load all files that have landed since the last run."""
    await_all([start_loading(lake, zone, entity, every) for entity in entities])


def refresh_silver(
    lake: Lakehouse, entities: Sequence[Entity] = ENTITIES, every: str | None = None
) -> None:
    """Clean all bronze rows ingested since the last run."""
    await_all([start_cleaning(lake, entity, every) for entity in entities])


def refresh_gold(
    lake: Lakehouse, tables: Sequence[GoldTable] = GOLD_TABLES, every: str | None = None
) -> None:
    """Merge new silver rows into gold, dimensions before facts. Skip tables with no new rows."""
    if every:
        await_all([start_merging(lake, tables, every)])
    else:
        _run_gold_graph(lake, tables)


def refresh_all_layers(lake: Lakehouse, zone: LandingZone) -> None:
    """Process all new data from landing through to the summaries. Rerun to resume if interrupted."""
    lake.create()
    refresh_bronze(lake, zone)
    refresh_silver(lake)
    refresh_gold(lake)
    rebuild_summaries(lake)


def _run_gold_graph(lake: Lakehouse, tables: Sequence[GoldTable]) -> None:
    def merge_table(table: GoldTable) -> None:
        if isinstance(table, Fact) and lake.orphans(table).version():
            dimension_feed(lake, table).start(
                partial(_retry_orphans, lake, table)
            ).awaitTermination()
        silver_feed(lake, table).start(
            partial(merge_and_log, lake, table)
        ).awaitTermination()

    run_in_dependency_order(lake.spark, tables, merge_table)


def _retry_orphans(
    lake: Lakehouse, fact: Fact, new_rows: DataFrame, run_no: int
) -> None:
    """Retry orphaned sales after new dimension rows arrive.

    Without replay, a dimension row can only resolve sales on or after its ``known_from`` date.
    """
    if lake.merging.replay_orphans:
        retry_orphans(lake, fact)
    else:
        retry_orphans(lake, fact, since=new_rows.agg(F.min("known_from")).first()[0])
