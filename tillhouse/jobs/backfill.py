"""Rebuild silver, gold and the summary tables from the full bronze history."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillhouse.entities import ENTITIES, Entity
from tillhouse.jobs.gold import run_in_dependency_order
from tillhouse.jobs.summaries import rebuild_summaries
from tillhouse.lakehouse import GOLD_TABLES, GoldTable, Lakehouse
from tillhouse.operators.frames import union_by_name
from tillhouse.plans import facts, ledgers, silver
from tillhouse.plans.dimensions import Dimension, build_dimension
from tillhouse.session import run_concurrently
from tillhouse.sources.history import get_load_dates
from tillhouse.streaming.feeds import skip_backlog


def backfill(
    lake: Lakehouse, read_bronze: Callable[[Entity], DataFrame] | None = None
) -> None:
    """Overwrite all tables downstream of bronze in one batch, from bronze or ``read_bronze``.

    All rows are assigned the latest load date, so IDs are deduplicated across the full history and
    each customer gets one version. Incremental jobs then resume with newer rows only; neither they
    nor the loaders may run during the backfill. Rerun the backfill if it fails.
    """
    lake.create()
    skip_backlog(lake)
    bronze_dfs = {
        e: read_bronze(e) if read_bronze else lake.bronze(e).read() for e in ENTITIES
    }
    latest_load_date = max(get_load_dates(*bronze_dfs.values()), default=None)
    load_date_override = {"load_date": lit(latest_load_date).cast("date")}
    batch_dfs = {
        entity: df.withColumns(load_date_override) for entity, df in bronze_dfs.items()
    }

    def rebuild_silver(entity: Entity) -> None:
        lake.silver(entity).replace(
            silver.clean(entity, batch_dfs[entity], lake.cleaning)
        )

    def get_rejected(entity: Entity) -> DataFrame:
        return silver.get_rejected_rows(
            entity, batch_dfs[entity], lake.silver(entity).read(), lake.cleaning
        )

    run_concurrently(lake.spark, rebuild_silver, ENTITIES)
    if lake.keep_rejected:
        lake.rejected_rows().replace(
            union_by_name(run_concurrently(lake.spark, get_rejected, ENTITIES))
        )

    merge_log_dfs: list[DataFrame] = []

    def rebuild_gold() -> None:
        run_in_dependency_order(
            lake.spark,
            GOLD_TABLES,
            lambda t: merge_log_dfs.append(_backfill_table(lake, t, latest_load_date)),
        )
        lake.merge_log().replace(union_by_name(merge_log_dfs))

    run_concurrently(
        lake.spark, lambda step: step(), [rebuild_gold, lambda: rebuild_summaries(lake)]
    )


def _backfill_table(
    lake: Lakehouse, table: GoldTable, load_date: date | None
) -> DataFrame:
    """Rebuild a gold table from all of its silver rows and return its merge log entries."""
    silver_df = lake.silver(table.entity).read()
    target_table = lake.gold(table)
    if isinstance(table, Dimension):
        gold_df = target_table.replace(build_dimension(table, silver_df, lake.merging))
    else:
        keyed_df = facts.with_keys(table, silver_df, lake.dimensions_of(table))
        if lake.keep_rejected:
            lake.orphans(table).replace(facts.get_orphan_rows(table, keyed_df))
        gold_df = target_table.replace(facts.build_single_batch_fact(table, keyed_df))
    return ledgers.build_merge_log_entries(table, silver_df, gold_df, load_date)
