"""Merge silver data into the gold dimension and fact tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.lakehouse import GOLD_TABLES, GoldTable, Lakehouse
from tillhouse.operators.lookup import Lookup
from tillhouse.plans import facts, ledgers
from tillhouse.plans.dimensions import Dimension, compute_dimension_changes
from tillhouse.plans.facts import Fact
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.history import get_load_dates


class MergeResult(NamedTuple):
    """The rows upserted by a merge and, for a fact table, the orphan rows left unmerged."""

    changes: DataFrame
    orphans: DataFrame | None = None


def with_dimensions(tables: Sequence[GoldTable]) -> list[GoldTable]:
    """Return ``tables`` plus the dimensions their facts reference, dimensions first."""
    return [
        table
        for table in GOLD_TABLES
        if table in {*tables, *_required_dimensions(tables)}
    ]


def read_star(
    lake: Lakehouse, tables: Sequence[GoldTable]
) -> dict[GoldTable, DataFrame]:
    """Read the given gold tables and the dimensions they reference."""
    return {table: lake.gold(table).read() for table in with_dimensions(tables)}


def run_in_dependency_order(
    spark: SparkSession,
    tables: Sequence[GoldTable],
    step: Callable[[GoldTable], object],
) -> None:
    """Run ``step`` on all tables concurrently, starting each fact after its dimensions finish."""

    def run_with_dependencies(table: GoldTable) -> None:
        if isinstance(table, Fact):
            run_concurrently(spark, step, table.dimensions)
        step(table)

    run_concurrently(
        spark,
        run_with_dependencies,
        (table for table in tables if table not in _required_dimensions(tables)),
    )


def merge_batches(
    lake: Lakehouse, table: GoldTable, silver: DataFrame, run_no: int
) -> MergeResult:
    """Merge new silver batches, oldest first, into a gold table."""
    target, label = lake.gold(table), f"run-{run_no}"
    if isinstance(table, Dimension):
        changes = compute_dimension_changes(table, target.read(), silver, lake.merging)
        return MergeResult(target.upsert(changes, label))

    keyed_sales = _looked_up(lake, table, silver)
    orphans = facts.get_orphan_rows(table, keyed_sales)
    # Write orphans first: if dimension rows arrive before a retry, a sale ends up in both tables
    # instead of being lost.
    if lake.keep_rejected:
        orphans = lake.orphans(table).append(orphans, label)
    changes = facts.compute_fact_changes(
        table, target.read_around(silver.select(table.key)), keyed_sales
    )
    return MergeResult(target.upsert(changes, label), orphans)


def merge_and_log(
    lake: Lakehouse, table: GoldTable, silver: DataFrame, run_no: int
) -> None:
    """Merge new silver batches into a gold table and append the row counts to the merge log."""
    result = merge_batches(lake, table, silver, run_no)
    load_dates = get_load_dates(silver)
    if len(load_dates) == 1:
        entries = ledgers.build_merge_log_entries(
            table, silver, result.changes, *load_dates
        )
    else:
        entries = ledgers.build_backlog_log_entries(table, silver, *result)
    lake.merge_log().append(entries, f"{table.name}-{run_no}")


def retry_orphans(lake: Lakehouse, fact: Fact, since: date | None = None) -> None:
    """Merge orphan sales whose dimension rows have arrived and delete them from the orphan table.

    Unless ``replay_orphans`` is enabled, a sale only matches late-arriving dimension rows with the
    same or an earlier load date. Sales loaded before ``since`` are skipped. A retried row never
    overwrites a newer version, so rerunning after a failure is idempotent.
    """
    target = lake.gold(fact)
    orphan_table = lake.orphans(fact)
    inputs = [orphan_table, *map(lake.gold, fact.dimensions)]
    label = "retry-" + "-".join(str(table.version()) for table in inputs)
    candidates = orphan_table.read().dropna(
        subset=[d.business_key for d in fact.dimensions]
    )
    if since:
        candidates = candidates.filter(col("load_date") >= since)
    with cached(
        _looked_up(lake, fact, candidates).filter(~facts.is_orphan(fact))
    ) as resolved:
        if not resolved.isEmpty():
            existing = target.read_around(resolved.select(fact.key))
            changes = target.upsert(
                facts.compute_fact_changes(fact, existing, resolved, only_newer=True),
                label,
            )
            lake.merge_log().append(
                ledgers.build_retry_log_entries(fact, changes), f"{fact.name}-{label}"
            )
            orphan_table.delete_matching(
                Lookup(resolved.select(fact.key, "load_date", "run_no"))
            )
    orphan_table.compact()


def reprocess_fact_ids(lake: Lakehouse, fact: Fact, ids: DataFrame) -> None:
    """Rebuild the fact and orphan rows for the given ``ids`` from the silver table."""
    id_lookup = Lookup(ids)
    with cached(
        _looked_up(lake, fact, id_lookup.matching(lake.silver(fact.entity).read()))
    ) as keyed_sales:
        lake.gold(fact).delete_matching(id_lookup, facts.build_fact(fact, keyed_sales))
        if lake.keep_rejected:
            lake.orphans(fact).delete_matching(
                id_lookup, facts.get_orphan_rows(fact, keyed_sales)
            )


def _looked_up(lake: Lakehouse, fact: Fact, sales: DataFrame) -> DataFrame:
    resolve_keys = (
        facts.with_awaited_keys if lake.merging.replay_orphans else facts.with_keys
    )
    return resolve_keys(fact, sales, lake.dimensions_of(fact))


def _required_dimensions(tables: Sequence[GoldTable]) -> set[Dimension]:
    return {d for table in tables if isinstance(table, Fact) for d in table.dimensions}
