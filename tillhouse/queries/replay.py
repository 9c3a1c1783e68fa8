"""Replay an exported history through the pipeline."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.entities import Entity
from tillhouse.jobs.gold import (
    run_in_dependency_order,
    merge_batches,
    retry_orphans,
    with_dimensions,
)
from tillhouse.lakehouse import GoldTable, Lakehouse
from tillhouse.plans.dimensions import (
    DEFAULT_MERGE_OPTIONS,
    Dimension,
    MergeOptions,
    build_dimension,
)
from tillhouse.plans.facts import Fact, build_fact, get_orphan_rows, with_keys
from tillhouse.plans.silver import clean, clean_latest
from tillhouse.session import materialize, new_scratch_path, run_concurrently
from tillhouse.sources.archive import RestoredZone
from tillhouse.sources.history import History, get_load_dates
from tillhouse.sources.tables import Table

Delivery = dict[Entity, DataFrame]


class Replay(History):
    """An exported history with derived silver and gold layers and scratch storage for job runs."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._dimensions: dict[GoldTable, DataFrame] = {}

    def silver(self, entity: Entity) -> DataFrame:
        """Return the entity's silver rows after all batches."""
        return clean(entity, self.bronze(entity))

    def latest(self, entity: Entity) -> DataFrame:
        """Return the latest silver row for each ID."""
        return clean_latest(entity, self.bronze(entity))

    def gold(self, *tables: GoldTable) -> dict[GoldTable, DataFrame]:
        """Return the given gold tables after all batches, plus the dimensions they reference.

        Dimensions are materialized once because their surrogate keys have multiple consumers.
        """

        def materialize_dimension(dimension: Dimension) -> None:
            dimension_df = build_dimension(dimension, self.silver(dimension.entity))
            self._dimensions[dimension] = materialize(dimension_df, dimension.name)

        pending_tables = [
            table for table in with_dimensions(tables) if table not in self._dimensions
        ]
        run_concurrently(
            self.spark,
            materialize_dimension,
            (t for t in pending_tables if isinstance(t, Dimension)),
        )
        facts = {
            t: build_fact(t, self._looked_up(t))
            for t in pending_tables
            if isinstance(t, Fact)
        }
        return self._dimensions | facts

    def orphans(self, fact: Fact) -> DataFrame:
        """Return the silver rows that had no matching dimension row as of their batch."""
        return get_orphan_rows(fact, self._looked_up(fact))

    def new_lakehouse(
        self, merging: MergeOptions = DEFAULT_MERGE_OPTIONS, keep_rejected: bool = True
    ) -> Lakehouse:
        """Create an empty lakehouse in the shared scratch directory."""
        root = new_scratch_path(self.spark, "lakehouse")
        return Lakehouse(self.spark, root, merging=merging, keep_rejected=keep_rejected)

    def new_zone(self) -> RestoredZone:
        """Create an empty landing zone in the shared scratch directory."""
        return RestoredZone(new_scratch_path(self.spark, "landing"))

    def in_halves(self, entities: Sequence[Entity]) -> list[Delivery]:
        """Split the bronze rows into an older and a newer batch by load date.

        Running a job after each batch forces it to stop midway and resume from persisted state.
        """
        bronze = {entity: self.bronze(entity) for entity in entities}
        load_dates = get_load_dates(*bronze.values())
        if len(load_dates) < 2:
            return [bronze]
        is_older = col("load_date") < load_dates[len(load_dates) // 2]
        return [
            {e: df.filter(predicate) for e, df in bronze.items()}
            for predicate in (is_older, ~is_older)
        ]

    def by_day(self, entities: Sequence[Entity]) -> dict[date, Delivery]:
        """Group bronze rows by load date, oldest first, omitting entities with no rows that day."""
        batches: dict[date, Delivery] = {}
        for entity in entities:
            bronze_df = self.bronze(entity)
            for load_date in get_load_dates(bronze_df):
                batches.setdefault(load_date, {})[entity] = bronze_df.filter(
                    col("load_date") == load_date
                )
        return dict(sorted(batches.items()))

    def merged(
        self, *targets: GoldTable, merging: MergeOptions = DEFAULT_MERGE_OPTIONS
    ) -> Lakehouse:
        """Return a new lakehouse with the history merged into ``targets`` and their dimensions.

        The merge takes two runs, or one per load date when orphan retries are enabled.
        """
        lake = self.new_lakehouse(merging, keep_rejected=merging.replay_orphans)

        def merge_table(run_no: int, batch: Delivery, table: GoldTable) -> None:
            should_retry_orphans = merging.replay_orphans and isinstance(table, Fact)
            if should_retry_orphans and run_no:
                retry_orphans(lake, table)
            if table.entity in batch:
                silver_df = clean(table.entity, batch[table.entity], run_no=run_no)
                if should_retry_orphans:
                    # Write to silver because both the fact and its orphans are derived from it.
                    silver_df = lake.silver(table.entity).append(
                        silver_df, f"run-{run_no}"
                    )
                merge_batches(lake, table, silver_df, run_no)

        sources = [table.entity for table in with_dimensions(targets)]
        batches = (
            self.by_day(sources).values()
            if merging.replay_orphans
            else self.in_halves(sources)
        )
        for run_no, batch in enumerate(batches):
            run_in_dependency_order(
                self.spark, targets, partial(merge_table, run_no, batch)
            )
        return lake

    def into_bronze(self, lake: Lakehouse, entities: Sequence[Entity]) -> Iterator[int]:
        """Append the history to bronze in two batches, yielding after each so jobs can run."""
        for batch_index, batch in enumerate(self.in_halves(entities)):
            self._deliver(lake.bronze, batch, f"history-{batch_index}")
            yield batch_index

    def into_silver(self, lake: Lakehouse, entities: Sequence[Entity]) -> Iterator[int]:
        """Like :meth:`into_bronze`, but clean each batch and append it directly to silver."""
        for batch_index, batch in enumerate(self.in_halves(entities)):
            self.deliver_cleaned(lake, batch, f"history-{batch_index}")
            yield batch_index

    def deliver_cleaned(self, lake: Lakehouse, batch: Delivery, label: str) -> None:
        """Clean a batch of bronze rows and append it to silver."""
        cleaned = {
            entity: clean(entity, df, lake.cleaning) for entity, df in batch.items()
        }
        self._deliver(lake.silver, cleaned, label)

    def _looked_up(self, fact: Fact) -> DataFrame:
        return with_keys(fact, self.silver(fact.entity), self.gold(*fact.dimensions))

    def _deliver(
        self, get_table: Callable[[Entity], Table], batch: Delivery, label: str
    ) -> None:
        run_concurrently(
            self.spark, lambda e: get_table(e).append(batch[e], label), batch
        )
