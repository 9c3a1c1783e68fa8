"""Feeds, which pair a stream of new rows with a per-consumer checkpoint."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import ENTITIES, Entity
from tillhouse.lakehouse import GOLD_TABLES, GoldTable, Lakehouse
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.merge import INSERT
from tillhouse.plans.facts import Fact
from tillhouse.session import run_concurrently
from tillhouse.sources.tables import Table

EVERY_MINUTE = "1 minute"

BatchJob = Callable[[DataFrame, int], object]

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A stream of ``rows`` that the job named ``consumer`` has not yet processed.

    If ``skips_withdrawn`` is set, rows rolled back before the job processes them are filtered out.
    For streams that contain only file paths, ``opened`` loads the rows of each micro-batch.
    """

    lake: Lakehouse
    consumer: str
    rows: DataFrame
    skips_withdrawn: bool = True
    opened: Callable[[DataFrame], DataFrame] | None = None

    def start(self, job: BatchJob, every: str | None = None) -> StreamingQuery:
        """Call ``job(rows, run_no)`` per micro-batch at the interval ``every``, or until caught up.

        Empty micro-batches are skipped. After a failure, the job receives the same rows with the
        same ``run_no``, which it uses to label its commits.
        """

        def process_batch(batch_df: DataFrame, run_no: int) -> None:
            if self.opened:
                batch_df = self.opened(batch_df)
            withdrawn_files = self.lake.withdrawn_files()
            if self.skips_withdrawn and withdrawn_files.history():
                batch_df = Lookup(withdrawn_files.read()).not_matching(batch_df)
            if not batch_df.isEmpty():
                start_time = time.monotonic()
                job(batch_df, run_no)
                log.info(
                    "%s run %d took %.1f s",
                    self.consumer,
                    run_no,
                    time.monotonic() - start_time,
                )

        checkpoint_path = self.lake.position(self.consumer)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.rows.writeStream.queryName(checkpoint_path).option(
            "checkpointLocation", checkpoint_path
        )
        return writer.trigger(**trigger).foreachBatch(process_batch).start()

    def skip(self) -> StreamingQuery:
        """Advance the checkpoint past all available rows without processing them."""
        return self.start(lambda batch_df, run_no: None)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Block until all ``queries`` terminate. On the first failure, stop the rest and raise it."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def bronze_feed(lake: Lakehouse, entity: Entity) -> Feed:
    """Return a feed of the bronze rows not yet processed by the entity's cleaning job."""
    return _open_feed(lake, *_cleaning_source_and_consumer(lake, entity))


def silver_feed(lake: Lakehouse, table: GoldTable) -> Feed:
    """Return a feed of the silver rows not yet merged into a gold table."""
    return _open_feed(lake, *_merge_source_and_consumer(lake, table))


def dimension_feed(lake: Lakehouse, fact: Fact) -> Feed:
    """Return a feed of new dimension rows' ``known_from`` dates, for retrying a fact's orphans."""
    consumer = f"rejected/orphan_{fact.entity.name}"
    is_insert = col("change_type") == INSERT
    known_from_dates = union_by_name(
        lake.gold(dimension)
        .changes()
        .filter(is_insert)
        .select(dimension.known_from)
        .toDF("known_from")
        for dimension in fact.dimensions
    )
    return Feed(lake, consumer, known_from_dates, skips_withdrawn=False)


def union_entity_streams(
    get_stream: Callable[[Entity], DataFrame], entities: Sequence[Entity]
) -> DataFrame:
    """Union entity streams so they advance together. Split them with :func:`select_entity_rows`."""
    return union_by_name(
        get_stream(e).withColumn("entity", lit(e.name)) for e in entities
    )


def select_entity_rows(entity: Entity, unioned_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`union_entity_streams` to a single entity."""
    return unioned_df.filter(col("entity") == entity.name)


def skip_backlog(lake: Lakehouse) -> None:
    """Advance the cleaning and merge checkpoints past all stored rows without running the jobs."""
    subscriptions = [_cleaning_source_and_consumer(lake, e) for e in ENTITIES] + [
        _merge_source_and_consumer(lake, t) for t in GOLD_TABLES
    ]
    run_concurrently(
        lake.spark, lambda subscription: Table.enrol(*subscription), subscriptions
    )
    await_all(
        [
            _open_feed(lake, source, consumer).skip()
            for source, consumer in subscriptions
            if source.history()
        ]
    )


def _cleaning_source_and_consumer(lake: Lakehouse, entity: Entity) -> tuple[Table, str]:
    return lake.bronze(entity), f"silver/{entity.name}"


def _merge_source_and_consumer(lake: Lakehouse, table: GoldTable) -> tuple[Table, str]:
    return lake.silver(table.entity), f"gold/{table.name}"


def _open_feed(lake: Lakehouse, source: Table, consumer: str) -> Feed:
    read_batch = partial(source.read_files, consumer)
    return Feed(lake, consumer, source.stream_files(consumer), opened=read_batch)
