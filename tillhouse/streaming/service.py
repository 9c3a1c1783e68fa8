"""Long-running service that runs ingestion, cleaning and the gold DAG on independent triggers."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from tillhouse.entities import ENTITIES
from tillhouse.lakehouse import Lakehouse
from tillhouse.session import run_concurrently
from tillhouse.sources.landing import LandingZone
from tillhouse.streaming.feeds import EVERY_MINUTE, await_all
from tillhouse.streaming.layers import start_cleaning, start_loading, start_merging


class Service:
    """Context manager that starts and stops the lakehouse's fifteen streaming queries.

    The layers run independently, so a sale may reach gold before its customer does. It is then
    held as an orphan and retried on a later trigger. Summaries require full table scans and should
    be scheduled separately at a lower frequency.
    """

    def __init__(
        self, lake: Lakehouse, zone: LandingZone, every: str = EVERY_MINUTE
    ) -> None:
        if not lake.keep_rejected:
            raise ValueError(
                "Unless rejected rows are kept, sales that come early would be lost."
            )
        self.lake = lake
        self.zone = zone
        self.every = every
        self.layers: list[list[StreamingQuery]] = [[], [], []]

    def __enter__(self) -> Service:
        self.lake.create()
        bronze_queries, silver_queries, gold_queries = self.layers
        try:
            for entity in ENTITIES:
                bronze_queries.append(
                    start_loading(self.lake, self.zone, entity, self.every)
                )
                silver_queries.append(start_cleaning(self.lake, entity, self.every))
            gold_queries.append(start_merging(self.lake, every=self.every))
        except BaseException:
            self.stop()
            raise
        return self

    def __exit__(self, *_: object) -> None:
        self.stop()

    def settle(self) -> None:
        """Block until all files currently in the landing zone are processed through to gold."""
        for layer in self.layers:
            run_concurrently(self.lake.spark, StreamingQuery.processAllAvailable, layer)

    def run_until_stopped(self) -> None:
        """Block until the queries are stopped, or one of them fails."""
        await_all([query for layer in self.layers for query in layer])

    def stop(self) -> None:
        """Stop all queries. Any interrupted micro-batch is reprocessed on restart."""
        for layer in self.layers:
            while layer:
                layer.pop().stop()
