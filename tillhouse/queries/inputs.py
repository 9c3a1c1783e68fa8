"""Inputs for reports, quality checks and models: a live lakehouse or an exported history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import Entity
from tillhouse.jobs.gold import read_star
from tillhouse.lakehouse import GoldTable, Lakehouse
from tillhouse.plans.facts import Fact
from tillhouse.plans.silver import latest
from tillhouse.queries.replay import Replay


@dataclass(frozen=True)
class StoredLayers:
    """Reader for a lakehouse's current tables, with the same accessors as :class:`Replay`."""

    lake: Lakehouse

    def bronze(self, entity: Entity) -> DataFrame:
        return self.lake.bronze(entity).read()

    def silver(self, entity: Entity) -> DataFrame:
        return self.lake.silver(entity).read()

    def latest(self, entity: Entity) -> DataFrame:
        return latest(entity, self.silver(entity)).drop("deliveries")

    def gold(self, *tables: GoldTable) -> dict[GoldTable, DataFrame]:
        return read_star(self.lake, tables)

    def orphans(self, fact: Fact) -> DataFrame:
        return self.lake.orphans(fact).read()


Layers = StoredLayers | Replay


def resolve_layers(spark: SparkSession, path: str) -> Layers:
    """Return the stored layers if ``path`` is a lakehouse, otherwise a replay of its history."""
    lake = Lakehouse(spark, path)
    return StoredLayers(lake) if lake.exists() else Replay(spark, path)
