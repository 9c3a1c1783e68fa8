"""Ingest landing zone files and exported tables into bronze."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from tillhouse.entities import ENTITIES, Entity
from tillhouse.lakehouse import REJECTED_LINES_SCHEMA, Lakehouse
from tillhouse.session import cached, run_concurrently
from tillhouse.sources.history import History
from tillhouse.sources.landing import LandingZone


def load_lines(
    lake: Lakehouse, zone: LandingZone, entity: Entity, lines: DataFrame, run_no: int
) -> None:
    """Append a micro-batch's valid lines to bronze and invalid ones to the rejected lines table."""
    is_rejected = isnotnull("reason")
    rejected_text = {"line_text": when(is_rejected, col("line_text"))}
    with zone.parsed(entity, lines) as df, cached(
        df.withColumns(rejected_text)
    ) as parsed_df:
        valid_df = parsed_df.filter(~is_rejected).select(*entity.bronze_schema.names)
        rejected_df = parsed_df.filter(is_rejected).withColumn(
            "entity", lit(entity.name)
        )
        lake.bronze(entity).append(valid_df, f"load-{run_no}")
        lake.rejected_lines().append(
            rejected_df.select(*REJECTED_LINES_SCHEMA.names), f"{entity.name}-{run_no}"
        )


def import_history(
    lake: Lakehouse, history: History, entities: Sequence[Entity] = ENTITIES
) -> None:
    """Append bronze tables exported by another system. Applied only once per lakehouse."""

    def import_entity(entity: Entity) -> None:
        lake.bronze(entity).append(history.bronze(entity), "history")

    run_concurrently(lake.spark, import_entity, entities)
