"""Trace the lineage of each loaded file across the bronze, silver and gold layers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tillhouse.entities import Entity
from tillhouse.plans.ledgers import count_rows_by, union_entity_tables

Layer = Mapping[Entity, DataFrame]


def build_file_lineage(bronze: Layer, silver: Layer, facts: Layer) -> DataFrame:
    """Count each source file's rows in bronze, silver and its entity's fact table, if any.

    These are the rows that a rollback of the file would remove.
    """
    counts = count_rows_by(
        ["entity", "source_file"],
        bronze_rows=union_entity_tables(bronze, "source_file"),
        silver_rows=union_entity_tables(silver, "source_file"),
        fact_rows=union_entity_tables(facts, "source_file"),
    )
    has_fact = col("entity").isin([entity.name for entity in facts])
    return counts.withColumn("fact_rows", when(has_fact, col("fact_rows")))
