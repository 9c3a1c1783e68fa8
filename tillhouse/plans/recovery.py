"""Recover lines rejected during loading by reparsing them leniently."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when
from pyspark.sql.types import DataType

from tillhouse.entities import ENTITIES, Entity
from tillhouse.operators.frames import union_by_name
from tillhouse.schemas import AMOUNT, TEXT, TIMESTAMP, LONG
from tillhouse.sources.formats import CsvFormat

# Malformed JSON cannot be repaired safely.
REPAIRABLE_ENTITIES = tuple(entity for entity in ENTITIES if not entity.is_document)


def reparse_rejected_lines(
    entity: Entity, rejected_df: DataFrame, csv_format: CsvFormat
) -> DataFrame:
    """Leniently parse the entity's rejected lines into typed rows, reporting any remaining error."""
    lines = rejected_df.filter(col("entity") == entity.name).drop(
        "column_name", "reason"
    )
    return csv_format.forgiving().parse(lines, entity.delivered)


def get_repaired_rows(
    entity: Entity, rejected_df: DataFrame, csv_format: CsvFormat
) -> DataFrame:
    """Return the rows from :func:`reparse_rejected_lines` that now parse without errors."""
    return reparse_rejected_lines(entity, rejected_df, csv_format).filter(
        isnull("reason")
    )


def build_recovery_report(
    recovered_df: DataFrame, unrecovered_df: DataFrame, csv_format: CsvFormat
) -> DataFrame:
    """Report every line ever rejected, with its recovered values or the column that still fails."""
    line_cols = ["entity", "source_file", "line_text", "recovered", "column_name"]
    lines = union_by_name(
        df.withColumn("recovered", lit(is_recovered))
        for df, is_recovered in ((recovered_df, True), (unrecovered_df, False))
    )

    def build_entity_report(entity: Entity) -> DataFrame:
        def get_recovered_value(data_type: DataType, *candidate_cols: str) -> Column:
            value = next(
                (col(c) for c in candidate_cols if c in entity.delivered.names),
                lit(None),
            )
            return when(col("recovered"), value.cast(data_type))

        return reparse_rejected_lines(entity, lines, csv_format).select(
            *line_cols,
            get_recovered_value(TEXT, entity.id_column).alias("record_id"),
            get_recovered_value(TIMESTAMP, "created_at", "transaction_timestamp").alias(
                "record_time"
            ),
            get_recovered_value(LONG, "quantity").alias("quantity"),
            get_recovered_value(AMOUNT, "price", "total_amount").alias("amount"),
        )

    documents = lines.filter(
        ~col("entity").isin([entity.name for entity in REPAIRABLE_ENTITIES])
    )
    return union_by_name(
        [*map(build_entity_report, REPAIRABLE_ENTITIES), documents.select(*line_cols)]
    )
