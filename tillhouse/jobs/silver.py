"""Clean bronze data and write it to the silver layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillhouse.entities import Entity
from tillhouse.lakehouse import Lakehouse
from tillhouse.plans import silver
from tillhouse.sources.history import get_last_load_date


def clean_batches(
    lake: Lakehouse, entity: Entity, bronze: DataFrame, run_no: int
) -> None:
    """Append cleaned bronze rows to silver, and dropped rows to the rejected layer."""
    cleaned = silver.clean(entity, bronze, lake.cleaning, run_no)
    appended = lake.silver(entity).append(cleaned, f"run-{run_no}")
    if lake.keep_rejected:
        rejected = silver.get_rejected_rows(entity, bronze, appended, lake.cleaning)
        lake.rejected_rows().append(rejected, f"{entity.name}-{run_no}")


def reprocess_load_dates(
    lake: Lakehouse, entity: Entity, bronze: DataFrame, load_dates: Sequence[date]
) -> None:
    """Rebuild the silver and rejected rows for the given load dates from ``bronze``."""
    date_filter = col("load_date").isin(*load_dates)
    batches = bronze.filter(date_filter)
    target = lake.silver(entity)
    target.delete_where(date_filter, silver.clean(entity, batches, lake.cleaning))
    if lake.keep_rejected:
        rejected = silver.get_rejected_rows(
            entity, batches, target.read().filter(date_filter), lake.cleaning
        )
        lake.rejected_rows().delete_where(
            date_filter & (col("entity") == entity.name), rejected
        )


def build_initial_silver(
    lake: Lakehouse,
    entity: Entity,
    bronze: DataFrame | None = None,
    label: str | None = None,
) -> DataFrame:
    """Overwrite a document entity's silver table with all its bronze documents, unfiltered.

    The documents are written as a single batch under their latest load date.
    """
    documents = lake.bronze(entity).read() if bronze is None else bronze
    batch = documents.withColumn("load_date", lit(get_last_load_date(documents)))
    return lake.silver(entity).replace(
        silver.first_build(entity, batch), label, as_new=True
    )


def compact_latest(
    lake: Lakehouse, entity: Entity, bronze: DataFrame | None = None
) -> DataFrame:
    """Rebuild the table of the latest silver row per id, deduplicating redelivered records.

    Rows are read from the silver table, or cleaned directly from ``bronze`` if it is provided.
    """
    if bronze is None:
        return lake.latest(entity).replace(
            silver.latest(entity, lake.silver(entity).read())
        )
    return lake.latest(entity).replace(
        silver.get_latest_from_bronze(entity, bronze, lake.cleaning)
    )
