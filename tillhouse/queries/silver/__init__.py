"""Queries that clean and deduplicate bronze data into silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    LINE_ITEMS,
    LOYALTY_RULES,
    PRODUCTS,
    PROMOTIONS,
    SALES_HEADER,
    STORES,
    Entity,
)
from tillhouse.jobs.silver import build_initial_silver, compact_latest
from tillhouse.lakehouse import Lakehouse
from tillhouse.plans.ledgers import build_cleaning_history, summarize_rejections
from tillhouse.queries.replay import Replay
from tillhouse.streaming.layers import refresh_silver


def silver_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep each customer's latest record with an email per batch, normalizing text and IDs."""
    return _build_silver(Replay(spark, sf_dir), CUSTOMERS)


def silver_product(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep one priced record per product and batch, with a whole-number price and normalized ID."""
    return _build_silver(Replay(spark, sf_dir), PRODUCTS)


def silver_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate stores within each batch, normalizing text and IDs."""
    return _build_silver(Replay(spark, sf_dir), STORES)


def silver_sales_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Keep each transaction's latest header per batch, normalizing customer and store IDs."""
    return _build_silver(Replay(spark, sf_dir), SALES_HEADER)


def silver_sales_line(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate line items within each batch, normalizing product IDs."""
    return _build_silver(Replay(spark, sf_dir), LINE_ITEMS)


def silver_promotion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse promotions into typed columns, keeping the latest start per promotion and batch."""
    return _build_silver(Replay(spark, sf_dir), PROMOTIONS)


def silver_loyalty_rule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse loyalty rules into typed columns, keeping one document per rule and batch."""
    return _build_silver(Replay(spark, sf_dir), LOYALTY_RULES)


def silver_promotion_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the initial silver load of all promotion documents, filling in missing IDs."""
    return _build_initial_silver(Replay(spark, sf_dir), PROMOTIONS)


def silver_loyalty_initial(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the initial silver load of all loyalty rule documents, filling in missing IDs."""
    return _build_initial_silver(Replay(spark, sf_dir), LOYALTY_RULES)


def stream_silver_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all seven cleaning jobs and count invalid, superseded and retained rows per batch."""
    lake = _run_cleaning(Replay(spark, sf_dir), ENTITIES, keep_rejected=True)
    return build_cleaning_history(
        {entity: lake.bronze(entity).read() for entity in ENTITIES},
        {entity: lake.silver(entity).read() for entity in ENTITIES},
        lake.rejected_rows().read(),
    )


def rejected_bronze_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every bronze row rejected during cleaning, with its reason and source file."""
    return (
        _run_cleaning(Replay(spark, sf_dir), ENTITIES, keep_rejected=True)
        .rejected_rows()
        .read()
    )


def rejected_by_reason(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count rejected rows and their source files by entity and rejection reason."""
    return summarize_rejections(rejected_bronze_rows(spark, sf_dir))


def latest_sales_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact silver headers to the most recently loaded record per transaction."""
    replay = Replay(spark, sf_dir)
    return compact_latest(
        replay.new_lakehouse(), SALES_HEADER, replay.bronze(SALES_HEADER)
    )


def latest_sales_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact silver lines to the most recently loaded record per line item."""
    replay = Replay(spark, sf_dir)
    return compact_latest(replay.new_lakehouse(), LINE_ITEMS, replay.bronze(LINE_ITEMS))


def _build_silver(replay: Replay, entity: Entity) -> DataFrame:
    lake = _run_cleaning(replay, [entity], keep_rejected=False)
    return lake.silver(entity).read().select(*entity.silver_columns)


def _run_cleaning(
    replay: Replay, entities: Sequence[Entity], keep_rejected: bool
) -> Lakehouse:
    lake = replay.new_lakehouse(keep_rejected=keep_rejected)
    for _ in replay.into_bronze(lake, entities):
        refresh_silver(lake, entities)
    return lake


def _build_initial_silver(replay: Replay, entity: Entity) -> DataFrame:
    id_column, *attributes = entity.cleaned.names
    silver_df = build_initial_silver(
        replay.new_lakehouse(), entity, replay.bronze(entity)
    )
    return silver_df.select(id_column, "given_id", *attributes, "source_file")
