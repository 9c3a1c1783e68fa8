"""Queries that ingest landing zone files into bronze."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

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
from tillhouse.jobs.recovery import recover_lines
from tillhouse.lakehouse import Lakehouse
from tillhouse.plans.ledgers import build_load_history
from tillhouse.plans.recovery import build_recovery_report
from tillhouse.quality.landing import audit_files
from tillhouse.queries.replay import Replay
from tillhouse.streaming.layers import refresh_bronze


def load_customers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load customer CSV files into bronze, quarantining lines with an invalid timestamp."""
    return _load_bronze(Replay(spark, sf_dir), CUSTOMERS)


def load_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load product CSV files into bronze, quarantining lines with an invalid price."""
    return _load_bronze(Replay(spark, sf_dir), PRODUCTS)


def load_stores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load store CSV files into bronze. All fields are strings, so no lines are rejected."""
    return _load_bronze(Replay(spark, sf_dir), STORES)


def load_sales_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load sales header CSV files into bronze, quarantining lines with an invalid time or total."""
    return _load_bronze(Replay(spark, sf_dir), SALES_HEADER)


def load_line_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load line item CSV files into bronze, quarantining lines with an invalid numeric value."""
    return _load_bronze(Replay(spark, sf_dir), LINE_ITEMS)


def load_promotions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load promotion JSON files into bronze, quarantining malformed JSON."""
    return _load_bronze(Replay(spark, sf_dir), PROMOTIONS)


def load_loyalty_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load loyalty rule JSON files into bronze, quarantining malformed JSON."""
    return _load_bronze(Replay(spark, sf_dir), LOYALTY_RULES)


def stream_landing_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all seven loaders as files arrive and count loaded and rejected lines per file."""
    replay = Replay(spark, sf_dir)
    lake = _land_and_load(replay, replay.landing_lines(), ENTITIES)
    bronze = {entity: lake.bronze(entity).read() for entity in ENTITIES}
    return build_load_history(bronze, lake.rejected_lines().read())


def rejected_landing_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rejected lines with their file, column and reason, for correction and resubmission."""
    replay = Replay(spark, sf_dir)
    lake = _land_and_load(replay, replay.landing_lines(), ENTITIES)
    return lake.rejected_lines().read().drop("load_date")


def rejected_line_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recover lines rejected only for day-first dates or dollar signs; report each line's outcome.

    Recovery uses an empty landing zone because it needs only the file format, not the files.
    """
    replay = Replay(spark, sf_dir)
    lake = _land_and_load(replay, replay.landing_lines(), ENTITIES)
    zone = replay.new_zone()
    recover_lines(lake, zone)
    return build_recovery_report(
        lake.recovered_lines().read(), lake.rejected_lines().read(), zone.csv
    )


def landing_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find pending files that match no loader or have an unexpected header or column count."""
    return audit_files(Replay(spark, sf_dir).landing_lines())


def _load_bronze(replay: Replay, entity: Entity) -> DataFrame:
    archive = replay.landing_lines().filter(
        col("source_file").startswith(f"{entity.folder}/")
    )
    return _land_and_load(replay, archive, [entity]).bronze(entity).read()


def _land_and_load(
    replay: Replay, archive: DataFrame, entities: Sequence[Entity]
) -> Lakehouse:
    """Restore files to a landing zone by load date, restarting the loaders after each batch."""
    lake = replay.new_lakehouse()
    zone = replay.new_zone()
    for _ in zone.deliveries(archive):
        refresh_bronze(lake, zone, entities)
    return lake
