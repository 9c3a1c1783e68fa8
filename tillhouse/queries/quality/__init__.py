"""Data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.entities import ENTITIES, LINE_ITEMS, SALES_HEADER, STORES
from tillhouse.lakehouse import GOLD_TABLES
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.dimensions import CUSTOMER, PRODUCT, STORE
from tillhouse.plans.facts import FACTS, HEADER_FACT
from tillhouse.quality import documents, ids, lineage, sales, star
from tillhouse.queries.inputs import StoredLayers, resolve_layers
from tillhouse.queries.replay import Replay


def merge_duplicate_guard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find batches in which multiple silver rows share a dimension's merge key."""
    layers = resolve_layers(spark, sf_dir)
    return union_by_name(
        ids.find_ambiguous_merges(dimension, layers.silver(dimension.entity))
        for dimension in (CUSTOMER, PRODUCT, STORE)
    )


def clean_id_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find normalized IDs that multiple raw IDs map to, across master data and sales."""
    return ids.find_id_collisions(map(resolve_layers(spark, sf_dir).bronze, ENTITIES))


def source_file_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each source file's rows in the bronze, silver and fact tables."""
    layers = resolve_layers(spark, sf_dir)
    gold = layers.gold(*FACTS)
    return lineage.build_file_lineage(
        bronze={entity: layers.bronze(entity) for entity in ENTITIES},
        silver={entity: layers.silver(entity) for entity in ENTITIES},
        facts={fact.entity: gold[fact] for fact in FACTS},
    )


def json_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the fields and data types in the JSON feeds, including missing fields."""
    layers = resolve_layers(spark, sf_dir)
    return union_by_name(
        documents.profile_json_fields(e, layers.bronze(e))
        for e in ENTITIES
        if e.is_document
    )


def header_line_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find transactions with no header, no line items, or mismatched header and line totals."""
    layers = resolve_layers(spark, sf_dir)
    return sales.find_unreconciled_transactions(
        layers.latest(SALES_HEADER), layers.latest(LINE_ITEMS)
    )


def late_sales_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count late-arriving sales, re-sent sales and out-of-order updates per batch."""
    return sales.measure_delivery_timeliness(
        resolve_layers(spark, sf_dir).silver(SALES_HEADER)
    )


def resend_inflation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much re-sent sales and store records overstate each store's sales summary."""
    layers = resolve_layers(spark, sf_dir)
    return sales.measure_overstated_sales(
        layers.silver(SALES_HEADER), layers.silver(STORES)
    )


def revenue_bridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile monthly revenue between the summary tables and the header fact."""
    layers = resolve_layers(spark, sf_dir)
    fact_df = layers.gold(HEADER_FACT)[HEADER_FACT]
    return sales.revenue_bridge(
        layers.silver(SALES_HEADER), layers.orphans(HEADER_FACT), fact_df
    )


def missing_master_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find late-arriving or missing customers, stores and products that caused orphan fact rows."""
    layers = resolve_layers(spark, sf_dir)
    gold = layers.gold(CUSTOMER, PRODUCT, STORE)
    return union_by_name(
        sales.find_missing_dimension_ids(fact, layers.orphans(fact), gold)
        for fact in FACTS
    )


def star_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count violations of the star schema's key constraints, which Parquet does not enforce.

    An exported history is first merged into stored tables, because violations arise during merges.
    """
    layers = resolve_layers(spark, sf_dir)
    if isinstance(layers, Replay):
        layers = StoredLayers(layers.merged(*GOLD_TABLES))
    return star.audit_integrity(layers.gold(*GOLD_TABLES))
