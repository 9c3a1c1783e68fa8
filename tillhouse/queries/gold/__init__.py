"""Queries that merge silver data into the gold dimension and fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.entities import ENTITIES
from tillhouse.lakehouse import GOLD_TABLES
from tillhouse.operators.frames import union_by_name
from tillhouse.plans import facts
from tillhouse.plans.dimensions import (
    CUSTOMER,
    DEFAULT_MERGE_OPTIONS,
    DIMENSIONS,
    LOYALTY_RULE,
    PRODUCT,
    PROMOTION,
    STORE,
    Dimension,
    MergeOptions,
)
from tillhouse.plans.facts import FACTS, HEADER_FACT, LINE_FACT, Fact
from tillhouse.plans.ledgers import build_merge_history, count_table_rows
from tillhouse.quality.sales import build_orphan_report
from tillhouse.queries.replay import Replay
from tillhouse.session import run_concurrently
from tillhouse.streaming.layers import refresh_gold

CLOSE_ONLY_OPTIONS = MergeOptions(reopen_changed=False)
ORPHAN_REPLAY_OPTIONS = MergeOptions(replay_orphans=True)


def dim_customer_scd2(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension, tracking changes to city, email and tier."""
    return _build_gold_dimension(Replay(spark, sf_dir), CUSTOMER)


def dim_customer_scd2_literal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the customer dimension with the close-only semantics of a single SQL MERGE.

    A change expires the current version without inserting a new one.
    """
    return _build_gold_dimension(Replay(spark, sf_dir), CUSTOMER, CLOSE_ONLY_OPTIONS)


def dim_product_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each product's latest attributes, preserving its surrogate key."""
    return _build_gold_dimension(Replay(spark, sf_dir), PRODUCT)


def dim_store_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each store's latest attributes, preserving its surrogate key."""
    return _build_gold_dimension(Replay(spark, sf_dir), STORE)


def dim_promotion_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each promotion's latest terms; rows with a null ID are always inserted."""
    return _build_gold_dimension(Replay(spark, sf_dir), PROMOTION)


def dim_loyalty_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert each loyalty rule's latest terms; rows with a null ID are always inserted."""
    return _build_gold_dimension(Replay(spark, sf_dir), LOYALTY_RULE)


def fact_sales_header(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per transaction, referencing its store and its batch's customer version."""
    return _build_gold_fact(Replay(spark, sf_dir), HEADER_FACT)


def fact_sales_header_literal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the header fact with close-only merges, which drop just-changed customers' sales."""
    return _build_gold_fact(Replay(spark, sf_dir), HEADER_FACT, CLOSE_ONLY_OPTIONS)


def fact_sales_line_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per line item whose product was in the dimension at load time."""
    return _build_gold_fact(Replay(spark, sf_dir), LINE_FACT)


def stream_gold_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the gold DAG once per load date and report merge metrics and table row counts."""
    replay = Replay(spark, sf_dir)
    lake, row_counts = replay.new_lakehouse(), []
    for batch_index, (load_date, batch) in enumerate(replay.by_day(ENTITIES).items()):
        replay.deliver_cleaned(lake, batch, str(load_date))
        if batch_index == 1:
            # Simulate a run that stops before the facts, so the next finds the dimensions merged.
            refresh_gold(lake, DIMENSIONS)
        refresh_gold(lake)
        row_counts.append(
            count_table_rows(
                {t.name: lake.gold(t).read() for t in GOLD_TABLES}, load_date
            )
        )
    history = build_merge_history(lake.merge_log().read())
    if not row_counts:
        return history
    with_counts = history.drop("rows_after").join(
        union_by_name(row_counts), ["table_name", "load_date"], "left"
    )
    return with_counts.fillna({"rows_after": 0})


def orphan_fact_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the headers and lines that arrived before their customer, store or product."""
    replay = Replay(spark, sf_dir)
    lake = replay.new_lakehouse()

    def quarantine_orphans(fact: Fact) -> DataFrame:
        return build_orphan_report(
            fact, lake.orphans(fact).append(replay.orphans(fact), "history")
        )

    return union_by_name(run_concurrently(spark, quarantine_orphans, FACTS))


def orphan_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the header fact, retrying sales with a late-arriving customer or store."""
    return _build_replayed_fact(
        Replay(spark, sf_dir),
        HEADER_FACT,
        "clean_customer_id",
        "customer_start_date",
        "clean_store_id",
        "transaction_timestamp",
        "total_amount",
    )


def orphan_line_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the line fact, retrying line items with a late-arriving product."""
    output_columns = ["transaction_id", "clean_product_id", "quantity", "price"]
    return _build_replayed_fact(Replay(spark, sf_dir), LINE_FACT, *output_columns)


def _build_gold_dimension(
    replay: Replay, dimension: Dimension, merging: MergeOptions = DEFAULT_MERGE_OPTIONS
) -> DataFrame:
    lake = replay.merged(dimension, merging=merging)
    return lake.gold(dimension).read().select(*dimension.published.names)


def _build_gold_fact(
    replay: Replay, fact: Fact, merging: MergeOptions = DEFAULT_MERGE_OPTIONS
) -> DataFrame:
    lake = replay.merged(fact, merging=merging)
    fact_df = lake.gold(fact).read().select(*fact.published.names)
    return facts.with_business_keys(fact, fact_df, lake.dimensions_of(fact))


def _build_replayed_fact(replay: Replay, fact: Fact, *output_columns: str) -> DataFrame:
    lake = replay.merged(fact, merging=ORPHAN_REPLAY_OPTIONS)
    fact_df = facts.with_business_keys(
        fact, lake.gold(fact).read(), lake.dimensions_of(fact)
    )
    is_replayed = (col("merged_on") > col("load_date")).alias("replayed")
    return fact_df.select(
        fact.key, *output_columns, "load_date", "merged_on", is_replayed
    )
