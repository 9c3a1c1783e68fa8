"""Audit tables with row counts and totals for loads, cleaning and merges."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    when,
)

from tillhouse.entities import Entity
from tillhouse.functions.sales import line_amount, money_sum
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.merge import INSERT
from tillhouse.plans.dimensions import Dimension
from tillhouse.plans.facts import HEADER_FACT, LINE_FACT, Fact
from tillhouse.plans.silver import SUPERSEDED
from tillhouse.plans.summaries import (
    DAILY_SALES,
    SALES_BY_STORE,
    TOP_PRODUCTS,
    TOTAL_SALES,
)
from tillhouse.schemas import MONEY

LayerEntity = tuple[str, Entity]


def count_rows_by(group_cols: Sequence[str], **named_dfs: DataFrame) -> DataFrame:
    """Count rows per group with one column per DataFrame, using a single shuffle and no join."""
    tagged_df = union_by_name(
        df.select(*group_cols, lit(name).alias("_of")) for name, df in named_dfs.items()
    )
    count_exprs = (count_if(col("_of") == name).alias(name) for name in named_dfs)
    return tagged_df.groupBy(*group_cols).agg(*count_exprs)


def union_entity_tables(tables: Mapping[Entity, DataFrame], *cols: str) -> DataFrame:
    """Union the given columns of all tables, tagging each row with its ``entity``."""
    return union_by_name(
        df.select(lit(entity.name).alias("entity"), *cols)
        for entity, df in tables.items()
    )


def build_load_history(
    bronze: Mapping[Entity, DataFrame], rejected_lines: DataFrame
) -> DataFrame:
    """Count the parsed, loaded and rejected lines of each source file."""
    keys = ["source_file", "entity"]
    counts = count_rows_by(
        keys,
        rows_loaded=union_entity_tables(bronze, "source_file"),
        rows_rejected=rejected_lines,
    )
    rows_parsed = col("rows_loaded") + col("rows_rejected")
    return counts.select(
        *keys, rows_parsed.alias("rows_parsed"), "rows_loaded", "rows_rejected"
    )


def build_cleaning_history(
    bronze: Mapping[Entity, DataFrame],
    silver: Mapping[Entity, DataFrame],
    rejected_df: DataFrame,
) -> DataFrame:
    """Count read, invalid, superseded and written rows per entity and batch from the stored tables."""
    is_superseded = col("reason") == SUPERSEDED
    return count_rows_by(
        ["entity", "load_date"],
        rows_read=union_entity_tables(bronze, "load_date"),
        rows_invalid=rejected_df.filter(~is_superseded),
        rows_superseded=rejected_df.filter(is_superseded),
        rows_written=union_entity_tables(silver, "load_date"),
    )


def summarize_rejections(rejected_df: DataFrame) -> DataFrame:
    """Return the rejected row count, file count and load date range per entity and reason."""
    return rejected_df.groupBy("entity", "reason").agg(
        count("*").alias("rejected_rows"),
        count_distinct("source_file").alias("source_files"),
        F.min("load_date").alias("first_load_date"),
        F.max("load_date").alias("last_load_date"),
    )


def build_merge_log_entries(
    table: Dimension | Fact,
    silver: DataFrame,
    changes: DataFrame,
    load_date: date | None,
) -> DataFrame:
    """Build the merge log entry for a single batch from its stored ``changes``."""
    changes = changes.withColumn("load_date", lit(load_date).cast("date"))
    is_insert = col("change_type") == INSERT
    is_versioned = isinstance(table, Dimension) and table.versioned
    updated_df = changes.filter(isnotnull("end_date") if is_versioned else ~is_insert)
    inserted_df = changes.filter(is_insert)
    counts = count_rows_by(
        ["load_date"], source_rows=silver, rows_inserted=inserted_df, updated=updated_df
    )
    return _format_log_entries(table, counts, col("updated"))


def build_backlog_log_entries(
    table: Dimension | Fact,
    silver: DataFrame,
    changes: DataFrame,
    orphans: DataFrame | None = None,
) -> DataFrame:
    """Build merge log entries for the ``changes`` that the batches in ``silver`` made to a table.

    The changes from a multi-day merge omit intermediate updates, so the update count is derived
    as the number of applied source rows minus the number of inserts.
    """
    if isinstance(table, Fact):
        insert_date_col = "inserted_on"
        auxiliary_df = orphans
        rows_updated = col("source_rows") - col("others") - col("rows_inserted")
    elif table.versioned:
        insert_date_col = "start_date"
        auxiliary_df = changes.select(col("end_date").alias("load_date"))
        rows_updated = col("others")
    else:
        batch_keys_df = silver.select(
            "load_date", "run_no", table.business_key
        ).distinct()
        insert_date_col = "inserted_on"
        auxiliary_df = batch_keys_df
        rows_updated = col("others") - col("rows_inserted")
    counts = count_rows_by(
        ["load_date"],
        source_rows=silver,
        rows_inserted=_select_insert_dates(changes, insert_date_col),
        others=auxiliary_df.filter(isnotnull("load_date")),
    )
    return _format_log_entries(table, counts, rows_updated)


def build_retry_log_entries(fact: Fact, changes: DataFrame) -> DataFrame:
    """Build merge log entries for retried orphans, dated by when they became ready to merge."""
    merged_df = changes.select(col("merged_on").alias("load_date"))
    counts = count_rows_by(
        ["load_date"],
        source_rows=merged_df,
        rows_inserted=_select_insert_dates(changes, "merged_on"),
    )
    return _format_log_entries(fact, counts, col("source_rows") - col("rows_inserted"))


def build_merge_history(merge_log: DataFrame) -> DataFrame:
    """Aggregate the merge log by table and load date, adding each table's running row count."""
    sum_exprs = (
        F.sum(name).alias(name)
        for name in ("source_rows", "rows_inserted", "rows_updated")
    )
    cumulative_window = Window.partitionBy("table_name").orderBy("load_date")
    daily_df = merge_log.groupBy("table_name", "load_date").agg(*sum_exprs)
    return daily_df.withColumn(
        "rows_after", F.sum("rows_inserted").over(cumulative_window)
    )


def count_table_rows(tables: Mapping[str, DataFrame], load_date: date) -> DataFrame:
    """Return each non-empty table's row count as ``rows_after``, tagged with ``load_date``."""
    tagged_df = union_by_name(
        df.select(lit(name).alias("table_name")) for name, df in tables.items()
    )
    return count_rows_by(["table_name"], rows_after=tagged_df).withColumn(
        "load_date", lit(load_date)
    )


def summarize_removals(
    before: Mapping[LayerEntity, DataFrame], after: Mapping[LayerEntity, DataFrame]
) -> DataFrame:
    """Count the original, removed and remaining rows per layer and entity, including empty tables."""
    counts = union_by_name(
        df.agg(lit(layer), lit(entity.name), count("*")).toDF(
            "layer", "entity", count_col
        )
        for count_col, tables in (("rows_before", before), ("rows_after", after))
        for (layer, entity), df in tables.items()
    )
    return counts.groupBy("layer", "entity").agg(
        F.sum("rows_before").alias("rows_before"),
        (F.sum("rows_before") - F.sum("rows_after")).alias("rows_removed"),
        F.sum("rows_after").alias("rows_after"),
    )


def summarize_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two snapshots' row counts and ``amount`` totals per ``table_name`` and ``row_date``."""
    is_before = col("_was")
    tagged_df = union_by_name(
        [before.withColumn("_was", lit(True)), after.withColumn("_was", lit(False))]
    )
    return tagged_df.groupBy("table_name", "row_date").agg(
        count_if(is_before).alias("rows_before"),
        count_if(~is_before).alias("rows_after"),
        money_sum(when(is_before, col("amount"))).alias("amount_before"),
        money_sum(when(~is_before, col("amount"))).alias("amount_after"),
    )


def compute_table_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each gold or summary table's row count and, where applicable, its monetary total."""
    amount_exprs = {
        HEADER_FACT.name: col("total_amount"),
        LINE_FACT.name: line_amount(),
        TOTAL_SALES.name: col("total_revenue"),
        SALES_BY_STORE.name: col("total_sales"),
        TOP_PRODUCTS.name: col("revenue"),
        DAILY_SALES.name: col("daily_revenue"),
    }
    return union_by_name(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            money_sum(amount_exprs.get(name, lit(None).cast(MONEY))).alias("amount"),
        )
        for name, df in tables.items()
    )


def _select_insert_dates(changes: DataFrame, date_col: str) -> DataFrame:
    return changes.filter(col("change_type") == INSERT).select(
        col(date_col).alias("load_date")
    )


def _format_log_entries(
    table: Dimension | Fact, counts: DataFrame, rows_updated: Column
) -> DataFrame:
    return counts.select(
        lit(table.name).alias("table_name"),
        "load_date",
        "source_rows",
        "rows_inserted",
        rows_updated.alias("rows_updated"),
    )
