"""Detect collisions where different raw ids normalize to the same clean id."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, length, lit

from tillhouse.functions.ids import ID_WIDTHS, digits, fixed_width_id
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.dimensions import Dimension


def find_ambiguous_merges(dimension: Dimension, silver: DataFrame) -> DataFrame:
    """Find clean ids with multiple silver rows in a batch, along with the raw id the merge keeps.

    ``target_exists`` distinguishes an ambiguous update from a duplicate insert.
    """
    key_counts = silver.groupBy(
        "load_date", col(dimension.business_key).alias("clean_id")
    ).agg(
        count("*").alias("source_rows"),
        F.max(dimension.entity.id_column).alias("kept_id"),
    )
    first_seen = F.min("load_date").over(Window.partitionBy("clean_id"))
    return key_counts.select(
        lit(dimension.entity.name).alias("entity"),
        "*",
        (col("load_date") > first_seen).alias("target_exists"),
    ).filter(col("source_rows") > 1)


def find_id_collisions(tables: Iterable[DataFrame]) -> DataFrame:
    """Find clean ids shared by multiple raw ids across all customer, product and store id columns.

    Formatting variants of the same id are harmless. Ids that were truncated or have no digits are
    flagged because they may belong to a different record.
    """
    tables = list(tables)
    return union_by_name(
        _find_column_collisions(
            union_by_name(df.select(id_col) for df in tables if id_col in df.columns),
            id_col,
        )
        for id_col in ID_WIDTHS
        if any(id_col in df.columns for df in tables)
    )


def _find_column_collisions(ids_df: DataFrame, id_col: str) -> DataFrame:
    width = ID_WIDTHS[id_col]
    digit_count = length(digits(id_col))
    return (
        ids_df.dropna()
        .groupBy(id_col)
        .count()
        .groupBy(
            lit(id_col.removesuffix("_id")).alias("id_kind"),
            fixed_width_id(id_col, width).alias("clean_id"),
        )
        .agg(
            count("*").alias("raw_ids"),
            F.sum("count").alias("row_count"),
            bool_or(digit_count > width).alias("has_cut"),
            bool_or(digit_count == 0).alias("has_no_digits"),
        )
        .filter(col("raw_ids") > 1)
    )
