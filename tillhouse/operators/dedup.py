"""Deterministic deduplication by key, using a total order to choose the row to keep.

Rows are ranked by the ``order`` expressions and then by all remaining columns from left to right,
with nulls lowest. The highest-ranked row is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    row_number,
    spark_partition_id,
    struct,
    when,
)

SortOrder = Sequence[Column | str]


def latest_first_order(column: str, nulls_first: bool = True) -> SortOrder:
    """Return an order that ranks the greatest ``column`` value first, with nulls first or last."""
    return [isnull(column), column] if nulls_first else [column]


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder = (),
    count_as: str | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Keep the highest-ranked row per key, optionally adding the key's row count as ``count_as``.

    Partial aggregation runs before the shuffle, so each task emits one row per key regardless of
    skew. ``aggregates`` are additional aggregations over all of a key's rows.
    """
    if count_as:
        aggregates[count_as] = count("*")
    deduplicated = df.groupBy(*keys).agg(
        F.max(_ranking_struct(df, keys, order)).alias("_winner"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    output_cols = (name if name in keys else f"_winner.{name}" for name in df.columns)
    return deduplicated.select(*output_cols, *aggregates)


def get_duplicate_rows(
    df: DataFrame, keys: Sequence[str], order: SortOrder = ()
) -> DataFrame:
    """Return the rows that :func:`deduplicate_by_key` drops, including copies of the kept row.

    Rows are ranked within their input partition first, and only each partition's top row is
    ranked globally, so no single task sorts all the rows of a hot key.
    """

    def row_number_within(partition_col: Column | str) -> Column:
        ranking = _ranking_struct(df, keys, order).desc()
        return row_number().over(
            Window.partitionBy(*keys, partition_col).orderBy(ranking)
        )

    is_local_duplicate = col("_heat_place") > 1
    return (
        df.withColumn("_heat", spark_partition_id())
        .withColumn("_heat_place", row_number_within("_heat"))
        .withColumn(
            "_final_place", row_number_within(when(is_local_duplicate, col("_heat")))
        )
        .filter(is_local_duplicate | (col("_final_place") > 1))
        .select(*df.columns)
    )


def _ranking_struct(df: DataFrame, keys: Sequence[str], order: SortOrder) -> Column:
    """Build a struct of all non-key columns that sorts in ranking order."""
    excluded_cols = {*keys, *(expr for expr in order if isinstance(expr, str))}
    sort_cols = [
        expr if isinstance(expr, str) else expr.alias(f"_order_{index}")
        for index, expr in enumerate(order)
    ]
    return struct(
        *sort_cols, *(name for name in df.columns if name not in excluded_cols)
    )
