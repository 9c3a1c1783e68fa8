"""Validate the star schema's key constraints, which Parquet tables cannot declare."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    isnotnull,
    isnull,
    lead,
    lit,
    zeroifnull,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.plans.dimensions import DIMENSIONS, Dimension
from tillhouse.plans.facts import FACTS, HEADER_FACT, LINE_FACT, Fact

StarSchema = Mapping[Dimension | Fact, DataFrame]


def audit_integrity(tables: StarSchema) -> DataFrame:
    """Count constraint violations, returning one row per table, rule and column.

    The merges enforce every rule but one: headers and lines are merged independently, so a
    line's ``transaction_id`` may have no matching header.
    """
    return union_by_name(
        violations_df.agg(
            lit(table.name).alias("table_name"),
            lit(rule).alias("rule"),
            lit(column).alias("column_name"),
            zeroifnull(F.sum("count")).alias("violations"),
        )
        for table, rule, column, violations_df in _iter_integrity_checks(tables)
    )


def _iter_integrity_checks(
    tables: StarSchema,
) -> Iterator[tuple[Dimension | Fact, str, str, DataFrame]]:
    for table in (*DIMENSIONS, *FACTS):
        yield table, "unique", table.key, _count_duplicate_keys(
            tables[table], table.key
        )
    for dimension in DIMENSIONS:
        key = dimension.business_key
        if dimension.versioned:
            yield dimension, "no_overlap", key, _find_overlapping_versions(
                tables[dimension], key
            )
        else:
            yield dimension, "unique", key, _count_duplicate_keys(
                tables[dimension], key
            )
    for fact in FACTS:
        for dimension in fact.dimensions:
            key = dimension.surrogate_key
            yield fact, "resolves", key, _count_dangling_keys(
                tables[fact], tables[dimension], key
            )
    key = HEADER_FACT.key
    yield LINE_FACT, "resolves", key, _count_dangling_keys(
        tables[LINE_FACT], tables[HEADER_FACT], key
    )


def _count_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.filter(isnotnull(key)).groupBy(key).count()


def _count_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    return _count_by_key(df, key).select((col("count") - 1).alias("count"))


def _count_dangling_keys(df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Count rows per key missing from ``parent_df``, aggregating before the join to avoid skew."""
    return _count_by_key(df, key).join(parent_df.select(key), key, "left_anti")


def _find_overlapping_versions(versions: DataFrame, key: str) -> DataFrame:
    version_window = Window.partitionBy(key).orderBy(
        "start_date", asc_nulls_last("end_date")
    )
    with_next_df = versions.withColumn(
        "next_start", lead("start_date").over(version_window)
    )
    overlaps_next = isnull("end_date") | (col("end_date") > col("next_start"))
    return with_next_df.filter(isnotnull("next_start") & overlaps_next).select(
        lit(1).alias("count")
    )
