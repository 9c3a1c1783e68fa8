"""The two gold fact tables: surrogate key lookups, orphan detection and incremental merges."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, greatest, isnull, lag, lit, when
from pyspark.sql.types import StructType

from tillhouse.entities import LINE_ITEMS, SALES_HEADER, Entity
from tillhouse.functions.batches import batch_sequence
from tillhouse.operators.frames import empty_dataframe
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.merge import INSERT, compute_merge_changes, collapse_batches
from tillhouse.operators.versions import is_effective_on
from tillhouse.plans.dimensions import CUSTOMER, PRODUCT, STORE, Dimension
from tillhouse.schemas import (
    AMOUNT,
    DATE,
    BOOLEAN,
    PRICE,
    TEXT,
    TIMESTAMP,
    LONG,
    columns,
)

Dimensions = Mapping[Dimension, DataFrame]

# Updates preserve the source file and load date of a fact row's original insert.
_INSERT_ONLY = ("source_file", "inserted_on")


@dataclass(frozen=True, eq=False)
class Fact:
    """A fact table with one row per entity id."""

    name: str
    entity: Entity
    dimensions: tuple[Dimension, ...]
    published: StructType

    def __repr__(self) -> str:
        return self.name

    @property
    def key(self) -> str:
        return self.entity.id_column

    @property
    def schema(self) -> StructType:
        """The storage schema.

        ``load_date`` and ``run_no`` identify the batch that a row's values came from.
        ``merged_on`` is the date on which all its dimension rows were available.
        """
        return columns(
            self.published,
            inserted_on=DATE,
            load_date=DATE,
            run_no=LONG,
            merged_on=DATE,
            change_type=TEXT,
        )

    @property
    def orphan_schema(self) -> StructType:
        """The full silver schema, so that orphans can be replayed, plus missing-dimension flags."""
        flags = {missing_flag_name(dimension): BOOLEAN for dimension in self.dimensions}
        return columns(self.entity.silver_schema, **flags)


HEADER_FACT = Fact(
    name="fact_sales_header",
    entity=SALES_HEADER,
    dimensions=(CUSTOMER, STORE),
    published=columns(
        transaction_id=TEXT,
        customer_sk=LONG,
        store_sk=LONG,
        transaction_timestamp=TIMESTAMP,
        total_amount=AMOUNT,
        source_file=TEXT,
    ),
)

LINE_FACT = Fact(
    name="fact_sales_line_items",
    entity=LINE_ITEMS,
    dimensions=(PRODUCT,),
    published=columns(
        line_item_id=LONG,
        transaction_id=TEXT,
        product_sk=LONG,
        quantity=LONG,
        price=PRICE,
        source_file=TEXT,
    ),
)

FACTS = (HEADER_FACT, LINE_FACT)


def missing_flag_name(dimension: Dimension) -> str:
    """Return the name of the orphan column that flags a failed lookup in ``dimension``."""
    return f"missing_{dimension.surrogate_key.removesuffix('_sk')}"


def with_keys(fact: Fact, silver: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Add the surrogate keys effective on each row's load date, or null if there is no match.

    The point-in-time lookup returns the same keys even if the dimensions contain later loads.
    """
    load_date = col("load_date")
    df = silver.withColumn("merged_on", load_date)
    for dimension in fact.dimensions:
        dim_df = dimensions[dimension]
        key = dimension.surrogate_key
        if dimension.versioned:
            versions = dim_df.select(
                dimension.business_key, key, "start_date", "end_date"
            )
            df = Lookup(versions, dimension.business_key).join(
                df, "left", is_effective_on(load_date)
            )
        else:
            effective_key = when(col("inserted_on") <= load_date, col(key))
            df = _join_on_business_key(df, dimension, dim_df).withColumn(
                key, effective_key
            )
        df = df.drop("inserted_on", "start_date", "end_date")
    return df


def with_awaited_keys(
    fact: Fact, silver: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Add surrogate keys as of the first date, on or after the load date, when all resolve."""
    merged_on = col("merged_on")
    df = silver.withColumn("merged_on", col("load_date"))
    # Join SCD1 dimensions first: they can delay the merge date, which selects the SCD2 version.
    for dimension in sorted(fact.dimensions, key=lambda dimension: dimension.versioned):
        dim_df = dimensions[dimension]
        key = dimension.business_key
        if dimension.versioned:
            versions = _with_previous_end(dimension, dim_df)
            is_first_valid = (
                isnull("previous_end") | (col("previous_end") <= merged_on)
            ) & (isnull("end_date") | (col("end_date") > merged_on))
            df = Lookup(versions, key).join(df, "left", is_first_valid)
        else:
            df = _join_on_business_key(df, dimension, dim_df)
        df = df.withColumn("merged_on", greatest(merged_on, dimension.known_from))
        df = df.drop("inserted_on", "start_date", "end_date", "previous_end")
    return df


def is_orphan(fact: Fact) -> Column:
    """Return whether any of the row's surrogate keys is null after the dimension lookups."""
    return reduce(
        or_, (isnull(dimension.surrogate_key) for dimension in fact.dimensions)
    )


def get_orphan_rows(fact: Fact, keyed_df: DataFrame) -> DataFrame:
    """Return the rows with a failed dimension lookup, in the fact's orphan schema."""
    flags = {
        missing_flag_name(dimension): isnull(dimension.surrogate_key)
        for dimension in fact.dimensions
    }
    return (
        keyed_df.filter(is_orphan(fact))
        .withColumns(flags)
        .select(*fact.orphan_schema.names)
    )


def compute_fact_changes(
    fact: Fact, target: DataFrame, keyed_df: DataFrame, only_newer: bool = False
) -> DataFrame:
    """Return the upserts from merging the batches in ``keyed_df`` into ``target``, oldest first.

    Each id takes its values from the latest batch, regardless of event timestamp. With
    ``only_newer``, a target row is updated only by a batch later than the one it came from.
    """
    resolved = keyed_df.filter(~is_orphan(fact)).withColumn(
        "inserted_on", col("load_date")
    )
    source = resolved.select(
        *(name for name in fact.schema.names if name != "change_type")
    )
    upserts = collapse_batches(source, fact.key, batch_sequence(), _INSERT_ONLY)
    is_newer = (
        _arrival_order("source") > _arrival_order("target") if only_newer else None
    )
    return compute_merge_changes(target, upserts, fact.key, _INSERT_ONLY, is_newer)


def build_fact(fact: Fact, keyed_df: DataFrame) -> DataFrame:
    """Build the fact table by merging all batches in ``keyed_df`` into an empty table."""
    return compute_fact_changes(
        fact, empty_dataframe(keyed_df.sparkSession, fact.schema), keyed_df
    )


def build_single_batch_fact(fact: Fact, keyed_df: DataFrame) -> DataFrame:
    """Return the same result as :func:`build_fact` for a single batch, without a shuffle."""
    audit_cols = {"inserted_on": col("load_date"), "change_type": lit(INSERT)}
    return (
        keyed_df.filter(~is_orphan(fact))
        .withColumns(audit_cols)
        .select(*fact.schema.names)
    )


def with_business_keys(fact: Fact, df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Join on surrogate keys to add the business keys and the customer version's start date."""
    for dimension in fact.dimensions:
        dim_df = dimensions[dimension]
        key = dimension.surrogate_key
        if dimension.versioned:
            start_date = col("start_date").alias(key.replace("_sk", "_start_date"))
            df = Lookup(
                dim_df.select(key, dimension.business_key, start_date), key
            ).join(df)
        else:
            df = Lookup(dim_df.select(key, dimension.business_key), key).join(df)
    return df


def _join_on_business_key(
    df: DataFrame, dimension: Dimension, dim_df: DataFrame
) -> DataFrame:
    keys_df = dim_df.select(
        dimension.business_key, dimension.surrogate_key, "inserted_on"
    )
    return Lookup(keys_df, dimension.business_key).join(df, "left")


def _with_previous_end(dimension: Dimension, dim_df: DataFrame) -> DataFrame:
    """Drop versions closed on their start date and add the previous version's end date."""
    key_window = Window.partitionBy(dimension.business_key).orderBy("start_date")
    return dim_df.filter(is_effective_on(col("start_date"))).select(
        dimension.business_key,
        dimension.surrogate_key,
        "start_date",
        "end_date",
        lag("end_date").over(key_window).alias("previous_end"),
    )


def _arrival_order(table_alias: str) -> Column:
    return batch_sequence(f"{table_alias}.load_date", col(f"{table_alias}.run_no"))
