"""Denormalized views of the star schema that can be queried without joins."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_replace

from tillhouse.functions.sales import line_amount, sales_month
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import Lookup
from tillhouse.plans.dimensions import (
    CUSTOMER,
    LOYALTY_RULE,
    PRODUCT,
    PROMOTION,
    STORE,
    Dimension,
)
from tillhouse.plans.facts import HEADER_FACT, LINE_FACT, Fact, with_business_keys
from tillhouse.plans.silver import FILLED_ID_PREFIX
from tillhouse.schemas import DATE, MONEY, PRICE, TEXT, TIMESTAMP, LONG, columns
from tillhouse.session import materialize

StarSchema = Mapping[Dimension | Fact, DataFrame]

LINE_COLUMNS = ("line_item_id", "transaction_id", PRODUCT.key, "quantity", "price")
SALES_DETAIL = columns(
    line_item_id=LONG,
    transaction_id=TEXT,
    transaction_timestamp=TIMESTAMP,
    clean_product_id=TEXT,
    product_name=TEXT,
    category=TEXT,
    brand=TEXT,
    clean_store_id=TEXT,
    store_name=TEXT,
    region=TEXT,
    clean_customer_id=TEXT,
    customer_city=TEXT,
    loyalty_tier=TEXT,
    quantity=LONG,
    price=PRICE,
    line_amount=MONEY,
    sales_month=DATE,
)


def sales_detail(star: StarSchema) -> DataFrame:
    """Join each sales line to its product and its header's timestamp, store and customer version.

    Lines without a header are kept. The output is rebalanced by month, so a small month gets one
    task and a large one is split across many. Broadcastable dimensions are joined after the last
    shuffle, so only their keys are shuffled, not their attributes. The lines are scanned twice.
    """
    lookups = {
        dimension: Lookup(
            star[dimension].select(dimension.key, dimension.business_key, *attrs),
            dimension.key,
        )
        for dimension, attrs in [
            (STORE, ["store_name", "region"]),
            (CUSTOMER, [col("city").alias("customer_city"), "loyalty_tier"]),
            (PRODUCT, ["product_name", "category", "brand"]),
        ]
    }

    def join_dims(
        df: DataFrame, dimensions: Iterable[Dimension], broadcast: bool
    ) -> DataFrame:
        for dimension in dimensions:
            if lookups[dimension].is_small == broadcast:
                df = lookups[dimension].join(df, "left").drop(dimension.key)
        return df

    headers = star[HEADER_FACT].select(
        "transaction_id", "transaction_timestamp", STORE.key, CUSTOMER.key
    )
    receipts = materialize(
        join_dims(headers, HEADER_FACT.dimensions, broadcast=False), "receipts"
    )
    lines = Lookup(receipts, "transaction_id").join(
        star[LINE_FACT].select(*LINE_COLUMNS), "left"
    )
    lines = join_dims(lines, LINE_FACT.dimensions, broadcast=False)
    by_month = lines.withColumn("sales_month", sales_month()).hint(
        "rebalance", "sales_month"
    )
    return (
        join_dims(by_month, lookups, broadcast=True)
        .withColumn("line_amount", line_amount().cast(MONEY))
        .select(*SALES_DETAIL.names)
    )


def build_fact_records(star: StarSchema) -> DataFrame:
    """Union both fact tables into one schema, replacing surrogate keys with business keys."""
    amounts = {HEADER_FACT: col("total_amount"), LINE_FACT: line_amount()}
    records = union_by_name(
        with_business_keys(fact, star[fact], star).withColumns(
            {
                "entity": lit(fact.entity.name),
                "record_id": col(fact.key).cast(TEXT),
                "amount": amount.cast(MONEY),
            }
        )
        for fact, amount in amounts.items()
    )
    keys = [
        "clean_customer_id",
        "customer_start_date",
        "clean_store_id",
        "clean_product_id",
    ]
    return records.select(
        "entity", "record_id", "transaction_id", *keys, "amount", "source_file"
    )


def build_offer_records(star: StarSchema) -> DataFrame:
    """Union promotions and loyalty rules, replacing placeholder ids with ``UNKNOWN``."""

    def to_offers(
        dimension: Dimension, name_col: str, rate_col: str, *extra_cols: str
    ) -> DataFrame:
        display_id = regexp_replace(
            dimension.business_key, rf"\A{FILLED_ID_PREFIX}\d+\z", "UNKNOWN"
        )
        return star[dimension].select(
            lit(dimension.entity.name).alias("entity"),
            col(dimension.key).alias("record_sk"),
            display_id.alias("record_id"),
            col(name_col).alias("name"),
            col(rate_col).alias("rate"),
            *extra_cols,
        )

    promotions = to_offers(
        PROMOTION, "promo_name", "discount_percent", "start_date", "end_date"
    )
    return union_by_name(
        [promotions, to_offers(LOYALTY_RULE, "tier", "points_per_100", "benefits")]
    )
