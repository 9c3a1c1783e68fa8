"""The retail chain's seven source entities and their table schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType

from tillhouse.schemas import (
    AMOUNT,
    DATE,
    PRICE,
    DOUBLE,
    TEXT,
    TIMESTAMP,
    LONG,
    columns,
)

LINEAGE_SCHEMA = columns(source_file=TEXT, load_date=DATE)
RAW_DOCUMENT_SCHEMA = columns(raw=TEXT)


@dataclass(frozen=True, eq=False)
class Entity:
    """A source entity, with its landing folder and its schemas before and after cleaning."""

    name: str
    folder: str
    id_column: str
    delivered: StructType
    cleaned: StructType

    def __repr__(self) -> str:
        return self.name

    @property
    def is_document(self) -> bool:
        """Whether the source records are JSON documents rather than CSV lines."""
        return self.delivered == RAW_DOCUMENT_SCHEMA

    @property
    def file_ending(self) -> str:
        return ".json" if self.is_document else ".csv"

    @property
    def bronze_schema(self) -> StructType:
        return columns(self.delivered, LINEAGE_SCHEMA)

    @property
    def silver_columns(self) -> list[str]:
        """The silver columns exposed to consumers, excluding internal metadata columns."""
        return self.cleaned.names + LINEAGE_SCHEMA.names

    @property
    def silver_schema(self) -> StructType:
        """The full schema of the stored silver table.

        ``bronze_rows`` counts the rows in the batch that were deduplicated into a silver row, and
        ``run_no`` orders the cleaning runs within a load date. JSON entities also keep the source
        ID in ``given_id``, because the initial build fills in missing IDs.
        """
        given_id_schema = columns(given_id=TEXT) if self.is_document else columns()
        return columns(
            self.cleaned, LINEAGE_SCHEMA, given_id_schema, bronze_rows=LONG, run_no=LONG
        )


CUSTOMERS = Entity(
    name="customers",
    folder="raw_csv/customers",
    id_column="customer_id",
    delivered=columns(
        customer_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone=TEXT,
        city=TEXT,
        state=TEXT,
        loyalty_tier=TEXT,
        created_at=TIMESTAMP,
    ),
    cleaned=columns(
        customer_id=TEXT,
        clean_customer_id=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        email=TEXT,
        phone=TEXT,
        city=TEXT,
        state=TEXT,
        loyalty_tier=TEXT,
        created_at=TIMESTAMP,
    ),
)

PRODUCTS = Entity(
    name="products",
    folder="raw_csv/products",
    id_column="product_id",
    delivered=columns(
        product_id=TEXT, product_name=TEXT, category=TEXT, price=PRICE, brand=TEXT
    ),
    cleaned=columns(
        product_id=TEXT,
        clean_product_id=TEXT,
        product_name=TEXT,
        category=TEXT,
        brand=TEXT,
        price=PRICE,
    ),
)

STORES = Entity(
    name="stores",
    folder="raw_csv/stores",
    id_column="store_id",
    delivered=columns(
        store_id=TEXT, store_name=TEXT, city=TEXT, state=TEXT, region=TEXT
    ),
    cleaned=columns(
        store_id=TEXT,
        clean_store_id=TEXT,
        store_name=TEXT,
        city=TEXT,
        state=TEXT,
        region=TEXT,
    ),
)

SALES_HEADER = Entity(
    name="sales_header",
    folder="raw_csv/sales_header",
    id_column="transaction_id",
    delivered=columns(
        transaction_id=TEXT,
        customer_id=TEXT,
        store_id=TEXT,
        transaction_timestamp=TIMESTAMP,
        total_amount=AMOUNT,
    ),
    cleaned=columns(
        transaction_id=TEXT,
        customer_id=TEXT,
        clean_customer_id=TEXT,
        store_id=TEXT,
        clean_store_id=TEXT,
        transaction_timestamp=TIMESTAMP,
        total_amount=AMOUNT,
    ),
)

LINE_ITEMS = Entity(
    name="line_items",
    folder="raw_csv/sales_line_items",
    id_column="line_item_id",
    delivered=columns(
        line_item_id=LONG,
        transaction_id=TEXT,
        product_id=TEXT,
        quantity=LONG,
        price=PRICE,
    ),
    cleaned=columns(
        line_item_id=LONG,
        transaction_id=TEXT,
        product_id=TEXT,
        clean_product_id=TEXT,
        quantity=LONG,
        price=PRICE,
    ),
)

PROMOTIONS = Entity(
    name="promotions",
    folder="raw_json/promotions",
    id_column="promotion_id",
    delivered=RAW_DOCUMENT_SCHEMA,
    cleaned=columns(
        promotion_id=TEXT,
        promo_name=TEXT,
        discount_percent=DOUBLE,
        start_date=DATE,
        end_date=DATE,
    ),
)

LOYALTY_RULES = Entity(
    name="loyalty_rules",
    folder="raw_json/loyalty_rules",
    id_column="rule_id",
    delivered=RAW_DOCUMENT_SCHEMA,
    cleaned=columns(rule_id=TEXT, tier=TEXT, points_per_100=DOUBLE, benefits=TEXT),
)

ENTITIES = (
    CUSTOMERS,
    PRODUCTS,
    STORES,
    SALES_HEADER,
    LINE_ITEMS,
    PROMOTIONS,
    LOYALTY_RULES,
)
