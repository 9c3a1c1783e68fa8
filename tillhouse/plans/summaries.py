"""The six summary tables.

They are built from the append-only silver layer and join on raw ids, so a record delivered in
several batches is counted once per batch. Pass the output of ``silver.latest`` to count it once.
Sales are aggregated before joining so that best-selling products do not skew the join.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_distinct,
    desc_nulls_first,
    isnotnull,
    isnull,
    posexplode,
    sort_array,
    struct,
    try_divide,
)
from pyspark.sql.types import StructType

from tillhouse.entities import (
    CUSTOMERS,
    LINE_ITEMS,
    PRODUCTS,
    SALES_HEADER,
    STORES,
    Entity,
)
from tillhouse.functions.sales import line_amount, money_sum, sales_date
from tillhouse.schemas import DATE, MONEY, DOUBLE, TEXT, LONG, columns


def total_sales(headers: DataFrame) -> DataFrame:
    """Return a single row with total revenue and the exact count of distinct transactions."""
    return headers.agg(
        money_sum("total_amount").alias("total_revenue"),
        count_distinct("transaction_id").alias("total_transactions"),
    )


def order_value() -> Column:
    """Compute revenue per transaction from the columns of :func:`total_sales`."""
    revenue = col("total_revenue").cast("double")
    return try_divide(revenue, "total_transactions").alias("avg_order_value")


def avg_order_value(totals: DataFrame) -> DataFrame:
    """Compute the average order value from the output of :func:`total_sales`."""
    return totals.select(order_value())


def sales_by_store(headers: DataFrame, stores: DataFrame) -> DataFrame:
    """Sum revenue by raw store id and store name."""
    store_sales = headers.groupBy("store_id").agg(F.sum("total_amount").alias("sales"))
    return (
        store_sales.join(stores.select("store_id", "store_name"), "store_id")
        .groupBy("store_id", "store_name")
        .agg(money_sum("sales").alias("total_sales"))
    )


def aggregate_product_sales(lines: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Sum units and revenue by raw product id and any extra grouping columns."""
    return lines.groupBy("product_id", *extra_group_cols).agg(
        F.sum("quantity").alias("total_quantity_sold"),
        money_sum(line_amount()).alias("revenue"),
    )


def sum_product_sales(sales: DataFrame, group_col: str) -> DataFrame:
    """Roll up the output of :func:`aggregate_product_sales` by ``group_col``."""
    return sales.groupBy(group_col).agg(
        F.sum("total_quantity_sold").alias("total_quantity_sold"),
        money_sum("revenue").alias("revenue"),
    )


def sales_by_product_name(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Join :func:`aggregate_product_sales` output to products on raw id and sum by product name."""
    joined_df = sales.join(products.select("product_id", "product_name"), "product_id")
    return sum_product_sales(joined_df, "product_name")


def top_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sum units and revenue by product name, without limiting the result."""
    return sales_by_product_name(aggregate_product_sales(lines), products)


def rank_top_products(sales_by_name: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` rows of :func:`top_products` with the highest revenue, ranked from 1.

    Each task emits only its local top ``k``, and only the final ``k`` rows are assigned a rank.
    """
    sort_key = struct(-col("revenue"), isnull("product_name"), *sales_by_name.columns)
    candidates_df = sales_by_name.filter(isnotnull("revenue")).select(
        sort_key.alias("row")
    )
    top_k_df = candidates_df.orderBy("row").limit(k)
    ranked_df = top_k_df.agg(sort_array(collect_list("row")).alias("rows")).select(
        posexplode("rows").alias("place", "row")
    )
    return ranked_df.select(
        (col("place") + 1).alias("sales_rank"),
        *(f"row.{name}" for name in sales_by_name.columns),
    )


def customer_segment(customers: DataFrame) -> DataFrame:
    """Count customer records per loyalty tier."""
    return customers.groupBy("loyalty_tier").agg(count("*").alias("total_customers"))


def daily_sales(headers: DataFrame) -> DataFrame:
    """Sum revenue by calendar day, grouping undated sales under a null date."""
    by_day = headers.groupBy(sales_date().alias("sales_date"))
    return by_day.agg(money_sum("total_amount").alias("daily_revenue"))


@dataclass(frozen=True, eq=False)
class Summary:
    """A summary table definition: its build function, inputs, schema and display order."""

    build: Callable[..., DataFrame]
    inputs: tuple[Entity | Summary, ...]
    schema: StructType
    order: Callable[[], Column] | None = None

    def __repr__(self) -> str:
        return self.name

    @property
    def name(self) -> str:
        return self.build.__name__

    def in_order(self, df: DataFrame) -> DataFrame:
        return df.orderBy(self.order()) if self.order else df


TOTAL_SALES = Summary(
    total_sales, (SALES_HEADER,), columns(total_revenue=MONEY, total_transactions=LONG)
)
SALES_BY_STORE = Summary(
    sales_by_store,
    (SALES_HEADER, STORES),
    columns(store_id=TEXT, store_name=TEXT, total_sales=MONEY),
)
TOP_PRODUCTS = Summary(
    top_products,
    (LINE_ITEMS, PRODUCTS),
    columns(product_name=TEXT, total_quantity_sold=LONG, revenue=MONEY),
    order=lambda: desc_nulls_first("revenue"),
)
CUSTOMER_SEGMENT = Summary(
    customer_segment, (CUSTOMERS,), columns(loyalty_tier=TEXT, total_customers=LONG)
)
DAILY_SALES = Summary(
    daily_sales,
    (SALES_HEADER,),
    columns(sales_date=DATE, daily_revenue=MONEY),
    order=lambda: asc_nulls_last("sales_date"),
)
AVG_ORDER_VALUE = Summary(
    avg_order_value, (TOTAL_SALES,), columns(avg_order_value=DOUBLE)
)

SUMMARIES = (
    TOTAL_SALES,
    SALES_BY_STORE,
    TOP_PRODUCTS,
    CUSTOMER_SEGMENT,
    DAILY_SALES,
    AVG_ORDER_VALUE,
)
