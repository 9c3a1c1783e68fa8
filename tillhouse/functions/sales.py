"""Measure and date expressions shared across sales jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, trunc

from tillhouse.schemas import MONEY


def line_amount() -> Column:
    """Return the line item amount: quantity times the price paid."""
    return col("quantity") * col("price")


def sales_date() -> Column:
    """Return the transaction date, without time zone conversion."""
    return col("transaction_timestamp").cast("date")


def sales_month() -> Column:
    """Return the first day of the transaction month."""
    return trunc(sales_date(), "month")


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of ``amount``, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY)


def money_or_zero(amount: Column | str) -> Column:
    """Cast ``amount`` to ``MONEY``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY)
