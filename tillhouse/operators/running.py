"""Distributed running totals for series too large for a single task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, log1p, signum, zeroifnull


def with_running_total(
    df: DataFrame, series_col: str, order_col: str, bucket: Column, value_col: str
) -> DataFrame:
    """Add ``total_before``, the sum of ``value_col`` over the preceding rows of each series.

    ``order_col`` must be unique within a series. ``bucket`` must split it into a bounded number of
    ranges and be non-decreasing in it. Buckets are summed in parallel, and only the bucket totals
    are gathered and broadcast.
    """

    def sum_preceding(window: WindowSpec) -> Column:
        return zeroifnull(
            F.sum(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))
        )

    bucketed = df.withColumn("_band", bucket)
    offsets = (
        bucketed.groupBy(series_col, "_band")
        .agg(F.sum(value_col).alias(value_col))
        .withColumn(
            "_offset", sum_preceding(Window.partitionBy(series_col).orderBy("_band"))
        )
        .drop(value_col)
    )
    sum_within_bucket = sum_preceding(
        Window.partitionBy(series_col, "_band").orderBy(order_col)
    )
    return bucketed.join(broadcast(offsets), [series_col, "_band"]).select(
        *df.columns, (col("_offset") + sum_within_bucket).alias("total_before")
    )


def magnitude_bucket(value: Column) -> Column:
    """Return a log-scale bucket about 3% wide; fewer than 6,000 cover the full decimal range."""
    return floor(signum(value) * log1p(F.abs(value)) * 32)
