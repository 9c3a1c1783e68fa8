"""Surrogate key generation without a global sequence."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    pmod,
    xxhash64,
)

NUM_KEY_BUCKETS = 1024


def fill_surrogate_keys(
    df: DataFrame,
    target: DataFrame,
    surrogate_key: str,
    business_key: str,
    order: Sequence[Column | str],
) -> DataFrame:
    """Fill each null ``surrogate_key`` with a positive integer not already used in ``target``.

    A global sequence would send all rows through one task. Instead, the business key is hashed
    into one of ``NUM_KEY_BUCKETS`` buckets, and bucket n assigns n + 1, n + 1 + NUM_KEY_BUCKETS
    and so on in ``order``. If that order starts with the load date, keys are stable across retries
    and however dates are grouped into runs. Only one high-water mark per bucket is broadcast.
    """
    key = col(surrogate_key)
    high_water_marks = target.groupBy(
        pmod(key - 1, lit(NUM_KEY_BUCKETS)).alias("_lane")
    ).agg(F.max(key).alias("_last_key"))
    running_window = (
        Window.partitionBy("_lane")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_key = coalesce("_last_key", col("_lane") + (1 - NUM_KEY_BUCKETS))
    next_key = last_key + count_if(key.isNull()).over(running_window) * NUM_KEY_BUCKETS
    return (
        df.withColumn("_lane", pmod(xxhash64(business_key), lit(NUM_KEY_BUCKETS)))
        .join(broadcast(high_water_marks), "_lane", "left")
        .withColumn(surrogate_key, coalesce(key, next_key))
        .select(*df.columns)
    )
