"""MERGE (upsert) for plain Parquet tables.

These functions return only the changed rows, so write volume scales with the size of the batch
rather than the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, first, isnull, lead, struct, when

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


class AmbiguousMergeError(ValueError):
    """Raised when multiple source rows in one batch would change the same target row."""


def collapse_batches(
    source: DataFrame, key: str, batch_seq: Column, insert_only: Sequence[str] = ()
) -> DataFrame:
    """Collapse multiple batches into one row per key, as if they were merged sequentially.

    The ``insert_only`` columns come from the key's first batch and the others from its last, and
    ``deliveries`` counts its batches. Any backlog therefore needs only one merge. ``source`` must
    have at most one row per key and ``batch_seq``, which bounds each window by the batch count.
    """
    key_window = Window.partitionBy(key).orderBy("_arrival")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sequenced = source.withColumn("_arrival", batch_seq).withColumns(
        {
            **{name: first(name).over(running_window) for name in insert_only},
            "deliveries": F.count("*").over(running_window),
            "_next_arrival": lead("_arrival").over(key_window),
        }
    )
    return sequenced.filter(isnull("_next_arrival")).drop("_arrival", "_next_arrival")


def compute_merge_changes(
    target: DataFrame,
    source: DataFrame,
    key: str,
    insert_only: Sequence[str] = (),
    update_if: Column | None = None,
) -> DataFrame:
    """Return the full rows that a MERGE would insert or update, with their ``change_type``.

    Keys must be unique on both sides; a null key never matches and is inserted. Updates preserve
    the ``insert_only`` columns and any columns missing from the source.
    ``update_if`` may compare ``source.<column>`` with ``target.<column>`` to skip matched rows.
    """
    is_matched = col(f"target.{key}").isNotNull()
    joined = source.alias("source").join(
        target.alias("target"), col(f"source.{key}") == col(f"target.{key}"), "left"
    )
    if update_if is not None:
        joined = joined.filter(~is_matched | update_if)

    def merge_column(name: str) -> Column | str:
        old, new = f"target.{name}", f"source.{name}"
        if name in insert_only:
            return when(is_matched, col(old)).otherwise(col(new)).alias(name)
        return new if name in source.columns else old

    return joined.select(
        *(merge_column(name) for name in target.columns if name != "change_type"),
        when(is_matched, UPDATE).otherwise(INSERT).alias("change_type"),
    )


def validate_unique_keys(source: DataFrame, keys: Sequence[str]) -> None:
    """Raise :class:`AmbiguousMergeError` if two source rows share the same non-null ``keys``."""
    duplicates = (
        source.dropna(subset=list(keys)).groupBy(*keys).count().filter(col("count") > 1)
    )
    count, example = duplicates.agg(F.count("*"), F.min(struct(*keys))).first()
    if count:
        raise AmbiguousMergeError(
            f"{count} keys have several source rows, such as {example.asDict()}"
        )


def diff_snapshots(
    old: DataFrame, new: DataFrame, key: str, compared: Sequence[str]
) -> DataFrame:
    """Return the inserts, updates and deletes from ``old`` to ``new``, with both sides' values.

    Non-null keys must be unique on each side. Values are compared with null-safe equality.
    """
    before = old.select(key, struct(*compared).alias("old"))
    after = new.select(key, struct(*compared).alias("new"))
    change_type = (
        when(isnull("old"), INSERT).when(isnull("new"), DELETE).otherwise(UPDATE)
    )
    value_cols = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in compared
        for side in ("old", "new")
    ]
    return (
        before.join(after, key, "full")
        .filter(~equal_null("old", "new"))
        .select(key, change_type.alias("change_type"), *value_cols)
    )
