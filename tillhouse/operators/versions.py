"""SCD Type 2 history: one row per key and validity period of its tracked values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.operators.merge import INSERT, UPDATE

CURRENT, CLOSED = "Y", "N"


def comparable(text: Column | str) -> Column:
    """Normalize a tracked value for change detection, treating null as an empty string."""
    return coalesce(text, lit(""))


def is_effective_on(as_of: Column) -> Column:
    """Return whether a version was current at the end of the ``as_of`` date."""
    return (col("start_date") <= as_of) & (
        isnull("end_date") | (col("end_date") > as_of)
    )


def compute_scd2_changes(
    history: DataFrame,
    source: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    batch_seq: Column,
    reopen: bool = True,
) -> DataFrame:
    """Return the versions that ``source`` opens or closes, with the columns of ``history``.

    ``source`` may hold any number of batches, with one row per key and ``batch_seq`` and the batch
    date in ``start_date``. Each key's current version and source rows form one small window
    partition, so a single window replaces one merge per batch.

    A change closes the current version and opens the next. With ``reopen=False`` it only closes,
    and the key has no current version until it appears in a later batch. A batch dated before the
    current version takes effect on that version's start date, so validity periods never overlap.
    """
    key_window = Window.partitionBy(key).orderBy(asc_nulls_first("_arrival"))
    values = array(*map(comparable, tracked_cols))
    current = history.filter(col("is_current") == CURRENT)
    sequenced = union_by_name(
        [current, source.withColumn("_arrival", batch_seq)]
    ).withColumns(
        {
            "start_date": F.max("start_date").over(key_window),
            "_step": row_number().over(key_window),
            "_differs": coalesce(values != lag(values).over(key_window), lit(False)),
        }
    )
    events = (
        _flag_close_and_reopen(sequenced)
        if reopen
        else _flag_close_only(sequenced, key_window)
    )

    is_new = isnotnull("_arrival")
    is_open = isnull("end_date")
    return (
        events.filter(col("_opens") | col("_closes"))
        .withColumn("end_date", lead("start_date").over(key_window))
        .filter(col("_opens") & (is_new | ~is_open))
        .withColumn("is_current", when(is_open, CURRENT).otherwise(CLOSED))
        .select(
            *(name for name in history.columns if name != "change_type"),
            when(is_new, INSERT).otherwise(UPDATE).alias("change_type"),
        )
    )


def _flag_close_and_reopen(df: DataFrame) -> DataFrame:
    has_changed = col("_differs")
    return df.withColumns(
        {"_closes": has_changed, "_opens": (col("_step") == 1) | has_changed}
    )


def _flag_close_only(df: DataFrame, key_window: WindowSpec) -> DataFrame:
    """Flag every other consecutive change as a close, since the row after a close always opens."""
    row_num = col("_step")
    consecutive_changes = row_num - F.max(when(~col("_differs"), row_num)).over(
        key_window
    )
    flagged = df.withColumn("_closes", consecutive_changes.bitwiseAND(1) == 1)
    return flagged.withColumn("_opens", lag("_closes", 1, True).over(key_window))
