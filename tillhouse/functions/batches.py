"""Batch sequence numbers for ordering silver rows by arrival."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, shiftleft, unix_date


def batch_sequence(
    load_date: Column | str = "load_date", run_no: Column | None = None
) -> Column:
    """Return a sequence number that orders batches by load date, then by cleaning run."""
    date_bits = shiftleft(unix_date(load_date).cast("bigint"), 32)
    return date_bits + (col("run_no") if run_no is None else run_no)
