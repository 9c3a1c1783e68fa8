"""Normalize IDs such as ``CUST-010042``, ``cust-010042`` and ``C10042`` to one fixed-width format.

The fixed width also bounds the cardinality of anything keyed by a normalized ID: at most a million
customers, a million products and ten thousand stores, however large the sales tables grow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lpad, regexp_replace

# Number of digits in the normalized form of each raw ID column.
ID_WIDTHS = {"customer_id": 6, "product_id": 6, "store_id": 4}


def digits(text: Column | str) -> Column:
    """Remove all characters other than 0-9 from ``text``."""
    return regexp_replace(text, "[^0-9]+", "")


def fixed_width_id(raw_id: Column | str, width: int) -> Column:
    """Return the ID's digits, left-padded with zeros or right-truncated to ``width``."""
    return lpad(digits(raw_id), width, "0")


def clean_id(id_column: str) -> Column:
    """Normalize the ``customer_id``, ``product_id`` or ``store_id`` column."""
    return fixed_width_id(id_column, ID_WIDTHS[id_column])
