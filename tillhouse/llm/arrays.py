"""Numpy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The odd number nearest to 2^64 divided by the golden ratio, a usual multiplier in hashing.
GOLDEN_RATIO = 0x9E3779B97F4A7C15


def chunk_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Cut a batch of texts or lists into runs of whole rows of about ``size`` bytes or items.

    Working arrays are many times as large as their input, so a batch is never expanded at once.
    """
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    filled = np.cumsum(measure(values).fill_null(0).to_numpy()) // size
    starts = np.flatnonzero(np.diff(filled, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(values)]))


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(rows: Sequence[np.ndarray]) -> pa.ListArray:
    """Arrays of 64-bit numbers as one Arrow column."""
    values = np.concatenate([np.empty(0, np.int64), *rows])
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), values
    )


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """What ``np.unique`` gives, in a fraction of its time on short arrays."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def splitmix64_finalise(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers: the finishing steps of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
