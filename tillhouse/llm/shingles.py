"""Word shingle sets and size-based bounds on their Jaccard similarity."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, floor

from tillhouse.llm.arrays import GOLDEN_RATIO, to_list_array, sorted_distinct
from tillhouse.llm.words import tokenize_texts

Count = TypeVar("Count", int, Column)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in ``words``, and the minimum Jaccard similarity for a match in ``percent``."""

    words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and percent must be from 1 to 100."
            )

    def reached_by(
        self, overlap: Count, size: Count, other_size: Count
    ) -> bool | Column:
        """Check whether sets of these sizes that share ``overlap`` shingles meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix filter length: one more than the shingles a matching set can lack.

        Under any global ordering of shingles, the first shingle that two matching sets share lies
        within both of their prefixes.
        """
        return (floor(size * (100 - self.percent) / 100) + 1).cast("int")


def shingle_set(text: Column, shingle_size: int) -> Column:
    """Return the distinct shingles of a non-null text as 64-bit hashes in ascending order.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    ``shingle_size`` words gives one shingle of all its words, and a text without words gives none.
    """

    @arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return to_list_array(list(_shingle_sets(texts, shingle_size)))

    return compute_shingles(text)


def shingle_set_sketch(text: Column, shingle_size: int, percent: int) -> Column:
    """Return a compact sketch of a text's :func:`shingle_set`.

    The struct has the set's ``size``, the ``high`` and ``low`` halves of a 128-bit fingerprint, and
    ``lowest``, the shingles that fall in the lowest ``percent`` of the hash range.
    """
    max_hash = -(2**63) + (2**64 - 1) * min(percent, 100) // 100

    @arrow_udf("size long, high long, low long, lowest array<long>")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        sizes, fingerprints, lowest = [], bytearray(), []
        for shingles in _shingle_sets(texts, shingle_size):
            sizes.append(len(shingles))
            fingerprints += xxhash.xxh3_128_digest(shingles)
            lowest.append(shingles[: shingles.searchsorted(max_hash, "right")].copy())
        high, low = np.frombuffer(fingerprints, np.int64).reshape(-1, 2).T
        fields = [
            pa.array(sizes, pa.int64()),
            pa.array(high),
            pa.array(low),
            to_list_array(lowest),
        ]
        return pa.StructArray.from_arrays(fields, ["size", "high", "low", "lowest"])

    return compute_sketches(text)


def _shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield each text's shingle set, using a polynomial hash over the word hashes."""
    powers = np.cumprod(np.full(shingle_size, GOLDEN_RATIO, np.uint64))
    for _, hashes, _ in tokenize_texts(pc.ascii_lower(texts)):
        shingles = (
            np.correlate(hashes, powers[: len(hashes)]) if len(hashes) else hashes
        )
        yield sorted_distinct(shingles.view(np.int64))
