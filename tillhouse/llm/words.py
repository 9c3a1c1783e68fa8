"""Vectorised word tokenization that uses arrays instead of one Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_RATIO,
    chunk_slices,
    lengths_to_offsets,
    splitmix64_finalise,
)

_IS_WORD_BYTE = bytes(chr(byte) not in string.whitespace for byte in range(256))
# Sized so that a chunk's working arrays fit in the CPU cache.
_CHUNK_BYTES = 2**17
_HASH_BLOCK_BYTES = 8


class TokenizedText(NamedTuple):
    """A UTF-8 text with the 64-bit hash and byte length of each word."""

    text: bytes
    hashes: np.ndarray
    lengths: np.ndarray


def tokenize_texts(texts: pa.Array) -> Iterator[TokenizedText]:
    """Split texts into words on ASCII whitespace. Texts must not be null."""
    for chunk in chunk_slices(texts, _CHUNK_BYTES):
        encoded = texts[chunk].cast(pa.large_binary()).to_pylist()
        buffer = b" ".join([b"", *encoded, b" " * _HASH_BLOCK_BYTES])
        in_word = np.frombuffer(buffer.translate(_IS_WORD_BYTE), bool)
        starts, ends = (np.flatnonzero(np.diff(in_word)) + 1).reshape(-1, 2).T
        hashes = _hash_words(buffer, starts, ends)
        lengths = ends - starts
        word_offsets = np.searchsorted(
            starts, lengths_to_offsets([len(text) + 1 for text in encoded])
        )
        for text, (start, end) in zip(encoded, pairwise(word_offsets.tolist())):
            yield TokenizedText(text, hashes[start:end], lengths[start:end])


def _hash_words(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing position-dependent hashes of its 8-byte blocks."""
    block_view = np.ndarray(
        len(buffer) - _HASH_BLOCK_BYTES + 1, "<u8", buffer, strides=(1,)
    )
    block_counts = (ends - starts + _HASH_BLOCK_BYTES - 1) // _HASH_BLOCK_BYTES
    block_offsets = lengths_to_offsets(block_counts)
    positions = np.repeat(starts - block_offsets[:-1] * _HASH_BLOCK_BYTES, block_counts)
    positions += np.arange(0, block_offsets[-1] * _HASH_BLOCK_BYTES, _HASH_BLOCK_BYTES)
    remaining = (np.repeat(ends, block_counts) - positions).view(np.uint64)
    blocks = block_view[positions] << 8 * (
        _HASH_BLOCK_BYTES - np.minimum(remaining, _HASH_BLOCK_BYTES)
    )
    totals = np.cumsum(
        np.append(np.uint64(0), splitmix64_finalise(blocks + remaining * GOLDEN_RATIO))
    )
    return np.diff(totals[block_offsets])
