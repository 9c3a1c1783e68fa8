"""Byte-pair merging with a segment tree over the ranks of adjacent pairs.

Leaf i represents the pair starting at symbol i and stores ``rank * width + i``. Each internal node
stores the minimum of its children, so the root identifies the leftmost pair with the lowest rank.
A merge updates three leaves, and each update propagates to the root in log(width) steps.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Mapping

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

# With fewer same-width pieces than this, numpy's per-call overhead outweighs vectorisation gains.
_MIN_VECTORISED_PIECES = 24
# Total leaves per vectorised batch, sized so that its trees fit in the CPU cache.
_LEAVES_PER_BATCH = 2**15
_TOMBSTONE = -1


class MergeTable:
    """A vocabulary's merge rules, mapping (left id, right id) to (rank, merged token id)."""

    def __init__(self, merges: Mapping[tuple[int, int], tuple[int, int]]) -> None:
        self.no_merge = max((rank for rank, _ in merges.values()), default=-1) + 1
        self.rank_of = {
            _pack_pair(*pair): rank for pair, (rank, _) in sorted(merges.items())
        }
        self.token_of_rank = np.zeros(self.no_merge, dtype=np.int64)
        for rank, token in merges.values():
            self.token_of_rank[rank] = token
        self._pairs = np.array([*self.rank_of, np.iinfo(np.int64).max])
        self._ranks = np.array([*self.rank_of.values(), self.no_merge])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = _pack_pair(left, right)
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._ranks[indices], self.no_merge
        )


def merge_pieces(
    symbols: np.ndarray, offsets: np.ndarray, table: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each piece ``symbols[offsets[i]:offsets[i + 1]]`` until no merge rule applies.

    Returns the tokens and their offsets in the same layout as the input.
    """
    merged = symbols.astype(np.int64)
    lengths = np.diff(offsets)
    for pieces, width in _group_by_width(lengths):
        leaf = np.arange(width)
        in_piece = leaf < lengths[pieces, None]
        indices = (offsets[pieces, None] + leaf)[in_piece]
        rows = np.full(in_piece.shape, _TOMBSTONE)
        rows[in_piece] = merged[indices]
        trees = _build_trees(rows, table)
        if len(pieces) >= _MIN_VECTORISED_PIECES:
            _merge_vectorised(rows, trees, table)
        else:
            for row, tree in zip(rows, trees):
                _merge_single(memoryview(row), memoryview(tree), table)
        merged[indices] = rows[in_piece]
    is_live = merged != _TOMBSTONE
    return merged[is_live], lengths_to_offsets(is_live)[offsets]


def _group_by_width(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Batch pieces of two or more symbols by tree width, yielding (piece indices, width)."""
    heights = np.frexp(lengths)[
        1
    ]  # Each tree has at least one padding leaf as an end sentinel.
    for height in np.unique(heights[lengths > 1]).tolist():
        pieces = np.flatnonzero(heights == height)
        batch_size = max(_LEAVES_PER_BATCH >> height, 1)
        for start in range(0, len(pieces), batch_size):
            yield pieces[start : start + batch_size], 2**height


def _pack_pair(left: int | np.ndarray, right: int | np.ndarray) -> int | np.ndarray:
    """Pack two ids into one key. If either is a tombstone, the key is negative and has no rank."""
    return left << 32 | right


def _build_trees(rows: np.ndarray, table: MergeTable) -> np.ndarray:
    """Build a segment tree per row. The root is node 1, and node n has children 2n and 2n + 1."""
    width = rows.shape[1]
    trees = np.empty((len(rows), 2 * width), dtype=np.int64)
    trees[:, width:] = table.ranks(rows, np.roll(rows, -1, axis=1)) * width + np.arange(
        width
    )
    while width > 1:
        children = trees[:, width : 2 * width]
        trees[:, width // 2 : width] = np.minimum(children[:, ::2], children[:, 1::2])
        width //= 2
    return trees


def _merge_single(symbols: memoryview, tree: memoryview, table: MergeTable) -> None:
    """Merge one piece in place, tracking live symbols in a circular doubly linked list."""
    width = len(symbols)
    next_idx, prev_idx = (
        array("q", np.roll(np.arange(width), by).tobytes()) for by in (-1, 1)
    )
    token_of_rank = memoryview(table.token_of_rank)
    while tree[1] < table.no_merge * width:
        rank, left = divmod(tree[1], width)
        right = next_idx[left]
        symbols[left], symbols[right] = token_of_rank[rank], _TOMBSTONE
        next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
        for leaf in (prev_idx[left], left, right):
            node = width + leaf
            pair = _pack_pair(symbols[leaf], symbols[next_idx[leaf]])
            minimum = table.rank_of.get(pair, table.no_merge) * width + leaf
            while node and tree[node] != minimum:
                tree[node] = minimum
                minimum = min(minimum, tree[node ^ 1])
                node >>= 1


def _merge_vectorised(rows: np.ndarray, trees: np.ndarray, table: MergeTable) -> None:
    """Vectorised :func:`_merge_single`: each step applies one merge to every unfinished piece."""
    n_pieces, width = rows.shape
    symbols = rows.reshape(-1)
    nodes = trees.reshape(-1)
    indices = np.arange(n_pieces * width).reshape(n_pieces, width)
    next_idx, prev_idx = (np.roll(indices, by, axis=1).reshape(-1) for by in (-1, 1))
    active = np.arange(n_pieces)
    while (active := active[trees[active, 1] < table.no_merge * width]).size:
        rank, position = np.divmod(trees[active, 1], width)
        left = active * width + position
        right = next_idx[left]
        symbols[left], symbols[right] = table.token_of_rank[rank], _TOMBSTONE
        next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left

        dirty = np.concatenate([prev_idx[left], left, right])
        base = np.tile(active * 2 * width, 3)
        leaf = dirty & (width - 1)
        node = width + leaf
        nodes[base + node] = (
            table.ranks(symbols[dirty], symbols[next_idx[dirty]]) * width + leaf
        )
        for _ in range(width.bit_length() - 1):
            child = base + node
            node >>= 1
            nodes[base + node] = np.minimum(nodes[child], nodes[child ^ 1])
