"""Array-backed vantage-point tree for maximum inner product search within one shard.

Inner products do not satisfy the triangle inequality, so the tree uses a transformed space. Vectors
are scaled into the unit ball and lifted onto the unit sphere with an extra coordinate; queries are
normalised and get a zero there. A larger inner product then means a smaller Euclidean distance.

A node is a range of slots. Its inner half lies within ``radius`` of its ``vantage`` point and its
outer half at least that far away. Both values are stored at the first slot of the outer half.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 64

# Floating-point tolerances, so that neither pruning nor the leaf prefilter can drop a tie.
_COSINE_SLACK, _DISTANCE_SLACK = 1e-12, 1e-5


@dataclass(frozen=True)
class VantageTree:
    """A vantage-point tree stored as parallel arrays with one entry per slot."""

    ids: np.ndarray
    vectors: np.ndarray
    vantage: np.ndarray
    radius: np.ndarray


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> VantageTree:
    """Build the tree by splitting each node at the median distance to its vantage point.

    The vantage point is the point farthest from the node's centroid.
    """
    points = _lift_to_unit_sphere(vectors)
    order = np.arange(len(ids))
    vantage = np.zeros(len(ids), dtype=np.int64)
    radius = np.zeros(len(ids))
    stack = [(0, len(ids))]
    while stack:
        start, end = stack.pop()
        if end - start > LEAF_SIZE:
            middle = (start + end) // 2
            members = order[start:end]
            node_points = points[members]
            vantage[middle] = members[np.argmin(node_points @ node_points.mean(axis=0))]
            distances = _cosine_to_euclidean(node_points @ points[vantage[middle]])
            distance_order = np.argsort(distances, kind="stable")
            order[start:end] = members[distance_order]
            radius[middle] = distances[distance_order[middle - start]]
            stack += [(start, middle), (middle, end)]
    return VantageTree(ids[order], vectors[order], np.argsort(order)[vantage], radius)


def relaxed_bound(longer: np.ndarray, shorter: np.ndarray, factor: float) -> np.ndarray:
    """Return the triangle inequality lower bound for two sides, inflated by up to ``factor``.

    The shorter side always keeps 1/``factor`` of its length. Otherwise a tight cluster far from the
    query would be pruned even if it holds the nearest vectors, and a single high-norm vector is
    enough to scale all others in its shard into such a cluster.
    """
    longer = longer - _DISTANCE_SLACK
    return np.minimum((longer - shorter) * factor, longer - shorter / factor)


class TreeSearch:
    """Batched top-``k`` search in which all queries traverse the tree together.

    A subtree is pruned if its :func:`relaxed_bound` exceeds the current k-th best distance.
    ``slots`` is padded with -1 where fewer than ``k`` results exist, and ``compared`` counts the
    query-vector pairs evaluated.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        factor: float,
    ) -> None:
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._factor = factor
        self._points = _lift_to_unit_sphere(tree.vectors)[:, :-1]
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        self._directions = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        self._cosines = np.full((len(queries), k), -np.inf)
        self._first_leaf = np.full(len(queries), -1)
        self.scores = self._cosines.copy()
        self.slots = np.full((len(queries), k), -1)
        self.compared = 0

        # Scan each query's own leaf first to get an initial pruning bound for the full traversal.
        for first_pass in (True, False):
            self._walk(0, len(tree.ids), np.arange(len(queries)), first_pass)

    def _walk(
        self, start: int, end: int, query_idx: np.ndarray, first_pass: bool
    ) -> None:
        if not query_idx.size:
            return
        if end - start <= LEAF_SIZE:
            self._scan(start, end, query_idx[self._first_leaf[query_idx] != start])
            if first_pass:
                self._first_leaf[query_idx] = start
            return
        middle = (start + end) // 2
        vantage = self._points[self._tree.vantage[middle]]
        dist = _cosine_to_euclidean(self._directions[query_idx] @ vantage)
        radius = self._tree.radius[middle]
        children = (
            (start, middle, dist <= radius, relaxed_bound(dist, radius, self._factor)),
            (middle, end, dist > radius, relaxed_bound(radius, dist, self._factor)),
        )
        for child_start, child_end, inside, bound in children:
            mask = (
                inside
                if first_pass
                else bound <= _cosine_to_euclidean(self._cosines[query_idx, -1])
            )
            self._walk(child_start, child_end, query_idx[mask], first_pass)

    def _scan(self, start: int, end: int, query_idx: np.ndarray) -> None:
        cosines = self._directions[query_idx] @ self._points[start:end].T
        self.compared += cosines.size
        is_candidate = cosines >= self._cosines[query_idx, -1:] - _COSINE_SLACK
        is_candidate &= self._tree.ids[start:end] != self._query_ids[query_idx, None]
        rows, columns = np.nonzero(is_candidate)
        if rows.size:
            self._offer(query_idx[rows], start + columns, cosines[rows, columns])

    def _offer(
        self, query_idx: np.ndarray, slot: np.ndarray, cosine: np.ndarray
    ) -> None:
        # Sum in a fixed order, unlike a matrix product, so equal vectors get identical scores.
        score = np.zeros(len(query_idx))
        for query_coords, vector_coords in zip(self._queries.T, self._tree.vectors.T):
            score += query_coords[query_idx] * vector_coords[slot]

        k = self.slots.shape[1]
        affected = np.unique(query_idx)
        top_k = (self.slots, self.scores, self._cosines)
        query_idx = np.append(np.repeat(affected, k), query_idx)
        slot, score, cosine = (
            np.append(best[affected], new)
            for best, new in zip(top_k, (slot, score, cosine))
        )
        order = np.lexsort((self._tree.ids[slot], -score, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)
        ]
        for best, merged in zip(top_k, (slot, score, cosine)):
            best[affected] = merged[top_k_idx]


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))
