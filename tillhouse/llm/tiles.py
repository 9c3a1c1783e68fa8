"""Final stage of the Jaccard join: filter and verify each tile's candidate pairs in one task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.shingles import SimilarityConfig

_LINK_COLUMNS = ("left", "right", "shared", "joint")
_LINKS_PER_BATCH = 10_000


class TileMember(NamedTuple):
    """A shingle set in a tile. Sets with the same ``root`` are already connected.

    Two sets on the same ``side`` are not compared, unless that side is 0.
    """

    tile: list[int]
    node: int
    root: int
    side: int
    shingles: np.ndarray
    prefixes: list[np.ndarray]


def join_tiles(
    assignments: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
    spanning: bool,
) -> DataFrame:
    """Return links between similar nodes ``left`` and ``right``.

    ``shared`` and ``joint`` are the intersection and union sizes. ``assignments`` has ``tile``,
    ``node``, ``root`` and ``side``. A set is shuffled once per assignment, not once per pair.
    With ``spanning``, links between sets that are already connected are omitted.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (
            list(tile)
            for _, tile in groupby(_iter_tile_entries(batches), attrgetter("tile"))
        )
        links = (
            link
            for tile in tiles
            for link in find_tile_links(tile, similarity, spanning)
        )
        while link_batch := list(islice(links, _LINKS_PER_BATCH)):
            yield pa.record_batch(
                list(np.array(link_batch, np.int64).T), list(_LINK_COLUMNS)
            )

    return (
        assignments.join(sets, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "rare", "node")
        .mapInArrow(
            process_partition, ", ".join(f"{name} long" for name in _LINK_COLUMNS)
        )
    )


def find_tile_links(
    tile: Sequence[TileMember], similarity: SimilarityConfig, spanning: bool
) -> Iterator[tuple[int, int, int, int]]:
    """Verify a tile's candidate pairs. Groups of members are bitmasks over their indices."""
    roots, root_masks, side_masks = (
        [m.root for m in tile],
        defaultdict(int),
        defaultdict(int),
    )
    for index, member in enumerate(tile):
        root_masks[member.root] |= 1 << index
        side_masks[member.side] |= bool(member.side) << index

    for index, (member, candidates) in enumerate(
        zip(tile, count_earlier_candidates(tile))
    ):
        while candidates := candidates & ~(
            root_masks[roots[index]] | side_masks[member.side]
        ):
            other_index = (candidates & -candidates).bit_length() - 1
            other = tile[other_index]
            candidates = candidates & (candidates - 1)
            sizes = len(member.shingles), len(other.shingles)
            if not similarity.reached_by(min(sizes), *sizes):
                continue
            overlap = len(
                np.intersect1d(member.shingles, other.shingles, assume_unique=True)
            )
            if similarity.reached_by(overlap, *sizes):
                yield *sorted((member.node, other.node)), overlap, sum(sizes) - overlap
                if spanning:
                    new_root, old_root = roots[other_index], roots[index]
                    root_masks[new_root] |= root_masks.pop(old_root)
                    roots = [new_root if root == old_root else root for root in roots]


def count_earlier_candidates(tile: Sequence[TileMember]) -> Iterator[int]:
    """Yield a bitmask of candidates for each member.

    Candidates are the earlier members whose prefixes overlap its own under every ordering.
    """
    inverted_index: dict[int, dict[int, int]] = defaultdict(dict)
    for index, member in enumerate(tile):
        member_bit = 1 << index
        candidates = member_bit - 1
        for ordering, prefix in enumerate(member.prefixes):
            overlap_mask = 0
            postings = inverted_index[ordering]
            for shingle in prefix.tolist():
                overlap_mask |= (earlier_mask := postings.get(shingle, 0))
                postings[shingle] = earlier_mask | member_bit
            candidates &= overlap_mask
        yield candidates


def _iter_tile_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[TileMember]:
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("tile", "node", "root", "side"))
        for *assignment, shingles, prefixes in zip(
            *columns, batch["shingles"], batch["prefixes"]
        ):
            prefix_arrays = [prefix.values.to_numpy() for prefix in prefixes.values]
            yield TileMember(*assignment, shingles.values.to_numpy(), prefix_arrays)
