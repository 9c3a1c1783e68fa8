"""An exact Jaccard similarity join over word shingles, and near-duplicate removal built on it.

Prefix filtering selects candidates: a pair is compared in full only if its prefixes overlap under
each of several global orderings. No match is lost to sampling or caps. Shingles are compared as
64-bit hashes. A text that is null or has no words matches nothing. Every input row is a separate
document, even if its id is null or duplicated. Only ``doc_id`` and ``text`` are used.

Candidate sets are grouped into *cells*, which tasks process in *tiles* of bounded size. The pairs
in a large cluster of near-duplicates are never materialized, and need not all be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.prefix_index import (
    FINGERPRINT_COLUMNS,
    PrefixIndex,
    build_prefix_index,
)
from tillhouse.llm.rows import filter_kept_documents
from tillhouse.llm.shingles import SimilarityConfig
from tillhouse.llm.tiles import join_tiles
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.lookup import Lookup
from tillhouse.session import Materializer, materialize, scratch_tables

NUM_ORDERINGS = 3
# Approximate slots per tile side, and shingles per slot. A set uses one slot, or several if larger.
_TILE_SEATS, _SEAT_SHINGLES = 128, 2**13
# Number of times an oversized cell is randomly split into tiles. Two rounds let the tiles overlap.
_TILING_ROUNDS = 2


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    orders: int = NUM_ORDERINGS,
) -> DataFrame:
    """Cluster near-duplicates and flag the document to keep in each cluster.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and
    ``row_key``. ``component_id`` is the smallest id in the document's connected component, and is
    null only if all ids in the component are null. ``kept`` flags the document with that id.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        index = build_prefix_index(docs, similarity, orders, store)
        root_keys = index.nodes.select("node", "leader").toDF("root", "head")
        nodes = index.nodes.join(
            _find_components(index, store).join(root_keys, "root"), "node", "left"
        )
        nodes = nodes.select(
            *FINGERPRINT_COLUMNS, coalesce("head", "leader").alias("head")
        )
        representative_key = coalesce("head", "row_key")
        clusters = index.documents.join(nodes, FINGERPRINT_COLUMNS, "left").select(
            "row_key.doc_id",
            col("size").alias("n_shingles"),
            representative_key["doc_id"].alias("component_id"),
            (representative_key == col("row_key")).alias("kept"),
            "row_key",
        )
        return materialize(clusters, "classes")


def similar_pairs(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    orders: int = NUM_ORDERINGS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a mapping from documents to sets.

    A set is represented by the smallest id among its documents. The first DataFrame lists each pair
    once, as ``doc_id``, ``other_id`` and ``jaccard``; the second has ``doc_id`` and
    ``representative_id`` for every document. The number of pairs is quadratic in the number of
    near-duplicates of a text, so prefer :func:`mark_near_duplicates` if only clusters are needed.
    """
    with scratch_tables(docs.sparkSession, "jaccard") as store:
        index = build_prefix_index(docs, similarity, orders, store)
        assignments = _tile_unconnected_sets(
            store(_build_candidate_cells(index)).withColumn("root", col("node"))
        )
        edges = join_tiles(
            assignments, index.sets, similarity, spanning=False
        ).distinct()
        for node_col, id_col in (("left", "doc_id"), ("right", "other_id")):
            edges = edges.join(
                index.nodes.select("node", "leader.doc_id").toDF(node_col, id_col),
                node_col,
            )
        edges = edges.selectExpr("doc_id", "other_id", "shared / joint AS jaccard")
        members = index.documents.join(
            index.nodes, FINGERPRINT_COLUMNS, "left"
        ).selectExpr(
            "row_key.doc_id", "coalesce(leader, row_key).doc_id AS representative_id"
        )
        return materialize(edges, "links"), materialize(members, "members")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each near-duplicate cluster, unchanged."""
    return filter_kept_documents(docs, mark_near_duplicates(docs, similarity))


def _find_components(index: PrefixIndex, store: Materializer) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    The first pass joins each tile of an oversized cell independently, which connects most of a
    near-duplicate cluster in linear time. Sets left outside the cell's largest component are then
    compared with the whole cell, so the first pass saves work but cannot change the result.
    """

    def find_edges(assignments: DataFrame) -> DataFrame:
        edges = join_tiles(assignments, index.sets, index.similarity, spanning=True)
        return store(edges.select("left", "right"))

    cells = store(_build_candidate_cells(index))
    tile_counts = cells.groupBy("cell").agg(
        ceil(F.sum("seats") / _TILE_SEATS).alias("tiles")
    )
    oversized_cells = Lookup(tile_counts.filter("tiles > 1"), "cell")
    roots = find_connected_components(
        find_edges(_split_into_tiles(oversized_cells.join(cells, "left")))
    )
    if oversized_cells.is_empty:
        return roots
    cells_with_roots = oversized_cells.matching(cells).join(roots, "node", "left")
    cells_with_roots = store(
        cells_with_roots.withColumn("root", coalesce("root", "node"))
    )
    missed_edges = find_edges(_tile_unconnected_sets(cells_with_roots))
    return (
        roots
        if missed_edges.isEmpty()
        else find_connected_components(roots.union(missed_edges))
    )


def _build_candidate_cells(index: PrefixIndex) -> DataFrame:
    """Assign sets to cells so that any two similar sets share at least one cell.

    Returns ``cell``, ``node`` and ``seats`` (the number of tile slots the set uses).

    A pair that shares rare shingles goes to the cell of its first set. All sets with the same
    frequent shingle in their prefixes go to the cell of their *pivot*, the set with the fewest rare
    shingles. Near-duplicates share many frequent shingles, but most of these have the same pivot.
    """
    pairs = index.rare_pairs().select(col("one.node"), inline(array("one", "other")))
    postings = index.common_postings()
    pivots = (
        postings.groupBy("shingle")
        .agg(
            F.min(struct("rare", "node"))["node"].alias("cell"),
            F.count("*").alias("sets"),
        )
        .filter("sets > 1")
    )
    members = (
        Lookup(pivots.drop("sets"), "shingle")
        .join(postings)
        .select("cell", "node", "size")
    )
    num_slots = ceil(col("size") / _SEAT_SHINGLES).alias("seats")
    return members.union(pairs).distinct().select("cell", "node", num_slots)


def _split_into_tiles(cells: DataFrame) -> DataFrame:
    """Hash-partition each cell into ``tiles`` tiles (default 1), replicating its pivot to all."""
    node = col("node")
    num_tiles = coalesce("tiles", lit(1))
    rounds = cells.withColumn(
        "deal", explode(_all_buckets(least(num_tiles, lit(_TILING_ROUNDS))))
    )
    buckets = when(node == col("cell"), _all_buckets(num_tiles)).otherwise(
        _hash_bucket(num_tiles, "deal")
    )
    return _assign_tiles(
        rounds.withColumn("root", node), array("deal"), buckets, side=0
    )


def _tile_unconnected_sets(cells: DataFrame) -> DataFrame:
    """Build a tile grid pairing sets outside each cell's largest component with the whole cell."""
    largest_component = F.max(struct("seats", "root"))
    grids = (
        cells.groupBy("cell", "root")
        .agg(F.sum("seats").alias("seats"))
        .groupBy("cell")
        .agg(
            largest_component["root"].alias("largest"),
            ceil((F.sum("seats") - largest_component["seats"]) / _TILE_SEATS).alias(
                "rows"
            ),
            ceil(F.sum("seats") / _TILE_SEATS).alias("columns"),
        )
    )
    members = Lookup(grids.filter("rows > 0"), "cell").join(cells)
    num_rows = col("rows")
    num_cols = col("columns")
    unconnected = _assign_tiles(
        members.filter("root != largest"),
        _hash_bucket(num_rows),
        _all_buckets(num_cols),
        side=1,
    )
    return unconnected.union(
        _assign_tiles(members, _all_buckets(num_rows), _hash_bucket(num_cols), side=2)
    )


def _assign_tiles(
    members: DataFrame, row_buckets: Column, col_buckets: Column, side: int
) -> DataFrame:
    exploded = members.withColumn("row", explode(row_buckets)).withColumn(
        "column", explode(col_buckets)
    )
    tile = array("cell", "row", "column").alias("tile")
    return exploded.select(tile, "node", "root", lit(side).alias("side"))


def _all_buckets(count: Column) -> Column:
    return sequence(lit(0), count - 1)


def _hash_bucket(count: Column, *salt_cols: str) -> Column:
    return array(pmod(xxhash64("node", *salt_cols), count))
