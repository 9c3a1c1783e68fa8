"""Fixity (integrity) checks for web archives, using Merkle trees over ordered offset ranges.

The leaves of a file's tree are its records. Each internal node hashes the offsets and digests of
its children, in order. Two copies of a file are equal if their roots match. Otherwise, only the
branches with mismatched digests are traversed to find the corrupted records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    isnull,
    lit,
    row_number,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from tillhouse.operators.frames import union_by_name
from tillhouse.session import materialize

# Bytes covered by a node at each level above the leaves. The root's range covers any file.
RANGE_BYTES = (2**16, 2**21, 2**26, 2**62)
ROOT_LEVEL = len(RANGE_BYTES)


def merkle_trees(records: DataFrame) -> DataFrame:
    """Build each file's Merkle tree from the output of :func:`warc.read_record_digests`.

    Returns one row per node, with the records at level 0. The table is small and can be saved to
    audit the same files later. Rows with a null file or offset are dropped, as are duplicates.
    """
    leaves = records.select("file", "offset", "length", "record_id", "digest")
    levels = [
        materialize(leaves.dropna(subset=["file", "offset"]).distinct(), "leaves")
    ]
    child = concat_ws(":", format_string("%016x", "offset"), F.hex("digest"))
    digest = unhex(sha2(array_join(sort_array(collect_list(child)), ","), 256))
    for level in range(ROOT_LEVEL):
        parents = levels[-1].groupBy("file", _parent_offset(level).alias("offset"))
        levels.append(parents.agg(digest.alias("digest")))
    trees = union_by_name(
        nodes.withColumn("level", lit(level)) for level, nodes in enumerate(levels)
    )
    return materialize(trees, "merkle")


def locate_damage(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare two outputs of :func:`merkle_trees` and return one row per record that differs.

    The columns are ``file``, ``record_id``, ``finding``, ``offset`` and ``length`` in the original,
    ``replica_offset`` and ``replica_length``. A record is ``altered``, ``missing`` from the
    replica, ``extra`` in it, or intact but ``moved``. Records with duplicate or null ids are
    matched in offset order. Identical or empty archives return no rows.
    """
    trees = [(original, False), (replica, True)]
    nodes = union_by_name(
        tree.withColumn("in_replica", lit(is_replica)) for tree, is_replica in trees
    )
    candidates = nodes.filter(col("level") == ROOT_LEVEL)
    for level in reversed(range(ROOT_LEVEL)):
        children = nodes.filter(col("level") == level).withColumn(
            "parent", _parent_offset(level)
        )
        parents = _find_mismatches(candidates).toDF("file", "parent")
        candidates = children.join(parents, ["file", "parent"], "left_semi")

    num_copies = count("*").over(Window.partitionBy("file", "offset", "digest"))
    return _classify_differences(
        candidates.withColumn("twins", num_copies).filter("twins = 1")
    )


def _parent_offset(level: int) -> Column:
    return col("offset") - col("offset") % RANGE_BYTES[level]


def _find_mismatches(nodes: DataFrame) -> DataFrame:
    """Return the file and offset of nodes that differ between the trees or exist in only one."""
    unmatched = nodes.groupBy("file", "offset", "digest").count().filter("count = 1")
    return unmatched.select("file", "offset")


def _classify_differences(records: DataFrame) -> DataFrame:
    record_id_window = Window.partitionBy("file", "record_id", "in_replica").orderBy(
        "offset"
    )
    record = struct("offset", "length", "digest")
    pairs = (
        records.withColumn("turn", row_number().over(record_id_window))
        .groupBy("file", "record_id", "turn")
        .agg(
            F.max(when(~col("in_replica"), record)).alias("was"),
            F.max(when(col("in_replica"), record)).alias("now"),
        )
    )
    finding = (
        when(isnull("now"), "missing")
        .when(isnull("was"), "extra")
        .when(col("was.digest") == col("now.digest"), "moved")
        .otherwise("altered")
    )
    return pairs.select(
        "file",
        "record_id",
        finding.alias("finding"),
        "was.offset",
        "was.length",
        col("now.offset").alias("replica_offset"),
        col("now.length").alias("replica_length"),
    )
