"""Approximate nearest neighbours by maximum inner product, with a vantage-point tree per shard.

Inputs have columns ``vec_id`` and ``embedding``; other columns are ignored. A row is dropped if its
id is null or its vector is null, empty, all zeros or has a null or non-finite component. Ids are
deduplicated by keeping the greatest vector. Only vectors of the same dimension are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from tillhouse.llm.vantage_tree import TreeSearch, VantageTree, build_tree
from tillhouse.session import materialize

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 4096
PRUNING_FACTOR = 1.5

_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def build_index(vectors: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Build the trees as a table with one row per vector, which can be saved as Parquet.

    Vectors are hash-partitioned by id into shards of about ``shard_rows``, so many copies of the
    same vector do not cause skew.
    """

    def build_shard_tree(shard: pa.Table) -> pa.Table:
        tree = build_tree(*_ids_and_vectors(shard.sort_by("vec_id")))
        return pa.table(
            {
                "dimension": shard["dimension"],
                "shard": shard["shard"],
                "slot": np.arange(len(shard)),
                "vec_id": tree.ids,
                "vector": list(tree.vectors),
                "vantage": tree.vantage,
                "radius": tree.radius,
            }
        )

    sharded = _filter_valid_vectors(vectors).withColumn(
        "shard", _hash_partition(_parts(vectors, shard_rows))
    )
    schema = (
        "dimension int, shard long, slot long, vec_id long, vector array<double>, "
        "vantage long, radius double"
    )
    return materialize(
        sharded.groupBy("dimension", "shard").applyInArrow(build_shard_tree, schema),
        "index",
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    factor: float = PRUNING_FACTOR,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision inner product, with ties broken by the smaller id. A query's
    own id is excluded. ``factor=1`` gives exact search; larger values prune more and may miss
    neighbours. Each task searches one shard with one block of about ``block_rows`` queries at a
    time.
    """
    if k < 1 or factor < 1:
        raise ValueError("k and the pruning factor must be at least 1.")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        if not len(shard) or not len(block):
            return _RESULT_SCHEMA.empty_table()
        shard = shard.sort_by("slot")
        node_arrays = (shard[name].to_numpy() for name in ("vantage", "radius"))
        tree = VantageTree(*_ids_and_vectors(shard), *node_arrays)
        query_ids, query_vectors = _ids_and_vectors(block.sort_by("vec_id"))
        top_k = TreeSearch(tree, query_ids, query_vectors, k, factor)
        rows, cols = np.nonzero(top_k.slots >= 0)
        results = [
            query_ids[rows],
            tree.ids[top_k.slots[rows, cols]],
            top_k.scores[rows, cols],
        ]
        return pa.table(results, _RESULT_SCHEMA)

    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    n_blocks = _parts(queries, block_rows)
    replicated_index = index.withColumn("block", _explode_partitions(n_blocks))
    query_blocks = _filter_valid_vectors(queries).withColumn(
        "block", _hash_partition(n_blocks)
    )
    query_blocks = query_blocks.withColumn("shard", _explode_partitions(n_shards))
    group_keys = ("dimension", "shard", "block")
    cogrouped = replicated_index.groupBy(*group_keys).cogroup(
        query_blocks.groupBy(*group_keys)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        cogrouped.applyInArrow(search_shard, "query_id long, vec_id long, score double")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int, factor: float
) -> float:
    """Return recall@k for ``factor`` against exact search, or 1 if there are no neighbours."""
    exact = nearest_neighbours(index, queries, k, factor=1).select("query_id", "vec_id")
    joined = exact.join(
        nearest_neighbours(index, queries, k, factor), exact.columns, "left"
    )
    hits, total = joined.agg(count("rank"), count("*")).first()
    return hits / total if total else 1.0


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return (
        vectors.filter(
            isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
        )
        .select(col("vec_id").cast("long"), vector.alias("vector"))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
        .withColumn("dimension", size("vector"))
    )


def _parts(df: DataFrame, rows_per_partition: int) -> int:
    return max(math.ceil(df.count() / rows_per_partition), 1)


def _hash_partition(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions))


def _explode_partitions(n_partitions: int) -> Column:
    return explode(sequence(lit(0).cast("long"), lit(n_partitions - 1)))


def _ids_and_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["vector"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.reshape(len(table), -1)
