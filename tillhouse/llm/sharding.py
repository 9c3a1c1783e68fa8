"""Shard documents by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child draws an exponential variate from a hash of the key and its own name,
with its weight as the rate, and the smallest draw is selected. A child's draws do not depend on its
siblings, so rows move only into or out of subtrees whose weights change.

Reweighting a shard also reweights its ancestors, so some of the moved rows go to neighbouring
shards. To avoid this, a shard can keep its weight and accept only a fraction of its rows. When a
row is rejected, another draw is added to the region's score and region selection is retried.
Changing a fraction, or adding a region, then moves rows only into or out of the affected shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, shiftright, to_json, xxhash64

from tillhouse.llm.arrays import splitmix64_finalise
from tillhouse.llm.rows import wrap_in_struct
from tillhouse.operators.running import with_running_total

_BAND_BITS = 10


@dataclass(frozen=True)
class Shard:
    """A leaf of the tree. It receives rows in proportion to ``weight`` times ``accepts``."""

    number: int
    region: str
    rack: str
    weight: float = 1.0
    accepts: float = 1.0


def even_layout(
    count: int, per_rack: int = 4, racks_per_region: int = 4
) -> list[Shard]:
    """Build a layout of ``count`` equally weighted shards, filling racks and regions in order.

    The last region is padded with shards that accept no rows yet. An added shard therefore
    takes its proportional share of the rows, and no rows move between existing shards.
    """
    per_region = per_rack * racks_per_region
    return [
        Shard(
            n,
            f"region-{n // per_region}",
            f"rack-{n // per_rack}",
            accepts=float(n < count),
        )
        for n in range(math.ceil(count / per_region) * per_region)
    ]


def place_keys(keys: np.ndarray, layout: Sequence[Shard]) -> np.ndarray:
    """Return the shard number for each 64-bit key."""
    regions = _group_subtrees(_checked(layout), "region")
    keys = keys.astype(np.uint64)
    hashes = np.stack([_salted_hash(keys, name) for name in regions])
    scores = np.stack(
        [_exponential_draw(*args) for args in zip(hashes, regions.values())]
    )
    shards = np.full(len(keys), -1, dtype=np.int32)
    pending = np.arange(len(keys))
    while pending.size:
        best_region = scores[:, pending].argmin(axis=0)
        for region, members in enumerate(regions.values()):
            rows = pending[best_region == region]
            shards[rows] = _select_shards(
                hashes[region, rows], members, ("rack", "number")
            )
            rejected = rows[shards[rows] < 0]
            hashes[region, rejected] = _salted_hash(hashes[region, rejected], "again")
            scores[region, rejected] += _exponential_draw(
                hashes[region, rejected], members
            )
        pending = pending[shards[pending] < 0]
    return shards


def shard_for_key(key: Column, layout: Sequence[Shard]) -> Column:
    """Return the shard for a key of any type, based only on its string value and the layout."""
    layout = _checked(layout)

    @arrow_udf("int")
    def compute_shards(hashes: pa.Array) -> pa.Array:
        return pa.array(place_keys(hashes.to_numpy(), layout))

    return compute_shards(xxhash64(key.cast("string")))


def assign_shards(
    docs: DataFrame, layout: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    Slots number a shard's rows consecutively from 0, in a deterministic pseudorandom order.
    Rows with equal keys, including null, share a shard and get distinct slots. Each shard is
    numbered in 1,024 bands, so no task has to hold an entire shard.
    """
    rows = wrap_in_struct(docs, shard_for_key(col(key), layout).alias("shard"))
    sort_key = xxhash64(to_json("row"))
    rows = rows.withColumns({"order": sort_key, "one": lit(1)})
    band = shiftright("order", 64 - _BAND_BITS)
    numbered = with_running_total(rows, "shard", "order", band, "one")
    row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("total_before"))
    )
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(
    docs: DataFrame, layout: Sequence[Shard], folder: str, key: str = "doc_id"
) -> None:
    """Write all rows as Parquet to a new ``folder``, partitioned into ``shard=N`` subfolders."""
    sharded = docs.withColumn("shard", shard_for_key(col(key), layout))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def _checked(layout: Sequence[Shard]) -> list[Shard]:
    weighted = [shard for shard in layout if shard.weight > 0]
    if not any(shard.accepts > 0 for shard in weighted):
        raise ValueError("At least one shard must have a weight and accept rows.")
    if len({shard.number for shard in weighted if shard.number >= 0}) < len(weighted):
        raise ValueError("Shard numbers must differ and not be negative.")
    return weighted


def _group_subtrees(shards: Sequence[Shard], level: str) -> dict[str, list[Shard]]:
    subtrees: dict[str, list[Shard]] = {}
    for shard in shards:
        subtrees.setdefault(f"{level}={getattr(shard, level)}", []).append(shard)
    return subtrees


def _select_shards(
    hashes: np.ndarray, shards: list[Shard], levels: tuple[str, ...]
) -> np.ndarray:
    """Return the shard number selected for each hash, or -1 if that shard rejects it."""
    if not levels or not hashes.size:
        accepted = _hash_to_uniform(_salted_hash(hashes, "accepts")) < shards[0].accepts
        return np.where(accepted, shards[0].number, -1)
    children = _group_subtrees(shards, levels[0])
    salted = [_salted_hash(hashes, name) for name in children]
    best_child = np.argmin(
        [_exponential_draw(*args) for args in zip(salted, children.values())], axis=0
    )
    shard_numbers = np.empty(len(hashes), dtype=np.int32)
    for child, members in enumerate(children.values()):
        mask = best_child == child
        shard_numbers[mask] = _select_shards(salted[child][mask], members, levels[1:])
    return shard_numbers


def _salted_hash(hashes: np.ndarray, salt: str) -> np.ndarray:
    return splitmix64_finalise(
        hashes ^ np.uint64(xxhash.xxh64_intdigest(salt.encode()))
    )


def _hash_to_uniform(hashes: np.ndarray) -> np.ndarray:
    return ((hashes >> 12) + 0.5) / 2**52


def _exponential_draw(hashes: np.ndarray, shards: list[Shard]) -> np.ndarray:
    return -np.log(_hash_to_uniform(hashes)) / math.fsum(
        shard.weight for shard in shards
    )
