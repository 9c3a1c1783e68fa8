"""Mix sources to target weights, choosing integer copy counts by pivotal dependent rounding.

A source sampled at a rate of 1.4 includes each document once, plus a second copy with probability
0.4. Independent Bernoulli draws could miss the target word count widely. Instead, expected words
are randomly transferred between two undecided documents until one has probability 0 or 1, which
preserves their total and each one's expectation (Deville and Tillé, 1998). Each node of a reduction
tree does this for its documents and passes the remaining undecided one to its parent, so a source
of any size is distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    floor,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.rows import wrap_in_struct, row_key, text_or_empty
from tillhouse.operators.frames import union_by_name
from tillhouse.operators.lookup import Lookup
from tillhouse.operators.running import with_running_total
from tillhouse.session import Materializer, materialize, scratch_tables

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FAN_IN = 512


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle``, round-robin by code point, nulls last."""
    sources = docs.select(
        struct(isnull("source").alias("unnamed"), "source").alias("order")
    )
    partitioned = sources.distinct().repartitionByRange("order")
    with_partition_id = materialize(
        partitioned.withColumn("band", spark_partition_id()), "sources"
    )
    increments = with_partition_id.withColumns({"series": lit(0), "one": lit(1)})
    numbered = with_running_total(increments, "series", "order", col("band"), "one")
    index = (col("total_before") % len(cycle)).cast("int")
    return numbered.select(
        "order.source", lit([*map(float, cycle)])[index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A budget of ``fraction`` of all words is split across sources by ``weights``, which has columns
    ``source`` and ``weight``. Each target is capped at ``max_copies`` times the source's word
    count, and the excess is redistributed. Null is treated as a regular source. Sources without a
    positive weight contribute nothing.

    Returns one row per document: ``doc_id``, ``size`` in words, ``source_size``, ``target``,
    ``copies``, ``taken`` words, and the join keys for :func:`apply_mix`. Each source is within half
    a document of its target. Null texts and texts without words get no copies. Rows with the same
    id, source and text are sampled as one document. The result is deterministic for the same rows
    and ``seed``.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")
    sizes = materialize(
        docs.select(_source_key(), row_key(), size.alias("size")), "sizes"
    )
    with scratch_tables(docs.sparkSession, "mix") as store:
        sources = store(_aggregate_sources(sizes, weights))
        targets = Lookup(
            materialize(_allocate_targets(sources, fraction, max_copies), "targets"),
            "source_key",
        )

        rate = when(col("size") > 0, col("target") / col("source_size")).otherwise(0.0)
        sampling_units = sizes.groupBy("source_key", "row_key").agg(
            F.sum("size").alias("size")
        )
        candidates = targets.join(sampling_units).withColumn(
            "chance", rate - floor(rate)
        )
        selected = materialize(
            _sample_extra_copies(candidates, seed, fan_in, store), "extra-copies"
        )

    extra_copies = Lookup(selected.withColumn("extra", lit(1)), "source_key", "row_key")
    copies = (floor(rate) + zeroifnull("extra")).cast("int")
    return extra_copies.join(targets.join(sizes), "left").select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * col("size")).alias("taken"),
        "source_key",
        "row_key",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of ``docs``, unchanged, by its copy count in the ``plan`` built for them."""
    keys = ("source_key", "row_key")
    copy_counts = materialize(
        plan.filter("copies > 0").select(*keys, "copies").distinct(), "copies"
    )
    joined = Lookup(copy_counts, *keys).join(
        wrap_in_struct(docs, _source_key(), row_key())
    )
    return joined.withColumn("copy", explode(sequence(lit(1), "copies"))).select(
        "row.*"
    )


def pivotal_sample(
    sizes: list[int], probs: list[float], draws: list[float]
) -> list[float]:
    """Round all but at most one of ``probs`` to 0 or 1, preserving their size-weighted sum.

    The pivot (the current undecided document) is paired with each remaining document in turn. If
    it is too large to be resolved pairwise, it is first paired with all of them as a group. With
    descending ``sizes``, the document left undecided is therefore small. ``draws`` are uniform
    random values between 0 and 1.
    """
    probs, pivot = list(probs), 0

    def transfer_mass(others: slice, draw: float) -> None:
        """Shift expected words either way until a probability is 0 or 1, keeping expectations."""
        pivot_size = sizes[pivot]
        others_size = sum(sizes[others])
        gain = min(pivot_size * (1 - probs[pivot]), others_size * min(probs[others]))
        loss = min(pivot_size * probs[pivot], others_size * (1 - max(probs[others])))
        delta = gain if draw * (gain + loss) < loss else -loss
        probs[pivot] = _snap_probability(probs[pivot] + delta / pivot_size)
        probs[others] = [
            _snap_probability(prob - delta / others_size) for prob in probs[others]
        ]

    remaining_sum_squares = sum(size**2 for size in sizes[1:])
    for i in range(1, len(sizes)):
        if sizes[pivot] ** 2 > remaining_sum_squares:
            transfer_mass(
                slice(i, None), draws[i] * 2**26 % 1
            )  # The low bits give a second draw.
        transfer_mass(slice(i, i + 1), draws[i])
        remaining_sum_squares -= sizes[i] ** 2
        if not 0 < probs[pivot] < 1:
            pivot = i
    return probs


def _snap_probability(prob: float) -> float:
    """Round a probability to exactly 0 or 1 if it is within floating-point error of either."""
    return float(round(prob)) if abs(prob - round(prob)) < 1e-12 else prob


def _source_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("source_key")


def _aggregate_sources(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    # Cast to decimal so that the total weight does not depend on summation order.
    weight = col("weight").cast("decimal(28, 12)").alias("weight")
    positive_weights = weights.select(_source_key(), weight).filter("weight > 0")
    return (
        union_by_name([sizes.drop("row_key"), positive_weights])
        .groupBy("source_key")
        .agg(
            zeroifnull(F.sum("size")).alias("source_size"),
            count("size").alias("members"),
            zeroifnull(F.max("weight")).alias("weight"),
        )
    )


def _allocate_targets(
    sources: DataFrame, fraction: float, max_copies: int
) -> DataFrame:
    """Allocate by water-filling: raise the words per unit weight until no new source is capped."""
    cap = col("source_size") * max_copies
    weight = col("weight").cast("double")
    rate, prev_weight = 0.0, None
    while True:
        is_capped = cap <= weight * rate
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if not uncapped_weight or uncapped_weight == prev_weight:
            return sources.withColumn("target", least(cap, weight * rate)).drop(
                "weight"
            )
        rate = max(
            rate,
            (fraction * total_words - (capped_words or 0)) / float(uncapped_weight),
        )
        prev_weight = uncapped_weight


def _sample_extra_copies(
    candidates: DataFrame, seed: int, fan_in: int, store: Materializer
) -> DataFrame:
    """Return the keys of the documents that pivotal sampling selects for an extra copy."""
    if fan_in < 2:
        raise ValueError("A node of the reduction tree needs at least two children.")

    def sample_node(node: pa.Table) -> pa.Table:
        node = node.sort_by([("size", "descending"), ("draw", "ascending")])
        probs = pivotal_sample(
            *(node[name].to_pylist() for name in ("size", "chance", "draw"))
        )
        is_root = node["members"][0].as_py() == 1
        probs = [float(round(prob)) for prob in probs] if is_root else probs
        return node.set_column(node.column_names.index("chance"), "chance", [probs])

    keys = ("source_key", "row_key")
    undecided = candidates.filter("chance > 0").select(
        *keys, "size", "chance", "members"
    )
    selected = []
    while True:
        key_hash = xxhash64(lit(seed), lit(len(selected)), *keys)
        n_nodes = ceil(col("members") / fan_in)
        draw = shiftrightunsigned(key_hash, 11) / 2**53
        level = undecided.withColumns(
            {"node": pmod(key_hash, n_nodes), "draw": draw, "members": n_nodes}
        )
        schema = level.schema.toNullable()
        level = store(
            level.groupBy("source_key", "node").applyInArrow(sample_node, schema)
        )
        selected.append(level.filter("chance >= 1").select(*keys))
        undecided = level.filter("chance > 0 AND chance < 1")
        if undecided.isEmpty():
            return union_by_name(selected)
