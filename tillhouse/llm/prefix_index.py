"""Prefix index for the Jaccard join: distinct shingle sets and their prefixes in several orderings.

See Rong et al., "Efficient and Scalable Processing of String Similarity Join" (2013). Two sets can
only match if their prefixes overlap under every global shingle ordering, so each additional
ordering is another filter that a candidate pair must pass before full verification.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.rows import (
    limit_arrow_batch_size,
    row_key,
    id_sort_key,
    text_or_empty,
)
from tillhouse.llm.shingles import SimilarityConfig, shingle_set_sketch, shingle_set
from tillhouse.operators.lookup import Lookup
from tillhouse.session import Materializer, scratch_tables

FINGERPRINT_COLUMNS = ["high", "low"]
# A shingle that appears in more sets than this is common. Every ordering puts common shingles last.
MAX_RARE_FREQUENCY = 8
# Percentage of shingles counted to detect isolated sets, on top of the prefix percentage.
_MARGIN_PERCENT = 10


@dataclass(frozen=True)
class PrefixIndex:
    """Three materialized tables. A *node* is a distinct set's id, ordered by smallest document id.

    Attributes:
        documents: ``row_key``, ``size`` and fingerprint of every document.
        nodes: Fingerprint, ``node`` and ``leader`` (the first row key) of every non-empty set.
        sets: ``size``, ``shingles``, ``rare`` (the number of rare shingles) and ``prefixes`` (one
            per ordering) of every node that may have matches.
    """

    similarity: SimilarityConfig
    orders: int
    documents: DataFrame
    nodes: DataFrame
    sets: DataFrame

    def rare_pairs(self) -> DataFrame:
        """Return pairs (``one``, ``other``) whose prefixes share a rare shingle in every ordering.

        These candidates include all matches between sets that share any rare shingle.
        """
        remaining = (col("size") - col("position")).alias("rest")
        postings = self._postings().filter("position < rare")
        postings = postings.select(
            "order", "shingle", struct("node", "size").alias("one"), remaining
        )
        max_overlap = least("rest", "other_rest")
        can_match = self.similarity.reached_by(
            max_overlap, col("one.size"), col("other.size")
        )
        other_postings = postings.toDF("order", "shingle", "other", "other_rest").hint(
            "merge"
        )
        return (
            postings.join(other_postings, ["order", "shingle"])
            .filter((col("one.node") < col("other.node")) & can_match)
            .groupBy("one", "other")
            .agg(expr("bit_count(bit_or(shiftleft(1L, order))) AS passed"))
            .filter(col("passed") == self.orders)
            .drop("passed")
        )

    def common_postings(self) -> DataFrame:
        """Return the postings of common shingles in the first ordering's prefixes.

        These cover all matches that :meth:`rare_pairs` does not.
        """
        return self._postings().filter("order = 0 AND position >= rare")

    def _postings(self) -> DataFrame:
        cols = ("node", "size", "rare")
        prefixes = self.sets.select(
            *cols, posexplode("prefixes").alias("order", "prefix")
        )
        return prefixes.select(
            *cols, "order", posexplode("prefix").alias("position", "shingle")
        )


def build_prefix_index(
    docs: DataFrame, similarity: SimilarityConfig, n_orderings: int, store: Materializer
) -> PrefixIndex:
    """Index all documents under ``n_orderings`` global shingle orderings."""
    if not 0 < n_orderings < 64:
        raise ValueError("The number of orders must be from 1 to 63.")
    limit_arrow_batch_size(docs.sparkSession)
    sketch = shingle_set_sketch(
        text_or_empty(), similarity.words, 100 - similarity.percent + _MARGIN_PERCENT
    )
    sketches = docs.select(row_key(), sketch.alias("outline")).select(
        "row_key", "outline.*"
    )
    with scratch_tables(docs.sparkSession, "outlines") as store_temp:
        sketches = store_temp(sketches)
        documents = store(sketches.drop("lowest"))
        nodes = store(_build_nodes(sketches, similarity))

    candidates = nodes.filter("NOT is_loner").select(
        col("leader").alias("row_key"), "node", "size"
    )
    texts = Lookup(candidates, "row_key").join(
        docs.select(row_key(), text_or_empty().alias("text"))
    )
    shingles = shingle_set(col("text"), similarity.words).alias("shingles")
    with scratch_tables(docs.sparkSession, "shingles") as store_temp:
        sets = store_temp(
            texts.dropDuplicates(["node"]).select("node", "size", shingles)
        )
        sets = store(_with_prefixes(sets, similarity, n_orderings, store_temp))
    return PrefixIndex(similarity, n_orderings, documents, nodes, sets)


def _build_nodes(sketches: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Deduplicate the shingle sets, assign node ids and flag isolated sets as ``is_loner``.

    A set is isolated if it can fill a whole prefix with shingles that no other set contains, which
    is true of most sets. It then has no candidates under an ordering that puts those shingles
    first. Counting only the shingles at the low end of the hash range is enough to prove this.
    Sets that cannot be proven isolated stay in the join.
    """
    exclusive_counts = (
        sketches.select("high", explode("lowest").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("high").alias("high"), F.max("high").alias("last_owner"))
        .filter("high = last_owner")
        .groupBy("high")
        .count()
    )
    is_isolated = zeroifnull("count") >= similarity.prefix_length(col("size"))
    return (
        sketches.filter("size > 0")
        .groupBy(*FINGERPRINT_COLUMNS, "size")
        .agg(F.min(id_sort_key()).alias("first"))
        .join(exclusive_counts.hint("merge"), "high", "left")
        .orderBy("first")
        .withColumns(
            {"node": monotonically_increasing_id(), "leader": col("first.row_key")}
        )
        .select(
            *FINGERPRINT_COLUMNS,
            "node",
            "leader",
            "size",
            is_isolated.alias("is_loner"),
        )
    )


def _with_prefixes(
    sets: DataFrame, similarity: SimilarityConfig, n_orderings: int, store: Materializer
) -> DataFrame:
    """Add each set's rare shingle count and its prefix under each ordering.

    The first ordering sorts rare shingles by hash and common ones by the number of sets containing
    them. Each additional ordering sorts both groups by a differently salted hash.
    """
    postings = sets.select("node", explode("shingles").alias("shingle"))
    frequencies = store(
        postings.groupBy("shingle").count().filter(col("count") > MAX_RARE_FREQUENCY)
    )
    by_frequency = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    common_shingles = Lookup(frequencies, "shingle").join(postings)
    common_shingles = common_shingles.groupBy("node").agg(by_frequency.alias("common"))

    def take_prefix(*arrays: Column | str) -> Column:
        return F.slice(concat(*arrays), 1, similarity.prefix_length(col("size")))

    def rehash(column: str, salt: int) -> Column:
        return sort_array(
            transform(column, lambda shingle: xxhash64(lit(salt), shingle))
        )

    salted_prefixes = (
        take_prefix(rehash("rare", n), rehash("common", n))
        for n in range(1, n_orderings)
    )
    prefixes = array(take_prefix("rare", "common"), *salted_prefixes)
    return (
        sets.join(common_shingles.hint("merge"), "node", "left")
        .withColumn("common", coalesce("common", array().cast("array<long>")))
        .withColumn("rare", array_except("shingles", "common"))
        .select(*sets.columns, size("rare").alias("rare"), prefixes.alias("prefixes"))
    )
