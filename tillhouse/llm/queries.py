"""Predefined queries that run the operators on a corpus, as functions of ``(spark, folder)``.

The folder holds the Parquet tables ``documents``, ``labels``, ``embeddings`` and ``pages``. Where
a result can be expressed in SQL, a DuckDB query next to the function is the reference for tests.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from tillhouse.llm import (
    bpe,
    exact_dedup,
    extraction,
    jaccard,
    mixing,
    neighbours,
    sharding,
)
from tillhouse.llm.boosting import Forest
from tillhouse.llm.quality import fit_quality_model, quality_score
from tillhouse.llm.rows import text_or_empty
from tillhouse.llm.secret_scan import PATTERN_RULES, secret_spans
from tillhouse.llm.shingles import SimilarityConfig
from tillhouse.session import materialize

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 40
VOCABULARY_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Flag the third of the ids held out to evaluate the classifier. Null ids are not held out."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def corpus_quality_model(spark: SparkSession, folder: str) -> Forest:
    """Train the quality classifier on the corpus labels, excluding the holdout set."""
    train_labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return fit_quality_model(read_table(spark, folder, "documents"), train_labels)


def default_tokenizer(folder: str | None = None) -> bpe.Tokenizer:
    """Load the byte-level BPE tokenizer from ``folder``, defaulting to ``$TOKENIZER_DIR``."""
    return bpe.load_tokenizer(
        Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = quality_score(corpus_quality_model(spark, folder))
    return (
        read_table(spark, folder, "documents")
        .select("doc_id", is_held_out().alias("held_out"), score.alias("score"))
        .withColumn("predicted", (col("score") >= 0.5).cast("int"))
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(col("vec_id") % 20 == 0)
    return neighbours.nearest_neighbours(neighbours.build_index(vectors), queries, k=20)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of its pattern matches."""
    pattern_kinds = [rule.kind for rule in PATTERN_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        texts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(texts, ",")

    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", secret_spans(text_or_empty()).alias("found")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


SECRET_COUNTS_SQL = r"""
WITH matches AS (
    SELECT doc_id,
           regexp_extract_all(body,
               '(?i:(password|passwd|secret|token|api_?key))["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
               2) AS assigned,
           regexp_extract_all(body, 'AKIA[A-Z0-9]+') AS access_keys,
           regexp_extract_all(body, '[0-9a-f]+') AS hex_runs
    FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
)
SELECT doc_id,
       len([v FOR v IN assigned IF length(v) >= 12]) AS n_assign,
       len([v FOR v IN access_keys IF length(v) >= 18]) AS n_access,
       len([v FOR v IN hex_runs IF length(v) >= 16]) AS n_hex
FROM matches
"""


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = bpe.round_trip(
        read_table(spark, folder, "documents"), default_tokenizer()
    )
    ids = concat_ws(",", col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Plan how many words to take from each document for a mix the same size as the corpus."""
    docs = read_table(spark, folder, "documents")
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "copies")


WORD_COUNTS_SQL = r"""
SELECT doc_id, size, CAST(sum(size) OVER (PARTITION BY source) AS BIGINT) AS source_size
FROM (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
)
"""


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard and slot among 40 shards, and its shard after adding one more.

    ``law`` is always ``key``: placement depends only on the id and the number of shards.
    """
    doc_sizes = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 16).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    sharded = sharding.assign_shards(
        materialize(doc_sizes, "sizes"), sharding.even_layout(SHARDS)
    )
    grown_shard = sharding.shard_for_key(
        col("doc_id"), sharding.even_layout(SHARDS + 1)
    )
    return sharded.withColumn("grown_shard", grown_shard)


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates, linking documents at 90% Jaccard similarity of 3-word shingles."""
    docs = read_table(spark, folder, "documents")
    components = jaccard.mark_near_duplicates(
        docs, SimilarityConfig(words=3, percent=90)
    )
    return components.select("doc_id", "n_shingles", "component_id")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and mark the one to keep."""
    digest = sha2(exact_dedup.without_white_space(text_or_empty()), 256).alias(
        "text_sha256"
    )
    docs = read_table(spark, folder, "documents")
    marked = exact_dedup.mark_exact_duplicates(docs, carry=[digest])
    return marked.select(
        "doc_id", "keep_id", "group_size", "kept", "carried.text_sha256"
    )


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       first_value(doc_id) OVER best_first AS keep_id,
       count(*) OVER (PARTITION BY bare) AS group_size,
       row_number() OVER best_first = 1 AS kept,
       sha256(bare) AS text_sha256
FROM (
    SELECT doc_id,
           length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS bare
    FROM documents
)
WINDOW best_first AS (PARTITION BY bare ORDER BY code_points DESC, doc_id NULLS LAST)
"""


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text, using weights trained on pages whose markup identifies it."""
    pages = read_table(spark, folder, "pages")
    text = extraction.main_text(
        extraction.fit_weights(extraction.label_from_markup(pages))
    )
    extracted = pages.select("page_id", "url", text.alias("text"))
    return extracted.withColumn("n_chars", length("text").cast("long"))
