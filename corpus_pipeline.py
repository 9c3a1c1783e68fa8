"""From raw documents to a tokenised training mix, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus folder, and processes the
full output of the previous stage. All but the last preserve the columns of ``docs``, including any
extra ones. Null text is treated as an empty string, and empty input produces empty output.

Run it with ``python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from tillhouse.llm import bpe, exact_dedup, jaccard, mixing, quality, queries
from tillhouse.session import build_session, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.5 on a quality classifier trained on the corpus labels."""
    return quality.filter_by_quality(docs, queries.corpus_quality_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest (smallest ID on ties)."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (Jaccard >= 0.8 on 5-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so per-source word counts follow the source weights."""
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.apply_mix(docs, mixing.plan_mix(docs, weights))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the decoded text's SHA-256 per row."""
    return bpe.round_trip(docs, queries.default_tokenizer()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
