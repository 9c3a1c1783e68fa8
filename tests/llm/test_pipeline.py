import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    sample_corpus,
    sample_database,
    with_conflicting_columns,
)
from tests.llm.test_exact_dedup import expected_duplicate_groups
from tests.llm.test_jaccard import brute_force_components
from tests.support import row_multiset
from tillhouse.llm import bpe, mixing, queries
from tillhouse.llm.shingles import SimilarityConfig
from tillhouse.operators.lookup import BROADCAST_SETTING
from tillhouse.session import materialize


@pytest.fixture(scope="module")
def results(spark):
    """Run the pipeline once and return each stage's materialized output.

    Lookup broadcasts are disabled to simulate a large corpus.
    """
    stage_outputs = {}

    def materialize_spy(df, name):
        return stage_outputs.setdefault(name, materialize(df, name))

    spark.conf.set(BROADCAST_SETTING, 0)
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(corpus_pipeline, "materialize", materialize_spy)
            assert (
                corpus_pipeline.run(spark, sample_corpus())
                is stage_outputs["bpe_encoding"]
            )
    finally:
        spark.conf.unset(BROADCAST_SETTING)
    return stage_outputs


def texts_by_id(docs) -> dict[int, str]:
    return dict(sorted(docs.select("doc_id", "text").collect()))


def test_non_final_stages_return_subset_of_input_rows(spark, results):
    input_df = queries.read_table(spark, sample_corpus(), "documents")
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name].dtypes == input_df.dtypes
        assert set(row_multiset(results[name])) < set(row_multiset(input_df))
        input_df = results[name]


def test_quality_filter_keeps_only_high_quality_documents(results):
    retained_texts = texts_by_id(results["quality_classifier"])
    labels = sample_database().sql("SELECT doc_id, quality FROM labels").fetchall()
    assert sum(
        (doc_id in retained_texts) == bool(quality) for doc_id, quality in labels
    ) >= 0.99 * len(labels)


def test_keeps_one_document_per_exact_duplicate_group(results):
    ids, texts = zip(*texts_by_id(results["quality_classifier"]).items())
    assert set(texts_by_id(results["exact_dedup"])) == {
        ids[row[1]] for row in expected_duplicate_groups(texts)
    }


def test_keeps_one_document_per_near_duplicate_cluster(results):
    ids, texts = zip(*texts_by_id(results["exact_dedup"]).items())
    components = brute_force_components(texts, SimilarityConfig(words=5, percent=80))
    assert set(texts_by_id(results["ngram_jaccard_join"])) == {
        ids[row[2]] for row in components
    }


def test_mix_upsamples_documents_and_preserves_word_count(results):
    deduped_df = results["ngram_jaccard_join"]
    before = row_multiset(deduped_df, "text")
    after = row_multiset(results["source_mixing"], "text")
    word_counts = [
        sum(len(text.split()) for (text,) in rows.elements())
        for rows in (before, after)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.01)
    plan = mixing.plan_mix(
        deduped_df, mixing.cyclic_weights(deduped_df, queries.SOURCE_WEIGHTS)
    )
    planned_copies = {(row.doc_id,): row.copies for row in plan.collect() if row.copies}
    assert (
        row_multiset(results["source_mixing"], "doc_id") == planned_copies
        and 1 < max(planned_copies.values()) <= 3
    )


def test_tokens_decode_to_mixed_documents(results):
    decoded_df = bpe.decode_documents(
        results["bpe_encoding"], queries.default_tokenizer()
    )
    assert row_multiset(decoded_df) == row_multiset(
        results["source_mixing"], "doc_id", "text"
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(spark, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [
        (None, None, None),
        (1, "", "a"),
        (2, "Two words.", "a"),
        (2, "Two words.", "a"),
    ]
    docs = with_conflicting_columns(documents(*rows))
    result_df = stage(spark, docs, sample_corpus())
    if name == "bpe_encoding":
        assert row_multiset(result_df, "doc_id", "n_tokens") == row_multiset(
            [(None, 0), (1, 0), (2, 3), (2, 3)]
        )
    else:
        assert result_df.dtypes == docs.dtypes and set(row_multiset(result_df)) <= set(
            row_multiset(docs)
        )
    assert stage(spark, documents(), sample_corpus()).isEmpty()
