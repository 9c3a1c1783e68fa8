import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    random_prose,
    sample_corpus,
    sample_database,
    with_conflicting_columns,
)
from tests.support import row_multiset, create_df
from tillhouse.llm import queries
from tillhouse.llm.boosting import BoostingParams, Forest, fit_forest
from tillhouse.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    quality_score,
    statistics_of,
)
from tillhouse.llm.words import tokenize_texts

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def training():
    """Return documents and labels, with prose for even IDs and synthetic spam for odd IDs."""
    rng = random.Random(1)
    texts = [
        random_prose(rng, 30 + n) if n % 2 == 0 else "BUY NOW!! " * (10 + n)
        for n in range(80)
    ]
    return documents(*enumerate(texts)), create_df(
        LABEL_SCHEMA, *((n, 1 - n % 2) for n in range(80))
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def make_xor_dataset(n_samples: int) -> tuple[np.ndarray, np.ndarray]:
    features = np.random.default_rng(n_samples).normal(size=(n_samples, 4))
    return features, ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.2)).astype(float)


def test_forest_learns_two_feature_interaction():
    forest, (features, labels) = fit_forest(*make_xor_dataset(3_000)), make_xor_dataset(
        1_000
    )
    assert np.mean((forest.probabilities(features) >= 0.5) == labels) > 0.96


def test_flat_array_predictions_match_recursive_tree_traversal():
    features, labels = make_xor_dataset(200)
    forest = Forest.from_json(
        fit_forest(features, labels, BoostingParams(trees=7, depth=3)).to_json()
    )

    def predict_tree(row, tree, node=0):
        if node >= 7:
            return forest.leaf_value[tree][node - 7]
        goes_left = row[forest.feature[tree][node]] <= forest.threshold[tree][node]
        return predict_tree(row, tree, 2 * node + (1 if goes_left else 2))

    margins = np.array(
        [sum(predict_tree(row, t) for t in range(7)) for row in features]
    )
    assert forest.probabilities(features) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_text_statistics_match_hand_computed_values():
    stats, empty_stats = map(
        statistics_of, tokenize_texts(pa.array(["Go go go.\nGo go go.\n\nAB 12", ""]))
    )
    assert (stats.n_bytes, stats.n_words, stats.longest_word) == (26, 8, 3)
    assert (stats.upper_case, stats.digits) == pytest.approx((4 / 26, 2 / 26))
    assert (stats.distinct_words, stats.commonest_word) == (5 / 8, 2 / 8)
    assert (stats.distinct_lines, stats.finished_lines) == (2 / 3, 2 / 3)
    assert set(empty_stats) == {0}


def test_predicts_held_out_labels_of_sample_corpus(spark):
    labels = dict(
        sample_database().sql("SELECT doc_id, quality FROM labels").fetchall()
    )
    scores = queries.quality_scores(spark, sample_corpus()).collect()
    assert all(
        r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in scores
    )
    for label in (0, 1):
        predicted = [
            r.predicted for r in scores if r.held_out and labels.get(r.doc_id) == label
        ]
        assert predicted.count(label) >= 0.95 * len(predicted) > 0


def test_score_uses_full_text_and_treats_null_as_empty(model):
    clean_text = random_prose(random.Random(2), 90)
    docs = documents(
        (1, None), (2, ""), (3, clean_text), (4, clean_text + " BUY NOW!!" * 200_000)
    )
    scores = dict(docs.select("doc_id", quality_score(model)).collect())
    assert 0 <= scores[1] == scores[2] <= 1
    assert scores[4] < 0.5 < scores[3]


def test_filter_preserves_high_quality_rows_including_duplicates(model):
    clean_text = random_prose(random.Random(3), 70)
    docs = with_conflicting_columns(
        documents(
            (1, clean_text), (1, clean_text), (None, clean_text), (2, "BUY NOW!! " * 30)
        )
    )
    assert row_multiset(filter_by_quality(docs, model)) == row_multiset(
        docs.filter(docs.text == clean_text)
    )
    assert filter_by_quality(documents(), model).isEmpty()


def test_invalid_labels_and_duplicate_rows_do_not_affect_model(training, model):
    docs, labels = training
    docs = with_conflicting_columns(
        docs.union(docs).union(documents((None, "x"))).repartition(3)
    )
    labels = labels.union(labels).union(
        create_df(LABEL_SCHEMA, (None, 1), (0, None), (1, 7))
    )
    assert fit_quality_model(docs, labels).to_json() == model.to_json()


def test_training_sample_is_capped_at_max_training_rows(monkeypatch):
    monkeypatch.setattr(
        "tillhouse.llm.quality.fit_forest", lambda features, *_: len(features)
    )
    docs = documents(*((n, "text") for n in range(40)))
    labels = create_df(LABEL_SCHEMA, *((n, n % 2) for n in range(40)))
    assert fit_quality_model(docs, labels, max_training_rows=9) == 9


def test_score_defaults_to_one_half_without_labels():
    model = fit_quality_model(documents(), create_df(LABEL_SCHEMA))
    assert documents((1, "anything")).select(quality_score(model)).first()[0] == 0.5
