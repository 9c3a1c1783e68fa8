import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    sample_corpus,
    sample_database,
    with_conflicting_columns,
)
from tests.support import row_multiset, create_df
from tillhouse.llm import queries
from tillhouse.llm.mixing import apply_mix, cyclic_weights, pivotal_sample, plan_mix


def weights(**by_source: float):
    return create_df("source string, weight double", *by_source.items())


def test_pivotal_sample_preserves_word_count_and_inclusion_probabilities():
    sizes = [90, 40, 40, 7, 3, 1]
    probabilities = [0.3, 0.5, 0.5, 0.9, 0.1, 0.6]
    draws = np.random.default_rng(1).random((8_000, 6))
    outcomes = np.array(
        [pivotal_sample(sizes, probabilities, list(row)) for row in draws]
    )
    assert outcomes @ sizes == pytest.approx(np.dot(sizes, probabilities))
    assert ((outcomes > 0) & (outcomes < 1)).sum(axis=1).max() == 1
    assert outcomes.mean(axis=0) == pytest.approx(probabilities, abs=0.02)


def test_large_document_among_small_ones_is_fully_included_or_excluded():
    sizes = [2_000] + [10] * 400
    for draws in np.random.default_rng(2).random((20, len(sizes))).tolist():
        assert pivotal_sample(sizes, [0.5] * len(sizes), draws)[0] in (0, 1)


def test_cyclic_weights_follow_code_point_order_with_nulls_last():
    sources = ["b", None, "a", "B", "😀", "￿", "", "a"]
    weights_df = cyclic_weights(
        documents(*((1, "", source) for source in sources)), (5, 2, 1)
    )
    assert dict(weights_df.collect()) == {
        "": 5,
        "B": 2,
        "a": 1,
        "b": 5,
        "￿": 2,
        "😀": 1,
        None: 5,
    }


def test_excess_is_redistributed_until_no_source_exceeds_its_cap():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0}
    docs = documents(
        *((n, "w " * size, source) for n, (source, size) in enumerate(sizes.items()))
    )
    plan = plan_mix(docs, weights(a=5, b=2, c=1, d=5))
    expected = [(0, 30, 3), (1, 300, 3), (2, 670, 1), (3, 0, 0)]
    assert row_multiset(plan, "doc_id", "target", "copies") == row_multiset(expected)


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning():
    rng = random.Random(2)
    rows = [(n, "w " * rng.randint(1, 40), rng.choice("aaaabc")) for n in range(900)]
    docs = documents(*rows)
    weights_df = weights(a=1, b=1, c=2)
    plan = plan_mix(docs, weights_df, fan_in=6).collect()
    assert row_multiset(
        plan_mix(docs.repartition(5), weights_df, fan_in=6)
    ) == row_multiset(plan)
    for source in "abc":
        source_rows = [row for row in plan if rows[row.doc_id][2] == source]
        assert abs(sum(row.taken for row in source_rows) - source_rows[0].target) <= 20
        assert all(
            abs(row.copies - row.target / row.source_size) < 1 for row in source_rows
        )


def test_edge_case_rows_are_replicated_unchanged_as_planned():
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "a\tb\x0bc\xa0d", None),
        (2, None, "x"),
    ]
    rows += [(3, " \n", None), (4, "word " * 300_000, "unweighted")]
    docs = with_conflicting_columns(documents(*rows))
    plan = plan_mix(
        docs, create_df("source string, weight double", ("x", 1.0), (None, 1.0))
    )
    expected = [
        (1, 2, 3),
        (1, 2, 3),
        (None, 3, 3),
        (2, 0, 0),
        (3, 0, 0),
        (4, 300_000, 0),
    ]
    assert row_multiset(plan, "doc_id", "size", "copies") == row_multiset(expected)
    assert row_multiset(apply_mix(docs, plan)) == row_multiset(
        with_conflicting_columns(documents(*rows[:3] * 3))
    )


def test_empty_input_returns_empty_mix():
    docs = documents()
    assert apply_mix(docs, plan_mix(docs, cyclic_weights(docs, [1]))).isEmpty()


def test_sample_corpus_mix_preserves_size_and_approximates_targets(spark):
    rows = queries.source_mix(spark, sample_corpus()).collect()
    database = sample_database()
    assert row_multiset(row[:3] for row in rows) == row_multiset(
        database.sql(queries.WORD_COUNTS_SQL).fetchall()
    )
    source_by_id = dict(database.sql("SELECT doc_id, source FROM documents").fetchall())
    targets = {source_by_id[row.doc_id]: row.target for row in rows}
    sampled_words = Counter()
    for row in rows:
        sampled_words[source_by_id[row.doc_id]] += row.taken
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert dict(sampled_words) == pytest.approx(targets, rel=0.05)
    assert all(row.taken <= 3 * row.size for row in rows)
