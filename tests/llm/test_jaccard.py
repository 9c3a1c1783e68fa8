import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import to_json

from tests.llm.corpus import (
    documents,
    apply_random_edits,
    random_prose,
    sample_corpus,
    sample_database,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tillhouse.llm import jaccard, queries
from tillhouse.llm.jaccard import (
    drop_near_duplicates,
    similar_pairs,
    mark_near_duplicates,
)
from tillhouse.llm.prefix_index import build_prefix_index
from tillhouse.llm.shingles import SimilarityConfig
from tillhouse.llm.tiles import TileMember, count_earlier_candidates, join_tiles
from tillhouse.session import scratch_tables

COMPONENT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def shingles(text: str, shingle_size: int) -> frozenset:
    words = text.encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def brute_force_pairs(
    shingle_sets: list[frozenset], percent: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, left), (b, right) in combinations(enumerate(shingle_sets), 2)
        if 100 * min(len(left), len(right)) >= percent * max(len(left), len(right), 1)
        and (100 + percent) * len(left & right) >= percent * (len(left) + len(right))
    ]


def brute_force_components(
    texts: list[str], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_sets = [shingles(text, similarity.words) for text in texts]
    roots = list(range(len(texts)))
    for edge in brute_force_pairs(shingle_sets, similarity.percent):
        min_root, max_root = sorted(roots[node] for node in edge)
        if min_root != max_root:
            roots = [min_root if root == max_root else root for root in roots]
    return list(zip(range(len(texts)), map(len, shingle_sets), roots))


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate a shuffled corpus for near-duplicate detection.

    Includes variants near the similarity threshold, a chain of successive edits, exact
    duplicates, texts that share a passage, and short texts.
    """
    rng = random.Random(seed)
    texts, passage = [], random_prose(rng, 40)
    for size, copies in ((60, 70), (120, 25), (25, 12), (80, 3)):
        base = random_prose(rng, size, vocabulary=60)
        texts += [
            apply_random_edits(rng, base, rng.randint(1, 6)) for _ in range(copies)
        ]
    texts.append(random_prose(rng, 90))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    texts += [f"{passage} {random_prose(rng, rng.randrange(30))}" for _ in range(40)]
    texts += [random_prose(rng, rng.randrange(7), vocabulary=3) for _ in range(40)]
    texts += [random_prose(rng, 200) for _ in range(10)] + [
        text.upper() for text in texts[::20]
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(5, 80), SimilarityConfig(1, 55)]
)
def test_components_match_brute_force(similarity, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_SEATS", 7)
    texts = generate_near_duplicates(similarity.percent)
    marked_df = mark_near_duplicates(documents(*enumerate(texts)), similarity)
    assert row_multiset(marked_df, *COMPONENT_COLUMNS) == row_multiset(
        brute_force_components(texts, similarity)
    )


def test_similar_pairs_returns_all_edges_between_distinct_sets(monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_SEATS", 7)
    texts = generate_near_duplicates(1)
    sets = [shingles(text, 3) for text in texts]
    canonical_ids = [
        sets.index(shingle_set) if shingle_set else n
        for n, shingle_set in enumerate(sets)
    ]
    edges_df, members_df = similar_pairs(
        documents(*enumerate(texts)), SimilarityConfig(3, 75)
    )
    assert row_multiset(members_df) == row_multiset(enumerate(canonical_ids))
    assert row_multiset(edges_df) == row_multiset(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in brute_force_pairs(sets, 75)
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    )


def test_additional_orderings_prune_candidates_before_verification(spark):
    """Each word occurs in two texts, so every pair overlaps slightly and no text is isolated."""
    pairs = list(combinations(range(40), 2))
    texts = [
        " ".join(f"{a}-{b}-{n}" for a, b in pairs if doc_id in (a, b) for n in range(4))
        for doc_id in range(40)
    ]
    with scratch_tables(spark, "test") as store:
        index = build_prefix_index(
            documents(*enumerate(texts)), SimilarityConfig(1, 80), 3, store
        )
        first_order_df = index.sets.withColumn("prefixes", F.slice("prefixes", 1, 1))
        baseline_pairs = row_multiset(
            replace(index, orders=1, sets=first_order_df).rare_pairs()
        )
        pruned_pairs = row_multiset(index.rare_pairs())
    assert pruned_pairs < baseline_pairs and len(pruned_pairs) < len(baseline_pairs) / 3


def test_tile_candidates_require_prefix_overlap_in_every_ordering():
    prefixes = [([1, 2], [7]), ([2, 3], [8]), ([3], [7]), ([2], [7, 8])]
    tile = [
        TileMember([0], n, n, 0, None, [*map(np.array, doc_prefixes)])
        for n, doc_prefixes in enumerate(prefixes)
    ]
    assert list(count_earlier_candidates(tile)) == [0, 0, 0, 0b011]


def test_large_near_duplicate_cluster_avoids_pairwise_expansion(monkeypatch):
    tile_sizes = []

    def join_tiles_spy(members_df, *args, **kwargs):
        tile_sizes.extend(row_multiset(members_df.select(to_json("tile"))).values())
        return join_tiles(members_df, *args, **kwargs)

    monkeypatch.setattr(jaccard, "join_tiles", join_tiles_spy)
    rng = random.Random(3)
    base = random_prose(rng, 150)
    docs = documents(*((n, apply_random_edits(rng, base, 2)) for n in range(1_500)))
    assert row_multiset(drop_near_duplicates(docs), "doc_id") == row_multiset([(0,)])
    assert sum(tile_sizes) < 4 * 1_500 and max(tile_sizes) < 300


def test_threshold_is_inclusive_and_edge_case_rows_are_handled():
    words = [f"w{n}" for n in range(100_000)]
    long_text = " ".join(words)
    ten_words = " ".join(words[:10])
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, ten_words),
        (5, ten_words[3:]),
        (6, "É"),
        (7, "é"),
    ]
    rows += [
        (8, long_text),
        (9, long_text + " end"),
        (None, "B"),
        (10, "b"),
        (10, "b"),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(documents(*rows))
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 10, 4),
        (5, 9, 4),
        (6, 1, 6),
        (7, 1, 7),
    ]
    expected += [
        (8, 100_000, 8),
        (9, 100_001, 8),
        (None, 1, 10),
        (10, 1, 10),
        (10, 1, 10),
    ]
    marked_df = mark_near_duplicates(docs, SimilarityConfig(1, 90))
    assert row_multiset(marked_df, *COMPONENT_COLUMNS) == row_multiset(
        [*expected, (None, 1, None)]
    )
    expected_df = documents(*rows[:4], *rows[5:8], rows[10], rows[12])
    assert row_multiset(
        drop_near_duplicates(docs, SimilarityConfig(1, 90))
    ) == row_multiset(with_conflicting_columns(expected_df))


def test_empty_input_returns_no_rows():
    assert drop_near_duplicates(documents()).isEmpty()


def test_sample_corpus_components_match_brute_force(spark):
    rows = (
        sample_database().sql("SELECT text FROM documents ORDER BY doc_id").fetchall()
    )
    expected = brute_force_components(
        [text for (text,) in rows], SimilarityConfig(3, 90)
    )
    assert row_multiset(
        queries.jaccard_components(spark, sample_corpus())
    ) == row_multiset(expected)
