import zlib
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    sample_corpus,
    sample_database,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tillhouse.llm import queries
from tillhouse.llm.sharding import (
    Shard,
    assign_shards,
    even_layout,
    place_keys,
    write_shards,
)

KEYS = np.arange(60_000)


def assert_in_proportion(shards: np.ndarray, weights: list[float]) -> None:
    expected = len(shards) * np.array(weights) / sum(weights)
    assert (
        abs(np.bincount(shards, minlength=len(weights)) - expected) <= 5 * expected**0.5
    ).all()


def assert_contiguous_slots(rows: list) -> None:
    for shard in {row.shard for row in rows}:
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_placement_is_proportional_to_weight_and_acceptance_rate():
    layout = [
        Shard(
            n, f"region {n % 3}", f"rack {n % 2}", weight=n % 5, accepts=1 / (1 + n % 4)
        )
        for n in range(20)
    ]
    assert_in_proportion(
        place_keys(KEYS, layout), [shard.weight * shard.accepts for shard in layout]
    )
    assert (place_keys(KEYS, layout[::-1]) == place_keys(KEYS, layout)).all()


@pytest.mark.parametrize("count", [1, 3, 16, 40, 41, 48])
def test_adding_shard_rebalances_by_moving_keys_only_to_new_shard(count):
    before = place_keys(KEYS, even_layout(count))
    after = place_keys(KEYS, even_layout(count + 1))
    assert set(after[before != after]) == {count}
    assert_in_proportion(after, [1] * (count + 1))


def test_increasing_shard_weight_moves_keys_only_into_ancestor_subtrees():
    layout = even_layout(48)
    before = place_keys(KEYS, layout)
    after = place_keys(KEYS, [replace(layout[0], weight=3), *layout[1:]])
    assert_in_proportion(after, [3] + [1] * 47)
    for subtree_size, parent_size in ((16, 48), (4, 16), (1, 4)):
        assert after[(before != after) & (before < parent_size)].max() < subtree_size


@pytest.mark.parametrize(
    "layout", [[], [Shard(0, "a", "a", accepts=0)], [Shard(0, "a", "a")] * 2]
)
def test_invalid_layout_raises_value_error(layout):
    with pytest.raises(ValueError):
        place_keys(KEYS, layout)


def test_edge_case_rows_keep_columns_and_get_deterministic_slots():
    rows = (
        [(n, None) for n in range(50)]
        + [(7, "again")] * 5
        + [(None, ""), (None, "x" * 10**6)]
    )
    docs = with_conflicting_columns(documents(*rows))
    sharded_df = assign_shards(docs, even_layout(3))
    assert row_multiset(sharded_df.drop("shard", "slot")) == row_multiset(
        docs.drop("shard", "slot")
    )
    sharded_rows = sharded_df.collect()
    assert_contiguous_slots(sharded_rows)
    assert len({(row.doc_id, row.shard) for row in sharded_rows}) == 51
    assert row_multiset(
        assign_shards(docs.repartition(4), even_layout(3))
    ) == row_multiset(sharded_rows)
    assert assign_shards(documents(), even_layout(3)).isEmpty()


def test_written_shards_contain_assigned_rows(spark, tmp_path):
    docs = documents(*((n, f"text {n}") for n in range(60)))
    output_path = str(tmp_path / "shards")
    write_shards(docs, even_layout(5), output_path)
    assert row_multiset(spark.read.parquet(output_path)) == row_multiset(
        assign_shards(docs, even_layout(5)).drop("slot")
    )


def test_sample_corpus_shard_placement(spark):
    rows = queries.shard_placement(spark, sample_corpus()).collect()
    texts = (
        sample_database().sql("SELECT doc_id, encode(text) FROM documents").fetchall()
    )
    assert row_multiset(row[:3] for row in rows) == row_multiset(
        (n, len(t) + 16, zlib.crc32(t)) for n, t in texts
    )
    assert_contiguous_slots(rows)
    assert_in_proportion(np.array([row.shard for row in rows]), [1] * 40)
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {40}
