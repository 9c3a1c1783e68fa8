import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.support import row_multiset, create_df, physical_plan
from tillhouse.operators import lookup
from tillhouse.operators.lookup import Lookup, build_key_filter, measure_size_bytes


@pytest.fixture
def names():
    return create_df(
        "key long, name string", (0, "hot"), (0, "twice"), (1, "cold"), (None, "null")
    )


@pytest.fixture
def sales(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some have a null key."""
    key = expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id END")
    return spark.range(1600, numPartitions=16).withColumn("key", key)


@pytest.fixture
def nothing_is_small(monkeypatch, configure):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 50)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("is_small", [True, False])
def test_lookup_join_matches_dataframe_join(request, sales, names, how, is_small):
    if not is_small:
        request.getfixturevalue("nothing_is_small")
    name_lookup = Lookup(names, "key")
    expected_df = sales.join(names, "key", how)
    assert name_lookup.is_small == is_small
    assert row_multiset(
        name_lookup.join(sales, how), *expected_df.columns
    ) == row_multiset(expected_df)


def test_hot_key_is_salted_across_partitions(sales, names, nothing_is_small, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.shuffle.partitions", 32)
    joined_df = (
        Lookup(names, "key").join(sales).withColumn("task", spark_partition_id())
    )
    partition_counts = row_multiset(joined_df.filter("name = 'hot'"), "task")
    assert max(partition_counts.values()) <= partition_counts.total() / 4


def test_large_lookup_is_not_replicated_without_key_skew(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(lookup, "KEY_SLOTS", 4)
    monkeypatch.setattr(lookup, "_join", lambda df, lookup_df, *_: lookup_df)
    assert Lookup(spark.range(1600)).join(spark.range(1600)).count() == 1600


def test_measured_size_reflects_actual_values():
    assert measure_size_bytes(create_df("text string")) == 0
    assert (
        measure_size_bytes(create_df("text string", ("x" * 10_000,), (None,))) > 10_000
    )
    assert measure_size_bytes(create_df("numbers array<int>", ([1234] * 1000,))) > 4_000


def test_lookup_above_threshold_is_not_broadcast(sales, names, nothing_is_small):
    assert "SortMergeJoin" in physical_plan(Lookup(names, "key").join(sales))


def test_key_filter_is_exact_for_small_key_set(sales):
    filtered_df = build_key_filter(create_df("key long", (3,), (9,), (None,)))(sales)
    assert row_multiset(filtered_df) == row_multiset([(3, 3), (9, 9)])
    assert build_key_filter(create_df("key long"))(sales).isEmpty()


def test_large_key_set_uses_bloom_filter_regardless_of_key_range(
    sales, nothing_is_small
):
    filtered_df = build_key_filter(create_df("key long", (3,), (1599,)))(sales)
    assert row_multiset(filtered_df, "key") == row_multiset([(3,), (1599,)])
    assert "SortMergeJoin" not in physical_plan(filtered_df)


def test_key_set_near_broadcast_threshold_uses_bloom_filter(spark, monkeypatch):
    keys_df = spark.range(0, 200_000, 10)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", measure_size_bytes(keys_df))
    filtered_df = build_key_filter(keys_df)(spark.range(200_000))
    assert "bit_or" in physical_plan(filtered_df)
    assert keys_df.subtract(filtered_df).isEmpty()
    assert filtered_df.count() < 20_000 + 0.02 * 180_000
