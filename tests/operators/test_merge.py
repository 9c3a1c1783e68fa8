import pytest
from pyspark.sql.functions import col, lit

from tests.support import row_multiset, create_df, physical_plan
from tillhouse.operators import merge
from tillhouse.operators.keys import fill_surrogate_keys

TARGET_SCHEMA = "sk long, key string, value int, file string"
SOURCE_SCHEMA = "key string, value int, file string"


def test_merge_updates_matched_keys_and_inserts_unmatched_keys():
    target_df = create_df(
        TARGET_SCHEMA, (1, "a", 1, "old"), (2, "b", 2, "old"), (3, None, 3, "old")
    )
    source_df = create_df(
        SOURCE_SCHEMA, ("a", None, "new"), ("c", 5, "new"), (None, 6, "new")
    )
    assert row_multiset(
        merge.compute_merge_changes(target_df, source_df, "key", insert_only=["file"])
    ) == row_multiset(
        [
            (1, "a", None, "old", "update"),
            (None, "c", 5, "new", "insert"),
            (None, None, 6, "new", "insert"),
        ]
    )


def test_matched_row_failing_update_condition_is_unchanged():
    target_df = create_df(
        TARGET_SCHEMA, (1, "a", 5, ""), (2, "b", 5, ""), (3, "c", None, "")
    )
    source_df = create_df(
        SOURCE_SCHEMA, ("a", 4, ""), ("b", 6, ""), ("c", 6, ""), ("d", 0, "")
    )
    value_increased = col("source.value") > col("target.value")
    changes_df = merge.compute_merge_changes(
        target_df, source_df, "key", update_if=value_increased
    )
    assert row_multiset(changes_df, "key", "change_type") == row_multiset(
        [("b", "update"), ("d", "insert")]
    )


def test_collapse_batches_combines_first_insert_and_last_update():
    batches_df = create_df(
        f"{SOURCE_SCHEMA}, day int",
        ("a", 9, "z", 2),
        ("a", 1, "m", 1),
        ("a", None, "a", 3),
    )
    collapsed_df = merge.collapse_batches(
        batches_df, "key", col("day"), insert_only=["file"]
    )
    assert row_multiset(collapsed_df) == row_multiset([("a", None, "m", 3, 3)])


def test_duplicate_source_keys_are_rejected_unless_null():
    merge.validate_unique_keys(
        create_df("key string", ("a",), (None,), (None,)), ["key"]
    )
    with pytest.raises(merge.AmbiguousMergeError, match="'key': 'b'"):
        merge.validate_unique_keys(
            create_df("key string", ("a",), ("b",), ("b",)), ["key"]
        )


def test_snapshot_diff_distinguishes_null_values_from_missing_rows():
    old_df = create_df(
        SOURCE_SCHEMA, ("same", None, "x"), ("gone", None, ""), ("changed", None, "")
    )
    new_df = create_df(
        SOURCE_SCHEMA, ("same", None, "y"), ("new", None, ""), ("changed", 1, "")
    )
    assert row_multiset(
        merge.diff_snapshots(old_df, new_df, "key", ["value"])
    ) == row_multiset(
        [
            ("gone", "delete", None, None),
            ("new", "insert", None, None),
            ("changed", "update", None, 1),
        ]
    )


def test_surrogate_keys_are_unique_stable_and_assigned_in_parallel(spark):
    def create_unkeyed_df(start, end):
        return spark.range(start, end).withColumn("sk", lit(None).cast("bigint"))

    first_load_df = fill_surrogate_keys(
        create_unkeyed_df(0, 3000), create_unkeyed_df(0, 0), "sk", "id", ["id"]
    )
    second_load_df = fill_surrogate_keys(
        first_load_df.union(create_unkeyed_df(3000, 6000)),
        first_load_df,
        "sk",
        "id",
        ["id"],
    )
    before = dict(first_load_df.collect())
    after = dict(second_load_df.collect())
    assert before.items() <= after.items()
    assert len(set(after.values())) == 6000 and min(after.values()) > 0
    assert "SinglePartition" not in physical_plan(second_load_df)
