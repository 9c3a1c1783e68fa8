import random

from tests.support import row_multiset, create_df, physical_plan
from tillhouse.operators.dedup import (
    get_duplicate_rows,
    deduplicate_by_key,
    latest_first_order,
)

SCHEMA = "key string, time int, value string"


def test_null_timestamp_precedence_is_configurable():
    df = create_df(SCHEMA, ("a", 1, "old"), ("a", 2, "new"), ("a", None, "undated"))
    for nulls_first, expected in ((True, "undated"), (False, "new")):
        deduped_df = deduplicate_by_key(
            df, ["key"], latest_first_order("time", nulls_first)
        )
        assert row_multiset(deduped_df, "value") == row_multiset([(expected,)])


def test_breaks_ties_by_max_remaining_columns_and_groups_null_keys():
    df = create_df(
        SCHEMA,
        ("a", 1, None),
        ("a", 1, "Z"),
        ("a", 1, "b"),
        (None, 1, ""),
        (None, 2, ""),
    )
    deduped_df = deduplicate_by_key(df, ["key"], ["time"], count_as="rows")
    assert row_multiset(deduped_df) == row_multiset(
        [("a", 1, "b", 3), (None, 2, "", 2)]
    )


def test_union_of_deduplicated_and_duplicate_rows_equals_input():
    choice = random.Random(1).choice
    rows = [
        (choice(["a", "a", "b", None]), choice([1, 2, None]), choice("xy"))
        for _ in range(200)
    ]
    input_df = create_df(SCHEMA, *rows, ("alone", 1, "x")).repartition(7)
    order = latest_first_order("time")
    deduped_df = deduplicate_by_key(input_df, ["key"], order)
    duplicates_df = get_duplicate_rows(input_df, ["key"], order)
    assert row_multiset(deduped_df) + row_multiset(duplicates_df) == row_multiset(
        input_df
    )


def test_uses_partial_aggregation_before_shuffle():
    plan = physical_plan(
        deduplicate_by_key(create_df(SCHEMA, ("a", 1, "x"), ("a", 1, "x")), ["key"])
    )
    assert plan.count("Exchange") == 1
    assert "partial_max" in plan.partition("Exchange")[2]
