import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import unix_date

from tests.support import FEB, JAN, MAR, row_multiset, create_df
from tillhouse.operators.versions import compute_scd2_changes

HISTORY_SCHEMA = (
    "key int, city string, start_date date, end_date date, is_current string"
)
SOURCE_SCHEMA = "key int, city string, start_date date"


def changes(history, source_rows, reopen=True):
    source_df = create_df(SOURCE_SCHEMA, *source_rows)
    batch_order = unix_date("start_date")
    return compute_scd2_changes(
        create_df(HISTORY_SCHEMA, *history),
        source_df,
        "key",
        ["city"],
        batch_order,
        reopen,
    )


def merge_sequentially(source_rows, reopen):
    """Return the SCD Type 2 history from merging source rows one at a time in date order."""
    closed, current = [], {}
    for key, city, start_date in sorted(source_rows, key=lambda row: row[2]):
        if key in current and (current[key][0] or "") != (city or ""):
            closed.append((key, *current.pop(key), start_date, "N"))
            if not reopen:
                continue
        current.setdefault(key, (city, start_date))
    return closed + [(key, *version, None, "Y") for key, version in current.items()]


@pytest.mark.parametrize("reopen", [True, False])
def test_multi_batch_merge_matches_sequential_merges(reopen):
    rng = random.Random(2)
    source_rows = [
        (key, rng.choice(["A", "A", "B", "", None]), JAN + timedelta(week * 7))
        for key in range(150)
        for week in range(10)
        if rng.random() < 0.7
    ]
    history = merge_sequentially([row for row in source_rows if row[2] < FEB], reopen)
    changes_df = changes(
        history, [row for row in source_rows if row[2] >= FEB], reopen
    ).drop("change_type")
    assert row_multiset(changes_df) == row_multiset(
        merge_sequentially(source_rows, reopen)
    ) - row_multiset(history)


def test_late_arriving_batch_does_not_create_overlapping_versions():
    assert row_multiset(
        changes([(1, "A", MAR, None, "Y")], [(1, "B", FEB)])
    ) == row_multiset(
        [(1, "A", MAR, MAR, "N", "update"), (1, "B", MAR, None, "Y", "insert")]
    )
