import random

from pyspark.sql.functions import col

from tests.support import row_multiset, create_df, physical_plan
from tillhouse.operators.running import magnitude_bucket, with_running_total


def test_bucketed_running_totals_match_brute_force():
    rng = random.Random(5)
    rows = [
        (series, position, rng.choice([None, -3, 1, 20]))
        for series in "ab"
        for position in [*rng.sample(range(-300, 300), 150), 10**15]
    ]
    expected = [
        (*row, sum(r[2] or 0 for r in rows if r[0] == row[0] and r[1] < row[1]))
        for row in rows
    ]
    amounts_df = create_df("series string, position long, amount int", *rows)
    bucket = magnitude_bucket(col("position"))
    totals_df = with_running_total(amounts_df, "series", "position", bucket, "amount")
    assert row_multiset(totals_df) == row_multiset(expected)
    assert "SinglePartition" not in physical_plan(totals_df)
