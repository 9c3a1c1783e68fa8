import random
from collections import defaultdict

from pyspark.sql.functions import col, lit, lower, when, xxhash64

from tests.llm.corpus import (
    documents,
    sample_corpus,
    sample_database,
    with_conflicting_columns,
)
from tests.support import row_multiset
from tillhouse.llm import exact_dedup, queries
from tillhouse.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates

DEDUP_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def expected_duplicate_groups(texts: list[str]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in sorted(enumerate(texts), key=lambda row: -len(row[1])):
        groups[b"".join(text.encode().split())].append(doc_id)
    return [(n, ids[0], len(ids), n == ids[0]) for ids in groups.values() for n in ids]


def random_texts(count: int) -> list[str]:
    rng = random.Random(count)
    return ["".join(rng.choices("aaaé \n", k=rng.randrange(14))) for _ in range(count)]


def test_groups_match_reference_with_small_blocks_skewed_at_every_level(monkeypatch):
    monkeypatch.setattr(exact_dedup, "_PARTS_PER_PARTITION", 50)
    texts = random_texts(2_000) + ["a third of all rows"] * 1_000
    marked_df = mark_exact_duplicates(documents(*enumerate(texts)), block_bytes=3)
    assert row_multiset(marked_df, *DEDUP_COLUMNS) == row_multiset(
        expected_duplicate_groups(texts)
    )


def test_skewed_block_is_salted(spark):
    value = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("value")
    blocks_df = spark.range(4_800).select(value)
    salted_df = exact_dedup._with_salt_counts(blocks_df, blocks_df).filter("parts > 1")
    assert row_multiset(salted_df.distinct()) == row_multiset([(-1, 6)])


def test_groups_stay_distinct_when_all_hashes_collide(monkeypatch):
    original_hash = xxhash64

    def colliding_hash(*columns):
        return (
            lit(0)
            if isinstance(columns[0], str) and columns[0] == "value"
            else original_hash(*columns)
        )

    monkeypatch.setattr(exact_dedup.F, "xxhash64", colliding_hash)
    texts = random_texts(400)
    marked_df = mark_exact_duplicates(documents(*enumerate(texts)), block_bytes=8)
    assert row_multiset(marked_df, *DEDUP_COLUMNS) == row_multiset(
        expected_duplicate_groups(texts)
    )


def test_distinguishes_long_texts_by_last_character():
    long_text = "word " * 200_000
    texts = [
        long_text + "a",
        long_text + "b",
        long_text.replace(" ", "\t\r") + "a",
        long_text,
    ]
    marked_df = mark_exact_duplicates(documents(*enumerate(texts)), block_bytes=2**17)
    assert row_multiset(marked_df, *DEDUP_COLUMNS) == row_multiset(
        expected_duplicate_groups(texts)
    )


def test_handles_nulls_ties_and_duplicate_rows():
    rows = [
        (1, None),
        (2, ""),
        (3, "\x0b\x0c"),
        (None, "x"),
        (4, "x"),
        (5, "y"),
        (5, "y"),
    ]
    rows += [(5, "z"), (6, "x\xa0"), (None, "alone")]
    docs_df = with_conflicting_columns(documents(*rows))
    expected = [
        (1, 3, 3, False),
        (2, 3, 3, False),
        (3, 3, 3, True),
        (None, 4, 2, False),
    ]
    expected += [(4, 4, 2, True), (5, 5, 2, True), (5, 5, 2, False), (5, 5, 1, True)]
    expected += [(6, 6, 1, True), (None, None, 1, True)]
    assert row_multiset(mark_exact_duplicates(docs_df), *DEDUP_COLUMNS) == row_multiset(
        expected
    )
    retained_df = documents(rows[2], rows[4], *rows[6:])
    assert row_multiset(drop_exact_duplicates(docs_df)) == row_multiset(
        with_conflicting_columns(retained_df)
    )


def test_accepts_custom_normaliser():
    docs_df = documents((1, "A b"), (2, "a B"), (3, "ab"))
    assert row_multiset(
        drop_exact_duplicates(docs_df, lower), "doc_id"
    ) == row_multiset([(1,), (3,)])


def test_empty_input_returns_no_rows():
    assert drop_exact_duplicates(documents()).isEmpty()


def test_groups_match_sql_window_query_on_sample_corpus(spark):
    expected = sample_database().sql(queries.EXACT_DUPLICATES_SQL).fetchall()
    assert row_multiset(
        queries.exact_duplicates(spark, sample_corpus())
    ) == row_multiset(expected)
