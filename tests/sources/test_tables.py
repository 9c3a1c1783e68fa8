from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import FEB, JAN, MAR, row_multiset, create_df, physical_plan
from tillhouse.operators.lookup import Lookup
from tillhouse.schemas import DATE, INTEGER, TEXT, columns
from tillhouse.session import run_concurrently
from tillhouse.sources import tables
from tillhouse.sources.tables import SchemaMismatchError, Table

NUMBER_SCHEMA = columns(number=INTEGER)
VERSION_SCHEMA = columns(key=INTEGER, value=TEXT, change_type=TEXT)


def numbers_df(*values):
    return create_df(NUMBER_SCHEMA, *zip(values))


def part_labels(table):
    return [part.split("/")[1].partition(".")[2] for part in table.parts()]


@pytest.fixture
def table(lake):
    return lake.table("numbers, odd name", NUMBER_SCHEMA)


@pytest.fixture
def keyed(lake):
    table = lake.keyed_table("versions", VERSION_SCHEMA, "key")
    table.upsert(
        create_df(VERSION_SCHEMA, (1, "a", "insert"), (2, "a", "insert")), "first"
    )
    table.upsert(
        create_df(VERSION_SCHEMA, (1, "b", "update"), (3, "b", "insert")), "second"
    )
    table.upsert(
        create_df(VERSION_SCHEMA, (1, "c", "update"), (3, None, "update")), "third"
    )
    return table


def test_new_table_is_empty_with_declared_schema(table):
    assert table.read().dtypes == [("number", "int")]
    assert table.read().isEmpty()


def test_append_is_idempotent_per_label_even_after_replace(table):
    table.append(numbers_df(1), "run-0")
    table.replace(numbers_df(2))
    assert row_multiset(table.append(numbers_df(3), "run-0")) == row_multiset(
        numbers_df(1)
    )
    assert row_multiset(table.read()) == row_multiset(numbers_df(2))


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(numbers_df(1), "run-0")
    failing_df = spark.range(8).selectExpr(
        "int(if(id = 7, raise_error('staged'), id)) AS number"
    )
    with pytest.raises(Exception, match="staged"):
        table.replace(failing_df)
    assert row_multiset(table.read()) == row_multiset(numbers_df(1))


def test_replacing_table_from_itself_preserves_earlier_snapshot(table):
    snapshot_df = table.append(numbers_df(1, 2), "run-0")
    table.replace(table.read().selectExpr("number * 10 AS number"))
    assert row_multiset(table.read()) == row_multiset(numbers_df(10, 20))
    assert row_multiset(snapshot_df) == row_multiset(numbers_df(1, 2))


def test_delete_rewrites_only_affected_commits(table):
    table.append(numbers_df(1), "spared")
    table.append(numbers_df(2, 3, None), "touched")
    table.delete_where(col("number") == 2)
    table.delete_matching(Lookup(numbers_df(3, 9)))
    assert row_multiset(table.read()) == row_multiset(numbers_df(1, None))
    assert part_labels(table) == ["spared", "rewritten"]
    version = table.version()
    table.delete_matching(Lookup(numbers_df(3)))
    assert table.version() == version


def test_compaction_preserves_rows_and_skips_large_old_commit(table, monkeypatch):
    monkeypatch.setattr(tables, "SMALL_BYTES", 50_000)
    table.append(numbers_df(*range(100, 50_000)), "large")
    run_concurrently(
        table.spark, lambda n: table.append(numbers_df(n), f"small-{n}"), range(4)
    )
    rows_before = row_multiset(table.read())
    table.compact(min_parts=5)
    assert len(part_labels(table)) == 5
    table.compact(min_parts=4)
    assert part_labels(table) == ["large", "rewritten"]
    assert row_multiset(table.read()) == rows_before and rows_before.total() == 49_904
    assert len(table.obsolete_folders()) == 4


def test_compaction_preserves_concurrent_append(table, monkeypatch):
    def append_during_compaction(self, df):
        table.append(numbers_df(3), "meanwhile")
        return df

    table.append(numbers_df(1), "first")
    table.append(numbers_df(2), "second")
    monkeypatch.setattr(Table, "_arranged", append_during_compaction)
    table.compact(min_parts=2)
    assert row_multiset(table.read()) == row_multiset(numbers_df(1, 2, 3))


def test_add_column_does_not_rewrite_data_files(table):
    files_before = set(table.append(numbers_df(1), "before").inputFiles())
    table.add_column("source_file", TEXT)
    table.append(create_df("source_file string, number int", ("a.csv", 2)), "after")
    assert row_multiset(table.read()) == row_multiset([(1, None), (2, "a.csv")])
    assert files_before < set(table.read().inputFiles())


@pytest.mark.parametrize(
    "schema", ["number long", "other int", "number int, extra int"]
)
def test_append_rejects_mismatched_schema(table, schema):
    with pytest.raises(SchemaMismatchError):
        table.append(create_df(schema), "misfit")
    assert not Path(table.path).exists()


def test_create_rejects_conflict_with_stored_schema(spark, table):
    table.create()
    with pytest.raises(SchemaMismatchError):
        Table(spark, table.path, columns(number=TEXT)).create()


def test_keyed_table_returns_latest_row_per_key(keyed):
    expected = row_multiset([(1, "c"), (2, "a"), (3, None)])
    assert row_multiset(keyed.read(), "key", "value") == expected
    keyed.compact(min_parts=2)
    assert row_multiset(keyed.read(), "key", "value") == expected


def test_delete_does_not_restore_older_row_version(keyed):
    keyed.delete_where(col("value") == "c")
    assert row_multiset(keyed.read(), "key", "value") == row_multiset(
        [(2, "a"), (3, None)]
    )


def test_delete_predicate_applies_to_latest_row_per_key(keyed):
    keyed.delete_where(col("value") == "b")
    assert row_multiset(keyed.read(), "key", "value") == row_multiset(
        [(1, "c"), (2, "a"), (3, None)]
    )


def test_large_keyed_table_read_avoids_shuffle_and_pushes_down_key_filter(
    keyed, monkeypatch, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(tables, "SMALL_BYTES", 0)
    filtered_df = keyed.read_around(create_df("key int", (1,), (3,)))
    assert "hashpartitioning" not in physical_plan(keyed.read()) + physical_plan(
        filtered_df
    )
    assert "GreaterThanOrEqual(key,1)" in physical_plan(filtered_df)
    assert row_multiset(filtered_df, "key", "value") == row_multiset(
        [(1, "c"), (3, None)]
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_upsert_rewrites_only_affected_partitions_and_read_needs_no_join(
    lake, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "SMALL_BYTES", 0)
    monkeypatch.setattr("tillhouse.operators.lookup.BROADCAST_BYTES", broadcast_bytes)
    schema = columns(VERSION_SCHEMA, since=DATE)
    table = lake.keyed_table("by day", schema, "key", partition_by="since")
    initial_rows = [
        (1, "a", "insert", JAN),
        (2, "a", "insert", JAN),
        (3, "a", "insert", FEB),
    ]
    files_before = set(
        table.upsert(create_df(schema, *initial_rows), "first run").inputFiles()
    )
    changes = [(1, "b", "update", JAN), (4, "b", "insert", MAR)]
    assert row_multiset(
        table.upsert(create_df(schema, *changes), "second run")
    ) == row_multiset(changes)
    assert row_multiset(table.read()) == row_multiset([*changes, *initial_rows[1:]])
    assert files_before & set(table.read().inputFiles()) == {
        f for f in files_before if f"day={FEB}" in f
    }
    assert "Join" not in physical_plan(table.read())
