"""Bronze ingestion tests. All files are synthetic, and some are intentionally malformed."""

from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import FEB, JAN, row_multiset, write_landing_file
from tillhouse import CsvFormat, JsonFormat
from tillhouse.entities import LINE_ITEMS, PROMOTIONS, STORES
from tillhouse.operators import lookup
from tillhouse.quality.landing import audit_files
from tillhouse.streaming.layers import refresh_bronze, start_loading


def loaded_stores(lake, zone, *columns):
    refresh_bronze(lake, zone, [STORES])
    return row_multiset(lake.bronze(STORES).read(), "store_id", *columns)


def test_loads_only_files_with_matching_folder_and_extension(lake, zone):
    matching_paths = ["raw_csv/stores/a.csv", "raw_csv/stores/day=1/deep er/50%+b.csv"]
    ignored_paths = [
        "raw_csv/stores/a.CSV",
        "raw_csv/stores/a.csv.tmp",
        "raw_csv/stores_old/a.csv",
    ]
    for path in matching_paths + ignored_paths:
        write_landing_file(zone.root, path, "header\nS1\n", FEB)
    assert loaded_stores(lake, zone, "source_file") == row_multiset(
        ("S1", path) for path in matching_paths
    )


def test_load_date_is_run_date_not_file_mtime(lake, zone):
    write_landing_file(zone.root, "raw_csv/stores/a.csv", "header\nS1", JAN)
    start_date = datetime.now(UTC).date()
    ((_, load_date),) = loaded_stores(lake, zone, "load_date")
    assert start_date <= load_date <= datetime.now(UTC).date()


def test_path_pattern_filters_files(lake, zone):
    write_landing_file(zone.root, "raw_csv/stores/stores_1.csv", "header\nS1")
    write_landing_file(zone.root, "raw_csv/stores/notes.csv", "header\nS2")
    filtered_zone = replace(zone, patterns={"stores": r".*/stores_\d+\.csv"})
    assert loaded_stores(lake, filtered_zone) == row_multiset([("S1",)])


def test_first_line_is_skipped_regardless_of_content(lake, zone):
    write_landing_file(zone.root, "raw_csv/stores/blank.csv", "\nS1\n \nS1")
    write_landing_file(
        zone.root, "raw_csv/stores/twice.csv", "store_id\r\nstore_id\r\n"
    )
    write_landing_file(zone.root, "raw_csv/stores/empty.csv", "")
    assert loaded_stores(lake, zone) == row_multiset(zip(["S1", "S1", "store_id"]))


def test_loads_csv_without_header(lake, zone):
    write_landing_file(zone.root, "raw_csv/stores/a.csv", "S1")
    assert loaded_stores(
        lake, replace(zone, csv=CsvFormat(header=False))
    ) == row_multiset([("S1",)])


def test_file_split_across_partitions_skips_only_first_line(lake, zone, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    ids = [f"S{i}" for i in range(1000)]
    write_landing_file(zone.root, "raw_csv/stores/large.csv", "\n".join(ids))
    assert loaded_stores(lake, zone) == row_multiset(zip(ids[1:]))
    assert len(lake.bronze(STORES).read().inputFiles()) > 5


def test_each_path_is_loaded_once_and_empty_run_writes_nothing(lake, zone):
    assert not loaded_stores(lake, zone)
    write_landing_file(zone.root, "raw_csv/stores/a.csv", "header\nS1", FEB)
    assert (
        loaded_stores(lake, zone)
        == loaded_stores(lake, zone)
        == row_multiset([("S1",)])
    )
    assert lake.bronze(STORES).version() == 1
    write_landing_file(zone.root, "raw_csv/stores/older_copy.csv", "header\nS1", JAN)
    assert loaded_stores(lake, zone) == row_multiset([("S1",)] * 2)


def test_input_above_broadcast_threshold_loads_in_one_batch(lake, zone, monkeypatch):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    for i in range(30):
        write_landing_file(zone.root, f"raw_csv/stores/{i}.csv", "header\nS1")
    query = start_loading(lake, zone, STORES, every="1 second")
    query.processAllAvailable()
    query.stop()
    assert lake.bronze(STORES).version() == 1
    assert row_multiset(lake.bronze(STORES).read(), "store_id") == row_multiset(
        [("S1",)] * 30
    )


def test_crash_between_valid_and_rejected_writes_causes_no_loss_or_duplicates(
    lake, zone, crash_after
):
    write_landing_file(
        zone.root, "raw_csv/sales_line_items/a.csv", "header\n1,T,P,1,2\n2,T,P,many,2"
    )
    crash_after("bronze/line_items")
    with pytest.raises(StreamingQueryException, match="staged crash"):
        refresh_bronze(lake, zone, [LINE_ITEMS])
    refresh_bronze(lake, zone, [LINE_ITEMS])
    assert row_multiset(lake.bronze(LINE_ITEMS).read(), "line_item_id") == row_multiset(
        [(1,)]
    )
    rejected = row_multiset(
        lake.rejected_lines().read(), "line_text", "column_name", "reason"
    )
    assert rejected == row_multiset([("2,T,P,many,2", "quantity", "bad_number")])


def test_loads_whole_file_as_one_json_document(lake, zone):
    text = '{\n  "promotion_id": "A"\n}\n'
    write_landing_file(zone.root, "raw_json/promotions/a.json", text)
    refresh_bronze(lake, replace(zone, json=JsonFormat(whole_file=True)), [PROMOTIONS])
    assert row_multiset(lake.bronze(PROMOTIONS).read(), "raw") == row_multiset(
        [(text,)]
    )


def test_audit_flags_files_that_would_be_skipped_or_loaded_incorrectly(spark, zone):
    header = "Store_ID, store_name,city,state,region"
    write_landing_file(
        zone.root, "raw_csv/stores/a.csv", f"{header}\n1\n\n1,2,3,4,5,6\n1,2,3,4,5"
    )
    write_landing_file(zone.root, "raw_csv/stores/b.csv", f"city,store_id\n{header}")
    write_landing_file(zone.root, "raw_json/promotions/c.csv", "{}")
    write_landing_file(zone.root, "elsewhere/d.csv", "1")
    assert row_multiset(audit_files(zone.read(spark))) == row_multiset(
        [
            ("raw_csv/stores/a.csv", "stores", "accepted", 5, True, 1, 1),
            ("raw_csv/stores/b.csv", "stores", "accepted", 2, False, 0, 0),
            (
                "raw_json/promotions/c.csv",
                "promotions",
                "wrong_ending",
                1,
                None,
                None,
                None,
            ),
            ("elsewhere/d.csv", None, "unknown_folder", 1, None, None, None),
        ]
    )
