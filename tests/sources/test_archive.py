from pathlib import Path

from tests.support import FEB, JAN, row_multiset, create_df
from tillhouse.entities import STORES
from tillhouse.sources import archive
from tillhouse.sources.archive import RestoredZone
from tillhouse.sources.history import LANDING_LINES
from tillhouse.streaming.layers import refresh_bronze

EDGE_CASE_FILE_NAMES = [
    "a b+c%20",
    "_hidden",
    ".dot",
    "é:*?{x}[1]",
    "~1~x",
    "../../../up",
    "x//y",
    "ü" * 100,
]


def expected_line_rows(file_name, lines, load_date=JAN):
    return [
        (file_name, line_no, line, load_date) for line_no, line in enumerate(lines, 1)
    ]


def test_files_are_restored_one_day_at_a_time_in_line_order(tmp_path):
    lines = expected_line_rows("b.csv", ["1", "", "3"]) + expected_line_rows(
        "a.csv", ["x"], FEB
    )
    deliveries = RestoredZone(str(tmp_path)).deliveries(
        create_df(LANDING_LINES, *reversed(lines))
    )
    assert next(deliveries) == JAN
    assert (tmp_path / f"{JAN}/b.csv").read_text() == "1\n\n3\n"
    assert not (tmp_path / str(FEB)).exists()
    assert list(deliveries) == [FEB] and (tmp_path / f"{FEB}/a.csv").exists()


def test_edge_case_file_names_and_chunked_files_round_trip(lake, tmp_path, monkeypatch):
    monkeypatch.setattr(archive, "LINES_PER_PIECE", 2)
    zone = RestoredZone(str(tmp_path / "zone"))
    file_names = [f"{STORES.folder}/{name}.csv" for name in ["", *EDGE_CASE_FILE_NAMES]]
    lines_df = create_df(
        LANDING_LINES,
        *(row for name in file_names for row in expected_line_rows(name, "H1234", FEB)),
    )
    for _ in range(2):
        zone.restore(lines_df)
        refresh_bronze(lake, zone, [STORES])
    actual = row_multiset(
        lake.bronze(STORES).read(), "source_file", "store_id", "load_date"
    )
    assert actual == row_multiset(
        (name, store_id, FEB) for name in file_names for store_id in "1234"
    )
    assert all(path.is_relative_to(zone.root) for path in Path(tmp_path).rglob("*.csv"))
