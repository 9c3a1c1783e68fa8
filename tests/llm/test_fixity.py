"""Tests for WARC fixity checks. All archives are synthetic, and any corruption is intentional."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, when

from tests.llm.corpus import with_conflicting_columns
from tests.support import row_multiset, create_df
from tillhouse.llm.fixity import ROOT_LEVEL, locate_damage, merkle_trees
from tillhouse.llm.warc import build_warc_records, read_record_digests, write_warc

PAGE_SCHEMA = "page_id long, url string, html string"
RECORD_SCHEMA = "file string, offset long, length long, record_id string, digest binary"


def warc_record(record_id: int, fill: bytes = b"\xff\x00\r\n") -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Record-ID: <{record_id:03d}>\r\nContent-Length: 4000\r\n\r\n"
    )
    return header.encode() + fill * 1_000 + b"\r\n\r\n"


RECORD_SIZE = len(warc_record(0))


def write_archive(folder: Path, files: dict[str, list[bytes]]) -> str:
    for name, records in files.items():
        members = map(gzip.compress, records) if name.endswith(".gz") else records
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(b"".join(members))
    return str(folder)


@pytest.mark.parametrize("name", ["a b+c/plain.warc", "members.warc.gz"])
def test_offsets_and_digests_match_file_contents(spark, tmp_path, configure, name):
    configure("spark.sql.files.maxPartitionBytes", 3 * RECORD_SIZE + 3)
    records = [warc_record(n) for n in range(20)]
    digests_df = read_record_digests(
        spark, write_archive(tmp_path, {name: records, "empty.warc": []})
    )
    assert row_multiset(
        digests_df.withColumn("digest", lower(F.hex("digest")))
    ) == row_multiset(
        (
            name,
            n * RECORD_SIZE,
            RECORD_SIZE,
            f"<{n:03d}>",
            hashlib.sha256(content).hexdigest(),
        )
        for n, content in enumerate(records)
    )


def test_pages_are_written_as_well_formed_records(spark, tmp_path):
    rows = [
        (1, "http://a.example/\r\nx", "<p>é</p>"),
        (2, None, None),
        (None, "u", "long " * 10**5),
    ]
    pages_df = with_conflicting_columns(
        create_df(PAGE_SCHEMA, *rows, rows[0])
    ).coalesce(1)
    write_warc(
        build_warc_records(pages_df, "2025-01-01T00:00:00Z"), str(tmp_path / "out")
    )
    (path,) = (tmp_path / "out").glob("part-*.gz")
    remaining = gzip.decompress(path.read_bytes())
    payloads = []
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        length = int(
            re.fullmatch(
                rb"WARC/1\.1(?:\r\n[\w-]+: .*){5}\r\nContent-Length: (\d+)", header
            )[1]
        )
        payloads.append(remaining[:length].decode())
        assert remaining[length : length + 4] == b"\r\n\r\n"
        remaining = remaining[length + 4 :]
    assert payloads == [html or "" for *_, html in [*rows, rows[0]]]
    assert read_record_digests(spark, str(tmp_path / "out")).count() == 4


def test_detects_altered_missing_moved_and_extra_records(spark, tmp_path):
    records = [warc_record(n) for n in range(40)]
    original = dict.fromkeys(
        ["same", "rotten", "shorter", "swapped", "prefixed"], records
    )
    replica = {
        "same": records,
        "rotten": [*records[:33], warc_record(33, b"\xfe\x00\r\n"), *records[34:]],
        "shorter": [*records[:38], records[38][:100]],
        "swapped": [records[1], records[0], *records[2:]],
        "prefixed": [b"junk", *records],
        "new": records[:1],
    }
    archives = {"original": original | {"lost": records[:1]}, "replica": replica}
    trees = [
        merkle_trees(read_record_digests(spark, write_archive(tmp_path / name, files)))
        for name, files in archives.items()
    ]
    findings = row_multiset(
        locate_damage(*trees),
        "file",
        "record_id",
        "finding",
        "offset",
        "replica_offset",
    )
    assert findings == row_multiset(
        [
            ("rotten", "<033>", "altered", 33 * RECORD_SIZE, 33 * RECORD_SIZE),
            ("shorter", "<038>", "altered", 38 * RECORD_SIZE, 38 * RECORD_SIZE),
            ("shorter", "<039>", "missing", 39 * RECORD_SIZE, None),
            ("swapped", "<000>", "moved", 0, RECORD_SIZE),
            ("swapped", "<001>", "moved", RECORD_SIZE, 0),
            ("prefixed", None, "extra", None, 0),
            *(
                (
                    "prefixed",
                    f"<{n:03d}>",
                    "moved",
                    n * RECORD_SIZE,
                    n * RECORD_SIZE + 4,
                )
                for n in range(40)
            ),
            ("lost", "<000>", "missing", 0, None),
            ("new", "<000>", "extra", None, 0),
        ]
    )


def test_skips_subtrees_with_matching_digests():
    rows = [("f", n * 2**25, 9, str(n), b"good") for n in range(8)]
    original_tree = merkle_trees(create_df(RECORD_SCHEMA, *rows))
    replica_tree = merkle_trees(
        create_df(RECORD_SCHEMA, *rows[:7], (*rows[7][:4], b"bad"))
    )
    # Alter every leaf without rehashing its ancestors; only the mismatched branch is traversed.
    tampered_digest = when(col("level") == 0, lit(b"other")).otherwise(col("digest"))
    findings_df = locate_damage(
        original_tree, replica_tree.withColumn("digest", tampered_digest)
    )
    assert row_multiset(findings_df, "record_id", "finding") == row_multiset(
        [("7", "altered")]
    )


def test_handles_null_duplicate_and_missing_rows():
    rows = [("f", 0, None, None, None), ("f", 5, 1, "a", b"")]
    edge_cases_df = create_df(
        RECORD_SCHEMA, *rows, *rows, (None, 0, 1, "b", b"x"), ("f", None, 1, "c", b"x")
    )
    tree = merkle_trees(with_conflicting_columns(edge_cases_df))
    empty_tree = merkle_trees(create_df(RECORD_SCHEMA))
    assert tree.filter(col("level") == ROOT_LEVEL).count() == 1
    assert locate_damage(tree, merkle_trees(create_df(RECORD_SCHEMA, *rows))).isEmpty()
    assert row_multiset(
        locate_damage(tree, empty_tree), "offset", "finding"
    ) == row_multiset(zip((0, 5), ["missing"] * 2))
    assert locate_damage(empty_tree, empty_tree).isEmpty()
