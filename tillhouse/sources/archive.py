"""Restore landing files from a line-level archive so that a load can be replayed.

The archive is a table of ``source_file``, ``line_no``, ``line_text`` and ``load_date``.
"""

from __future__ import annotations

import re
import uuid
from calendar import timegm
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from functools import partial
from itertools import groupby, islice
from operator import attrgetter

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    instr,
    md5,
    regexp_replace,
    substr,
    when,
)

from tillhouse.functions.text import percent_decode
from tillhouse.sources.files import Folder
from tillhouse.sources.landing import LandingZone

LINES_PER_PIECE = 250_000
_RENAMING_THREADS, _RENAMES_AT_ONCE = 8, 4_096

# Special characters and leading, repeated or trailing slashes, which a file system might reject.
_UNSAFE_PATH_PATTERN = re.compile(r"[^A-Za-z0-9 ._/-]|(?<![^/])/|/\Z")
# The start of a path segment that Spark would treat as hidden, or that allows path traversal.
_HIDDEN_NAME_PATTERN = re.compile(r"(?<![^/])(?=[._])")
# The prefix of a path segment whose encoded length approaches the usual 255-byte limit.
_LONG_NAME_PATTERN = re.compile(r"[^/]{200}(?=[^/]{10})")


class RestoredZone(LandingZone):
    """A landing zone populated from a line-level archive.

    Files are restored to one directory per load date, with their original paths and the load date
    as their modification time. Paths are escaped on write and unescaped on read: unsafe characters
    are percent-encoded, hidden names are prefixed with ``@@`` and long names are split by ``@/@``.
    To avoid writing a large file in a single task, ``name`` continues in the chunks ``~1~name``,
    ``~2~name`` and so on. Unless ``run_date`` is set, rows keep their archived load date.
    """

    def restore(self, archive: DataFrame) -> list[date]:
        """Restore all archived files and return their load dates."""
        return list(self.deliveries(archive))

    def deliveries(self, archive: DataFrame) -> Iterator[date]:
        """Restore archived files in load date order, yielding each date once it is complete.

        Each date is published atomically, and dates that already exist are left unchanged.
        Executors write the lines; as in Spark's own job commit, a thread pool renames the files.
        """
        folder = Folder(archive.sparkSession, self.root)
        draft = f"_drafts/{uuid.uuid4().hex}"
        manifest = _write_file_chunks(archive, f"{folder.path}/{draft}").orderBy(
            "load_date"
        )
        for load_date, chunks in groupby(
            manifest.toLocalIterator(), attrgetter("load_date")
        ):
            if not folder.exists(str(load_date)):
                with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
                    while batch := list(islice(chunks, _RENAMES_AT_ONCE)):
                        list(
                            pool.map(partial(_publish_file_chunk, folder, draft), batch)
                        )
                folder.publish(f"{draft}/{load_date}", str(load_date))
            yield load_date

    def _trees(self) -> str:
        return f"{super()._trees()}/[0-9]*"

    def _arrival(self) -> Column:
        return col("_metadata.file_modification_time")

    def _source_file(self, path: Column) -> Column:
        path = substr(path, instr(path, "/") + 1)
        is_escaped = path.contains("~") | path.contains("@") | path.contains("%")
        original_path = percent_decode(
            regexp_replace(path, r"@/(~\d+~)?@|~\d+~|@@", "")
        )
        return when(is_escaped, original_path).otherwise(path)

    def _in_first_split(self) -> Column:
        return super()._in_first_split() & ~col("_metadata.file_name").startswith("~")


def _write_file_chunks(archive: DataFrame, path: str) -> DataFrame:
    """Write each file chunk to its own partition directory and return one row per chunk."""
    lines = archive.withColumn(
        "piece_no", floor((col("line_no") - 1) / LINES_PER_PIECE)
    )
    chunk_id = concat_ws("-", md5("source_file"), "piece_no").alias("piece_id")
    (
        lines.select(chunk_id, "line_no", "line_text")
        .repartition("piece_id")
        .sortWithinPartitions("piece_id", "line_no")
        .drop("line_no")
        .write.partitionBy("piece_id")
        .option("maxRecordsPerFile", 0)
        .text(path, compression="none")
    )
    return (
        lines.select("source_file", "piece_no", "load_date")
        .distinct()
        .select("*", chunk_id)
    )


def _publish_file_chunk(folder: Folder, draft: str, piece: Row) -> None:
    chunk_dir = f"{draft}/piece_id={piece.piece_id}"
    (part_file,) = folder.names_in(chunk_dir)
    name = _stored_name(piece.source_file, piece.piece_no)
    folder.set_modified(f"{chunk_dir}/{part_file}", timegm(piece.load_date.timetuple()))
    folder.publish(f"{chunk_dir}/{part_file}", f"{draft}/{piece.load_date}/{name}")


def _stored_name(source_file: str, chunk_index: int) -> str:
    encoded = _UNSAFE_PATH_PATTERN.sub(
        lambda match: "%" + match[0].encode().hex("%"), source_file
    )
    safe_path = _LONG_NAME_PATTERN.sub(
        r"\g<0>@/@", _HIDDEN_NAME_PATTERN.sub("@@", encoded)
    )
    parent, slash, name = safe_path.rpartition("/")
    return f"{parent}{slash}~{chunk_index}~{name}" if chunk_index else safe_path
