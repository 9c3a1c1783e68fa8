"""Parquet tables with atomic, idempotent writes.

Spark's ``overwrite`` deletes a table before it writes, and its ``append`` duplicates rows when a
job is retried. Each change is therefore staged first, then committed with an atomic rename::

    appended/00000000.run-0/day=2025-01-01/        new rows; streams watch ``appended``
    rewritten/00000001r.rewritten/day=2025-01-01/  supersedes the parts in its _replaces file
    schema/007.json                                the declared schema, one file per column count
    readers/                                       each stream's initial snapshot

Large tables are partitioned by date. A *part* is one partition folder within a commit. Deletes and
merges are copy-on-write: they rewrite only the parts with affected rows, so reads are plain scans.

Each commit has a label, such as a micro-batch ID, that serves as an idempotency key. A second write
with the same label is a no-op, which makes retries safe. Files are never modified or deleted, so a
DataFrame remains a snapshot of the table at the time it was read.

A :class:`Table` supports any number of concurrent appends alongside one job that rewrites it. A
:class:`KeyedTable` supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from itertools import accumulate, groupby
from posixpath import basename
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, regexp_extract, substring_index
from pyspark.sql.types import DataType, StructType

from tillhouse.functions.text import percent_decode
from tillhouse.operators.frames import empty_dataframe
from tillhouse.operators.lookup import Lookup, build_key_filter
from tillhouse.operators.merge import UPDATE
from tillhouse.schemas import columns
from tillhouse.sources.files import Folder

APPENDED, REWRITTEN = "appended", "rewritten"
PARTS_BEFORE_COMPACTION = 16
# Data up to this size on disk is cheap to shuffle or rewrite.
SMALL_BYTES = 128 * 2**20
# Subfolder for unchanged rows of the parts a merge rewrites. Streams ignore names starting with "_".
_KEPT_COLUMN = "_kept"
# Spark's partition value for rows with a null date.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

RowFilter = Callable[[DataFrame], DataFrame]


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame or declared schema is incompatible with the table's schema."""


class Commit(NamedTuple):
    """A completed write to a table."""

    number: int
    label: str
    kind: str
    replaces: bool

    @classmethod
    def named(cls, kind: str, name: str) -> Commit:
        number, _, label = name.partition(".")
        return cls(int(number.removesuffix("r")), label, kind, number.endswith("r"))

    @property
    def folder(self) -> str:
        return (
            f"{self.kind}/{self.number:08d}{'r' if self.replaces else ''}.{self.label}"
        )


def _keep_all_rows(rows: DataFrame) -> DataFrame:
    return rows


class Table:
    """A table with a declared schema, optionally partitioned by the date column ``partition_by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.partition_by = partition_by
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def create(self) -> None:
        """Save the declared schema. Schema evolution is limited to adding trailing columns."""
        declared_columns = _layout(self.schema)
        if schema_files := self._folder.names_in("schema"):
            stored_columns = json.loads(
                self._folder.read_text(f"schema/{schema_files[-1]}")
            )
            if stored_columns != declared_columns[: len(stored_columns)]:
                raise SchemaMismatchError(
                    f"{self.path} has the columns {stored_columns}, not {declared_columns}"
                )
            if stored_columns == declared_columns:
                return
        self._record(f"schema/{len(declared_columns):03d}.json", declared_columns)

    def add_column(self, name: str, kind: DataType) -> None:
        """Add a trailing column without rewriting any files. It is null for existing rows."""
        if name in self.schema.names:
            raise SchemaMismatchError(f"{self.path} already has a column {name}")
        self.schema = columns(self.schema, **{name: kind})
        self.create()

    def history(self) -> list[Commit]:
        """Return all commits, including superseded ones, oldest first."""
        kinds = (REWRITTEN, APPENDED)
        return sorted(
            Commit.named(k, name) for k in kinds for name in self._folder.names_in(k)
        )

    def version(self) -> int:
        """Return the table version, which starts at 0 and increases with every commit."""
        return max((commit.number + 1 for commit in self.history()), default=0)

    def parts(self) -> list[str]:
        """Return the part folders in the current snapshot, oldest first."""
        return self._live_parts(self.history())

    def obsolete_folders(self) -> list[str]:
        """Return superseded folders, which only older snapshots and lagging streams still need."""
        return [
            f"{self.path}/{folder}" for folder in sorted(self._replaced(self.history()))
        ]

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._scan(self.parts())

    def read_day(self, day: date | None) -> DataFrame:
        """Read the partition for ``day`` without opening files in any other partition."""
        if not self.partition_by:
            raise ValueError(f"{self.path} is not partitioned by a date")
        folder = f"day={day or _NULL_PARTITION}"
        return self._scan([part for part in self.parts() if basename(part) == folder])

    def read_around(self, keys_df: DataFrame) -> DataFrame:
        """Return a superset of the rows that match the single-column ``keys_df``.

        Large tables are pre-filtered so that joining a batch to the result avoids a full-table
        shuffle. The filter is skipped unless the table has more rows than the batch, as it would
        otherwise cost more than it saves.
        """
        parts = self.parts()
        rows = self._scan(parts)
        if self._are_large(parts) and rows.count() > keys_df.count():
            return build_key_filter(keys_df)(rows)
        return rows

    def changes(self) -> DataFrame:
        """Stream every row ever appended or upserted, including rows since deleted or replaced."""
        return self._stream([APPENDED])

    def enrol(self, consumer: str) -> str:
        """Save the initial snapshot for ``consumer`` if absent, and return its relative path."""
        snapshot_path = f"readers/{quote(consumer, safe='')}.json"
        if not self._folder.exists(snapshot_path):
            history = self.history()
            superseded = self._replaced(history)
            rewritten = {
                commit.folder for commit in history if commit.kind == REWRITTEN
            }
            self._record(
                snapshot_path,
                {
                    "take": sorted(rewritten - superseded),
                    "skip": sorted(superseded - rewritten),
                },
            )
        return snapshot_path

    def stream(self, consumer: str) -> DataFrame:
        """Stream the snapshot taken when ``consumer`` registered, plus all rows appended since."""
        snapshot = self._start_of(consumer)
        rows = self._stream([APPENDED, *snapshot["take"]])
        part_path = _extract_part_path("_metadata.file_path")
        if skipped := snapshot["skip"]:
            rows = rows.filter(
                ~part_path.isin(skipped)
                & ~substring_index(part_path, "/", 2).isin(skipped)
            )
        return rows

    def stream_files(self, consumer: str) -> DataFrame:
        """Stream file paths only. Use :meth:`read_files` to load the rows of each micro-batch.

        Spark cannot apply column pruning or predicate pushdown to a micro-batch scan, so a job that
        makes several passes over :meth:`stream` reads every column each time.
        """
        rows = self._stream([APPENDED, *self._start_of(consumer)["take"]])
        return rows.select(col("_metadata.file_path").alias("_file"))

    def read_files(self, consumer: str, files: DataFrame) -> DataFrame:
        """Batch-read the rows :meth:`stream` would return for a :meth:`stream_files` micro-batch.

        Commits are atomic, so a micro-batch contains either all of a part's files or none.
        """
        skipped = set(self._start_of(consumer)["skip"])
        parts = sorted(_collect_part_paths(files) - skipped)
        return self._scan(
            [part for part in parts if _get_commit_path(part) not in skipped]
        )

    def append(self, rows: DataFrame, label: str) -> DataFrame:
        """Append ``rows`` unless ``label`` is already committed, and return that commit's rows."""
        return self._commit(rows, APPENDED, label)

    def replace(
        self, rows: DataFrame, label: str | None = None, as_new: bool = False
    ) -> DataFrame:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        Existing streams receive these rows only if ``as_new`` is set.
        """
        parts = self.parts()
        return self._commit(
            rows, APPENDED if as_new else REWRITTEN, label, lambda _: parts
        )

    def delete_where(
        self, condition: Column, replacement: DataFrame | None = None
    ) -> None:
        """Atomically delete the rows where ``condition`` is true and insert ``replacement``."""
        self._delete(
            lambda rows: rows.filter(condition),
            lambda rows: rows.filter(~condition | condition.isNull()),
            replacement,
        )

    def delete_matching(
        self, keys: Lookup, replacement: DataFrame | None = None
    ) -> None:
        """Atomically delete the rows that match ``keys`` and insert ``replacement``."""
        self._delete(keys.matching, keys.not_matching, replacement)

    def compact(self, min_parts: int = PARTS_BEFORE_COMPACTION) -> None:
        """Compact each partition's small parts into one if there are at least ``min_parts``."""
        parts_to_compact = []
        for _, partition_parts in groupby(sorted(self.parts(), key=basename), basename):
            if len(parts := list(partition_parts)) >= min_parts:
                small_parts = [
                    part for part in parts if self._folder.bytes_in(part) <= SMALL_BYTES
                ]
                parts_to_compact += (
                    small_parts if len(small_parts) >= max(min_parts, 2) else []
                )
        if parts_to_compact:
            self._commit(
                self._arranged(self._scan(parts_to_compact)),
                REWRITTEN,
                None,
                lambda _: parts_to_compact,
            )

    def _record(self, name: str, content: object) -> None:
        """Write a JSON file atomically, tolerating a concurrent job creating it first."""
        staging_path = _new_staging_path()
        self._folder.write_text(staging_path, json.dumps(content))
        try:
            self._folder.publish(staging_path, name)
        except OSError:
            if not self._folder.exists(name):
                raise

    def _start_of(self, consumer: str) -> dict[str, list[str]]:
        return json.loads(self._folder.read_text(self.enrol(consumer)))

    def _replaced(self, history: list[Commit]) -> set[str]:
        """Return superseded folders. ``_replaces`` is cumulative, so only the latest is read."""
        rewrites = [commit for commit in history if commit.replaces]
        if not rewrites:
            return set()
        manifest = self._folder.read_text(
            f"{rewrites[-1].folder}/_replaces"
        ).splitlines()
        existing_commits = {commit.folder for commit in history}
        return {
            folder
            for folder in manifest
            if _get_commit_path(folder) in existing_commits
        }

    def _live_parts(self, history: list[Commit]) -> list[str]:
        superseded = self._replaced(history)
        folders = (
            commit.folder for commit in history if commit.folder not in superseded
        )
        return [
            part
            for folder in folders
            for part in self._parts_in(folder)
            if part not in superseded
        ]

    def _parts_in(self, folder: str) -> Iterator[str]:
        for name in self._folder.names_in(folder):
            if name == _KEPT_COLUMN:
                yield from self._parts_in(f"{folder}/{name}")
            elif not name.startswith(("_", ".")):
                yield f"{folder}/{name}"

    def _are_large(self, parts: Sequence[str]) -> bool:
        return any(
            size > SMALL_BYTES for size in accumulate(map(self._folder.bytes_in, parts))
        )

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders))

    def _stream(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        # Use a glob so that the folders do not have to exist yet.
        return reader.parquet(f"{self.path}/{{{','.join(folders)}}}")

    def _write(self, rows: DataFrame, folder: str) -> None:
        if self.partition_by:
            writer = rows.withColumn("day", col(self.partition_by)).write.partitionBy(
                "day"
            )
        else:
            writer, folder = rows.write, f"{folder}/all"
        # Renaming the staging folder signals success, so no _SUCCESS marker is needed.
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
        writer.parquet(f"{self.path}/{folder}")

    def _arranged(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", *filter(None, [self.partition_by]))

    def _holding(self, parts: list[str], row_filter: RowFilter) -> list[str]:
        """Return the parts with rows matching ``row_filter``, reading only the filter's columns."""
        if not parts:
            return []
        rows_with_path = self._scan(parts).withColumn(
            "_file", col("_metadata.file_path")
        )
        matched_parts = _collect_part_paths(row_filter(rows_with_path))
        return [part for part in parts if part in matched_parts]

    def _delete(
        self,
        delete_filter: RowFilter,
        retain_filter: RowFilter,
        replacement: DataFrame | None,
    ) -> None:
        affected_parts = self._holding(self.parts(), delete_filter)
        if not affected_parts and replacement is None:
            return
        rows = retain_filter(self._scan(affected_parts))
        if replacement is not None:
            rows = rows.unionByName(self._checked(replacement))
        self._commit(rows, REWRITTEN, None, lambda _: affected_parts)

    def _checked(self, rows: DataFrame) -> DataFrame:
        declared_columns = _layout(self.schema)
        actual_columns = _layout(rows.schema)
        if sorted(declared_columns) != sorted(actual_columns):
            raise SchemaMismatchError(
                f"{self.path} takes the columns {declared_columns}, not {actual_columns}"
            )
        return (
            rows
            if declared_columns == actual_columns
            else rows.select(*self.schema.names)
        )

    def _commit(
        self,
        rows: DataFrame,
        kind: str,
        label: str | None,
        supersede: Callable[[str], Sequence[str]] | None = None,
    ) -> DataFrame:
        """Stage and commit ``rows``. ``supersede`` maps the staged folder to the parts it replaces."""
        rows = self._checked(rows)
        history = self.history()
        if existing_commits := [
            commit.folder for commit in history if commit.label == label
        ]:
            return self._scan(existing_commits)
        self.create()
        staging_path = _new_staging_path()
        self._write(rows, staging_path)
        if supersede:
            superseded = self._replaced(history).union(supersede(staging_path))
            live_commits = {
                _get_commit_path(part)
                for part in self._live_parts(history)
                if part not in superseded
            }
            obsolete_commits = [
                commit.folder for commit in history if commit.folder not in live_commits
            ]
            manifest = sorted(
                [
                    *obsolete_commits,
                    *(
                        part
                        for part in superseded
                        if _get_commit_path(part) in live_commits
                    ),
                ]
            )
            self._folder.write_text(f"{staging_path}/_replaces", "\n".join(manifest))
        commit = Commit(self.version(), label or kind, kind, supersede is not None)
        self._folder.publish(staging_path, commit.folder)
        return self._scan([commit.folder])


class KeyedTable(Table):
    """A table with one row per key. If unpartitioned, it is fully rewritten on every merge."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        partition_by: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, partition_by)
        self.key = key

    def upsert(self, changes: DataFrame, label: str) -> DataFrame:
        """Upsert complete rows, at most one per key, and return those committed under ``label``.

        The ``change_type`` column must distinguish updates from inserts.
        """
        if self.partition_by:
            self.compact()
        return self._commit(changes, APPENDED, label, self._keep_unchanged)

    def _keep_unchanged(self, staging_path: str) -> list[str]:
        """Stage the unchanged rows of parts affected by staged updates, and return those parts."""
        if not (affected_parts := self.parts()):
            return []
        updated_keys = (
            self._scan([staging_path])
            .filter(col("change_type") == UPDATE)
            .select(self.key)
        )
        needs_prefilter = self._are_large(affected_parts)
        if needs_prefilter and Lookup(updated_keys).is_small:
            updated_keys, needs_prefilter = broadcast(updated_keys), False
        if self.partition_by:
            prefilter = (
                build_key_filter(updated_keys) if needs_prefilter else _keep_all_rows
            )
            affected_parts = self._holding(
                affected_parts,
                lambda rows: prefilter(rows).join(updated_keys, self.key, "semi"),
            )
        if affected_parts:
            unchanged_rows = self._scan(affected_parts).join(
                updated_keys, self.key, "anti"
            )
            self._write(self._checked(unchanged_rows), f"{staging_path}/{_KEPT_COLUMN}")
        return affected_parts


def _extract_part_path(file_uri_column: str) -> Column:
    pattern = (
        rf"/((?:{APPENDED}|{REWRITTEN})/\d[^/]*(?:/{_KEPT_COLUMN})?/[^/]+)/[^/]+\z"
    )
    return percent_decode(regexp_extract(file_uri_column, pattern, 1))


def _collect_part_paths(rows: DataFrame) -> set[str]:
    """Collect the part paths from ``_file``, deduplicating first so each file is parsed once."""
    files = rows.select("_file").distinct()
    return {part for (part,) in files.select(_extract_part_path("_file")).collect()}


def _get_commit_path(part: str) -> str:
    return "/".join(part.split("/")[:2])


def _layout(schema: StructType) -> list[str]:
    return [f"{field.name} {field.dataType.simpleString()}" for field in schema]


def _new_staging_path() -> str:
    return f"drafts/{uuid.uuid4().hex}"
