"""The landing zone: the directory tree where incoming CSV and JSON files arrive."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    current_timestamp,
    date_from_unix_date,
    floor,
    instr,
    lit,
    monotonically_increasing_id,
    struct,
    substr,
    unix_seconds,
)

from tillhouse.entities import Entity
from tillhouse.functions.text import percent_decode
from tillhouse.operators.lookup import Lookup
from tillhouse.session import cached
from tillhouse.sources.files import Folder
from tillhouse.sources.formats import CsvFormat, JsonFormat

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class LandingZone:
    """Source files under ``root``, with one directory tree per entity.

    A file belongs to an entity if it is anywhere under the entity's directory and has its file
    extension. ``patterns`` maps entity names to regular expressions that further filter the paths.
    A run loads every file it finds and uses its own UTC date as the load date, even when retried
    later. A scheduler can override that date with ``run_date``. File modification times are
    ignored. Files must be delivered atomically, for example by a rename.
    """

    root: str
    csv: CsvFormat = CsvFormat()
    json: JsonFormat = JsonFormat()
    patterns: Mapping[str, str] = field(default_factory=dict)
    run_date: date | None = None

    def stream(self, spark: SparkSession, entity: Entity) -> DataFrame:
        """Stream the lines of the entity's files as they arrive, regardless of file age."""
        reader = spark.readStream.options(
            recursiveFileLookup=True,
            pathGlobFilter=f"*{entity.file_ending}",
            maxFileAge="36500d",
        )
        parent, _, name = entity.folder.rpartition("/")
        # Use a glob so that the directory does not have to exist yet.
        path_glob = f"{self._trees()}/{parent}/{{{name}}}"
        lines = self._lines(
            reader.text(path_glob, entity.is_document and self.json.whole_file)
        )
        if pattern := self.patterns.get(entity.name):
            lines = lines.filter(col("source_file").rlike(rf"\A(?:{pattern})\z"))
        return lines

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the lines of all files in the zone. ``line_no`` is only a sort key."""
        lines = self._lines(spark.read.text(self._trees(), recursiveFileLookup=True))
        line_no = struct(~col("in_first_split"), monotonically_increasing_id())
        return lines.withColumn("line_no", line_no).drop("in_first_split")

    @contextmanager
    def parsed(self, entity: Entity, lines: DataFrame) -> Iterator[DataFrame]:
        """Parse a micro-batch from :meth:`stream` into typed rows, flagging invalid ones."""
        file_format = self.json if entity.is_document else self.csv
        with (
            _drop_header_lines(lines) if file_format.header else nullcontext(lines)
        ) as data_lines:
            yield file_format.parse(data_lines.drop("in_first_split"), entity.delivered)

    def _lines(self, text_df: DataFrame) -> DataFrame:
        root = Folder(text_df.sparkSession, self.root).uri_path().rstrip("/") + "/"
        uri = col("_metadata.file_path")
        path_start = call_function("locate", lit(root), uri, instr(uri, "://") + 3)
        path = percent_decode(substr(uri, path_start + len(root)))
        unix_day = floor(unix_seconds(self._arrival()) / SECONDS_PER_DAY)
        day = (
            lit(self.run_date)
            if self.run_date
            else date_from_unix_date(unix_day.cast("int"))
        )
        return text_df.withColumn("path", path).select(
            col("value").alias("line_text"),
            self._source_file(col("path")).alias("source_file"),
            day.alias("load_date"),
            self._in_first_split().alias("in_first_split"),
        )

    def _trees(self) -> str:
        """Return the base path or glob that contains the entity directories."""
        return self.root.rstrip("/")

    def _arrival(self) -> Column:
        """Return the ingestion time. In a stream, Spark checkpoints it with the batch offsets."""
        return current_timestamp()

    def _source_file(self, path: Column) -> Column:
        return path

    def _in_first_split(self) -> Column:
        return col("_metadata.file_block_start") == 0


@contextmanager
def _drop_header_lines(lines: DataFrame) -> Iterator[DataFrame]:
    """Drop the first line of each file while still reading large files in parallel.

    A micro-batch's input splits are fixed, so both passes assign the same row IDs.
    """
    indexed_lines = lines.withColumn("_position", monotonically_increasing_id())
    header_positions = (
        indexed_lines.filter("in_first_split")
        .groupBy("source_file")
        .agg(F.min("_position").alias("_position"))
        .select("_position")
    )
    with cached(header_positions):
        yield Lookup(header_positions).not_matching(indexed_lines).drop("_position")
