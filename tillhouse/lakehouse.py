"""Lakehouse tables and storage layout: a root directory with one subdirectory per layer."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.entities import ENTITIES, LINEAGE_SCHEMA, Entity
from tillhouse.plans.detail import SALES_DETAIL
from tillhouse.plans.dimensions import (
    DEFAULT_MERGE_OPTIONS,
    DIMENSIONS,
    Dimension,
    MergeOptions,
)
from tillhouse.plans.facts import FACTS, Dimensions, Fact
from tillhouse.plans.silver import DEFAULT_CLEANING_OPTIONS, CleaningOptions
from tillhouse.plans.summaries import SUMMARIES, Summary
from tillhouse.schemas import DATE, TEXT, LONG, columns
from tillhouse.session import run_concurrently
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import KeyedTable, Table

GoldTable = Dimension | Fact
GOLD_TABLES = (*DIMENSIONS, *FACTS)

_ORIGIN_SCHEMA = columns(columns(entity=TEXT), LINEAGE_SCHEMA)
REJECTED_LINES_SCHEMA = columns(
    _ORIGIN_SCHEMA, line_text=TEXT, column_name=TEXT, reason=TEXT
)
RECOVERED_LINES_SCHEMA = columns(_ORIGIN_SCHEMA, line_text=TEXT)
REJECTED_ROWS_SCHEMA = columns(_ORIGIN_SCHEMA, record_id=TEXT, reason=TEXT, record=TEXT)
MERGE_LOG_SCHEMA = columns(
    table_name=TEXT,
    load_date=DATE,
    source_rows=LONG,
    rows_inserted=LONG,
    rows_updated=LONG,
)


@dataclass(frozen=True)
class Lakehouse:
    """The tables and streaming checkpoints under ``root``, with their processing options.

    All state is stored under the root, so a new instance resumes where the previous one stopped.
    If ``keep_rejected`` is false, rows dropped by cleaning and fact merges are not stored.
    """

    spark: SparkSession
    root: str
    cleaning: CleaningOptions = DEFAULT_CLEANING_OPTIONS
    merging: MergeOptions = DEFAULT_MERGE_OPTIONS
    keep_rejected: bool = True

    def __post_init__(self) -> None:
        if self.merging.replay_orphans and not self.keep_rejected:
            raise ValueError("Orphans can only be replayed if rejected rows are kept.")

    def exists(self) -> bool:
        """Return whether a lakehouse already exists at the root."""
        return Folder(self.spark, self.root).exists("bronze")

    def table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        """Return the table in the subdirectory ``name``."""
        return Table(self.spark, f"{self.root}/{name}", schema, partition_by)

    def keyed_table(
        self, name: str, schema: StructType, key: str, partition_by: str | None = None
    ) -> KeyedTable:
        """Return the table in the subdirectory ``name``, with one row per ``key``."""
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, key, partition_by)

    def position(self, job: str) -> str:
        """Return the checkpoint location for a streaming job."""
        return f"{self.root}/positions/{job}"

    def bronze(self, entity: Entity) -> Table:
        """Return the table of raw rows, each tagged with its source file."""
        return self.table(f"bronze/{entity.name}", entity.bronze_schema, "load_date")

    def silver(self, entity: Entity) -> Table:
        """Return the table of cleaned rows, one per id and batch."""
        return self.table(f"silver/{entity.name}", entity.silver_schema, "load_date")

    def latest(self, entity: Entity) -> Table:
        """Return the table of the latest silver row per id."""
        schema = columns(entity.cleaned, LINEAGE_SCHEMA, deliveries=LONG)
        return self.table(f"silver/latest_{entity.name}", schema)

    def gold(self, table: GoldTable) -> KeyedTable:
        """Return a dimension or fact table. Facts are partitioned by original insert date."""
        partition_by = "inserted_on" if isinstance(table, Fact) else None
        return self.keyed_table(
            f"gold/{table.name}", table.schema, table.key, partition_by
        )

    def dimensions_of(self, fact: Fact) -> Dimensions:
        """Read the dimensions that ``fact`` references."""
        return {dimension: self.gold(dimension).read() for dimension in fact.dimensions}

    def merge_log(self) -> Table:
        """Return the log of merge row counts per gold table and load date."""
        return self.table("gold/merge_log", MERGE_LOG_SCHEMA)

    def summary(self, summary: Summary) -> Table:
        """Return one of the six summary tables, as of its last rebuild."""
        return self.table(f"analytics/{summary.name}", summary.schema)

    def sales_detail(self) -> Table:
        """Return the denormalised table of sales lines, partitioned by sales month."""
        return self.table("analytics/sales_detail", SALES_DETAIL, "sales_month")

    def rejected_lines(self) -> Table:
        """Return the table of landing file lines that failed to load."""
        return self.table("rejected/landing_lines", REJECTED_LINES_SCHEMA)

    def recovered_lines(self) -> Table:
        """Return the journal of repaired lines, with their bronze load dates."""
        return self.table("rejected/recovered_lines", RECOVERED_LINES_SCHEMA)

    def rejected_rows(self) -> Table:
        """Return the table of bronze rows dropped during cleaning."""
        return self.table("rejected/bronze_rows", REJECTED_ROWS_SCHEMA, "load_date")

    def orphans(self, fact: Fact) -> Table:
        """Return the table of sales that are still missing a dimension row."""
        return self.table(f"rejected/orphan_{fact.entity.name}", fact.orphan_schema)

    def withdrawn_files(self) -> Table:
        """Return the table of rolled-back source files."""
        return self.table("rejected/withdrawn_files", columns(source_file=TEXT))

    def outranked(self, entity: Entity) -> Table:
        """Return the table of bronze rows dropped as duplicates of a row later rolled back."""
        schema = columns(StructType([entity.cleaned[entity.id_column]]), LINEAGE_SCHEMA)
        return self.table(f"rejected/outranked_{entity.name}", schema)

    def append_only_tables(self) -> list[Table]:
        """Return the tables that layer jobs append to on every run and never rewrite."""
        return [
            *map(self.bronze, ENTITIES),
            *map(self.silver, ENTITIES),
            self.merge_log(),
            self.rejected_lines(),
            self.rejected_rows(),
        ]

    def tables(self) -> list[Table]:
        """Return every table that the layer jobs maintain."""
        return [
            *self.append_only_tables(),
            *(self.latest(fact.entity) for fact in FACTS),
            *map(self.gold, GOLD_TABLES),
            *map(self.orphans, FACTS),
            *map(self.summary, SUMMARIES),
            self.sales_detail(),
            self.recovered_lines(),
            self.withdrawn_files(),
        ]

    def create(self) -> None:
        """Create any missing tables and validate the schemas of existing ones."""
        run_concurrently(self.spark, Table.create, self.tables())

    def compact(self) -> None:
        """Compact small commits in the append-only tables. Layer jobs may run concurrently.

        Gold and orphan tables are compacted by the merges instead.
        """
        run_concurrently(self.spark, Table.compact, self.append_only_tables())

    def obsolete_folders(self) -> list[str]:
        """List directories no longer referenced by any table. The library never deletes them."""
        return [
            folder for table in self.tables() for folder in table.obsolete_folders()
        ]

    def register_views(self) -> None:
        """Register each table's current snapshot as a temp view named ``<layer>_<table>``."""
        for table in self.tables():
            table.read().createOrReplaceTempView("_".join(table.path.split("/")[-2:]))
