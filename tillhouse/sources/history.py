"""Readers for a retail chain's historical data, exported as one Parquet table per dataset."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.entities import Entity
from tillhouse.operators.frames import union_by_name
from tillhouse.schemas import DATE, TEXT, TIMESTAMP, LONG, columns

LANDING_LINES = columns(source_file=TEXT, line_no=LONG, line_text=TEXT, load_date=DATE)
ROLLBACK_REQUESTS = columns(source_file=TEXT, requested_at=TIMESTAMP, reason=TEXT)


class History:
    """A directory of ``bronze_<entity>``, ``landing_lines`` and ``rollback_requests`` tables."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder

    def bronze(self, entity: Entity) -> DataFrame:
        """Read the entity's raw, uncleaned bronze records."""
        return self._read(f"bronze_{entity.name}", entity.bronze_schema)

    def landing_lines(self) -> DataFrame:
        """Read the line-level archive of files pending ingestion."""
        return self._read("landing_lines", LANDING_LINES)

    def rollback_requests(self) -> DataFrame:
        """Read operator requests to roll back loaded files."""
        return self._read("rollback_requests", ROLLBACK_REQUESTS)

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")


def get_load_dates(*tables: DataFrame) -> list[date]:
    """Return the distinct load dates across ``tables``, in ascending order."""
    load_dates = union_by_name(df.select("load_date") for df in tables).distinct()
    return sorted(load_date for (load_date,) in load_dates.collect())


def get_last_load_date(df: DataFrame) -> date:
    """Return the latest load date in ``df``, or today if there is none."""
    return df.agg(F.max("load_date")).first()[0] or date.today()
