"""Validate files in the landing zone before they are loaded."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    lower,
    min_by,
    size,
    transform,
    when,
)

from tillhouse.entities import ENTITIES, Entity
from tillhouse.functions.text import is_blank
from tillhouse.sources.formats import CsvFormat


def audit_files(lines: DataFrame, csv_format: CsvFormat = CsvFormat()) -> DataFrame:
    """Report whether each file will be loaded and whether its CSV layout matches the schema.

    Columns are loaded by position, so a reordered header or an extra comma silently puts values in
    the wrong columns. ``lines`` must have ``source_file``, ``line_no`` and ``line_text``.
    """
    source_file = col("source_file")
    fields = col("fields")
    expected = col("expected")
    # Only compare a line with the header field by field if it contains the first column name.
    is_header = lower("line_text").contains(get(expected, 0)) & (
        transform(fields, lambda field: lower(csv_format.content(field))) == expected
    )
    field_count_diff = when(is_blank("line_text"), 0).otherwise(
        size(fields) - size(expected)
    )
    line_stats = lines.withColumns(
        {
            "fields": csv_format.split("line_text"),
            "expected": _entity_value_by_folder(lambda e: e.delivered.names),
        }
    ).select(
        "source_file",
        "line_no",
        is_header.alias("is_header"),
        field_count_diff.alias("surplus"),
    )

    def count_after_first_line(condition: Column) -> Column:
        return count_if(condition) - min_by(condition, "line_no").cast("int")

    file_stats = line_stats.groupBy("source_file").agg(
        count("*").alias("line_count"),
        min_by("is_header", "line_no").alias("header_matches"),
        count_after_first_line(col("surplus") < 0).alias("short_lines"),
        count_after_first_line(col("surplus") > 0).alias("long_lines"),
    )
    extension = _entity_value_by_folder(lambda entity: entity.file_ending)
    is_accepted = source_file.endswith(extension)
    status = when(extension.isNull(), "unknown_folder").when(
        ~is_accepted, "wrong_ending"
    )
    return file_stats.select(
        "source_file",
        _entity_value_by_folder(lambda entity: entity.name).alias("entity"),
        status.otherwise("accepted").alias("status"),
        "line_count",
        *(
            when(is_accepted & (extension == ".csv"), col(name)).alias(name)
            for name in ("header_matches", "short_lines", "long_lines")
        ),
    )


def _entity_value_by_folder(get_value: Callable[[Entity], object]) -> Column:
    """Look up a value for the entity whose folder contains ``source_file``; null if none matches."""
    path = col("source_file")
    cases = (when(path.startswith(f"{e.folder}/"), lit(get_value(e))) for e in ENTITIES)
    return coalesce(*cases)
