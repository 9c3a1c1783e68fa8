"""Monitor the JSON feeds for schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_repeat,
    coalesce,
    count,
    create_map,
    explode,
    lit,
    map_concat,
    map_from_arrays,
    map_keys,
    size,
    transform_values,
)

from tillhouse.entities import Entity
from tillhouse.functions.documents import json_type, top_level_fields


def profile_json_fields(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Return the document count and load date range per top-level field and JSON type.

    A field that cleaning expects but a document omits is counted under the type ``missing``.
    """
    empty_map = create_map().cast("map<string,string>")
    field_types = transform_values(
        top_level_fields("raw"), lambda _, value: json_type(value)
    )
    missing_fields = array_except(lit(entity.cleaned.names), map_keys("types"))
    missing_map = map_from_arrays(
        missing_fields, array_repeat(lit("missing"), size(missing_fields))
    )
    exploded_fields = explode(map_concat("types", missing_map)).alias(
        "field_name", "json_type"
    )
    return (
        bronze.select("load_date", coalesce(field_types, empty_map).alias("types"))
        .select("load_date", exploded_fields)
        .groupBy(lit(entity.name).alias("entity"), "field_name", "json_type")
        .agg(
            count("*").alias("documents"),
            F.min("load_date").alias("first_load_date"),
            F.max("load_date").alias("last_load_date"),
        )
    )
