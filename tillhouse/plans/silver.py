"""Bronze to silver: validate each batch, deduplicate it by id, and normalize its values.

A batch is the set of rows with the same ``load_date``. All functions accept any number of batches
and clean each independently, so the result does not depend on how a backlog is split into runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    shiftrightunsigned,
    size,
    struct,
    to_json,
    trim,
    upper,
    when,
    xxhash64,
)

from tillhouse.entities import (
    CUSTOMERS,
    LINE_ITEMS,
    LOYALTY_RULES,
    PRODUCTS,
    PROMOTIONS,
    SALES_HEADER,
    STORES,
    Entity,
)
from tillhouse.functions.batches import batch_sequence
from tillhouse.functions.documents import named_field_text, top_level_fields
from tillhouse.functions.ids import clean_id
from tillhouse.functions.parsing import parse_date, parse_double, parse_rounded
from tillhouse.functions.text import WORD_DELIMITERS, title_case
from tillhouse.operators.dedup import (
    SortOrder,
    get_duplicate_rows,
    deduplicate_by_key,
    latest_first_order,
)
from tillhouse.operators.lookup import build_key_filter
from tillhouse.operators.merge import collapse_batches
from tillhouse.schemas import PRICE, DOUBLE

FILLED_ID_PREFIX = "UNKNOWN_"
SUPERSEDED = "superseded"
# Run number for rows cleaned outside a stream. It sorts before all incremental run numbers.
ONE_SHOT = -1


@dataclass(frozen=True)
class CleaningOptions:
    """Options for cleaning behavior that differs between SQL dialects.

    Attributes:
        number_scale: Decimal places for list prices, discounts and points; 0 rounds 19.99 to 20.
        undated_wins: Whether deduplication prefers a row with a null timestamp over dated rows.
        null_id_passes: Whether a document whose id is JSON null passes the missing-id check.
        word_delimiters: The characters that separate words when title-casing names and places.
    """

    number_scale: int = 0
    undated_wins: bool = True
    null_id_passes: bool = True
    word_delimiters: str = WORD_DELIMITERS

    def proper_name(self, column: str) -> Column:
        return title_case(trim(column), self.word_delimiters)

    def number(self, column: str) -> Column:
        return parse_rounded(col(column), self.number_scale)


DEFAULT_CLEANING_OPTIONS = CleaningOptions()


def _normalize_customer(options: CleaningOptions) -> dict[str, Column]:
    title_case_cols = ("first_name", "last_name", "city", "state")
    return {
        **{name: options.proper_name(name) for name in title_case_cols},
        "clean_customer_id": clean_id("customer_id"),
        "email": lower(trim("email")),
        "phone": trim("phone"),
        "loyalty_tier": upper(trim("loyalty_tier")),
    }


def _normalize_product(options: CleaningOptions) -> dict[str, Column]:
    return {
        **{name: trim(name) for name in ("product_name", "category", "brand")},
        "clean_product_id": clean_id("product_id"),
        "price": F.round("price", options.number_scale).try_cast(PRICE),
    }


def _normalize_store(options: CleaningOptions) -> dict[str, Column]:
    return {
        **{name: trim(name) for name in ("store_name", "region")},
        **{name: options.proper_name(name) for name in ("city", "state")},
        "clean_store_id": clean_id("store_id"),
    }


def _normalize_header(options: CleaningOptions) -> dict[str, Column]:
    return {
        "clean_customer_id": clean_id("customer_id"),
        "clean_store_id": clean_id("store_id"),
    }


def _normalize_line(options: CleaningOptions) -> dict[str, Column]:
    return {"clean_product_id": clean_id("product_id")}


def _normalize_promotion(options: CleaningOptions) -> dict[str, Column]:
    return {
        **{name: parse_date(col(name)) for name in ("start_date", "end_date")},
        "discount_percent": options.number("discount_percent"),
        "given_id": col("promotion_id"),
    }


def _normalize_loyalty_rule(options: CleaningOptions) -> dict[str, Column]:
    return {
        "points_per_100": options.number("points_per_100"),
        "given_id": col("rule_id"),
    }


@dataclass(frozen=True)
class _CleaningRule:
    """An entity's normalization function, required non-id columns and deduplication sort column."""

    tidy: Callable[[CleaningOptions], dict[str, Column]]
    required: tuple[str, ...] = ()
    dated_by: str | None = None


_CLEANING_RULES = {
    CUSTOMERS: _CleaningRule(
        _normalize_customer, required=("email",), dated_by="created_at"
    ),
    PRODUCTS: _CleaningRule(_normalize_product, required=("price",)),
    STORES: _CleaningRule(_normalize_store),
    SALES_HEADER: _CleaningRule(_normalize_header, dated_by="transaction_timestamp"),
    LINE_ITEMS: _CleaningRule(_normalize_line),
    PROMOTIONS: _CleaningRule(_normalize_promotion, dated_by="start_date"),
    LOYALTY_RULES: _CleaningRule(_normalize_loyalty_rule),
}


def clean(
    entity: Entity,
    bronze: DataFrame,
    options: CleaningOptions = DEFAULT_CLEANING_OPTIONS,
    run_no: int = ONE_SHOT,
) -> DataFrame:
    """Build silver rows by keeping and normalizing the latest valid row per batch and id.

    Ties are broken by the greatest ``source_file``, then the greatest values, for determinism.
    """
    valid_df = (
        _validate_rows(entity, bronze, options).filter(isnull("reason")).drop("reason")
    )
    # Put load_date first so the output is already sorted for a partitioned write.
    keys = ["load_date", entity.id_column]
    deduped_df = deduplicate_by_key(
        valid_df, keys, _dedup_order(entity, options), count_as="bronze_rows"
    )
    normalized_df = deduped_df.withColumns(
        {**_CLEANING_RULES[entity].tidy(options), "run_no": lit(run_no).cast("bigint")}
    )
    return normalized_df.select(*entity.silver_schema.names)


def latest(entity: Entity, silver: DataFrame) -> DataFrame:
    """Return the most recently delivered silver row per id, with its ``deliveries`` count."""
    latest_df = collapse_batches(silver, entity.id_column, batch_sequence())
    return latest_df.select(*entity.silver_columns, "deliveries")


def get_latest_from_bronze(
    entity: Entity,
    bronze: DataFrame,
    options: CleaningOptions = DEFAULT_CLEANING_OPTIONS,
) -> DataFrame:
    """Compute the equivalent of :func:`clean` followed by :func:`latest` in a single shuffle."""
    valid_df = (
        _validate_rows(entity, bronze, options).filter(isnull("reason")).drop("reason")
    )
    order = ["load_date", *_dedup_order(entity, options)]
    batch_count = size(collect_set("load_date"))
    deduped_df = deduplicate_by_key(
        valid_df, [entity.id_column], order, deliveries=batch_count
    )
    normalized_df = deduped_df.withColumns(_CLEANING_RULES[entity].tidy(options))
    return normalized_df.select(
        *entity.silver_columns, col("deliveries").cast("bigint")
    )


def clean_latest(
    entity: Entity,
    bronze: DataFrame,
    options: CleaningOptions = DEFAULT_CLEANING_OPTIONS,
) -> DataFrame:
    """Build the latest silver row per id from bronze, avoiding the cost of counting deliveries."""
    return get_latest_from_bronze(entity, bronze, options).drop("deliveries")


def get_rejected_rows(
    entity: Entity,
    bronze: DataFrame,
    silver: DataFrame,
    options: CleaningOptions = DEFAULT_CLEANING_OPTIONS,
) -> DataFrame:
    """Return the ``bronze`` rows excluded from ``silver``, each with its rejection reason.

    Silver records which ids had duplicates, so only those are ranked again. False positives from
    the key filter are harmless: an id's only row ranks first and is not reported.
    """
    validated_df = _validate_rows(entity, bronze, options)
    keys = [entity.id_column, "load_date"]
    key_hash = xxhash64(*keys).alias("_key_hash")
    duplicate_key_filter = build_key_filter(
        silver.filter(col("bronze_rows") > 1).select(key_hash)
    )
    candidates_df = duplicate_key_filter(
        validated_df.filter(isnull("reason")).select("*", key_hash)
    )
    superseded_df = get_duplicate_rows(
        candidates_df.drop("_key_hash"), keys, _dedup_order(entity, options)
    )
    record_json = to_json(
        struct(*entity.bronze_schema.names),
        {
            "ignoreNullFields": "false",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
        },
    )
    return superseded_df.unionByName(validated_df.filter(isnotnull("reason"))).select(
        lit(entity.name).alias("entity"),
        "source_file",
        "load_date",
        col(entity.id_column).cast("string").alias("record_id"),
        coalesce("reason", lit(SUPERSEDED)).alias("reason"),
        record_json.alias("record"),
    )


def first_build(entity: Entity, bronze: DataFrame) -> DataFrame:
    """Convert bronze documents to silver without dropping rows or rounding, generating missing ids.

    A generated id combines a document hash with a sequence number. The number makes it unique, and
    the hash prevents collisions with placeholder ids in the source data, such as ``UNKNOWN_1``.
    """
    document_hash = shiftrightunsigned(xxhash64("raw", "source_file"), 1)
    sequence_no = monotonically_increasing_id()
    generated_id = format_string(
        f"{FILLED_ID_PREFIX}%019d%d", document_hash, sequence_no
    )
    double_cols = [field.name for field in entity.cleaned if field.dataType == DOUBLE]
    typed_df = _validate_rows(entity, bronze, DEFAULT_CLEANING_OPTIONS).withColumns(
        {
            **_CLEANING_RULES[entity].tidy(DEFAULT_CLEANING_OPTIONS),
            **{name: parse_double(col(name)) for name in double_cols},
            entity.id_column: coalesce(entity.id_column, generated_id),
            "bronze_rows": lit(1).cast("bigint"),
            "run_no": lit(ONE_SHOT).cast("bigint"),
        }
    )
    return typed_df.select(*entity.silver_schema.names)


def deduplicate_per_batch(entity: Entity, silver: DataFrame) -> DataFrame:
    """Keep the latest silver row per id and batch. Only :func:`first_build` leaves duplicates."""
    keys = [entity.id_column, "load_date", "run_no"]
    return deduplicate_by_key(
        silver, keys, _dedup_order(entity, DEFAULT_CLEANING_OPTIONS)
    )


def _validate_rows(
    entity: Entity, bronze: DataFrame, options: CleaningOptions
) -> DataFrame:
    """Extract any document fields as strings and add a rejection ``reason``, null for valid rows."""
    df = bronze.select(*entity.bronze_schema.names)
    is_missing_id = isnull(entity.id_column)
    if entity.is_document:
        fields = col("_fields")
        field_exprs = {
            name: named_field_text("raw", fields, name) for name in entity.cleaned.names
        }
        # The explode blocks predicate pushdown, which would cause the JSON to be parsed twice.
        parsed_fields = explode(array(top_level_fields("raw")))
        df = df.withColumn("_fields", parsed_fields).withColumns(field_exprs)
        if options.null_id_passes:
            is_missing_id = fields[entity.id_column].isNull()
    reason = when(is_missing_id, "missing_id")
    for name in _CLEANING_RULES[entity].required:
        reason = reason.when(isnull(name), f"missing_{name}")
    return df.withColumn("reason", reason).drop("_fields")


def _dedup_order(entity: Entity, options: CleaningOptions) -> SortOrder:
    date_col = _CLEANING_RULES[entity].dated_by
    return [
        *(latest_first_order(date_col, options.undated_wins) if date_col else ()),
        "source_file",
    ]
