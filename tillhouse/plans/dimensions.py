"""The five gold dimension tables and the logic for merging silver batches into them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, isnotnull, isnull
from pyspark.sql.types import StructField, StructType

from tillhouse.entities import (
    CUSTOMERS,
    LOYALTY_RULES,
    PRODUCTS,
    PROMOTIONS,
    STORES,
    Entity,
)
from tillhouse.functions.batches import batch_sequence
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.frames import empty_dataframe, union_by_name
from tillhouse.operators.keys import fill_surrogate_keys
from tillhouse.operators.merge import (
    compute_merge_changes,
    collapse_batches,
    validate_unique_keys,
)
from tillhouse.operators.versions import compute_scd2_changes
from tillhouse.plans.silver import deduplicate_per_batch
from tillhouse.schemas import DATE, RATE, DOUBLE, TEXT, LONG, columns

# A change to any of these customer attributes starts a new SCD2 version.
TRACKED_COLUMNS = ("city", "email", "loyalty_tier")


@dataclass(frozen=True)
class MergeOptions:
    """Options for merging silver into gold.

    Attributes:
        tracked_columns: The customer attributes tracked with SCD2 history.
        reopen_changed: Whether a change immediately opens the customer's next version. If false,
            the old version is only closed, as with a single SQL MERGE, and the customer's sales
            are orphans until the customer appears in a later batch.
        refuse_ambiguous: Raise an error if raw ids in one batch map to the same clean id, instead
            of keeping the greatest raw id.
        replay_orphans: Also merge sales whose dimension rows arrive on a later load date.
    """

    tracked_columns: tuple[str, ...] = TRACKED_COLUMNS
    reopen_changed: bool = True
    refuse_ambiguous: bool = False
    replay_orphans: bool = False


DEFAULT_MERGE_OPTIONS = MergeOptions()


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table: SCD Type 2 if ``versioned``, otherwise SCD Type 1."""

    name: str
    entity: Entity
    surrogate_key: str
    business_key: str
    versioned: bool = False

    def __repr__(self) -> str:
        return self.name

    @property
    def key(self) -> str:
        """The primary key column."""
        return self.surrogate_key

    @property
    def known_from(self) -> str:
        """The column holding the load date on which a row was inserted."""
        return "start_date" if self.versioned else "inserted_on"

    @property
    def attributes(self) -> StructType:
        """The cleaned columns except ``created_at``, with rates as exact decimals."""
        return StructType(
            [
                StructField(
                    field.name, RATE if field.dataType == DOUBLE else field.dataType
                )
                for field in self.entity.cleaned
                if field.name != "created_at"
            ]
        )

    @property
    def published(self) -> StructType:
        """The schema exposed to downstream consumers."""
        validity_cols = columns(start_date=DATE, end_date=DATE, is_current=TEXT)
        base_schema = columns(columns(**{self.surrogate_key: LONG}), self.attributes)
        return columns(base_schema, validity_cols) if self.versioned else base_schema

    @property
    def schema(self) -> StructType:
        """The storage schema. ``change_type`` records the last merge operation on each row."""
        inserted_on = columns() if self.versioned else columns(inserted_on=DATE)
        return columns(self.published, inserted_on, change_type=TEXT)


CUSTOMER = Dimension(
    "dim_customer_scd2", CUSTOMERS, "customer_sk", "clean_customer_id", True
)
PRODUCT = Dimension("dim_product_merge", PRODUCTS, "product_sk", "clean_product_id")
STORE = Dimension("dim_store_merge", STORES, "store_sk", "clean_store_id")
PROMOTION = Dimension("dim_promotion_merge", PROMOTIONS, "promotion_sk", "promotion_id")
LOYALTY_RULE = Dimension("dim_loyalty_merge", LOYALTY_RULES, "rule_sk", "rule_id")

DOCUMENT_DIMENSIONS = (PROMOTION, LOYALTY_RULE)
DIMENSIONS = (CUSTOMER, PRODUCT, STORE, *DOCUMENT_DIMENSIONS)


def compute_dimension_changes(
    dimension: Dimension,
    target: DataFrame,
    silver: DataFrame,
    options: MergeOptions = DEFAULT_MERGE_OPTIONS,
) -> DataFrame:
    """Return the upserts from merging the ``silver`` batches into ``target``, oldest first.

    If raw ids in one batch share a business key, the row with the greatest raw id is kept.
    """
    key = dimension.business_key
    raw_id = dimension.entity.id_column
    if options.refuse_ambiguous:
        validate_unique_keys(silver, [key, "load_date", "run_no"])
    if dimension.entity.is_document:
        silver = deduplicate_per_batch(dimension.entity, silver)
    source = silver.select(
        *(
            col(field.name).try_cast(RATE) if field.dataType == RATE else field.name
            for field in dimension.attributes
        ),
        col("load_date").alias(dimension.known_from),
        batch_sequence().alias("arrival"),
    )
    if raw_id != key:
        source = deduplicate_by_key(source, [key, "arrival"], [raw_id])
    order = [dimension.known_from, key]
    if dimension.versioned:
        changes = compute_scd2_changes(
            target,
            source,
            key,
            options.tracked_columns,
            col("arrival"),
            options.reopen_changed,
        )
        order.append(asc_nulls_last("end_date"))
    else:
        changes = _compute_scd1_changes(dimension, target, source)
    order += [name for name in dimension.attributes.names if name != key]
    return fill_surrogate_keys(changes, target, dimension.surrogate_key, key, order)


def build_dimension(
    dimension: Dimension,
    silver: DataFrame,
    options: MergeOptions = DEFAULT_MERGE_OPTIONS,
) -> DataFrame:
    """Build the dimension by merging all batches in ``silver`` into an empty table."""
    empty_target = empty_dataframe(silver.sparkSession, dimension.schema)
    return compute_dimension_changes(dimension, empty_target, silver, options)


def _compute_scd1_changes(
    dimension: Dimension, target: DataFrame, source: DataFrame
) -> DataFrame:
    key = dimension.business_key
    insert_only = [
        name for name in (dimension.entity.id_column, "inserted_on") if name != key
    ]
    upserts = collapse_batches(
        source.filter(isnotnull(key)), key, col("arrival"), insert_only
    )
    if dimension.entity.is_document:
        # Only documents can have a null id after cleaning. Nulls never match, so each is inserted.
        upserts = union_by_name([upserts, source.filter(isnull(key))])
    return compute_merge_changes(target, upserts, key, insert_only)
