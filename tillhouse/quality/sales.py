"""Sales quality checks: mismatched totals, late or duplicate deliveries, and missing master data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.batches import batch_sequence
from tillhouse.functions.sales import (
    line_amount,
    money_or_zero,
    money_sum,
    sales_date,
    sales_month,
)
from tillhouse.operators.frames import union_by_name
from tillhouse.plans.facts import (
    FACTS,
    HEADER_FACT,
    Dimensions,
    Fact,
    missing_flag_name,
)
from tillhouse.schemas import MONEY
from tillhouse.session import materialize
from tillhouse.sources.history import get_load_dates


def find_unreconciled_transactions(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Find transactions with no header, no lines, or a total that is not the sum of their lines.

    Both inputs must hold the latest row per id. Lines are aggregated first for a one-to-one join.
    """
    line_totals = (
        lines.filter(isnotnull("transaction_id"))
        .groupBy("transaction_id")
        .agg(
            money_sum(line_amount()).alias("line_amount"),
            count("*").alias("lines"),
            bool_or(line_amount().isNull()).alias("has_unknown_line"),
        )
    )
    header_totals = headers.select(
        "transaction_id",
        col("total_amount").alias("header_amount"),
        lit(1).alias("headers"),
    )
    status = (
        when(isnull("headers"), "no_header")
        .when(isnull("lines"), "no_lines")
        .when(isnull("header_amount") | col("has_unknown_line"), "unknown_amount")
        .when(col("header_amount") != col("line_amount"), "mismatch")
    )
    comparison_df = header_totals.join(line_totals, "transaction_id", "full").select(
        "transaction_id",
        status.alias("status"),
        "header_amount",
        "line_amount",
        zeroifnull("lines").alias("line_count"),
    )
    return comparison_df.filter(isnotnull("status"))


def measure_delivery_timeliness(headers: DataFrame) -> DataFrame:
    """Count late-arriving, future-dated, undated and re-sent sales per batch of silver headers.

    A sale is late if it predates the previous batch. A re-sent sale is stale if it is older than
    the version it will overwrite in the fact table.
    """
    delivery_window = Window.partitionBy("transaction_id").orderBy(batch_sequence())
    sold_at = col("transaction_timestamp")
    flagged_df = headers.select(
        "load_date",
        sales_date().alias("day"),
        (row_number().over(delivery_window) > 1).alias("resent"),
        (sold_at < lag(sold_at).over(delivery_window)).alias("stale"),
    )
    counts = materialize(flagged_df.groupBy(*flagged_df.columns).count(), "deliveries")

    load_dates = lit(get_load_dates(counts)).cast("array<date>")
    event_date = col("day")
    load_date = col("load_date")
    conditions = {
        "late_rows": event_date
        < array_max(F.filter(load_dates, lambda d: d < load_date)),
        "future_rows": event_date > load_date,
        "undated_rows": event_date.isNull(),
        "resent_rows": col("resent"),
        "stale_rows": col("stale"),
    }
    return counts.groupBy("load_date").agg(
        F.sum("count").alias("total_rows"),
        *(
            F.sum(when(condition, col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ),
    )


def measure_overstated_sales(headers: DataFrame, stores: DataFrame) -> DataFrame:
    """Compare each store's revenue in the sales-by-store summary with its deduplicated revenue."""
    is_latest = (
        row_number().over(
            Window.partitionBy("transaction_id").orderBy(-batch_sequence())
        )
        == 1
    )
    store_sales = (
        headers.withColumn("latest_amount", when(is_latest, col("total_amount")))
        .groupBy("store_id")
        .agg(
            F.sum("total_amount").alias("as_sent"), F.sum("latest_amount").alias("once")
        )
    )
    store_counts = stores.groupBy("store_id").agg(count("*").alias("store_rows"))
    reported = money_or_zero(col("as_sent") * col("store_rows"))
    deduplicated = money_or_zero("once")
    return store_counts.join(store_sales, "store_id").select(
        "store_id",
        "store_rows",
        reported.alias("reported_sales"),
        deduplicated.alias("deduplicated_sales"),
        (reported - deduplicated).alias("overstatement"),
    )


def build_orphan_report(fact: Fact, orphans: DataFrame) -> DataFrame:
    """Report each orphan's missing dimensions and amount, in a schema shared by both facts."""
    flag_cols = [
        missing_flag_name(dimension)
        for table in FACTS
        for dimension in table.dimensions
    ]
    return orphans.select(
        lit(fact.entity.name).alias("entity"),
        col(fact.key).cast("string").alias("record_id"),
        "load_date",
        "source_file",
        *(
            flag if flag in orphans.columns else lit(False).alias(flag)
            for flag in flag_cols
        ),
        _sales_amount(fact).cast(MONEY).alias("amount"),
    )


def revenue_bridge(
    headers: DataFrame, orphans: DataFrame, fact_df: DataFrame
) -> DataFrame:
    """Reconcile monthly revenue between the silver ``headers`` and the header fact table.

    The summaries publish silver revenue, while the fact excludes ``orphans`` and overwritten
    deliveries. Each component is summed independently, so lost or unmerged revenue is unexplained.
    """
    matched_df = headers.join(
        orphans, ["transaction_id", "load_date", "source_file"], "left_anti"
    )
    next_load_date = lead("load_date").over(
        Window.partitionBy("transaction_id").orderBy(batch_sequence())
    )
    overwritten_df = matched_df.withColumn("next", next_load_date).filter(
        isnotnull("next")
    )
    components = {
        "published": headers,
        "orphaned": orphans,
        "overwritten": overwritten_df,
        "fact": fact_df,
    }
    amounts_df = union_by_name(
        df.select(sales_month().alias("sales_month"), col("total_amount").alias(name))
        for name, df in components.items()
    )
    published, *explained = totals = [money_or_zero(F.sum(name)) for name in components]
    return amounts_df.groupBy("sales_month").agg(
        *(total.alias(f"{name}_revenue") for name, total in zip(components, totals)),
        (published - sum(explained)).alias("unexplained_revenue"),
    )


def find_missing_dimension_ids(
    fact: Fact, orphans: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Report the orphan count, amount and dimension arrival date for each missing clean id.

    ``known_from`` is null until the record arrives. A sale missing two ids is counted under both.
    """
    missing_key_structs = (
        struct(
            lit(dimension.entity.name).alias("entity"),
            when(col(missing_flag_name(dimension)), col(dimension.business_key)).alias(
                "clean_id"
            ),
        )
        for dimension in fact.dimensions
    )
    missing_ids_df = (
        orphans.select(
            inline(array(*missing_key_structs)),
            "load_date",
            _sales_amount(fact).alias("amount"),
        )
        .filter(isnotnull("clean_id"))
        .groupBy("entity", "clean_id")
        .agg(
            count("*").alias("orphan_rows"),
            money_sum("amount").alias("amount"),
            F.min("load_date").alias("needed_from"),
        )
    )
    arrival_dates_df = union_by_name(
        dimensions[d]
        .groupBy(
            lit(d.entity.name).alias("entity"), col(d.business_key).alias("clean_id")
        )
        .agg(F.min(d.known_from).alias("known_from"))
        for d in fact.dimensions
    )
    return missing_ids_df.join(arrival_dates_df, ["entity", "clean_id"], "left")


def _sales_amount(fact: Fact) -> Column:
    return col("total_amount") if fact is HEADER_FACT else line_amount()
