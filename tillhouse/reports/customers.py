"""Customer reports: change history, RFM scores, loyalty, retention and identity resolution."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    datediff,
    explode,
    first,
    inline,
    isnotnull,
    lag,
    length,
    lit,
    months_between,
    struct,
    trunc,
    when,
    zeroifnull,
)

from tillhouse.functions.ids import digits
from tillhouse.functions.sales import money_or_zero, money_sum, sales_date
from tillhouse.operators.components import find_connected_components
from tillhouse.operators.running import magnitude_bucket, with_running_total
from tillhouse.operators.versions import comparable, is_effective_on
from tillhouse.plans.dimensions import TRACKED_COLUMNS
from tillhouse.session import materialize

MAX_DAYS_LATE = 365
SCORE_STEPS = 5
PLACEHOLDER_CUSTOMER = "000000"
MIN_PHONE_DIGITS = 7


def filter_plausible_sales(headers: DataFrame, *required: str) -> DataFrame:
    """Add ``sales_date`` and keep headers with a plausible date and non-null ``required`` columns.

    Some POS clocks are stuck in 1970 or run years ahead, which would distort recency metrics.
    """
    df = headers.withColumn("sales_date", sales_date()).dropna(
        subset=["sales_date", *required]
    )
    return df.filter(datediff("load_date", "sales_date").between(0, MAX_DAYS_LATE))


def build_change_log(
    versions: DataFrame, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return one row per customer, date and changed tracked column, with old and new values."""
    version_window = Window.partitionBy("clean_customer_id").orderBy(
        "start_date", "customer_sk"
    )
    old, new = col("old"), col("new")
    change_structs = (
        struct(
            lit(name).alias("column_name"),
            old[name].alias("old_value"),
            new[name].alias("new_value"),
        )
        for name in tracked_cols
    )
    return (
        versions.withColumns(
            {"change_date": col("start_date"), "new": struct(*tracked_cols)}
        )
        .withColumn("old", lag(new).over(version_window))
        .filter(old.isNotNull())
        .select("clean_customer_id", "change_date", inline(array(*change_structs)))
        .filter(comparable("old_value") != comparable("new_value"))
    )


def sales_by_tier(headers: DataFrame, versions: DataFrame) -> DataFrame:
    """Aggregate monthly sales by the loyalty tier in effect on the date of each sale.

    Sales are pre-aggregated per customer and day to reduce join skew from the walk-in account.
    """
    daily_sales = (
        headers.filter(isnotnull("transaction_timestamp"))
        .groupBy(col("clean_customer_id").alias("buyer"), sales_date().alias("day"))
        .agg(count("*").alias("sales"), F.sum("total_amount").alias("amount"))
    )
    join_condition = (col("buyer") == col("clean_customer_id")) & is_effective_on(
        col("day")
    )
    return (
        daily_sales.join(versions, join_condition, "left")
        .groupBy(
            trunc("day", "month").alias("sales_month"),
            isnotnull("start_date").alias("has_version"),
            "loyalty_tier",
        )
        .agg(F.sum("sales").alias("transactions"), money_sum("amount").alias("revenue"))
    )


def compute_rfm_metrics(headers: DataFrame, as_of_date: date) -> DataFrame:
    """Compute each customer's days since last purchase, transaction count and total spend."""
    return (
        filter_plausible_sales(headers, "clean_customer_id")
        .groupBy("clean_customer_id")
        .agg(
            datediff(lit(as_of_date), F.max("sales_date")).alias("recency_days"),
            count("*").alias("frequency"),
            money_or_zero(F.sum("total_amount")).alias("monetary"),
        )
    )


def compute_rfm_scores(headers: DataFrame, as_of_date: date) -> DataFrame:
    """Extend :func:`compute_rfm_metrics` with a 1-5 score per metric, based on percentile rank.

    Unlike with ``ntile``, ties get the same score and no single task has to rank all customers.
    """
    customers = materialize(compute_rfm_metrics(headers, as_of_date), "customers")
    rank_exprs = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    id_cols = customers.columns
    long_df = customers.withColumns(rank_exprs).unpivot(
        id_cols, list(rank_exprs), "score", "merit"
    )
    counts = long_df.groupBy("score", "merit").count()
    ranks = with_running_total(
        counts, "score", "merit", magnitude_bucket(col("merit")), "count"
    )
    customer_count = lit(max(customers.count(), 1))
    quantile_index = call_function(
        "div", col("total_before") * SCORE_STEPS, customer_count
    )
    score = (quantile_index + 1).cast("int")
    score_cols = (
        F.max(when(col("score") == name, score)).alias(name) for name in rank_exprs
    )
    return long_df.join(ranks, ["score", "merit"]).groupBy(*id_cols).agg(*score_cols)


def compute_cohort_retention(headers: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-purchase month and months since first purchase."""
    monthly_spend = (
        filter_plausible_sales(headers, "clean_customer_id")
        .groupBy("clean_customer_id", trunc("sales_date", "month").alias("month"))
        .agg(F.sum("total_amount").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("clean_customer_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohorts = monthly_spend.groupBy("cohort_month", months_since).agg(
        count("*").alias("active_customers"), money_sum("spend").alias("revenue")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cohort_window)
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def find_identity_clusters(customers: DataFrame) -> DataFrame:
    """Cluster silver customer accounts that are transitively linked by a shared email or phone.

    Each account is linked only to the lowest account ID with the same contact, so a contact
    shared by thousands of accounts produces thousands of edges rather than millions.
    """
    id_col = "clean_customer_id"
    email, phone = col("email"), digits("phone")
    keys = when(email.contains("@"), email), when(
        length(phone) >= MIN_PHONE_DIGITS, phone
    )
    valid_customers = customers.filter(col(id_col) != PLACEHOLDER_CUSTOMER)
    exploded_contacts = valid_customers.select(
        id_col, explode(array(*keys)).alias("contact")
    )
    contacts = materialize(exploded_contacts.distinct(), "contacts")
    min_ids = contacts.groupBy("contact").agg(F.min(id_col).alias("smallest"))
    roots = find_connected_components(
        contacts.join(min_ids, "contact").select(id_col, "smallest")
    )
    member_counts = roots.groupBy(col("root").alias("cluster_id")).count()
    return (
        contacts.select(id_col)
        .distinct()
        .join(roots.withColumnRenamed("node", id_col), id_col, "left")
        .withColumn("cluster_id", coalesce("root", id_col))
        .join(member_counts, "cluster_id", "left")
        .select(id_col, "cluster_id", (zeroifnull("count") + 1).alias("cluster_size"))
    )
