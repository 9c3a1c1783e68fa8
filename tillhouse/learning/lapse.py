"""Churn prediction: the probability that a customer makes no purchase in the coming weeks."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    expm1,
    isnotnull,
    lit,
    log,
    log1p,
    sqrt,
    when,
    zeroifnull,
)

from tillhouse.reports.customers import filter_plausible_sales
from tillhouse.session import materialize

# Exponential decay time constants, in days, for the short- and long-term daily visit rates.
DECAY_DAYS = (14, 90)
# Number of historical snapshots to train on, spaced at most a week apart.
TRAINING_SNAPSHOTS = 3
# Weight of the recency prior (longer inactivity means higher risk), in examples per class.
PRIOR_EXAMPLES = 3


def predict_churn(
    headers: DataFrame, cutoff: date, horizon_days: int = 28
) -> DataFrame:
    """Score each customer's probability of no purchase in the ``horizon_days`` from ``cutoff``.

    Trains a logistic regression on historical snapshots whose label windows end before the cutoff.
    A short history forces a shorter label window, and the probability is then compounded to the
    full horizon. ``lapsed`` is the actual outcome according to ``headers``.
    """
    sales = filter_plausible_sales(headers, "clean_customer_id")
    sale_ages = sales.select(
        "clean_customer_id", datediff(lit(cutoff), "sales_date").alias("age")
    )
    visits = materialize(sale_ages.distinct(), "visits")
    current_snapshot = materialize(
        _build_customer_snapshot(visits, [0], horizon_days), "present"
    )
    history_days, avg_idle_days = current_snapshot.agg(
        zeroifnull(F.max("tenure")), avg("idle_days")
    ).first()

    label_window = max(min(history_days // 2, horizon_days), 1)
    step = min(max(history_days - label_window, 0) // TRAINING_SNAPSHOTS, 7)
    snapshot_offsets = sorted(
        {label_window + step * i for i in range(TRAINING_SNAPSHOTS)}
    )
    training = materialize(
        _build_customer_snapshot(visits, snapshot_offsets, label_window), "past"
    )

    score = col("idle_days") / (col("idle_days") + (avg_idle_days or 1))
    num_examples, num_churned = training.agg(count("*"), count_if("lapsed")).first()
    if minority_count := min(num_churned, num_examples - num_churned):
        # On a short history, standardisation could give a low-variance feature a huge coefficient.
        regression = LogisticRegression(
            regParam=1 / num_examples, standardization=False, maxIter=50, tol=1e-5
        )
        model = regression.fit(
            training.withColumn("label", col("lapsed").cast("double"))
        )
        model_score = F.pow(
            vector_to_array(col("probability"))[1], horizon_days / label_window
        )
        score = (model_score * minority_count + score * PRIOR_EXAMPLES) / (
            minority_count + PRIOR_EXAMPLES
        )
        current_snapshot = model.transform(current_snapshot)
    return current_snapshot.select(
        "clean_customer_id", "idle_days", "lapsed", score.alias("lapse_score")
    )


def _build_customer_snapshot(
    visits: DataFrame, snapshot_offsets: Iterable[int], horizon_days: int
) -> DataFrame:
    """Build features and churn labels for customers known at each offset (days before cutoff)."""
    days_ago = col("age") - col("back")
    age = when(days_ago > 0, days_ago)
    idle_days, tenure = F.min(age), F.max(age)
    # Add a week to the tenure so that a single first visit does not imply one visit per day.
    visit_rates = [
        F.sum(exp(-age / decay_days))
        / (-expm1(-(tenure + 7) / decay_days) * decay_days)
        for decay_days in DECAY_DAYS
    ]
    missed_visits = visit_rates[-1] * idle_days
    features = array(
        log(idle_days), log(tenure), log1p(missed_visits), *map(sqrt, visit_rates)
    )
    return (
        visits.withColumn("back", explode(lit(list(snapshot_offsets))))
        .groupBy("clean_customer_id", "back")
        .agg(
            idle_days.alias("idle_days"),
            tenure.alias("tenure"),
            (count_if(days_ago.between(1 - horizon_days, 0)) == 0).alias("lapsed"),
            features.alias("habits"),
        )
        .filter(isnotnull("idle_days"))
        .withColumn("features", array_to_vector(col("habits")))
        .drop("habits")
    )
