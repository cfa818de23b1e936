"""Customer RFM (recency, frequency, monetary) scoring and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.events import IS_PURCHASE
from footfall.functions.sql import columns
from footfall.operators.events import purchases
from footfall.plans.lineage import materialise
from footfall.plans.ranking import numbered

NUM_SCORE_BUCKETS = 5
MAX_PRICE = 1e9

_SCORE_EXPRS = {
    "recency_score": "unix_micros(last_purchase_ts)",
    "frequency_score": "purchases",
    "spend_score": "spend_cents",
}


def customer_value(
    events: DataFrame, num_buckets: int = NUM_SCORE_BUCKETS
) -> DataFrame:
    """Return each buyer's last purchase time, purchase count, spend and RFM scores.

    A score is an exact, 1-based quantile bucket derived from the number of buyers with a smaller
    value, so ties share a score. Spend only includes prices strictly between 0 and ``MAX_PRICE``.
    """
    cents = f"if(price > 0 AND price < {MAX_PRICE}d, floor(price * 100 + 0.5d), 0)"
    aggs = columns(
        last_purchase_ts="max(ts)", purchases="count(*)", spend_cents=f"sum({cents})"
    )
    buyers = materialise(purchases(events).groupBy("user_id").agg(*aggs), "buyers")

    # A value exceeds at least k others if and only if it exceeds the k-th smallest value.
    num_buyers = buyers.count()
    measure_exprs = ", ".join(_SCORE_EXPRS.values())
    unpivoted = buyers.selectExpr(
        f"posexplode(array({measure_exprs})) AS (measure, value)"
    )
    ranked = numbered(unpivoted, "measure", "value").selectExpr(
        "measure", f"row_no - measure * {num_buyers}L AS rank", "value"
    )
    cutoff_ranks = (
        [-(-bucket * num_buyers // num_buckets) for bucket in range(1, num_buckets)]
        if num_buyers
        else []
    )
    cutoffs = {
        row[:2]: row.value
        for row in ranked.filter(ranked["rank"].isin(cutoff_ranks)).collect()
    }
    bucket_exprs = {
        name: " + ".join(
            ["1", *(f"int({expr} > {cutoffs[measure, rank]})" for rank in cutoff_ranks)]
        )
        for measure, (name, expr) in enumerate(_SCORE_EXPRS.items())
    }
    return buyers.select("*", *columns(**bucket_exprs))


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly active users, buyers and retention for cohorts defined by first-seen week."""
    weekly = (
        events.groupBy("user_id", *columns(week="trunc(ts, 'week')"))
        .agg(*columns(bought=f"max({IS_PURCHASE})"))
        .selectExpr("*", "min(week) OVER (PARTITION BY user_id) AS cohort_week")
        .groupBy("cohort_week", "week")
        .agg(*columns(active_users="count(*)", buyers="count_if(bought)"))
    )
    weekly = materialise(weekly, "cohort-weeks")
    return (
        weekly.filter("week = cohort_week")
        .withColumn("last_week", weekly.selectExpr("max(week)").scalar())
        .selectExpr(
            "cohort_week",
            "active_users AS cohort_users",
            "explode(sequence(cohort_week, last_week, INTERVAL 7 DAYS)) AS week",
        )
        .join(weekly, ["cohort_week", "week"], "left")
        .fillna(0)
        .selectExpr(
            "cohort_week",
            "int(datediff(week, cohort_week) div 7) AS week_no",
            "cohort_users",
            "active_users",
            "buyers",
            "active_users / cohort_users AS retention",
        )
    )
