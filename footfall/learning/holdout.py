"""Time-based holdout splitting and out-of-sample model evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from footfall.functions.sql import columns
from footfall.functions.times import DAY

HOLDOUT_DAYS = 7


def holdout_start(events: DataFrame, days: int = HOLDOUT_DAYS) -> str:
    """Return the midnight that starts the last ``days`` dates of ``events``, as a SQL constant."""
    (last_day,) = events.selectExpr("coalesce(unix_date(to_date(max(ts))), 0)").first()
    return f"timestamp_seconds({(last_day + 1 - days) * DAY})"


def compute_auc(scored_df: DataFrame, label_col: str) -> DataFrame:
    """Compute ROC AUC: the probability that a positive row has a higher ``score`` than a negative.

    Ties count as half. Scores have six decimal places, which bounds the size of the global sort.
    """
    negatives_below = "sum(negatives) OVER (ORDER BY score) - negatives / 2"
    return (
        scored_df.groupBy("score")
        .agg(
            *columns(
                positives=f"count_if({label_col})",
                negatives=f"count_if(NOT {label_col})",
            )
        )
        .selectExpr("*", f"{negatives_below} AS beaten")
        .selectExpr(
            "sum(positives) AS positives",
            "sum(negatives) AS negatives",
            "try_divide(sum(positives * beaten), double(sum(positives)) * sum(negatives)) AS auc",
        )
    )
