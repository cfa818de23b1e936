"""Shopper profile classification from behavioural features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from footfall.functions.sql import string_literal
from footfall.jobs.reports import report, write_snapshot
from footfall.learning.classifier import CrossFittedClassifier, load_or_fit
from footfall.learning.features import (
    BROWSING_FEATURES,
    PAYMENT_FEATURES,
    aggregate_user_features,
    with_feature_vector,
)
from footfall.plans.lineage import materialise

_FEATURES = BROWSING_FEATURES | PAYMENT_FEATURES


def predict_profile(events: DataFrame, folder: str) -> DataFrame:
    """Return each user's latest reported profile (``known_type``) and their ``predicted_type``.

    An existing model in ``folder`` is reused without retraining. Its accuracy is written to
    ``accuracy``.
    """
    latest_profile = "max_by(agent_type, if(agent_type IS NULL, NULL, struct(ts, seq)))"
    features_df = aggregate_user_features(events, label=latest_profile, **_FEATURES)
    users = with_feature_vector(materialise(features_df, "profile-features"), _FEATURES)
    users = users.select("user_id", "label", "features")
    predictions = load_or_fit(CrossFittedClassifier, users, folder).apply(users)
    predicted_type = f"coalesce(predicted, {_leave_one_out_mode(users)})"
    profiles = write_snapshot(
        predictions.selectExpr(
            "user_id", "label AS known_type", f"{predicted_type} AS predicted_type"
        ),
        f"{folder}/profiles",
    )
    accuracy = profiles.filter("known_type IS NOT NULL").selectExpr(
        "count(*) AS labelled_users",
        "avg(int(known_type <=> predicted_type)) AS accuracy",
    )
    report(accuracy, f"{folder}/accuracy")
    return profiles


def _leave_one_out_mode(users: DataFrame) -> str:
    """Return SQL for the most frequent label among all other users.

    This is the fallback prediction for a user whose fold contains every labelled row.
    """
    label_counts = users.filter("label IS NOT NULL").groupBy("label").count()
    candidates = [
        f"if({count} > int(label <=> {string_literal(label)}), "
        f"struct(int(label <=> {string_literal(label)}) - {count}L AS behind, {string_literal(label)} AS name), NULL)"
        for label, count in label_counts.orderBy(desc("count"), "label").head(2)
    ]
    return f"array_min(array({', '.join(candidates)})).name" if candidates else "NULL"
