"""Lookalike modelling: expand the premium audience with users who browse similarly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from footfall.functions.events import ORDER_VALUE
from footfall.jobs.reports import report, write_snapshot
from footfall.learning.classifier import CrossFittedClassifier, class_probability
from footfall.learning.features import (
    BROWSING_FEATURES,
    aggregate_user_features,
    with_feature_vector,
)
from footfall.learning.holdout import compute_auc
from footfall.operators.audiences import PREMIUM_ORDER_THRESHOLD
from footfall.plans.lineage import materialise
from footfall.plans.ranking import numbered

SELECTED_PERCENT = 5


def lookalike_audience(
    events: DataFrame,
    folder: str,
    percent: int = SELECTED_PERCENT,
    premium_threshold: float = PREMIUM_ORDER_THRESHOLD,
) -> DataFrame:
    """Score users by similarity to premium buyers (the seeds) and select the top non-seed users.

    Payments only define the seed label and are not used as features. Selected users are written
    to ``lookalikes`` in ``folder``, and the ranking's AUC to ``quality``.
    """
    is_seed = f"count_if({ORDER_VALUE} > {premium_threshold}d) > 0"
    features_df = aggregate_user_features(events, is_seed=is_seed, **BROWSING_FEATURES)
    users = with_feature_vector(
        materialise(features_df, "lookalike-features"), BROWSING_FEATURES
    )
    users = users.selectExpr(
        "user_id", "is_seed", "string(is_seed) AS label", "features"
    )
    target_size = (users.filter("NOT is_seed").count() * percent + 99) // 100

    scored_df = CrossFittedClassifier.fit(users).apply(users)
    scored_df = scored_df.selectExpr(
        "user_id", "is_seed", f"{class_probability('true')} AS score"
    )
    ranked_df = numbered(scored_df, "is_seed", desc("score"), "user_id")
    audience = ranked_df.selectExpr(
        "user_id", "is_seed", "score", f"row_no <= {target_size} AS selected"
    )
    write_snapshot(
        audience.filter("selected").select("user_id", "score"), f"{folder}/lookalikes"
    )
    report(compute_auc(audience, "is_seed"), f"{folder}/quality")
    return audience
