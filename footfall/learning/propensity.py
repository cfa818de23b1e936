"""Purchase propensity: predict at a session's first cart add whether it will convert."""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import DataFrame

from footfall.functions.events import (
    IS_ADD,
    IS_BROWSE,
    IS_LOGOUT,
    IS_PURCHASE,
    IS_REMOVE,
)
from footfall.functions.sql import columns
from footfall.jobs.reports import report, write_snapshot
from footfall.learning.classifier import Classifier, class_probability, load_or_fit
from footfall.learning.features import IS_NIGHT, LOG_PRICE
from footfall.learning.holdout import HOLDOUT_DAYS, holdout_start, compute_auc
from footfall.operators.sessions import SESSION_NO
from footfall.plans.lineage import materialise
from footfall.plans.timeline import RunningAggregate, Timeline

# Conditions for the per-user running counts, taken up to and including the cart add.
_RUNNING_COUNT_CONDITIONS = {
    "events": "true",
    "views": IS_BROWSE,
    "adds": IS_ADD,
    "removals": IS_REMOVE,
    "purchases": IS_PURCHASE,
}
_FEATURES = {
    "experience": "log1p(session_no)",
    "purchases_per_session": "log1p((purchases + 1) / (session_no + 2))",
    "purchases_per_add": "log1p((purchases + 1) / (adds + 3))",
    "removals_per_add": "log1p(removals / (adds + 3))",
    "adds_per_view": "log1p(adds / (views + 3))",
    "steps_to_add": "log1p(steps_before)",
    "item_price": f"coalesce({LOG_PRICE}, 0d)",
    "at_night": f"double({IS_NIGHT})",
}
_PROFILE_HASH_BUCKETS = 1024


def purchase_propensity(
    events: DataFrame, folder: str, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Score the first cart add of every closed session in the last ``days`` dates.

    The model is trained on sessions that ended before that holdout period. An existing model in
    ``folder`` is reused without retraining. The ranking's AUC is written to ``quality``.
    """
    cutoff = holdout_start(events, days)
    examples = _with_features(
        materialise(_get_first_cart_adds(events), "propensity-cases")
    )
    model = load_or_fit(Classifier, examples.filter(f"end_ts < {cutoff}"), folder)
    scored_df = model.apply(examples.filter(f"ts >= {cutoff}")).selectExpr(
        "seq", "user_id", "ts", "purchased", f"{class_probability('true')} AS score"
    )
    scores = write_snapshot(scored_df, f"{folder}/scores")
    report(compute_auc(scores, "purchased"), f"{folder}/quality")
    return scores


def _get_first_cart_adds(events: DataFrame) -> DataFrame:
    """Return each closed session's first cart add with point-in-time counts and the outcome."""
    counts = {
        name: RunningAggregate("sum", f"int({condition})")
        for name, condition in _RUNNING_COUNT_CONDITIONS.items()
    }
    event_state = (
        f"struct(seq, ts, price, agent_type, {', '.join(_RUNNING_COUNT_CONDITIONS)})"
    )
    session_aggs = columns(
        addition=f"min_by({event_state}, if({IS_ADD}, events, NULL))",
        first_event="min(events)",
        final_purchases="max(purchases)",
        end_ts=f"max(if({IS_LOGOUT}, ts, NULL))",
    )
    return (
        Timeline.of(events)
        .running(events, session_no=SESSION_NO, **counts)
        .groupBy("user_id", "session_no")
        .agg(*session_aggs)
        .filter("addition IS NOT NULL AND end_ts IS NOT NULL")
        .selectExpr(
            "user_id",
            "session_no",
            "end_ts",
            "addition.*",
            "addition.events - first_event AS steps_before",
            "final_purchases > addition.purchases AS purchased",
        )
    )


def _with_features(cart_adds: DataFrame) -> DataFrame:
    features_df = cart_adds.select(
        "*", *columns(label="string(purchased)", **_FEATURES)
    )
    hasher = FeatureHasher(
        numFeatures=_PROFILE_HASH_BUCKETS, inputCols=["agent_type"], outputCol="slots"
    )
    assembler = VectorAssembler(inputCols=[*_FEATURES, "slots"], outputCol="features")
    output_cols = ("seq", "user_id", "ts", "end_ts", "purchased", "label", "features")
    return assembler.transform(hasher.transform(features_df)).selectExpr(*output_cols)
