"""Unsupervised behavioural segmentation with k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame

from footfall.functions.events import IS_ADD, IS_BROWSE, IS_PURCHASE, IS_REMOVE
from footfall.functions.sql import columns
from footfall.jobs.reports import report, write_snapshot
from footfall.learning.features import IS_NIGHT, with_feature_vector
from footfall.plans.lineage import materialise

NUM_SEGMENTS = 8

_SHARE_CONDITIONS = {
    "view_share": IS_BROWSE,
    "add_share": IS_ADD,
    "remove_share": IS_REMOVE,
    "purchase_share": IS_PURCHASE,
    "night_share": IS_NIGHT,
}
_USERS_PER_TASK = 200_000
_MAX_ITERATIONS = 30
_CONVERGENCE_TOLERANCE = 0.01


def behaviour_clusters(
    events: DataFrame, folder: str, segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Compute five event shares per user and cluster their standardised values with k-means.

    The result is written to ``segments`` in ``folder``, and each cluster's size and centroid (in
    unscaled shares) to ``centres``.
    """
    shares = {
        name: f"count_if({condition}) / count(*)"
        for name, condition in _SHARE_CONDITIONS.items()
    }
    users = materialise(events.groupBy("user_id").agg(*columns(**shares)), "shares")
    # Round away floating-point noise that depends on summation order.
    stat_exprs = (
        f"array(round(avg({name}), 10), round(stddev_pop({name}), 10))"
        for name in _SHARE_CONDITIONS
    )
    num_users, *stats = users.selectExpr("count(*)", *stat_exprs).first()

    if not any(stddev for _, stddev in stats):
        clustered_df = users.selectExpr("*", "0 AS cluster_no")
    else:
        z_scores = (
            f"({name} - {mean}d) / {stddev}d" if stddev else "0"
            for name, (mean, stddev) in zip(_SHARE_CONDITIONS, stats, strict=True)
        )
        features_df = with_feature_vector(users, z_scores)
        # K-means initialisation samples per partition, so reproducibility needs a fixed layout.
        partitioned_df = features_df.repartition(
            num_users // _USERS_PER_TASK + 1, "user_id"
        )
        k_means = KMeans(
            k=segments, seed=1, maxIter=_MAX_ITERATIONS, tol=_CONVERGENCE_TOLERANCE
        )
        model = k_means.fit(partitioned_df.sortWithinPartitions(*_SHARE_CONDITIONS))
        clustered_df = model.transform(features_df).selectExpr(
            *users.columns, "prediction AS cluster_no"
        )

    clustered_df = write_snapshot(clustered_df, f"{folder}/segments")
    centroid_aggs = columns(
        users="count(*)", **{name: f"avg({name})" for name in _SHARE_CONDITIONS}
    )
    report(clustered_df.groupBy("cluster_no").agg(*centroid_aggs), f"{folder}/centres")
    return clustered_df
