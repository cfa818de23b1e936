"""Tests for model quality on held-out data and for data leakage."""

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, create_map, desc, lit

from footfall.learning import (
    forecast,
    lookalikes,
    profiles,
    propensity,
    recommendations,
    segments,
)
from footfall.learning.classifier import Classifier
from footfall.sources.tables import Tables
from tests.builders import events, make_dataframe
from tests.compare import assert_rows_equal, collect_rows

LAST_WEEK = datetime(2025, 5, 26)
IN_LAST_WEEK = f"ts >= timestamp'{LAST_WEEK}'"


@pytest.fixture(scope="module")
def history(spark, data_root):
    return Tables(spark, data_root / "sf0.01").events()


@pytest.fixture(scope="module")
def history_rows(history):
    pdf = history.toArrow().to_pandas()
    return pdf.assign(ts=pdf["ts"].dt.tz_localize(None)).sort_values(["ts", "seq"])


def read_latest_report(spark, path):
    return spark.read.parquet(str(path)).orderBy(desc("load")).first()


def compute_pairwise_auc(scored, label_col):
    differences = np.subtract.outer(
        scored["score"][scored[label_col]].to_numpy(),
        scored["score"][~scored[label_col]].to_numpy(),
    )
    return (np.sign(differences).mean() + 1) / 2


def forbid_training(monkeypatch):
    monkeypatch.setattr(
        Classifier, "fit", lambda df: pytest.fail("the saved model was not used")
    )


def test_profiles(spark, history, history_rows, tmp_path, monkeypatch):
    result_df = profiles.predict_profile(history, str(tmp_path))
    users = result_df.toPandas().set_index("user_id")
    latest_labels = history_rows.groupby("user_id")["agent_type"].last()
    assert users["known_type"].to_dict() == latest_labels.to_dict()
    assert set(users["predicted_type"]) <= set(latest_labels.dropna())
    labelled = users.dropna()
    accuracy = (labelled["known_type"] == labelled["predicted_type"]).mean()
    assert accuracy >= 0.6
    assert read_latest_report(spark, tmp_path / "accuracy").accuracy == pytest.approx(
        accuracy
    )

    forbid_training(monkeypatch)
    unlabelled_df = history.withColumn("agent_type", lit(None).cast("string"))
    rerun_df = profiles.predict_profile(unlabelled_df, str(tmp_path))
    assert_rows_equal(rerun_df.drop("known_type"), result_df.drop("known_type"))


def test_lookalikes(spark, history, history_rows, tmp_path):
    users = lookalikes.lookalike_audience(history, str(tmp_path)).toPandas()
    premium = history_rows.query("event_type == 'PURCHASE' and price > 1500")
    assert set(users["user_id"][users["is_seed"]]) == set(premium["user_id"])
    assert (
        len(users) == history_rows["user_id"].nunique()
        and users["score"].between(0, 1).all()
    )
    candidates = users[~users["is_seed"]].sort_values(
        ["score", "user_id"], ascending=[False, True]
    )
    top_users = set(candidates["user_id"][: -(-len(candidates) // 20)])
    assert set(users["user_id"][users["selected"]]) == top_users
    assert {
        row.user_id for row in spark.read.parquet(f"{tmp_path}/lookalikes").collect()
    } == top_users
    assert compute_pairwise_auc(users, "is_seed") >= 0.7
    assert read_latest_report(spark, tmp_path / "quality").auc == pytest.approx(
        compute_pairwise_auc(users, "is_seed")
    )

    seed = users[users["is_seed"]].iloc[0]
    filtered_df = history.where(
        (col("user_id") != seed.user_id) | (col("event_type") != "PURCHASE")
    )
    rerun_df = lookalikes.lookalike_audience(filtered_df, str(tmp_path / "again"))
    rescored_user = rerun_df.where(col("user_id") == seed.user_id).first()
    assert not rescored_user.is_seed and rescored_user.score == seed.score


def test_propensity(spark, history, history_rows, tmp_path, monkeypatch):
    result_df = propensity.purchase_propensity(history, str(tmp_path))
    samples, first_add = [], {}
    for row in history_rows.itertuples():
        if row.event_type == "ADD_CART":
            first_add.setdefault(
                row.user_id, {"seq": row.seq, "ts": row.ts, "bought": False}
            )
        elif row.event_type == "PURCHASE" and row.user_id in first_add:
            first_add[row.user_id]["bought"] = True
        elif row.event_type == "LOGOUT" and row.user_id in first_add:
            samples.append(first_add.pop(row.user_id))
    expected = [
        (sample["seq"], sample["bought"])
        for sample in samples
        if sample["ts"] >= LAST_WEEK
    ]
    assert_rows_equal(result_df.select("seq", "purchased"), expected)
    auc = compute_pairwise_auc(result_df.toPandas(), "purchased")
    assert auc >= 0.63
    assert read_latest_report(spark, tmp_path / "quality").auc == pytest.approx(auc)

    after_cutoff = "ts >= timestamp'2025-05-29'"
    filtered_df = history.where(f"NOT ({after_cutoff} AND event_type = 'PURCHASE')")
    retrained_df = propensity.purchase_propensity(
        filtered_df, str(tmp_path / "retrained")
    )
    pre_cutoff_dfs = [
        df.where(f"NOT {after_cutoff}").drop("purchased")
        for df in (retrained_df, result_df)
    ]
    assert_rows_equal(*pre_cutoff_dfs)

    forbid_training(monkeypatch)
    assert_rows_equal(propensity.purchase_propensity(history, str(tmp_path)), result_df)


def test_segments(spark, history, history_rows, tmp_path):
    result_df = segments.behaviour_clusters(history, str(tmp_path))
    users = result_df.toPandas().set_index("user_id")
    add_share = (
        history_rows["event_type"]
        .eq("ADD_CART")
        .groupby(history_rows["user_id"])
        .mean()
    )
    assert users["add_share"].to_dict() == pytest.approx(add_share.to_dict())

    cluster_ids = users.pop("cluster_no")
    scaled = (users - users.mean()) / users.std(ddof=0)
    centroids = scaled.groupby(cluster_ids).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(8))
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (
        distances[np.arange(len(users)), cluster_ids].sum()
        <= 0.4 * (scaled**2).sum().sum()
    )
    centres_df = spark.read.parquet(f"{tmp_path}/centres").select("cluster_no", "users")
    assert_rows_equal(centres_df, cluster_ids.value_counts().items())

    assert_rows_equal(
        segments.behaviour_clusters(history.repartition(5), f"{tmp_path}/again"),
        result_df,
    )


def test_recommendations(spark, history, history_rows, tmp_path):
    result_pdf = recommendations.recommend_products(history, str(tmp_path)).toPandas()
    recommended = result_pdf.groupby("user_id")["product"].agg(set)
    interactions = history_rows.dropna(subset="product").query(
        "event_type in ('VIEW_PRODUCT', 'ADD_CART', 'PURCHASE')"
    )
    train = (
        interactions[interactions["ts"] < LAST_WEEK]
        .groupby("user_id")["product"]
        .agg(set)
    )
    holdout = (
        interactions[interactions["ts"] >= LAST_WEEK]
        .groupby("user_id")["product"]
        .agg(set)
    )
    assert result_pdf["place"].value_counts().to_dict() == dict.fromkeys(
        range(1, 6), len(train)
    )
    catalog = set().union(*train)
    assert all(
        len(recommended[user] & catalog - seen) == 5 for user, seen in train.items()
    )
    assert recommended.map(frozenset).nunique() > len(recommended) / 2

    unseen = {user: holdout.get(user, set()) - seen for user, seen in train.items()}
    hit_rate = np.mean(
        [
            bool(recommended[user] & products)
            for user, products in unseen.items()
            if products
        ]
    )
    assert hit_rate >= 0.35
    assert read_latest_report(spark, tmp_path / "hit-rate").hit_rate == pytest.approx(
        hit_rate
    )


def test_first_pass_shuffles_interactions_before_joining_candidates(spark, capsys):
    interactions = [("ann", "a", 2), ("ann", "b", 1)]
    interactions_df = make_dataframe(
        spark, interactions, "user_id string, product string, interest bigint"
    )
    pairs = [("a", "b", 9, 1), ("a", "c", 3, 2), ("b", "a", 8, 1), ("b", "c", 7, 2)]
    neighbours_df = make_dataframe(
        spark, pairs, "product string, neighbour string, closeness bigint, place int"
    )
    result_df = recommendations._recommend_from_nearest(
        interactions_df, neighbours_df, top=5
    )
    result_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hash") == 1 and plan.index("Join") < plan.index(
        "Exchange hash"
    )
    assert_rows_equal(result_df, [("ann", "c", 7, 1)])


def test_first_pass_neighbour_limit_does_not_affect_recommendations(
    history, tmp_path, monkeypatch
):
    result_dfs = []
    for neighbour_limit in (1, 1_000):
        monkeypatch.setattr(recommendations, "_FIRST_LOOK", neighbour_limit)
        result_dfs.append(
            recommendations.recommend_products(history, f"{tmp_path}/{neighbour_limit}")
        )
    assert_rows_equal(*result_dfs)


def test_short_recommendation_lists_are_padded_with_popular_products(spark, tmp_path):
    events_df = events(
        spark, ann="V:a V:b", bob="V:b V:c", cy="V:z", dee="V:b", late="V:new@9000000"
    )
    result_df = recommendations.recommend_products(events_df, str(tmp_path))
    assert_rows_equal(
        result_df.where("user_id IN ('ann', 'cy', 'late')"),
        [
            ("ann", 1, "c"),
            ("ann", 2, "z"),
            ("cy", 1, "b"),
            ("cy", 2, "a"),
            ("cy", 3, "c"),
        ],
    )


def test_forecast(spark, history, history_rows, tmp_path):
    forecast_rows = sorted(
        collect_rows(forecast.forecast_traffic(history, str(tmp_path)))
    )
    starts, actual, predicted = map(np.array, zip(*forecast_rows, strict=True))
    hours = (
        history_rows["ts"] - history_rows["ts"].min().normalize()
    ).dt.total_seconds() // 3600
    counts = np.bincount(hours.astype(int), minlength=28 * 24)
    assert starts[0] == LAST_WEEK and list(actual) == list(counts[-168:])
    error = np.median(abs(actual - predicted))
    baseline_error = np.median(abs(actual - np.median(counts[:-168])))
    assert error <= 0.8 * baseline_error
    assert read_latest_report(spark, tmp_path / "errors")[:2] == (error, baseline_error)

    doubled_holdout_df = history.unionByName(history.where(IN_LAST_WEEK))
    rerun_df = forecast.forecast_traffic(doubled_holdout_df, str(tmp_path)).drop(
        "actual_events"
    )
    assert_rows_equal(rerun_df, zip(starts, predicted.tolist(), strict=True))


@pytest.mark.parametrize(
    "learn",
    [
        profiles.predict_profile,
        lookalikes.lookalike_audience,
        propensity.purchase_propensity,
        segments.behaviour_clusters,
        forecast.forecast_traffic,
    ],
)
def test_models_handle_edge_case_rows_and_single_session(
    spark, odd_shop, tmp_path, learn
):
    result_pdf = learn(
        Tables(spark, odd_shop.folder).events(), f"{tmp_path}/odd"
    ).toPandas()
    assert len(result_pdf) > 0 and not result_pdf.isna().any(axis=None)
    assert learn(events(spark, ann="V A Pinf O"), f"{tmp_path}/single").count() in (
        1,
        168,
    )


@pytest.mark.parametrize("labelled", [1, 3])
def test_predicts_profiles_when_all_labels_fall_in_one_fold(spark, tmp_path, labelled):
    events_df = events(spark, **{f"user{n}": "V A" for n in range(20)})
    fold_df = (
        events_df.where("pmod(xxhash64(user_id), 3) = 0").select("user_id").distinct()
    )
    labels = dict(
        zip(sorted(user for (user,) in fold_df.collect()), ["A", "B", "B"][:labelled])
    )
    label_map = create_map(*(lit(part) for pair in labels.items() for part in pair))
    events_df = events_df.withColumn("agent_type", label_map[col("user_id")])
    predictions = profiles.predict_profile(events_df, str(tmp_path)).collect()
    assert {row.predicted_type for row in predictions if row.known_type is None} <= set(
        labels.values()
    )
    expected = {("A", None)} if labelled == 1 else {("A", "B"), ("B", "A")}
    assert {row[1:] for row in predictions if row.known_type} == expected
