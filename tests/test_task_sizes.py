"""Test that task count, rather than task size, scales with input without changing results."""

import uuid
from contextlib import contextmanager

import pytest

from footfall.catalog import get_all_queries
from footfall.learning.features import BROWSING_FEATURES, aggregate_user_features
from footfall.plans.sizing import TASK_ROWS_SETTING
from footfall.runtime import temporary_settings
from footfall.sources.tables import Tables
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def many_small_tasks(spark, odd_shop):
    """Return a context manager that lowers the target number of rows per task.

    On exit, it asserts that at least ``min_stages`` stages ran with a high task count.
    """
    sc = spark.sparkContext
    target_tasks = max(sc.defaultParallelism, 8) * 3
    tracker = sc.statusTracker()
    rows_per_task = Tables(spark, odd_shop.folder).events().count() // target_tasks

    @contextmanager
    def assert_parallelism(min_stages):
        sc.setLocalProperty("spark.jobGroup.id", group_id := uuid.uuid4().hex)
        try:
            with temporary_settings(spark, {TASK_ROWS_SETTING: str(rows_per_task)}):
                yield
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(group_id))
        stages = filter(
            None, map(tracker.getStageInfo, {n for job in jobs for n in job.stageIds})
        )
        assert (
            sum(stage.numCompletedTasks > target_tasks * 2 / 3 for stage in stages)
            >= min_stages
        )

    return assert_parallelism


@pytest.mark.parametrize("in_blocks", [False, True])
def test_user_features_are_aggregated_in_small_tasks(
    spark, odd_shop, many_small_tasks, in_blocks, request
):
    if in_blocks:
        request.getfixturevalue("small_blocks")
    events_df = Tables(spark, odd_shop.folder).events()
    browsing_filter = "event_type NOT IN ('PURCHASE', 'PAYMENT_FAILED')"
    expected_df = spark.sql(
        f"""SELECT user_id, ln((count_if({browsing_filter}) + 1) / (0.3d +
                count(DISTINCT floor(unix_seconds(ts) / 15)) FILTER (WHERE {browsing_filter})))
            FROM {{events}} GROUP BY user_id""",
        events=events_df,
    )
    with many_small_tasks(min_stages=1):
        actual = collect_rows(
            aggregate_user_features(events_df, pace=BROWSING_FEATURES["pace"])
        )
    assert_rows_equal(actual, expected_df)


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize(
    "name",
    [
        "segment_behaviour",
        "audience_outcomes",
        "audience_spells",
        "classify_with_rules",
        "describe_audiences",
        "merge_user_state",
        "session_table",
        "profile_conformance",
    ],
)
def test_sessions_are_built_and_merged_in_small_tasks(
    spark, odd_shop, many_small_tasks, name
):
    query = get_all_queries()[name]
    with many_small_tasks(min_stages=2):
        actual = collect_rows(query(spark, odd_shop.folder))
    assert_rows_equal(actual, query(spark, odd_shop.folder))
