"""Tests that the shared distributed plans match simple single-task reference implementations."""

import math
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from footfall.plans.components import connected_components
from footfall.plans.intervals import merge_intervals, join_spans
from footfall.plans.ranking import compute_exact_percentiles, numbered
from footfall.plans.timeline import RunningAggregate, Timeline
from footfall.runtime import temporary_settings
from tests.builders import at, make_dataframe
from tests.compare import assert_rows_equal, collect_rows

few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)

REFERENCE_AGGREGATES = {
    "sum": sum,
    "min": lambda values: min(values, default=None),
    "max": lambda values: max(values, default=None),
    "last": lambda values: values[-1] if values else None,
}


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize("within", [[], ["kind"]])
@pytest.mark.parametrize("backwards", [False, True])
def test_running_aggregates_span_block_boundaries(spark, backwards, within):
    choice = random.Random(1).choice
    users = ["busy"] * 40 + [f"user{n}" for n in range(60)]
    kinds = ["a", "b", None]
    values = [None] * 9 + [-4, 1, 7]
    rows = [
        (choice(users), at(choice(range(9))), seq, choice(kinds), choice(values))
        for seq in range(600)
    ]
    df = make_dataframe(
        spark, rows, "user_id string, ts timestamp, seq bigint, kind string, n int"
    )
    aggregates = {
        f"{function}_{inclusive}": RunningAggregate(
            function, "n", include_current=inclusive, backwards=backwards
        )
        for function in REFERENCE_AGGREGATES
        for inclusive in (True, False)
    }
    timeline = Timeline.of(df)
    assert timeline.busy_users == ("busy",)

    expected, values_by_group = [], {}
    for user, _, seq, kind, n in sorted(
        rows, key=lambda row: row[1:3], reverse=backwards
    ):
        group = user, kind if within else None
        before = values_by_group.get(group, [])
        values_by_group[group] = after = before if n is None else [*before, n]
        results = (
            REFERENCE_AGGREGATES[aggregate.function](
                after if aggregate.include_current else before
            )
            for aggregate in aggregates.values()
        )
        expected.append((seq, *results))
    result_df = timeline.running(df, within=within, **aggregates)
    assert_rows_equal(result_df.select("seq", *aggregates), expected)


@pytest.mark.usefixtures("small_blocks")
def test_skewed_user_with_identical_timestamps_is_split_evenly(spark):
    df = spark.range(60_000).selectExpr(
        "if(id % 3 = 0, 'busy', string(id)) AS user_id",
        "timestamp_seconds(0) AS ts",
        "id AS seq",
    )
    blocks = (
        Timeline.of(df)
        .running(df, n=RunningAggregate("sum", "1"))
        .groupBy("user_id", "_block")
    )
    assert blocks.count().agg(F.max("count")).first()[0] < 60_000 / 16


def test_rows_are_numbered_globally_across_partitions(spark):
    df = spark.range(5_000).selectExpr("(id * 37) % 5000 AS value")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = numbered(df, desc("value"))
    assert_rows_equal(ranked_df, [(value, 5_000 - value) for value in range(5_000)])


@few_examples
@given(
    st.lists(
        st.lists(
            st.integers(-(2**62), 2**62) | st.integers(10**6, 10**6 + 9), min_size=1
        ),
        min_size=8,
    )
)
def test_percentiles_are_exact(spark, groups):
    levels = (1, 50, 99, 100)
    rows = [
        (n, *value_count)
        for n, values in enumerate(groups)
        for value_count in Counter(values).items()
    ]
    expected = [
        (
            group,
            *(
                sorted(values)[math.ceil(len(values) * level / 100) - 1]
                for level in levels
            ),
        )
        for group, values in enumerate(groups)
    ]
    df = make_dataframe(spark, rows, "kind int, value bigint, copies bigint")
    assert_rows_equal(compute_exact_percentiles(df, "kind", levels), expected)


time_offsets = st.integers(-3, 3).map(lambda n: n * 43_200) | st.integers(
    -(10**10), 10**10
)


@few_examples
@given(
    st.lists(
        st.tuples(st.sampled_from("abc"), time_offsets, st.none() | time_offsets),
        min_size=6,
    ),
    st.lists(time_offsets, min_size=20),
)
def test_interval_join_matches_each_point_once_per_key(spark, intervals, points):
    rows = [
        (key, at(start), None if end is None else at(end))
        for key, start, end in intervals
    ]
    intervals_df = make_dataframe(
        spark, rows, "k string, start_ts timestamp, end_ts timestamp"
    )
    spans = merge_intervals(intervals_df, "k")
    points_df = make_dataframe(
        spark, enumerate(map(at, points)), "point_no int, ts timestamp"
    )
    expected = {
        (point_no, key)
        for point_no, point in enumerate(points)
        for key, start, end in intervals
        if start <= point and (end is None or point < end)
    }
    assert_rows_equal(
        join_spans(points_df, "ts", spans).select("point_no", "k"), expected
    )


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_of_long_chain_star_and_pair(spark, edges_per_task):
    chain = [f"chain{n}" for n in random.Random(2).sample(range(150), 150)]
    edges = [*zip(chain, chain[1:]), *(("star", f"star{n}") for n in range(99))]
    edges += [("pair1", "pair2"), ("pair2", "pair1"), ("loop", "loop")]
    edges_df = make_dataframe(spark, edges, "a string, b string")
    actual = collect_rows(connected_components(edges_df, edges_per_task))
    assert all(node[:4] == component[:4] for node, component in actual)
    assert sorted(Counter(component for _, component in actual).values()) == [
        2,
        100,
        150,
    ]
