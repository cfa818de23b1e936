"""Test that sketches stay within their error bounds on inputs too large to represent exactly."""

from datetime import date

import pytest
from footfall.operators import audiences, estimates
from footfall.operators.sessions import session_table
from footfall.queries import estimates as queries
from tests.builders import events
from tests.compare import connect_duckdb, collect_rows


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)


def test_active_users(spark):
    events_df = spark.range(400_000).selectExpr(
        "timestamp_seconds(1740700800 + id * 2) AS ts",
        "string(id * 7919 % 150001) AS user_id",
    )
    events_df = events_df.unionByName(
        spark.sql("SELECT timestamp'2026-01-01' AS ts, '' AS user_id")
    )
    exact_counts_df = (
        events_df.selectExpr("*", "explode(array('hour', 'day', 'week')) AS grain")
        .selectExpr("grain", "date_trunc(grain, ts) AS start", "user_id")
        .distinct()
        .groupBy("grain", "start")
        .count()
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_rows(estimates.estimate_active_users(events_df))
    }
    expected = {row[:2]: row[2] for row in collect_rows(exact_counts_df)}
    assert actual.keys() == expected.keys()
    assert all(
        is_within_tolerance(user_count, expected[key]) and user_count
        for key, (_, user_count) in actual.items()
    )
    assert sum(event_count for event_count, _ in actual.values()) == 3 * 400_001


def test_empty_audience_union_has_zero_reach(spark):
    detections_df = audiences.detections(
        session_table(events(spark, ann="A O A@90000 O"))
    )
    rows = estimates.estimate_weekly_reach(
        estimates.build_reach_sketches(detections_df)
    ).collect()
    assert len(rows) == 31 and {row.week_start for row in rows} == {date(2025, 3, 3)}
    assert all(row.reach == (audiences.OPEN_CART in row.audiences) for row in rows)


def test_order_value_quantiles(spark):
    events_df = spark.range(100_003).selectExpr(
        "'PURCHASE' AS event_type",
        "if(id < 100000, NULL, 'RARE') AS agent_type",
        "if(id < 100001, double(id * 7919 % 100000 - 10), double('NaN')) AS price",
    )
    rows = estimates.estimate_order_value_quantiles(events_df).collect()
    assert len(rows) == 10
    for row in rows:
        if row.agent_type == "RARE":
            assert (row.orders, row.premium_orders, row.order_value) == (1, 0, -10.0)
        else:
            assert (row.orders, row.premium_orders) == (100_000, 98_489)
            assert row.order_value + 10 == pytest.approx(
                1_000 * row.level_pct, abs=1_000
            )


def test_top_products_with_high_cardinality(spark):
    product_expr = (
        "if(id % 100 = 0, '', if(id % 20 = 1, 'hit', if(id % 250 = 2, 'small', NULL)))"
    )
    events_df = spark.range(300_000).selectExpr(
        "'VIEW_PRODUCT' AS event_type",
        "timestamp'2025-03-03' AS ts",
        f"coalesce({product_expr}, string(id)) AS product",
    )
    rows = estimates.estimate_top_products(events_df).collect()
    assert {row.day_views for row in rows} == {300_000}
    views_by_product = {row.product: row.estimated_views for row in rows}
    assert views_by_product == pytest.approx({"": 3_000, "hit": 15_000}, abs=1_500)
