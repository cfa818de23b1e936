"""Tests for the physical plan properties that determine how queries scale."""

import pytest

from footfall.catalog import get_all_queries
from footfall.runtime import temporary_settings

QUERIES = get_all_queries()


@pytest.fixture
def plan_of(spark, odd_shop, capsys):
    def explain(name):
        with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            QUERIES[name](spark, odd_shop.folder).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["classify_audiences", "sessionize", "user_state", "audience_spells"]
)
def test_events_are_shuffled_once_without_skewed_users(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 1 and plan.count("FileScan") == 1
    assert "Python" not in plan and "company" not in plan


@pytest.mark.usefixtures("small_blocks")
def test_skewed_users_are_shuffled_by_block_and_rescanned_separately(plan_of):
    plan = plan_of("classify_audiences")
    event_shuffles = [line for line in plan.splitlines() if "Exchange hash" in line]
    assert any("_block" in line for line in event_shuffles)
    assert plan.count("FileScan") == 2 and "(user_id,guest)" in plan.replace(" ", "")


@pytest.mark.usefixtures("small_blocks")
@pytest.mark.parametrize(
    "name, scans", [("sessionize", 2), ("audience_spells", 0), ("audience_outcomes", 0)]
)
def test_second_pass_over_blocks_does_not_recompute_first(plan_of, name, scans):
    assert plan_of(name).count("shop_events.parquet") == scans


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("category_affinity")
    assert "EqualTo(event_type,VIEW_PRODUCT)" in plan
    assert (
        "struct<event_type:string,category:string,ts:timestamp,user_id:string>" in plan
    )


def test_window_metrics_scan_once_and_reuse_exchange(spark, odd_shop):
    metrics_df = QUERIES["window_metrics"](spark, odd_shop.folder)
    metrics_df.collect()
    final_plan = (
        metrics_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("Initial Plan")[0]
    )
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


@pytest.mark.parametrize("name", ["compare_campaigns", "campaign_lift"])
def test_campaign_queries_scan_events_once(plan_of, name):
    assert plan_of(name).count("shop_events.parquet") == 1


def test_message_json_is_parsed_once(plan_of):
    assert plan_of("ingest_quality").count("from_json") == 1
