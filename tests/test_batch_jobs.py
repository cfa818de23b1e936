"""Test that output tables remain correct after incremental, repeated or interrupted loads."""

import pytest
from pyspark.errors import SparkRuntimeException

from footfall.cli import main
from footfall.jobs import audience_lists, hourly_metrics, messages, user_state
from footfall.model import METRICS_TOPIC
from footfall.operators.audiences import OPEN_CART, PREMIUM, find_unknown_conditions
from footfall.queries.sessions import merge_user_state
from footfall.sources import outputs
from footfall.sources.archive import EventArchive
from footfall.sources.folders import Folder
from footfall.sources.tables import Tables
from tests import builders
from tests.builders import at, events
from tests.compare import assert_rows_equal, collect_rows


def test_rewrites_only_hours_with_late_events(spark, tmp_path):
    published_df = events(spark, ann="A@0 A@3600")
    late_df = events(spark, ann="P@3601", bob="V@3602 V@7200")
    table = hourly_metrics.hourly_table(spark, str(tmp_path))
    hourly_metrics.publish_hours(published_df, table, 0)
    for _ in range(2):
        hourly_metrics.restate_hours(published_df, late_df, table, 1)
    assert_rows_equal(
        table.read(),
        [
            (at(0), 1, 1, 0.0, 1, "unchanged"),
            (at(3600), 3, 2, 100.0, 1, "restated"),
            (at(7200), 1, 1, 0.0, 0, "added"),
        ],
    )
    assert spark.read.parquet(table.load_folder(1).path).count() == 2
    with pytest.raises(ValueError, match="first load"):
        hourly_metrics.publish_hours(late_df, table, 2)


def test_export_overwrites_all_audience_lists(spark, tmp_path):
    def read_export():
        return spark.read.parquet(str(tmp_path)).select("audience", "user_id")

    members = [(OPEN_CART, " a/é "), (PREMIUM, "bob")]
    audience_lists.export_lists(
        events(spark, **{" a/é ": "A O", "bob": "P2000 O"}), str(tmp_path)
    )
    assert_rows_equal(read_export(), members)
    assert len(list(tmp_path.glob("audience=*"))) == 2

    updated_df = events(spark, **{" a/é ": "A O V", "bob": "P2000 O O"})
    audience_lists.export_lists(updated_df, str(tmp_path))
    assert_rows_equal(read_export(), members[:1])
    assert len(list(tmp_path.glob("audience=*"))) == 1


def test_merge_skips_inactive_users_and_compacts_state(spark, tmp_path, monkeypatch):
    resumed_user_ids = []
    original_session_table = user_state.session_table

    def session_table_spy(events_df, saved_state_df):
        resumed_user_ids.append({row.user_id for row in saved_state_df.collect()})
        return original_session_table(events_df, saved_state_df)

    monkeypatch.setattr(user_state, "session_table", session_table_spy)
    monkeypatch.setattr(outputs, "COMPACT_EVERY", 2)
    for load_no, events_by_user in enumerate(
        [{"ann": "P", "idle": "P"}, {"ann": "P@9"}], 1
    ):
        table = user_state.state_table(spark, str(tmp_path))
        user_state.merge_events(events(spark, **events_by_user), table, load_no)
    assert resumed_user_ids == [set(), {"ann"}]
    assert all("/compacted/" in path for path in table.read().inputFiles())
    assert_rows_equal(
        table.read().select("user_id", "lifetime_purchases"), [("ann", 2), ("idle", 1)]
    )


def add_position_columns(df):
    return df.selectExpr("*", "'in' AS topic", "0L AS partition_no", "seq AS offset_no")


def test_compaction_preserves_rows_and_skips_files_from_other_runs(spark, tmp_path):
    views_df = add_position_columns(
        events(spark, ann="V V V@3600 V@7200 V@10800 V@90000")
    )
    EventArchive(spark, str(tmp_path)).write(views_df.filter("seq < 2"), 0)
    previous_run_files = set(tmp_path.glob("event_date=*/*/*.parquet"))
    archive = EventArchive(spark, str(tmp_path))
    archive.write(views_df, 1)
    expected_rows = collect_rows(archive.read())
    second_day_files = set(tmp_path.glob("event_date=2025-03-04/*/*"))

    days = [at(0).date(), at(86_400).date()]
    assert_rows_equal(archive.compact(file_rows=3), zip(days, [4, 1], [2, 1]))
    files = set(tmp_path.glob("event_date=*/*/*.parquet"))
    assert previous_run_files < files and len(files) == 4
    assert set(tmp_path.glob("event_date=2025-03-04/*/*")) == second_day_files

    archive.write(views_df, 2)
    assert_rows_equal(archive.compact(file_rows=3), zip(days, [2, 1], [2, 1]))
    assert set(tmp_path.glob("event_date=*/*/*.parquet")) == files
    assert_rows_equal(EventArchive(spark, str(tmp_path)).read(), expected_rows)


def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch
):
    archive = EventArchive(spark, f"{tmp_path}/events")
    archive.write(
        add_position_columns(events(spark, ann="V V@3600 V@90000 V@93600")), 0
    )
    expected_rows = collect_rows(archive.read())
    original_publish_as = Folder.publish_as

    def publish_and_interrupt(staging_dir, target):
        original_publish_as(staging_dir, target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_as", publish_and_interrupt)
        archive.compact()
    assert_rows_equal(archive.layout().select("files"), [(1,), (2,)])
    assert_rows_equal(archive.read(), expected_rows)

    main(["batch", "compact-archive", "--folder", str(tmp_path)])
    assert_rows_equal(archive.layout().select("files"), [(1,), (1,)])
    assert_rows_equal(archive.read(), expected_rows)


def test_rejected_messages_are_quarantined_with_payload(spark, tmp_path):
    # Two synthetic messages: one valid and one truncated.
    valid_payload = builders.serialize_event(builders.make_event_rows({"ann": "I"})[0])
    raw_df = builders.messages(spark, [valid_payload, valid_payload[:20]])
    table = messages.parsed_messages_table(spark, str(tmp_path))
    with pytest.raises(SparkRuntimeException, match="rejected: malformed"):
        messages.load_messages(raw_df, table, 0, strict=True)
    assert table.loads() == []

    messages.load_messages(raw_df, table, 0)
    quarantine_df = spark.read.parquet(f"{tmp_path}/load=0/outcome=quarantined")
    assert_rows_equal(
        quarantine_df.select("offset_no", "payload", "reject_reason"),
        [(1, valid_payload[:20], "malformed")],
    )


def test_result_tables_preserve_rankings_and_quarantine_malformed_payloads(
    spark, tmp_path
):
    payloads = ['{"topProductosVistos": {"z": 3, "a": 1}}', "[]"]
    raw_df = builders.messages(spark, payloads, METRICS_TOPIC)
    tables = messages.ResultTables(spark, str(tmp_path))
    tables.write(raw_df.unionByName(raw_df), 0)
    (record,) = tables.metrics.read().collect()
    assert record.top_viewed == [("z", 3), ("a", 1)] and record.top_purchased is None
    assert_rows_equal(tables.quarantine.read().select("payload"), [("[]",)])


def test_finds_conditions_with_unknown_counters(spark, odd_shop):
    conditions_df = Tables(spark, odd_shop.folder).read("audience_rules")
    assert_rows_equal(
        find_unknown_conditions(conditions_df).select("rule_id", "counter"),
        [(1, "View_Count")],
    )


def test_replay_partitions_events_by_topic_without_sorting(spark, tmp_path):
    table = messages.topics_table(spark, str(tmp_path))
    messages.replay_events(
        events(spark, ann="V P5 V F5 O").coalesce(1), table, load_no=0
    )
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = executions.last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    expected_rows = [
        (seq, ("user-events", "purchase-events")[seq % 2]) for seq in range(5)
    ]
    assert_rows_equal(table.read().select("seq", "topic"), expected_rows)
