"""Test that streaming job output is independent of micro-batch boundaries and restarts."""

import logging
import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from footfall.catalog import build_reference_sql
from footfall.model import AUDIENCE_TOPIC, EVENT_SCHEMA, METRICS_TOPIC, TABLE_SCHEMAS
from footfall.operators.audiences import Rule
from footfall.operators.render import build_result_feed
from footfall.queries.live import stream_clock_windows
from footfall.runtime import temporary_settings
from footfall.sources.sinks import TeeSink
from footfall.sources.streams import FolderSource, ReadOptions
from footfall.sources.tables import Tables
from footfall.streaming import archive, audiences, dashboard, metrics, results
from footfall.streaming.intake import QUARANTINE, DRIFTED
from footfall.streaming.job import StreamJob
from footfall.streaming.replay import replay
from tests.builders import at, make_event_rows, write_table
from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb

MESSAGE_TABLES = ("user_messages", "payment_messages")
RESULT_TABLES = ("result_messages",)
EVENT_TABLES = ("shop_events",)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


class FileStreamHarness:
    """Write input to a source folder one file at a time and build a new job for each run."""

    def __init__(self, spark, folder, schema, define_job, batch_limit=None):
        self._spark = spark
        self._folder = folder
        self._define = define_job
        self._source = FolderSource(
            (str(folder / "inbox"),), schema, ReadOptions(batch_limit)
        )
        self._files = 0

    def receive(self, rows):
        self._files += 1
        path = self._folder / "inbox" / f"{self._files}.parquet"
        write_table(path, reversed(rows), self._source.schema)
        os.utime(path, (0, path.stat().st_mtime + self._files))

    def job(self, sinks=None, name="job"):
        job = StreamJob(self._spark, self._source, str(self._folder / name), sinks)
        self._define(job)
        return job


def split_into_thirds(shop, tables):
    """Sort rows by arrival time and split them into three batches at tied timestamps."""
    rows = [row for table in tables for row in shop.rows[table]]
    rows.sort(key=lambda row: row["arrived_at"])
    ties = [
        n
        for n in range(1, len(rows))
        if rows[n - 1]["arrived_at"] == rows[n]["arrived_at"]
    ]
    first_split = ties[len(ties) // 3]
    second_split = ties[2 * len(ties) // 3]
    return rows[:first_split], rows[first_split:second_split], rows[second_split:]


def count_query_rows(shop, name, condition="true"):
    count_sql = f"SELECT count(*) FROM ({build_reference_sql(name)}) WHERE {condition}"
    return connect_duckdb(shop.folder).sql(count_sql).fetchall()[0][0]


class RestartHarness:
    """Run a job on a third of the input, then restart it and process the rest file by file."""

    def __init__(self, spark, shop, folder):
        self.spark = spark
        self.shop = shop
        self.folder = folder
        self.inbox = None

    def __call__(self, tables, define_job):
        self.inbox = FileStreamHarness(
            self.spark, self.folder, TABLE_SCHEMAS[tables[0]], define_job, batch_limit=1
        )
        first_batch, *remaining_batches = split_into_thirds(self.shop, tables)
        self.inbox.receive(first_batch)
        self.inbox.job().catch_up()
        for rows in remaining_batches:
            self.inbox.receive(rows)
        job = self.inbox.job()
        job.finish()
        return job


@pytest.fixture
def restarted(spark, odd_shop, tmp_path):
    return RestartHarness(spark, odd_shop, tmp_path)


JOBS = {
    "stream_metrics": (EVENT_TABLES, metrics.event_time_metrics, metrics.METRICS),
    "stream_trending_products": (
        EVENT_TABLES,
        metrics.publish_trending_products,
        metrics.TRENDING,
    ),
    "stream_audiences": (
        EVENT_TABLES,
        audiences.event_time_audiences,
        audiences.DETECTIONS,
    ),
    "stream_risk_warnings": (EVENT_TABLES, audiences.risk_warnings, audiences.WARNINGS),
    "stream_drop_resends": (EVENT_TABLES, archive.drop_resends, archive.EVENTS),
    "stream_high_intent": (
        MESSAGE_TABLES,
        audiences.cart_reminders,
        audiences.REMINDERS,
    ),
    "result_relay_job": (RESULT_TABLES, results.relay, results.FEED),
    "dashboard_alerts_job": (RESULT_TABLES, results.alerts, results.ALERTS),
    "merge_audience_members": (
        RESULT_TABLES,
        results.publish_audience_members,
        results.MEMBERS,
    ),
}


def test_dashboard_job_resumes_without_republishing(restarted, odd_shop):
    restarted(MESSAGE_TABLES, lambda job: dashboard.dashboard(job, echo=False))
    job = restarted.inbox.job()
    job.finish()
    published_df = build_result_feed(job.read(METRICS_TOPIC), job.read(AUDIENCE_TOPIC))
    assert_matches_sql(published_df, "dashboard_job", odd_shop.folder)
    reject_count = count_query_rows(
        odd_shop, "parse_events", "reject_reason IS NOT NULL"
    )
    assert job.read(QUARANTINE).count() == reject_count > 0


def test_scoreboard_does_not_double_count_after_restart(spark, restarted, odd_shop):
    periods_df = Tables(spark, odd_shop.folder).read("campaign_periods")
    job = restarted(
        MESSAGE_TABLES, lambda job: metrics.publish_campaign_scoreboard(job, periods_df)
    )
    assert_matches_sql(
        job.read(metrics.SCOREBOARD), "stream_campaign_scoreboard", odd_shop.folder
    )


def test_archive_is_idempotent_after_redelivery_and_checkpoint_loss(
    restarted, odd_shop
):
    archive_table = restarted(MESSAGE_TABLES, archive.archive).outputs[archive.EVENTS]
    restarted.inbox.receive(split_into_thirds(odd_shop, MESSAGE_TABLES)[0])
    restarted.inbox.job({archive.EVENTS: archive_table}, name="started-over").finish()
    assert_matches_sql(
        archive.build_daily_summary(archive_table.read()),
        "archive_events",
        odd_shop.folder,
    )


class FailingSink:
    def write(self, df, load_no):
        raise ConnectionError("the sink is away")


def test_batch_retry_does_not_duplicate_published_rows(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, EVENT_SCHEMA, metrics.event_time_metrics
    )
    harness.receive(make_event_rows({"ann": "V V@20 V@9000"}))
    table = harness.job().outputs[metrics.METRICS]
    with pytest.raises(StreamingQueryException, match="the sink is away"):
        harness.job({metrics.METRICS: TeeSink(table, FailingSink())}).catch_up()
    assert spark.streams.active == []
    assert_rows_equal(table.read().select("window_start"), [(at(0),), (at(15),)])

    harness.job().finish()
    assert_rows_equal(
        table.read().select("window_start"), [(at(0),), (at(15),), (at(9000),)]
    )


def test_deduplication_uses_one_pass_per_batch(spark, tmp_path, monkeypatch):
    persisted_dfs = []
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda df: persisted_dfs.append(df) or df
    )
    view, purchase, later_view = make_event_rows({"ann": "V Pnan V@9000"})
    drifted_view = view | {"ts": at(-601)}
    invalid_rows = [view | {name: None} for name in ("user_id", "event_type", "ts")]
    harness = FileStreamHarness(spark, tmp_path, EVENT_SCHEMA, archive.drop_resends)
    for rows in (
        [view, view, purchase, drifted_view, drifted_view, *invalid_rows],
        [purchase, later_view],
        [],
    ):
        harness.receive(rows)
        (job := harness.job()).finish()

    assert_rows_equal(
        job.read(archive.EVENTS).select("ts"), [(at(0),), (at(1),), (at(9000),)]
    )
    assert_rows_equal(job.read(DRIFTED).select("ts"), [(at(-601),)] * 2)
    assert [job.outputs[name].loads() for name in (archive.EVENTS, DRIFTED)] == [
        [0, 1],
        [0],
    ]
    checkpoint = job.folder / f"checkpoints/{archive.EVENTS}"
    assert (checkpoint / "commits").names("")[-3:] == ["0", "1", "2"]
    assert spark.read.format("statestore").load(checkpoint.path).count() == 1
    assert persisted_dfs == []


def test_deduplication_state_recovers_from_failure_after_publish(spark, tmp_path):
    view, cart_add = make_event_rows({"ann": "V A"})
    harness = FileStreamHarness(spark, tmp_path, EVENT_SCHEMA, archive.drop_resends)
    harness.receive([view])
    table = harness.job().outputs[archive.EVENTS]
    with pytest.raises(StreamingQueryException, match="the sink is away"):
        harness.job({archive.EVENTS: TeeSink(table, FailingSink())}).catch_up()
    harness.receive([view, cart_add])
    harness.job().finish()
    assert_rows_equal(table.read().select("ts"), [(at(0),), (at(1),)])


def test_rejects_sink_for_unknown_output(spark, tmp_path):
    harness = FileStreamHarness(
        spark, tmp_path, EVENT_SCHEMA, metrics.event_time_metrics
    )
    harness.receive([])
    with pytest.raises(
        ValueError, match="no output figures; its outputs are set-aside, metrics"
    ):
        harness.job({"figures": FailingSink()}).catch_up()


def test_rejects_rule_with_unknown_counter_before_job_starts(spark, odd_shop, tmp_path):
    job = StreamJob(
        spark, Tables(spark, odd_shop.folder).source(*MESSAGE_TABLES), str(tmp_path)
    )
    with pytest.raises(AnalysisException, match="coupons"):
        dashboard.audience_feed(job, rules=[Rule("THRIFTY", "coupons > 0")])


def test_finished_job_accepts_newer_events_and_logs_out_of_order_events(
    spark, tmp_path, caplog
):
    harness = FileStreamHarness(
        spark, tmp_path, EVENT_SCHEMA, metrics.event_time_metrics
    )
    harness.receive(make_event_rows({"ann": "V"}))
    harness.job().finish()
    harness.receive(make_event_rows({"bob": "V@1 V@9000"}))
    job = harness.job()
    with caplog.at_level(logging.ERROR):
        job.finish()
    windows_df = job.read(metrics.METRICS).select("window_start", "total_events")
    assert_rows_equal(windows_df, [(at(0), 1), (at(9000), 1)])
    assert "out of order" in caplog.text


def test_risk_warning_is_emitted_before_logout(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, EVENT_SCHEMA, audiences.risk_warnings)
    harness.receive(
        make_event_rows({"ann": "V V S V@20 V V V A", "bob": "V V V V A V I@60"})
    )
    job = harness.job()
    job.catch_up()
    assert_rows_equal(job.read(audiences.WARNINGS), [(5, "ann", 0, at(22), at(22))])


def test_backlog_is_assigned_to_first_wall_clock_window(spark, odd_shop):
    (window,) = stream_clock_windows(spark, odd_shop.folder).collect()
    assert window.total_events == count_query_rows(odd_shop, "accepted_messages")
    assert window.window_start > at(30 * 86_400)


def test_batched_replay_of_unordered_table_resumes_after_failure(
    spark, odd_shop, tmp_path
):
    source = Tables(spark, odd_shop.folder).source(*MESSAGE_TABLES)

    def define_failing_feed(job):
        job.outputs[METRICS_TOPIC] = FailingSink()
        dashboard.metrics_feed(job)

    with pytest.raises(StreamingQueryException, match="the sink is away"):
        replay(spark, source, str(tmp_path), define_failing_feed, batch_rows=800)
    job = replay(spark, source, str(tmp_path), dashboard.metrics_feed, batch_rows=800)
    assert len(job.outputs[METRICS_TOPIC].loads()) == 4
    assert_matches_sql(
        job.read(METRICS_TOPIC), "dashboard_metrics_feed", odd_shop.folder
    )


def test_wall_clock_closes_last_window_when_source_is_idle(spark, tmp_path):
    write_table(
        tmp_path / "inbox" / "1.parquet", make_event_rows({"ann": "V"}), EVENT_SCHEMA
    )
    source = FolderSource(
        (f"{tmp_path}/inbox",), EVENT_SCHEMA, ReadOptions(delivery_seconds=30)
    )
    job = StreamJob(spark, source, f"{tmp_path}/job")
    metrics.event_time_metrics(job)
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.run, 1)
        deadline = time.monotonic() + 120
        while not job.outputs[metrics.METRICS].loads() and time.monotonic() < deadline:
            time.sleep(0.5)
        for query in spark.streams.active:
            query.stop()
        future.result()
    assert_rows_equal(
        job.read(metrics.METRICS).select("window_start", "total_events"), [(at(0), 1)]
    )
