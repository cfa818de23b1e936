"""Tests that journaled jobs lose no messages when source partitions advance unevenly."""

import json
import os
import random
import time
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from footfall.model import (
    AUDIENCE_TOPIC,
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    METRICS_TOPIC,
    PAYMENT_TOPIC,
    USER_TOPIC,
)
from footfall.operators.audiences import PREMIUM
from footfall.operators.render import build_result_feed
from footfall.sources import streams
from footfall.sources.outputs import AppendTable
from footfall.sources.sinks import TeeSink
from footfall.sources.streams import FolderSource, ReadOptions
from footfall.streaming import dashboard, journal
from footfall.streaming.audiences import (
    DETECTIONS,
    REMINDERS,
    cart_reminders,
    event_time_audiences,
)
from footfall.streaming.clock import ARRIVAL_TIME
from footfall.streaming.intake import (
    LATE,
    QUARANTINE,
    DRIFTED,
    write_messages_to_journal,
)
from footfall.streaming.job import StreamJob, follow
from footfall.streaming.progress import StoredBatch, JournalProgress
from tests.builders import (
    at,
    make_event_rows,
    make_message_rows,
    serialize_event,
    write_table,
)
from tests.compare import assert_matches_sql, assert_rows_equal

MICROS_PER_SECOND = 1_000_000


class MultiTopicHarness:
    """Write input files to one directory per topic and build a fresh job for each run."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder
        self._files = 0
        self._paths = tuple(
            str(folder / topic) for topic in (USER_TOPIC, PAYMENT_TOPIC)
        )
        for path in self._paths:
            os.makedirs(path)

    def receive(self, rows):
        self._files += 1
        staging_path = self._folder / f"{self._files}.parquet"
        write_table(staging_path, rows, MESSAGE_SCHEMA)
        os.utime(staging_path, (0, self._files))
        staging_path.rename(self._folder / rows[0]["topic"] / staging_path.name)

    def send(self, topic, **event_specs):
        self.receive(
            [
                event
                | {
                    "topic": topic,
                    "partition_no": 0,
                    "offset_no": 100 * self._files + event["seq"],
                }
                | {"payload": serialize_event(event)}
                for event in make_event_rows(event_specs)
            ]
        )

    def job(
        self,
        define=dashboard.dashboard,
        sinks=None,
        console_files=False,
        **read_options,
    ):
        source = FolderSource(self._paths, pace=ReadOptions(**read_options))
        job = StreamJob(
            self._spark, source, str(self._folder / "job"), sinks, console_files
        )
        define(job)
        return job


@pytest.fixture
def topics(spark, tmp_path):
    return MultiTopicHarness(spark, tmp_path)


def published(job, topic, key):
    return sorted(json.loads(row.payload)[key] for row in job.read(topic).collect())


def wait_until(running_job, condition):
    deadline = time.monotonic() + 300
    running_job.wait(lambda: condition() or time.monotonic() > deadline)
    assert condition()


def collect_with_scan_count(df):
    """Return the sorted rows of a shuffle-free plan and the number of rows scanned from files."""
    rows = df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return sorted(map(tuple, rows)), scan.metrics().apply("numOutputRows").value()


def test_frontier_tracks_slowest_partition_until_idle_timeout():
    options = ReadOptions(disorder_seconds=1, idle_seconds=10)
    first = StoredBatch(
        0, earliest=0, latest=50 * MICROS_PER_SECOND, read_at=900 * MICROS_PER_SECOND
    )
    second = StoredBatch(
        1,
        earliest=60 * MICROS_PER_SECOND,
        latest=70 * MICROS_PER_SECOND,
        read_at=905 * MICROS_PER_SECOND,
    )
    progress = JournalProgress().with_load(
        first, 2, [("slow", 5 * MICROS_PER_SECOND), ("fast", 50 * MICROS_PER_SECOND)]
    )
    progress = progress.with_load(second, 1, [("fast", 70 * MICROS_PER_SECOND)])
    assert JournalProgress.from_json(progress.to_json()) == progress
    assert progress.frontier(options, 3, None) < 0
    assert progress.frontier(options, 2, None) == 4 * MICROS_PER_SECOND
    assert (
        progress.frontier(options, 2, 909 * MICROS_PER_SECOND) == 4 * MICROS_PER_SECOND
    )
    assert (
        progress.frontier(options, 3, 910 * MICROS_PER_SECOND) == 60 * MICROS_PER_SECOND
    )
    assert (
        progress.frontier(options, 3, 915 * MICROS_PER_SECOND)
        == 905 * MICROS_PER_SECOND
    )


@pytest.mark.parametrize("cut", [True, False])
def test_payment_topic_lag_does_not_affect_results(topics, cut):
    topics.send(USER_TOPIC, ann="A@1", bob="I@21")
    if cut:
        topics.job().catch_up()
    topics.send(PAYMENT_TOPIC, ann="P2000@14")
    topics.send(USER_TOPIC, ann="O@40")
    job = topics.job()
    job.finish()
    assert published(job, AUDIENCE_TOPIC, "audiencias") == [PREMIUM]
    assert published(job, METRICS_TOPIC, "eventosTotales") == [1, 1, 2]


def test_late_event_is_added_to_current_session_and_late_output(topics):
    topics.send(USER_TOPIC, ann="A@1", bob="I@21")
    topics.job().finish()
    topics.send(PAYMENT_TOPIC, ann="P2000@14")
    topics.send(USER_TOPIC, ann="O@40")
    job = topics.job()
    job.finish()
    assert published(job, AUDIENCE_TOPIC, "audiencias") == [PREMIUM]
    assert published(job, METRICS_TOPIC, "eventosTotales") == [1, 1, 1]
    assert_rows_equal(
        job.read(LATE).select("event_type", "arrived_at"), [("PURCHASE", at(14))]
    )


def test_buyers_get_no_cart_reminder_when_payment_topic_lags_by_hours(topics):
    topics.send(PAYMENT_TOPIC, eve="P5@0")
    topics.send(USER_TOPIC, ann="A@299", bob="A@299", cy="A@2000", dan="I@20000")
    topics.job(cart_reminders, idle_seconds=600).catch_up()
    topics.send(PAYMENT_TOPIC, ann="P5@2099", bob="P5@2100", eve="P5@2710")
    job = topics.job(cart_reminders, idle_seconds=600)
    job.catch_up()
    assert_rows_equal(job.read(REMINDERS).select("user_id"), [("bob",)])

    topics.send(USER_TOPIC, fay="A@10")
    job = topics.job(cart_reminders)
    job.finish()
    assert_rows_equal(job.read(REMINDERS).select("user_id"), [("bob",), ("cy",)])
    assert_rows_equal(job.read(LATE).select("user_id"), [("fay",)])


def deliver_staggered_partitions(topics, messages):
    """Deliver four files per partition, randomly interleaved, and return the file count."""
    partitions = defaultdict(list)
    rng = random.Random(5)
    for row in sorted(messages, key=lambda row: row["arrived_at"]):
        partitions[row["topic"], row["partition_no"]].append(row)
    files = []
    for rows in partitions.values():
        bounds = [0, *sorted(rng.sample(range(1, len(rows)), 3)), len(rows)]
        times = sorted(rng.random() for _ in bounds[1:])
        files += [
            (send_at, rows[start:end])
            for send_at, start, end in zip(times, bounds, bounds[1:])
        ]
    for _, rows in sorted(files, key=lambda file: file[0]):
        topics.receive(rows)
    return len(files)


def read_result_feed(job):
    job.finish()
    return build_result_feed(job.read(METRICS_TOPIC), job.read(AUDIENCE_TOPIC))


def test_staggered_partitions_match_single_batch(topics, odd_shop):
    messages = odd_shop.rows["user_messages"] + odd_shop.rows["payment_messages"]
    job = topics.job(
        batch_limit=deliver_staggered_partitions(topics, messages) // 5, idle_seconds=0
    )
    assert_matches_sql(read_result_feed(job), "dashboard_job", odd_shop.folder)
    assert job.journal.progress.releases > 1


def test_twelve_staggered_partitions_match_single_batch(spark, tmp_path, odd_shop):
    messages = [
        row | {"partition_no": 2 * row["partition_no"] + row["offset_no"] % 2}
        for row in odd_shop.rows["user_messages"] + odd_shop.rows["payment_messages"]
    ]
    assert len({(row["topic"], row["partition_no"]) for row in messages}) == 12
    single_batch = MultiTopicHarness(spark, tmp_path / "whole")
    multi_batch = MultiTopicHarness(spark, tmp_path / "cut")
    deliver_staggered_partitions(single_batch, messages)
    job = multi_batch.job(
        batch_limit=deliver_staggered_partitions(multi_batch, messages) // 6,
        idle_seconds=0,
    )
    assert_rows_equal(
        read_result_feed(job),
        list(map(tuple, read_result_feed(single_batch.job()).collect())),
    )
    assert job.journal.progress.releases > 1


def test_single_run_drains_backlog_and_publishes_final_logout_when_idle(topics):
    topics.send(USER_TOPIC, ann="A@1")
    topics.send(USER_TOPIC, bob="I@100")
    topics.send(PAYMENT_TOPIC, ann="P2000@2")
    job = topics.job(batch_limit=1, idle_seconds=1)
    with follow(job, interval_seconds=1) as running_job:
        wait_until(running_job, lambda: job.journal.progress.rows == 3)
        topics.send(USER_TOPIC, ann="O@200")
        wait_until(running_job, lambda: job.journal.progress.rows == 4)
        wait_until(running_job, lambda: not job.journal.progress.waiting)
        assert published(job, AUDIENCE_TOPIC, "audiencias") == [PREMIUM]
        assert published(job, METRICS_TOPIC, "eventosTotales") == [1, 1, 2]
    assert job.journal.table.loads() == [0, 1, 2, 3]


def test_source_is_counted_only_while_a_partition_is_idle(topics, monkeypatch):
    drain_checks = []
    is_drained = FolderSource.is_drained

    def spy_is_drained(source, spark, batch_rows, total_rows):
        drain_checks.append(total_rows)
        return is_drained(source, spark, batch_rows, total_rows)

    def process_available(expected_row_count):
        job = topics.job(dashboard.metrics_feed, batch_limit=2, idle_seconds=600)
        with follow(job, interval_seconds=1):
            job.spark.streams.active[0].processAllAvailable()
        assert job.journal.progress.rows == expected_row_count
        return published(job, METRICS_TOPIC, "eventosTotales")

    monkeypatch.setattr(FolderSource, "is_drained", spy_is_drained)
    topics.send(USER_TOPIC, ann="A@1 V@50")
    topics.send(PAYMENT_TOPIC, ann="P5@2 P5@51")
    assert (process_available(4), drain_checks) == ([2], [])

    one_hour_later = journal._now() + 3600 * MICROS_PER_SECOND
    monkeypatch.setattr(journal, "_now", lambda: one_hour_later)
    topics.send(USER_TOPIC, ann="V@100")
    assert (process_available(5), drain_checks) == ([2, 2], [5])


def test_release_prunes_files_outside_its_time_range(topics, monkeypatch):
    releases = []

    def record_release(release):
        releases.append(
            collect_with_scan_count(release.rows.select("offset_no", "late"))
        )

    def define_job(job):
        write_messages_to_journal(job)
        job.journal.add_reader("offsets", ARRIVAL_TIME, record_release)

    # Synthetic messages, one second apart. One has a null payload; the last is delivered twice.
    view_payload = serialize_event(make_event_rows({"ann": "V"})[0])
    messages = make_message_rows([*[view_payload] * 18, None, view_payload])
    monkeypatch.setattr(streams, "_BYTES_FOR_A_CORE", 0)
    topics.receive(messages[:2])
    topics.receive([*messages[17:], messages[19]])
    topics.job(define_job, partitions=1, idle_seconds=600).catch_up()
    topics.job(define_job).finish()
    topics.receive([messages[5]])
    topics.job(define_job).finish()
    assert releases == [
        ([(0, False), (1, False)], 2),
        ([(17, False), (19, False), (19, False)], 3),
        ([(5, True)], 1),
    ]


def test_journaling_events_reads_back_only_rejected_rows(spark, tmp_path):
    sink_writes = []

    class RecordingSink:
        def write(self, df, load_no):
            sc = spark.sparkContext
            job_group = sc.getLocalProperty("spark.jobGroup.id")
            job_count = len(sc.statusTracker().getJobIdsForGroup(job_group))
            sink_writes.append(
                (job_count, df.columns, collect_with_scan_count(df.select("seq")))
            )

    view, purchase, logout = make_event_rows({"ann": "V P2000 O"})
    drifted = view | {"ts": at(-601)}
    incomplete_rows = [
        logout | {name: None} for name in ("user_id", "event_type", "ts", "arrived_at")
    ]
    files = [[view, purchase, purchase, logout, drifted, drifted, *incomplete_rows], []]
    source = FolderSource((f"{tmp_path}/inbox",), EVENT_SCHEMA)
    for file_no, rows in enumerate(files):
        write_table(tmp_path / "inbox" / f"{file_no}.parquet", rows, EVENT_SCHEMA)
        job = StreamJob(spark, source, f"{tmp_path}/job", {DRIFTED: RecordingSink()})
        event_time_audiences(job)
        job.finish()
    assert_rows_equal(job.read(DETECTIONS).select("seq", "audiences"), [(2, PREMIUM)])
    assert job.journal.progress.rows == job.journal.table.read().count() == 7
    assert sink_writes == [(1, job.input.columns, ([(0,), (0,)], 3))]


def test_null_partition_messages_do_not_advance_other_partitions(topics):
    first, second = make_message_rows([None, None])
    topics.receive([first, second | {"partition_no": None}])
    job = topics.job(write_messages_to_journal)
    job.catch_up()
    partition_progress = job.journal.progress.partitions
    assert (
        partition_progress[None] - partition_progress[f"{USER_TOPIC}/0"]
        == MICROS_PER_SECOND
    )


def test_unpartitioned_journal_resumes_after_failure(topics, monkeypatch):
    topics.send(USER_TOPIC, ann="P2000@1")
    topics.receive(make_message_rows([None]))
    with monkeypatch.context() as patch:
        patch.setattr(journal, "_open_table", AppendTable)
        with pytest.raises(StreamingQueryException, match="the sink is away"):
            topics.job(dashboard.metrics_feed, {QUARANTINE: FailingSink()}).catch_up()
    topics.send(USER_TOPIC, ann="O@2")
    job = topics.job(dashboard.metrics_feed)
    job.finish()
    assert published(job, METRICS_TOPIC, "eventosTotales") == [2]
    assert (job.journal.table.read().count(), job.read(QUARANTINE).count()) == (3, 1)


class FailingSink:
    def write(self, df, load_no):
        raise ConnectionError("the sink is away")


def test_failed_release_is_retried_with_same_rows(topics):
    topics.send(USER_TOPIC, ann="P1 P1 A O")
    table = topics.job().outputs[AUDIENCE_TOPIC]
    with pytest.raises(ConnectionError):
        topics.job(sinks={AUDIENCE_TOPIC: TeeSink(table, FailingSink())}).finish()
    topics.send(USER_TOPIC, ann="O@20 P1 O")
    job = topics.job()
    job.finish()
    assert_rows_equal(job.read(AUDIENCE_TOPIC).select("session_no"), [(0,), (2,)])
    assert published(job, METRICS_TOPIC, "eventosTotales") == [3, 4]


@pytest.mark.parametrize(
    "define, beginnings",
    [
        (dashboard.console_metrics, ["Eventos totales: 2 "]),
        (dashboard.console_audiences, ["[AUDIENCIA DETECTADA] Usuario ann "]),
        (
            dashboard.dashboard,
            ['METRICAS> {"timestamp"', 'AUDIENCIA> {"user_id":"ann"'],
        ),
    ],
)
def test_each_record_is_printed_once_across_a_restart(
    topics, capsys, define, beginnings
):
    for event_spec in ("A O", "A@100 O"):
        topics.send(USER_TOPIC, ann=event_spec)
        topics.job(define).finish()
        stdout = capsys.readouterr().out
        assert [stdout.count(prefix) for prefix in beginnings] == [1] * len(beginnings)


def test_executors_write_console_output_to_files(spark, topics, capsys):
    topics.send(USER_TOPIC, ann="A O")
    job = topics.job(console_files=True)
    job.finish()
    assert "> {" not in capsys.readouterr().out
    for name, tag in {METRICS_TOPIC: "METRICAS", AUDIENCE_TOPIC: "AUDIENCIA"}.items():
        (record,) = job.read(name).collect()
        lines = spark.read.text(f"{job.folder.path}/console/{name}").collect()
        assert [line.value for line in lines] == [f"{tag}> {record.payload}"]
