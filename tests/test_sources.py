"""Tests for output tables, the shared folder, and the Kafka record schema."""

from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from footfall.model import MESSAGE_SCHEMA
from footfall.plans.lineage import materialise
from footfall.runtime import get_shared_folder, temporary_settings
from footfall.sources import outputs
from footfall.sources.outputs import AppendTable, UpsertTable
from footfall.sources.sinks import KafkaSink
from footfall.sources.streams import KafkaSource, ReadOptions, from_kafka_records
from tests.builders import at, make_dataframe
from tests.compare import assert_rows_equal

SCHEMA = "name string, n int"


def test_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert_rows_equal(table.read(), [])
    table.write(make_dataframe(spark, [("a", 1)], SCHEMA), 0)
    table.write(make_dataframe(spark, [("again", 2)], SCHEMA), 0)
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('lost'), 'b') name", "int(id) n"
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        table.write(failing_df, 1)
    assert_rows_equal(table.read(), [("a", 1)])
    table.write(make_dataframe(spark, [("a", 3)], SCHEMA), 1)
    assert_rows_equal(table.read(), [("a", 1), ("a", 3)])


def test_upsert_keeps_latest_row_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "COMPACT_EVERY", 3)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, key=["name"])
    loads = {
        2: {"a": 1, None: 1},
        9: {"a": 2, "b": 2},
        10: {"a": None},
        11: {None: 4, "c": 4},
    }
    expected = {}
    for load_no, updates in loads.items():
        assert_rows_equal(table.read(), expected.items())
        table.write(make_dataframe(spark, updates.items(), SCHEMA), load_no)
        expected |= updates
    assert_rows_equal(table.read(), expected.items())
    assert not any("/load=2/" in path for path in table.read().inputFiles())


def test_materialise_writes_to_shared_folder(spark):
    materialised_df = materialise(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialised_df.inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_temporary_settings_are_reverted_on_exit(spark):
    overrides = {"spark.sql.shuffle.partitions": "3", "spark.footfall.unset": "x"}
    with temporary_settings(spark, overrides):
        assert [spark.conf.get(key) for key in overrides] == ["3", "x"]
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_kafka_record_round_trip(spark):
    records_df = spark.sql(
        "SELECT binary(NULL) AS key, binary('{\"é\": 1}') AS value, 'in' AS topic, "
        "2 AS partition, 7L AS offset, timestamp'2025-03-03' AS timestamp"
    )
    messages_df = from_kafka_records(records_df)
    assert messages_df.dtypes == make_dataframe(spark, [], MESSAGE_SCHEMA).dtypes
    assert_rows_equal(messages_df, [("in", 2, 7, at(0), '{"é": 1}')])
    assert_rows_equal(
        KafkaSink("broker.example:9092", "out").records(messages_df),
        [("out", '{"é": 1}')],
    )
    assert_rows_equal(
        KafkaSink("broker.example:9092").records(messages_df), [("in", '{"é": 1}')]
    )
    json_df = KafkaSink("broker.example:9092", "out").records(
        messages_df.select("offset_no")
    )
    assert_rows_equal(json_df, [("out", '{"offset_no":7}')])


def test_kafka_source_options():
    assert KafkaSource(
        "broker.example:9092", ("a", "b"), pace=ReadOptions(batch_limit=10)
    ).options() == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "10",
    }


def test_consumer_group_and_extra_options_are_passed_to_connector():
    settings = {"kafka.security.protocol": "SSL"}
    source = KafkaSource(
        "broker.example:9092", ("a",), group="dashboard", settings=settings
    )
    assert (
        source.options().items() >= {"groupIdPrefix": "dashboard", **settings}.items()
    )
    assert (
        KafkaSink("broker.example:9092", "b", settings).options().items()
        >= settings.items()
    )
