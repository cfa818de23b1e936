"""End-to-end CLI tests covering argument parsing, output tables and console output."""

import subprocess
import sys
from pathlib import Path

import pytest

from footfall.catalog import get_all_queries, get_doc_summary
from footfall.cli import main
from footfall.model import MESSAGE_SCHEMA
from tests.builders import (
    make_event_rows,
    make_message_rows,
    serialize_event,
    write_table,
)
from tests.compare import assert_matches_sql

PROJECT_ROOT = Path(__file__).parents[1]


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(f"  {name} " in stdout for name in get_all_queries())


def test_guide_lists_every_query_with_docstring_summary():
    guide = (PROJECT_ROOT / "QUERIES.md").read_text(encoding="utf-8")
    assert all(
        f"| `{name}` | {get_doc_summary(query)} |" in guide
        for name, query in get_all_queries().items()
    )


def test_query_writes_result(spark, odd_shop, tmp_path):
    main(
        [
            "query",
            "top_products",
            "--data",
            odd_shop.folder,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), "top_products", odd_shop.folder
    )


@pytest.mark.parametrize(
    ("command", "table", "result"),
    [
        ("parse --load 1", "user_messages", ""),
        ("replay --load 1", "shop_events", ""),
        ("decode-results --load 1", "result_messages", "detections"),
        ("hourly-metrics --load 1", "shop_events", ""),
        ("export-lists", "shop_events", ""),
        ("learn --model segments", "shop_events", "segments"),
    ],
)
def test_batch_jobs_write_results(spark, odd_shop, tmp_path, command, table, result):
    path_args = [
        "--input",
        f"{odd_shop.folder}/{table}.parquet",
        "--folder",
        str(tmp_path),
    ]
    main(["batch", *command.split(), *path_args])
    assert not spark.read.parquet(str(tmp_path / result)).isEmpty()


def test_streaming_job_accepts_lookup_table(spark, odd_shop, tmp_path):
    topic_paths = [
        f"{odd_shop.folder}/{name}_messages.parquet" for name in ("user", "payment")
    ]
    command = ["live", "scoreboard", "--mode", "catch-up", "--folder", str(tmp_path)]
    main(
        [
            *command,
            "--periods",
            f"{odd_shop.folder}/campaign_periods.parquet",
            "--input",
            *topic_paths,
        ]
    )
    scoreboard_df = spark.read.parquet(f"{tmp_path}/scoreboard").drop("load")
    assert_matches_sql(scoreboard_df, "stream_campaign_scoreboard", odd_shop.folder)


def test_dashboard_subprocess_prints_metrics_and_audience_feeds(tmp_path):
    message_rows = make_message_rows(
        map(serialize_event, make_event_rows({"añn": "I A O"}))
    )
    write_table(tmp_path / "topic" / "0.parquet", message_rows, MESSAGE_SCHEMA)
    command = [
        sys.executable,
        "-m",
        "footfall",
        "live",
        "dashboard",
        "--mode",
        "finish",
    ]
    command += ["--input", f"{tmp_path}/topic", "--folder", f"{tmp_path}/job"]
    command += ["--window-seconds", "60"]
    result = subprocess.run(
        command, cwd=PROJECT_ROOT, capture_output=True, timeout=600, check=True
    )
    stdout = result.stdout.decode()
    assert (
        stdout.count('METRICAS> {"timestamp":"2025-03-03T00:01:00","eventosTotales":3,')
        == 1
    )
    assert stdout.count('AUDIENCIA> {"user_id":"añn","agent_type":"REGULAR",') == 1
