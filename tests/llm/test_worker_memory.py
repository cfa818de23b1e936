"""Test that completed tasks release their memory, since Python workers are reused across tasks."""

import mmap
from pathlib import Path

import numpy as np

from footfall.llm.documents import map_batches


def get_rss_megabytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE >> 20


def test_completed_task_releases_memory(spark, monkeypatch):
    retained_blocks, peak_rss_mb = [], []

    def fragment_heap(batches):
        blocks = [np.ones(1 << 13) for _ in range(3_000)]
        retained_blocks.extend(blocks[49::50])
        peak_rss_mb.append(get_rss_megabytes())
        yield from batches

    df = spark.range(0)
    monkeypatch.setattr(
        type(df), "mapInArrow", lambda _, func, schema: list(func(iter([])))
    )
    map_batches(df, fragment_heap, "id bigint")
    assert get_rss_megabytes() < peak_rss_mb[0] - 120
