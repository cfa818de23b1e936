"""Spark session setup, and the shared folder for jobs' working data."""

from __future__ import annotations

import os
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A job's micro-batches use more generated classes than Spark caches by default.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_T = TypeVar("_T")
# Per session and config key: the original value, followed by the active overrides.
_SETTING_STACKS: dict[tuple[int, str], list[str | None]] = {}
_SETTINGS_LOCK = threading.Lock()


def build_session(
    name: str = "footfall",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Start a session with the library's defaults; ``settings`` override them."""
    builder = SparkSession.builder.appName(name).config(
        map=SESSION_DEFAULTS | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Set the session time zone to UTC, since stored timestamps are timezone-naive UTC values."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def add_library_to_pythonpath(spark: SparkSession) -> None:
    """Add this library to the workers' ``PYTHONPATH``, so it is importable without installation.

    This works in local mode or on a shared mount. Otherwise, install it or use ``--py-files``.
    """
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[1]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    It is the session's ``spark.checkpoint.dir``. Only a local session may leave that unset.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/footfall/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings within the context and restore the previous values on exit.

    Contexts in different threads may overlap; the last one to exit restores the original value.
    """
    with _SETTINGS_LOCK:
        for key, value in settings.items():
            original_value = spark.conf.get(key, None)
            spark.conf.set(key, value)
            _SETTING_STACKS.setdefault((id(spark), key), [original_value]).append(value)
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for key, value in settings.items():
                stack = _SETTING_STACKS[id(spark), key]
                del stack[-1 - stack[::-1].index(value)]
                if stack[-1] is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, stack[-1])
                if len(stack) == 1:
                    del _SETTING_STACKS[id(spark), key]


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], _T]]
) -> list[_T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
