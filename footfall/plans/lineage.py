"""Lineage truncation that tolerates executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from footfall.runtime import new_folder, temporary_settings
from footfall.sources.folders import Folder

# Upstream shuffle files are no longer needed once the table is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Unlike a cache, this gives the optimizer an accurate size for choosing join strategies. It also
    enables skew join optimization, which Spark does not apply directly above an aggregate.
    """
    path = new_folder(df.sparkSession, label)
    write_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialise`, but delete the table when the ``with`` block exits."""
    folder = Folder(df.sparkSession, new_folder(df.sparkSession, label))
    write_once(df, folder.path)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(folder.path)
    finally:
        folder.remove()


def write_once(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet table and clean up its shuffle files."""
    with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(path, compression="zstd")
