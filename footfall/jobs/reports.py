"""Write job results and auxiliary reports, such as model evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from footfall.sources.outputs import SnapshotTable

_LOG = logging.getLogger(__name__)
_MAX_LOGGED_ROWS = 20


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the snapshot table at ``path`` with ``df`` and read it back."""
    table = SnapshotTable(df.sparkSession, path, df.schema.toDDL())
    table.replace(df)
    return table.read()


def report(df: DataFrame, path: str, level: int = logging.INFO) -> None:
    """Write ``df`` as a snapshot at ``path`` and log its first rows."""
    snapshot = write_snapshot(df, path)
    if _LOG.isEnabledFor(level):
        for row in snapshot.head(_MAX_LOGGED_ROWS):
            _LOG.log(level, "%s: %s", path, row.asDict())
