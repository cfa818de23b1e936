"""Parquet tables with idempotent writes, so jobs can safely retry after a failure.

A table is a directory of numbered loads, ``load=<n>``; streaming jobs use the micro-batch id as
the load number. Each load is staged and then committed with an atomic rename, and a load number
that already exists is skipped. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession

from footfall.functions.sql import columns
from footfall.runtime import temporary_settings
from footfall.sources.folders import Folder

COMPACT_EVERY = 20

# Concurrent file writers let a task write to a few partitions without buffering and sorting rows.
# Once a task reaches this limit, Spark falls back to sorting the remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


class AppendTable:
    """An append-only table that contains the union of all its loads."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.columns = self._empty().columns
        self._partition_by = list(partition_by)

    def has(self, load_no: int) -> bool:
        """Return whether the load has been committed."""
        return self.load_folder(load_no).exists()

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return sorted(
            int(name.removeprefix("load=")) for name in self.folder.names("load=")
        )

    def load_folder(self, load_no: int) -> Folder:
        """Return the load's directory."""
        return self.folder / f"load={load_no}"

    def write(self, rows: DataFrame, load_no: int, skip_empty: bool = False) -> None:
        """Write the table's columns from ``rows`` as load ``load_no``, unless it already exists.

        With ``skip_empty``, no load is committed if ``rows`` is empty.
        """
        if self.has(load_no):
            return
        staging_dir = self.folder.staging()
        output_df = rows.selectExpr(*self.columns)
        observation = Observation()
        if skip_empty:
            output_df = output_df.observe(observation, *columns(rows="count(*)"))
        with temporary_settings(
            rows.sparkSession, _CONCURRENT_WRITER_SETTINGS if self._partition_by else {}
        ):
            output_df.write.parquet(staging_dir.path, partitionBy=self._partition_by)
        if skip_empty and not observation.get["rows"]:
            staging_dir.remove()
        else:
            staging_dir.publish_as(self.load_folder(load_no))

    def read(self) -> DataFrame:
        """Return the table's current contents."""
        return self._scan([self.folder.create().path]).selectExpr(*self.columns)

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        """Read ``paths``, including the ``load`` partition column."""
        reader = self.spark.read.schema(f"{self.schema}, load bigint")
        return reader.option("basePath", self.folder.path).parquet(*paths)

    def read_loads(self, load_numbers: Sequence[int]) -> DataFrame:
        """Read the given loads, including the ``load`` partition column."""
        if not load_numbers:
            return self._empty().selectExpr("*", "0L AS load")
        return self._scan(
            [f"{self.folder.path}/load={load_no}" for load_no in load_numbers]
        )

    def _empty(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet()


class SnapshotTable(AppendTable):
    """A table in which each load is a full snapshot that supersedes all earlier ones."""

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents by writing ``rows`` as a new snapshot."""
        self.write(rows, max(self.loads(), default=-1) + 1)

    def read(self) -> DataFrame:
        """Return the latest snapshot."""
        return self.read_loads(self.loads()[-1:]).selectExpr(*self.columns)


class UpsertTable(AppendTable):
    """A merge-on-read table: loads hold only changed rows, and reads return the latest per key.

    Write cost scales with the size of the change rather than the table. To keep reads cheap, the
    table is compacted whenever ``COMPACT_EVERY`` loads have accumulated, counted across runs.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str]
    ) -> None:
        super().__init__(spark, path, schema)
        self.key = list(key)
        self._compacted = SnapshotTable(spark, f"{self.folder.path}/compacted", schema)

    def write(self, rows: DataFrame, load_no: int, skip_empty: bool = False) -> None:
        """Upsert ``rows`` by key, unless this load already exists."""
        super().write(rows, load_no, skip_empty)
        if len(self._current_loads()[1]) >= COMPACT_EVERY:
            self.compact()

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to those in ``keys``."""
        base_loads, delta_loads = self._current_loads()
        rows = self.read_loads(delta_loads)
        if base_loads:
            rows = rows.unionByName(self._compacted.read_loads(base_loads))
        if keys is not None and (base_loads or delta_loads):
            rows = rows.join(keys.select(*self.key).distinct(), self.key, "left_semi")
        if len(base_loads) + len(delta_loads) > 1:
            value_cols = ", ".join(
                name for name in self.columns if name not in self.key
            )
            latest_row_agg = columns(newest=f"max_by(struct({value_cols}), load)")
            rows = (
                rows.groupBy(*self.key)
                .agg(*latest_row_agg)
                .select(*self.key, "newest.*")
            )
        return rows.selectExpr(*self.columns)

    def compact(self) -> None:
        """Write the current rows as a snapshot so that reads can skip the existing loads."""
        for latest_load_no in self.loads()[-1:]:
            self._compacted.write(self.read(), latest_load_no)

    def _current_loads(self) -> tuple[list[int], list[int]]:
        """Return the load numbers of the latest compacted snapshot, if any, and of later deltas."""
        base_loads = self._compacted.loads()[-1:]
        return base_loads, [
            load_no
            for load_no in self.loads()
            if not base_loads or load_no > base_loads[0]
        ]
