"""Readers that load the shop's tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.events import IS_VALID_EVENT
from footfall.model import TABLE_SCHEMAS
from footfall.runtime import use_utc
from footfall.sources.streams import FolderSource


def read_table(spark: SparkSession, table_name: str, *paths: str) -> DataFrame:
    """Read the Parquet files at ``paths`` with the schema declared for ``table_name``."""
    use_utc(spark)
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(*paths)


class Tables:
    """A directory of tables, each stored as a ``<name>.parquet`` file or directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = str(folder).rstrip("/")

    def read(self, table_name: str) -> DataFrame:
        """Read all rows of a table."""
        return read_table(self._spark, table_name, self._path(table_name))

    def events(self) -> DataFrame:
        """Return the valid events: those with a user, an event type and a timestamp."""
        return self.read("shop_events").filter(IS_VALID_EVENT)

    def source(self, *table_names: str) -> FolderSource:
        """Return a streaming source over tables that share a schema."""
        return FolderSource(
            tuple(map(self._path, table_names)), TABLE_SCHEMAS[table_names[0]]
        )

    def _path(self, table_name: str) -> str:
        return f"{self._folder}/{table_name}.parquet"
