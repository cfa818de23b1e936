"""Helpers for comparing Spark results with each other and with reference SQL, ignoring row order."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.catalog import build_reference_sql
from footfall.model import TABLE_SCHEMAS

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so DuckDB must not use them to rule out NaN values.
            scan = f"read_parquet('{files}', can_have_nan = true)"
            connection.execute(f"CREATE VIEW {name} AS FROM {scan}")
    return connection


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC datetimes."""
    table = df.toArrow()
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6g}" for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-10, abs_tol=1e-10)
    return found == wanted


def assert_rows_equal(
    found: DataFrame | Iterable[tuple], wanted: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, counting duplicates and allowing a float tolerance."""
    found, wanted = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows),
            key=_sort_key,
        )
        for rows in (found, wanted)
    )
    for left, right in zip(found, wanted):
        matches = left == right or (
            len(left) == len(right) and all(map(_values_match, left, right))
        )
        assert (
            matches
        ), f"found {left!r}, wanted {right!r} ({len(found)} and {len(wanted)} rows)"
    assert len(found) == len(wanted)


def assert_matches_sql(
    result: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that ``result`` has the same schema and rows as the query's reference SQL."""
    expected = connect_duckdb(data_dir).sql(build_reference_sql(query_name))
    types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert result.dtypes == list(zip(expected.columns, types, strict=True)), (
        result.dtypes,
        types,
    )
    assert_rows_equal(result, expected.fetchall())
