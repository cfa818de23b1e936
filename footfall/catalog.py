"""Look up built-in queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

import footfall.queries

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files("footfall.queries") / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the :mod:`footfall.queries` modules, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(
        footfall.queries.__path__, "footfall.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module_info.name and not name.startswith("_"):
                queries[name] = function
    return dict(sorted(queries.items()))


def get_doc_summary(function: Callable) -> str:
    """Return the first line of a query's or job's docstring."""
    return inspect.getdoc(function).splitlines()[0].replace("``", "'")


def has_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def build_reference_sql(name: str) -> str:
    """Build a query's reference SQL as one DuckDB statement over views named after the tables.

    The SQL is written to be easy to verify, not to scale. A file's ``-- uses: a, b`` line declares
    dependencies on other queries or on files in ``shared``, which are included as CTEs. ``a = c``
    substitutes the result of ``c`` for ``a`` throughout the statement.
    """
    ctes: dict[str, str] = {}

    def add_cte(spec: str) -> None:
        table, _, replacement = spec.partition(" = ")
        if table in ctes:
            return
        if replacement:
            ctes[table] = build_reference_sql(replacement)
            return
        sql = _read_sql_file(table)
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes[table] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _read_sql_file(name: str) -> str:
    folder = _SQL_DIR if has_sql(name) else _SQL_DIR / "shared"
    return (folder / f"{name}.sql").read_text(encoding="utf-8")
