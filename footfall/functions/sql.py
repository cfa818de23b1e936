"""Helpers for using SQL expression strings with the DataFrame API."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select``, ``groupBy`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def string_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaping any special characters."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def string_literals(texts: Iterable[str]) -> str:
    """Build a comma-separated list of string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(string_literal(text) for text in texts)


def named_struct(**fields: str) -> str:
    """Build a struct expression with one field per keyword argument, in the order given."""
    struct_args = ", ".join(
        f"{string_literal(name)}, {value}" for name, value in fields.items()
    )
    return f"named_struct({struct_args})"


def evaluate_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add columns for expensive expressions, evaluating each only once per row.

    Catalyst inlines a plain projection into every downstream filter that references it. It does
    not inline through generators, so a single-row generator acts as an optimization barrier.
    For a struct, use :func:`expand_struct_once`.
    """
    return df.selectExpr("*", f"inline(array({named_struct(**expressions)}))")


def expand_struct_once(df: DataFrame, struct: str, prefix: str = "") -> DataFrame:
    """Expand an expensive struct expression into columns, evaluating it only once per row.

    The struct is not kept, as Spark 4.1 can lose struct fields across multiple generators.
    """
    fields = df.selectExpr(f"inline(array({struct}))").columns
    aliases = ", ".join(f"`{prefix}{field}`" for field in fields)
    return df.selectExpr("*", f"inline(array({struct})) AS ({aliases})")
