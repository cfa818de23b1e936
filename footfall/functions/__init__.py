"""Scalar SQL expression builders.

These take and return Spark SQL expression strings for use with ``where``, ``selectExpr`` and
:func:`footfall.functions.sql.columns`. All of the expressions are evaluated in the JVM.
"""
