"""Helpers for writing expressions as Spark SQL text.

A projection written as SQL text is parsed by Spark in one call, while an
equivalent tree of Python ``Column`` objects costs one round trip to the JVM per
node.  The cleaning expressions are large, so they are built as text and
turned into a ``Column`` with :func:`col` or used directly in ``selectExpr``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def lit(value: str) -> str:
    """A Spark SQL string literal for ``value`` (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def name(column: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + column.replace("`", "``") + "`"


def col(sql: str) -> Column:
    return F.expr(sql)


def as_(sql: str, alias: str) -> str:
    return f"{sql} AS {name(alias)}"
