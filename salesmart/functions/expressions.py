"""Helpers for building Spark SQL expressions as strings.

A SQL string needs one JVM call per expression, whereas ``Column`` objects need several calls per
operator. On wide plans such as a star join, this saves seconds of planning time.
"""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Value = str | bool | int | date | datetime | None


def literal(value: Value) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"{'TIMESTAMP_LTZ' if value.tzinfo else 'TIMESTAMP_NTZ'}'{value.isoformat()}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return str(value)


def listed(expressions: Iterable[str]) -> str:
    """Join expressions into a comma-separated list."""
    return ", ".join(expressions)


def to_select_list(expressions: Mapping[str, str]) -> list[str]:
    """Build an aliased select list from a mapping of column names to SQL expressions."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def aggregate(rows: DataFrame, by: Iterable[str], /, **expressions: str) -> DataFrame:
    """Group by the given columns and compute named SQL aggregates."""
    return rows.groupBy(*by).agg(*map(F.expr, to_select_list(expressions)))
