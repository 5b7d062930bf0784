"""Deduplicate to the latest row per key, reducing before the shuffle to avoid skew on hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from salesmart.functions.expressions import aggregate, listed


def order_by_desc(order: Sequence[str]) -> str:
    """Build an ORDER BY list that sorts every column in descending order."""
    return listed(f"{column} DESC" for column in order)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ranked by the ``order`` columns.

    Spark plans this pattern as a window group limit both before and after the shuffle.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {listed(key)} ORDER BY {order_by_desc(order)})"
    return (
        rows.selectExpr("*", f"{row_number_expr} AS _age")
        .where("_age = 1")
        .drop("_age")
    )


def latest_with_totals(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Return the latest row for each key, plus named aggregates over all rows of that key."""
    value_cols = [
        column
        for column in rows.columns
        if column not in key and column not in agg_exprs
    ]
    latest_expr = f"max_by(struct({listed(value_cols)}), struct({listed(order)}))"
    return aggregate(rows, key, _latest=latest_expr, **agg_exprs).selectExpr(
        *key, "_latest.*", *agg_exprs
    )
