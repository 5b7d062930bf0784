"""Stacking DataFrames."""

from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_all(parts: Iterable[DataFrame]) -> DataFrame:
    """Stack rows by column name; a column that a part lacks is null there.

    Halves are stacked pairwise, because every union analyses all that lies below it once more.
    """
    parts = list(parts)
    if len(parts) == 1:
        return parts[0]
    half = len(parts) // 2
    return union_all(parts[:half]).unionByName(
        union_all(parts[half:]), allowMissingColumns=True
    )
