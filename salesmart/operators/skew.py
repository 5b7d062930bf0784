"""Skew-tolerant joins, where a single key may account for any fraction of the rows.

Three mechanisms keep a hot key from overloading one task. Spark broadcasts the other side if it is
small enough. Known hot keys are salted. Adaptive query execution (AQE) splits any partition that
is still skewed.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salesmart.functions.expressions import listed

# Every key with this fraction of the rows is detected as hot; at most 1 / threshold keys are.
HOT_KEY_THRESHOLD = 0.01
SALTS_PER_PARTITION = 4
MAX_SALTS = 2_000


@dataclass(frozen=True)
class Salting:
    """Salting configuration: the hot key hashes and the columns used to derive the salt."""

    hot_hashes: Sequence[int]
    spread_by: Sequence[str]


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))
        <= threshold
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[Sequence[str]]) -> list[list[int]]:
    """Return the hashes of each key's hot values, using a single scan and bounded memory."""
    if not keys:
        return []
    hashes_df = rows.selectExpr(
        *(f"xxhash64({listed(key)}) AS key_{i}" for i, key in enumerate(keys))
    )
    return list(hashes_df.freqItems(hashes_df.columns, HOT_KEY_THRESHOLD).first())


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    other_key: Sequence[str],
    how: str,
    condition: str = "true",
    salting: Salting | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, optionally salting hot keys.

    ``other`` must have few rows per key and share no column names with ``rows``.

    AQE can split a partition only when both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning, which is not the case when ``other`` was just
    grouped by the same key. Adding the key's hash to the join keys forces dedicated shuffles.
    The salt is mixed into that hash, and only the hot rows of ``other`` are replicated per salt.
    """
    key_hash = f"xxhash64({listed(key)})"
    other_hash = f"xxhash64({listed(other_key)})"
    if salting and salting.hot_hashes:
        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_salts = min(SALTS_PER_PARTITION * num_partitions, MAX_SALTS)
        salt_col = _salt_column(other_key)
        in_hot_hashes = f"IN ({listed(f'{value}L' for value in salting.hot_hashes)})"
        salt_values = (
            f"sequence(0, if({other_hash} {in_hot_hashes}, {num_salts - 1}, 0))"
        )
        other = other.selectExpr("*", f"explode({salt_values}) AS {salt_col}")
        salt_expr = f"pmod(xxhash64({listed(salting.spread_by)}), {num_salts})"
        key_hash = f"{key_hash} ^ if({key_hash} {in_hot_hashes}, {salt_expr}, 0)"
        other_hash = f"{other_hash} ^ {salt_col}"
    key_pairs = zip([key_hash, *key], [other_hash, *other_key])
    key_conditions = (f"({left}) = ({right})" for left, right in key_pairs)
    return rows.join(
        other, expr(" AND ".join([*key_conditions, f"({condition})"])), how
    )


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str,
    condition: str = "true",
    spread_by: Sequence[str] = (),
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Run ``salted_join`` on join keys that have the same names on both sides.

    Pass ``spread_by`` when ``rows`` is cheap to rescan: its hot keys are then salted unless
    ``other`` can be broadcast. If given, ``key_source`` is scanned for hot keys instead, and
    should be a cheaper DataFrame with the same keys.
    """
    salting = None
    if spread_by and not fits_broadcast(other):
        salting = Salting(
            *find_hot_keys(rows if key_source is None else key_source, [key]), spread_by
        )
    other_key = [f"_other_{column}" for column in key]
    renamed_df = other.withColumnsRenamed(dict(zip(key, other_key)))
    joined_df = salted_join(rows, renamed_df, key, other_key, how, condition, salting)
    return joined_df.drop(*other_key, _salt_column(other_key))


def _salt_column(other_key: Sequence[str]) -> str:
    return f"{other_key[0]}_salt"
