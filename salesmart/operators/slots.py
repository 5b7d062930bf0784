"""Partition rows into range buckets of bounded size, so several steps can share one shuffle."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from salesmart.functions.expressions import aggregate, listed

RANGE_BUCKET_COLUMN = "_slot"

# This many wide rows can be sorted in memory. Larger inputs get more buckets, not larger ones.
ROWS_PER_SLOT = 250_000


class RangeBuckets:
    """Evenly sized range buckets for ``rows``, which should be cheap to scan, or any subset of it.

    Each bucket covers consecutive values of ``group``, a low-cardinality integer column such as a
    date key. A group that spans several buckets is split across them by the hash of ``spread_by``.
    """

    def __init__(self, rows: DataFrame, group: str, spread_by: Sequence[str]) -> None:
        spark = rows.sparkSession
        sizes = dict(
            sorted(aggregate(rows, [group], size="count(*)").dropna().collect())
        ) or {0: 1}
        *offsets, total_rows = accumulate(sizes.values(), initial=0)
        self.count = max(
            -(-total_rows // ROWS_PER_SLOT), spark.sparkContext.defaultParallelism
        )
        ranges = listed(
            f"({value}, {offset}L, {sizes[value]}L)"
            for value, offset in zip(sizes, offsets)
        )
        self._group = group
        self._ranges = spark.sql(f"VALUES {ranges} AS ranges({group}, _start, _size)")
        position = f"_start + pmod(xxhash64({listed(spread_by)}), _size)"
        self._slot = f"CAST(coalesce({position}, 0) * {self.count} DIV {total_rows} AS int) AS {RANGE_BUCKET_COLUMN}"
        self.rows = self.assign(rows)

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add each row's bucket ID as ``RANGE_BUCKET_COLUMN``."""
        joined_df = rows.join(broadcast(self._ranges), self._group, "left")
        return joined_df.selectExpr(*rows.columns, self._slot)

    def are_overfull(self) -> bool:
        """Return whether skew in the bucketing columns makes any bucket too large for one task."""
        bucket_sizes_df = aggregate(self.rows, [RANGE_BUCKET_COLUMN], size="count(*)")
        return not bucket_sizes_df.where(f"size > {2 * ROWS_PER_SLOT}").isEmpty()

    def gather(self, bucketed_df: DataFrame) -> DataFrame:
        """Repartition into one partition per bucket.

        A window with ``RANGE_BUCKET_COLUMN`` among its partition keys then needs no shuffle.
        """
        return bucketed_df.repartitionById(self.count, col(RANGE_BUCKET_COLUMN))
