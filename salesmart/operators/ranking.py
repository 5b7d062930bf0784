"""Global ranking of a large table without moving it into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, row_number, spark_partition_id

from salesmart.functions.expressions import aggregate
from salesmart.session import materialize


def add_global_row_number(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Add a 1-based ``position`` and the ``row_total``. ``order`` must have no ties.

    Rows are range-partitioned, numbered within each partition, and offset by the row count of the
    preceding partitions. Range boundaries are sampled and may differ between evaluations, so the
    partitioned data is materialized before it is read twice.
    """
    partitioned_df = rows.repartitionByRange(*order).withColumn(
        "_range", spark_partition_id()
    )
    ranges_df = materialize(partitioned_df, "ranges")
    offsets_df = aggregate(ranges_df, ["_range"], size="count(*)").selectExpr(
        "_range",
        "sum(size) OVER (ORDER BY _range) - size AS _offset",
        "sum(size) OVER () AS row_total",
    )
    local_row_number = row_number().over(Window.partitionBy("_range").orderBy(*order))
    # Safe to broadcast: one offset per shuffle partition.
    with_offsets_df = ranges_df.join(broadcast(offsets_df), "_range")
    return with_offsets_df.withColumn(
        "position", col("_offset") + local_row_number
    ).drop("_range", "_offset")


def ntile_expr(position: str, row_total: str, num_tiles: int) -> str:
    """Build NTILE from a row number. Tile sizes differ by at most one, with larger tiles first."""
    tile_size = f"({row_total} DIV {num_tiles})"
    remainder = f"({row_total} % {num_tiles})"
    is_in_large_tile = f"{position} <= {remainder} * ({tile_size} + 1)"
    large_tile_index = f"({position} - 1) DIV ({tile_size} + 1)"
    small_tile_index = f"({position} - 1 - {remainder}) DIV {tile_size}"
    return f"CAST(if({is_in_large_tile}, {large_tile_index}, {small_tile_index}) + 1 AS int)"
