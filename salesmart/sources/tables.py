"""Table definitions. Every warehouse schema is declared explicitly, never inferred."""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

# Lineage columns identify the source row. The row that sorts last by RECENCY_ORDER is the latest.
LINEAGE_COLUMNS = "loaded_at timestamp_ntz, load_batch_id bigint, source_file string, source_row_num bigint"
RECENCY_ORDER = ("loaded_at", "load_batch_id", "source_file", "source_row_num")

# Audit columns record which batch wrote a warehouse row, and when.
DW_AUDIT_COLUMNS = "dw_batch_id bigint, dw_source_system string, dw_inserted_at timestamp, dw_updated_at timestamp"


def parse_column_types(schema: str) -> dict[str, str]:
    """Parse a flat DDL schema into a mapping of column names to SQL types."""
    return dict(re.findall(r"(\w+) (\w+(?:\(\d+,\d+\))?)", schema))


@dataclass(frozen=True)
class Table:
    """A Parquet table in the staging, warehouse, mart or meta layer.

    Rows without a ``surrogate_key`` are assigned one on write. ``partition_by`` lists the partition
    columns. With ``sort_by``, each partition is also rebalanced into evenly sized files and sorted,
    so that readers can skip row groups. ``is_bulky`` enables stronger compression for tables that
    grow with every source row. Dimensions leave it off, since Spark broadcasts based on file size.
    """

    layer: str
    name: str
    schema: str
    surrogate_key: str | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    is_bulky: bool = False

    @cached_property
    def types(self) -> dict[str, str]:
        """Column names mapped to SQL types, in declared order."""
        return parse_column_types(self.schema)

    def conform(self, rows: DataFrame, *extra_columns: str) -> DataFrame:
        """Cast to the schema, keeping ``extra_columns``. Only the surrogate key may be missing."""
        column_exprs = {name: name for name in self.types}
        if self.surrogate_key and self.surrogate_key not in rows.columns:
            column_exprs[self.surrogate_key] = "NULL"
        return rows.selectExpr(
            *(
                f"CAST({column_exprs[name]} AS {sql_type}) AS {name}"
                for name, sql_type in self.types.items()
            ),
            *extra_columns,
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with this schema that the optimizer can prune from plans."""
        null_columns = (
            f"CAST(NULL AS {sql_type}) AS {name}"
            for name, sql_type in self.types.items()
        )
        return spark.sql(f"SELECT {', '.join(null_columns)} WHERE false")
