"""Fact table layout: period partitioning and the cutoff between live and archived sales."""

from pyspark.sql import DataFrame

from salesmart.facts.model import ARCHIVED_SALES, SALES, Fact
from salesmart.functions.dates import month_from_key
from salesmart.functions.expressions import with_columns
from salesmart.sources.warehouse import Snapshot

# Warehouse properties: daily instead of monthly partitions, and the first unarchived order year.
PARTITION_BY_DAY_PROPERTY = "facts.by_day"
FIRST_LIVE_YEAR_PROPERTY = "fact_sales.first_live_year"

# Period key for facts dated outside the calendar.
UNKNOWN_PERIOD = 19000100

# The first year partition also holds all earlier and unknown dates; p_max holds all later ones.
FIRST_PARTITION_YEAR = 2022
LAST_PARTITION_YEAR = 2026


def with_partition_columns(
    snapshot: Snapshot, fact: Fact, rows: DataFrame
) -> DataFrame:
    """Add a fact's partition columns. The period, the unit of overwrite, is yyyyMMdd or yyyyMM00."""
    day_key = fact.day.key
    month_key = month_from_key(fact.day.key)
    year = f"greatest({day_key} DIV 10000, {FIRST_PARTITION_YEAR})"
    by_day = snapshot.marks.get(PARTITION_BY_DAY_PROPERTY, False)
    partition_exprs = {
        "year_partition": f"if({year} > {LAST_PARTITION_YEAR}, 'p_max', concat('p_', {year}))",
        fact.month_key: month_key,
        fact.period_key: f"if({by_day} AND {day_key} > 0, {day_key}, {month_key} * 100)",
    }
    return with_columns(
        rows, **{name: partition_exprs[name] for name in fact.table.partition_by}
    )


def has_period_partitions(snapshot: Snapshot) -> bool:
    """Return whether any table has period partitions, after which the granularity cannot change."""
    return any(
        "_period_key=" in paths[0] for paths in snapshot.folders.values() if paths
    )


def split_live_and_archived(
    snapshot: Snapshot, lines: DataFrame
) -> dict[Fact, DataFrame]:
    """Split order lines by target sales table. Lines with an unknown order date stay live."""
    if not (first_live_year := snapshot.marks.get(FIRST_LIVE_YEAR_PROPERTY)):
        return {SALES: lines}
    is_archived = f"order_date_key BETWEEN 1 AND {first_live_year * 10000}"
    return {
        SALES: lines.where(f"NOT {is_archived}"),
        ARCHIVED_SALES: lines.where(is_archived),
    }
