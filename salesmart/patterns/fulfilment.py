"""Accumulating snapshot fact table: one row per order, updated as its order lines change."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.dates import date_key, month_from_key
from salesmart.functions.expressions import aggregate, listed
from salesmart.operators.combine import union_all
from salesmart.operators.latest import latest_with_totals
from salesmart.operators.skew import skew_join
from salesmart.quality.cleansing import read_clean
from salesmart.quality.feeds import ORDER_LINES
from salesmart.session import materialize
from salesmart.sources.staging import CUTOVER, Staging
from salesmart.sources.tables import LINEAGE_COLUMNS, RECENCY_ORDER, Table
from salesmart.sources.warehouse import Batch, Warehouse

_LOAD_DATES = "first_load_date date, shipped_load_date date, last_load_date date"

# Line-level state is stored too: the order row alone is not enough to apply an amended line.
LINE_PROGRESS = Table(
    "warehouse",
    "order_line_progress",
    "order_number string, order_line_number int, order_date date, shipped_date date, "
    f"order_status string, {_LOAD_DATES}, {LINEAGE_COLUMNS}, order_month_key int",
    partition_by=("order_month_key",),
    sort_by=("order_date",),
)
ORDER_FULFILMENT = Table(
    "warehouse",
    "fact_order_fulfilment",
    "order_number string, line_count bigint, shipped_lines bigint, order_date date, "
    f"first_ship_date date, last_ship_date date, days_to_ship int, {_LOAD_DATES}, "
    "order_status string, order_month_key int",
    partition_by=("order_month_key",),
    sort_by=("order_date",),
)

_MILESTONES = {
    "first_load_date": "min(first_load_date)",
    "shipped_load_date": "min(shipped_load_date)",
    "last_load_date": "max(last_load_date)",
}


def update_fulfilment(batch: Batch, lines_df: DataFrame) -> None:
    """Upsert clean order lines and their orders, rewriting only the affected month partitions.

    Idempotent: reapplying the same lines has no effect.
    """
    progress_df = lines_df.selectExpr(
        "*",
        "load_date AS first_load_date",
        "if(shipped_date IS NULL, NULL, load_date) AS shipped_load_date",
        "load_date AS last_load_date",
        f"{month_from_key(date_key('order_date'))} AS order_month_key",
    )
    progress_df = LINE_PROGRESS.conform(progress_df)
    if not batch.holds(LINE_PROGRESS):
        batch.replace(LINE_PROGRESS, _get_latest_lines(progress_df))
        batch.replace(ORDER_FULFILMENT, _aggregate_orders(batch.written(LINE_PROGRESS)))
        return

    progress_df = materialize(progress_df, "progress")
    incoming_orders_df = progress_df.select("order_number").distinct()

    def filter_by_incoming_orders(df: DataFrame, how: str = "left_semi") -> DataFrame:
        return skew_join(df, incoming_orders_df, ["order_number"], how)

    # Safe to collect: the number of months is bounded by the calendar.
    affected_months_df = (
        filter_by_incoming_orders(batch.read(LINE_PROGRESS))
        .select("order_month_key")
        .distinct()
    )
    months = [month for (month,) in affected_months_df.collect()]

    def upsert_orders(table: Table, updates_df: DataFrame) -> None:
        unchanged_df = filter_by_incoming_orders(batch.read(table, months), "left_anti")
        batch.replace(table, union_all([unchanged_df, updates_df]), months)

    combined_df = union_all(
        [filter_by_incoming_orders(batch.read(LINE_PROGRESS, months)), progress_df]
    )
    upsert_orders(LINE_PROGRESS, _get_latest_lines(combined_df))
    upsert_orders(
        ORDER_FULFILMENT,
        _aggregate_orders(filter_by_incoming_orders(batch.written(LINE_PROGRESS))),
    )


def fact_order_fulfilment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    cutover: date = CUTOVER,
) -> DataFrame:
    """Build the snapshot from the loads before the cutover, then apply the later loads."""
    staging = Staging.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    for staged_loads in (staging.before(cutover), staging.since(cutover)):
        with warehouse.batch(ORDER_FULFILMENT.name) as batch:
            update_fulfilment(batch, read_clean(staged_loads, ORDER_LINES))
    return batch.read(ORDER_FULFILMENT).drop("order_month_key")


def _get_latest_lines(progress_df: DataFrame) -> DataFrame:
    line_key = ["order_number", "order_line_number"]
    return latest_with_totals(progress_df, line_key, RECENCY_ORDER, **_MILESTONES)


def _aggregate_orders(latest_lines_df: DataFrame) -> DataFrame:
    return aggregate(
        latest_lines_df,
        ["order_number"],
        line_count="count(*)",
        shipped_lines="count(shipped_date)",
        order_date="min(order_date)",
        first_ship_date="min(shipped_date)",
        last_ship_date="max(shipped_date)",
        days_to_ship=(
            "if(count(shipped_date) = count(*), datediff(max(shipped_date), min(order_date)), NULL)"
        ),
        order_status=f"max_by(order_status, struct({listed(RECENCY_ORDER)}))",
        order_month_key="min_by(order_month_key, order_date)",
        **_MILESTONES,
    )
