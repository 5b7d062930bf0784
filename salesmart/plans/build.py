"""From staging all the way to the mart and its reports."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.model import DIMENSIONS
from salesmart.facts.model import FACTS
from salesmart.facts.star import StoredStar
from salesmart.functions.expressions import literal
from salesmart.functions.measures import total
from salesmart.mart.rollups import ROLLUPS, refresh_rollups
from salesmart.mart.views import VIEWS, publish_view
from salesmart.operators.combine import union_all
from salesmart.plans.loads import load_history, load_increment
from salesmart.quality.quarantine import REJECTED_RECORD
from salesmart.reports import (
    customers,
    drill_across,
    outlets,
    products,
    promotions,
    stock,
    trends,
)
from salesmart.session import run_concurrently
from salesmart.sources.staging import CUTOVER, Staging
from salesmart.sources.warehouse import Snapshot, Warehouse, register_refreshing_view

STANDARD_REPORTS = (
    trends.monthly_revenue_growth,
    trends.monthly_revenue_yoy,
    products.top_products,
    products.category_best_sellers,
    products.category_subtotals,
    outlets.store_ranking,
    outlets.channel_monthly_revenue,
    customers.customer_value_quartiles,
    customers.tier_revenue_as_was_as_is,
    promotions.promoted_vs_unpromoted,
    stock.stock_alerts,
    stock.stockout_frequency,
    drill_across.drill_across_monthly,
)


def refresh_mart(warehouse: Warehouse) -> DataFrame:
    """Rebuild both rollups in a batch of their own; return their stored size, totals and time."""
    with warehouse.batch("mart_refresh") as batch:
        refresh_rollups(batch)
    return union_all(
        batch.read(table).selectExpr(
            f"'{table.name}' AS mv_name",
            "count(*) AS row_count",
            "coalesce(sum(order_count), 0) AS order_count",
            f"{total('net_sales_amount')} AS net_sales_amount",
            f"coalesce(max(refreshed_at), {literal(batch.started_at)}) AS refreshed_at",
        )
        for table in ROLLUPS
    )


def publish_mart(stored: Snapshot) -> dict[str, DataFrame]:
    """Make the six views and two rollups available to ``spark.sql``, and return them by name.

    The names move on to each later batch that this application publishes.
    """
    views = {name: publish_view(StoredStar(stored), name) for name in VIEWS}
    for table in ROLLUPS:
        views[table.name] = register_refreshing_view(
            stored, table.name, partial(Snapshot.read, table=table)
        )
    return views


def attach_mart(spark: SparkSession, warehouse_dir: str) -> dict[str, DataFrame]:
    """``publish_mart`` in any session, over the last batch of a stored warehouse."""
    return publish_mart(Warehouse(spark, warehouse_dir).snapshot())


def write_reports(warehouse: Warehouse) -> str:
    """Write the standard reports for the last published batch, and return their folder."""
    folder = f"{warehouse.root.path}/reports/{warehouse.snapshot().batch_id:06d}"

    def write(report: Callable[[SparkSession, str], DataFrame]) -> None:
        report(warehouse.spark, warehouse.root.path).write.parquet(
            f"{folder}/{report.__name__}"
        )

    run_concurrently(
        warehouse.spark, (partial(write, report) for report in STANDARD_REPORTS)
    )
    return folder


def warehouse_full_build(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all of staging, refresh and publish the mart, and write the standard reports.

    A stage that fails stops those after it. Returns the row count of every published object.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_increment(warehouse, Staging.in_folder(spark, data_dir))
    refresh_mart(warehouse)
    stored = warehouse.snapshot()
    layers = {
        "warehouse": {
            each.table.name: stored.read(each.table) for each in (*DIMENSIONS, *FACTS)
        },
        "mart": publish_mart(stored),
        "meta": {REJECTED_RECORD.name: stored.read(REJECTED_RECORD)},
    }
    write_reports(warehouse)
    return union_all(
        rows.selectExpr(
            f"'{layer}' AS layer", f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for layer, objects in layers.items()
        for name, rows in objects.items()
    )


def mart_refresh(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER
) -> DataFrame:
    """In a scratch warehouse, refresh the mart after the historical load and after the next one.

    Shows how the rollups move with a load; ``refresh_mart`` is the step to schedule.
    """
    staging = Staging.in_folder(spark, data_dir)
    warehouse = Warehouse(spark)
    refreshes = []
    loads = (partial(load_history, cutover=cutover), load_increment)
    for number, load in enumerate(loads, start=1):
        load(warehouse, staging)
        refreshes.append(
            refresh_mart(warehouse).selectExpr(f"{number} AS refresh_number", "*")
        )
    return union_all(refreshes)


def mart_live_views(
    spark: SparkSession, data_dir: str, cutover: date = CUTOVER
) -> DataFrame:
    """In a scratch warehouse, show what the six named views hold at three stages.

    These are: after the historical load, after the next load, and in a session that attaches then.
    """
    staging = Staging.in_folder(spark, data_dir)
    warehouse = Warehouse(spark)
    publish_mart(load_history(warehouse, staging, cutover))
    stages = [_compute_view_totals(spark)]
    load_increment(warehouse, staging)
    stages.append(_compute_view_totals(spark))
    newcomer = spark.newSession()
    attach_mart(newcomer, warehouse.root.path)
    stages.append(_compute_view_totals(newcomer))
    return union_all(
        rows.selectExpr(f"{n} AS stage", "*") for n, rows in enumerate(stages, 1)
    )


def _compute_view_totals(session: SparkSession) -> DataFrame:
    amounts = {
        "vw_sales_detail": total("net_sales_amount"),
        "vw_inventory_detail": total("inventory_value_amount"),
        "vw_product_current": total("list_price"),
    }
    return session.sql(
        " UNION ALL ".join(
            f"SELECT '{name}' AS view_name, count(*) AS row_count, "
            f"{amounts.get(name, 'NULL')} AS amount FROM {name}"
            for name in VIEWS
        )
    )
