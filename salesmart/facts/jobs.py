"""Jobs that load one fact table and its dimensions, and return the facts with natural keys."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.loading import load_dimensions
from salesmart.facts.loading import load_inventory, load_sales
from salesmart.facts.model import INVENTORY, SALES
from salesmart.facts.restating import restate_facts
from salesmart.facts.star import StoredStar
from salesmart.functions.expressions import aggregate
from salesmart.functions.measures import total
from salesmart.operators.combine import union_all
from salesmart.quality.cleansing import read_clean
from salesmart.sources.staging import CUTOVER, Staging
from salesmart.sources.warehouse import Warehouse

# The sales fact's grain, plus the columns that identify each referenced dimension member.
SALES_IDENTITY_COLUMNS = (
    *SALES.grain,
    "ship_date_key",
    "customer_id",
    "customer_version",
    "product_id",
    "product_version",
    "store_id",
    "promotion_id",
    "channel_id",
    "order_status",
)
SALES_SUMMARY_COLUMNS = (
    *SALES_IDENTITY_COLUMNS,
    "quantity",
    "net_sales_amount",
    "gross_profit_amount",
)
SALES_COLUMNS = (
    *SALES_IDENTITY_COLUMNS,
    "payment_method",
    "shipping_priority",
    "is_gift",
    "quantity",
    "unit_price",
    "unit_cost",
    "discount_amount",
    "tax_amount",
    "gross_sales_amount",
    "total_cost_amount",
    "net_sales_amount",
    "gross_profit_amount",
)
INVENTORY_COLUMNS = (
    "snapshot_date_key",
    "product_id",
    "product_version",
    "store_id",
    "quantity_on_hand",
    "quantity_on_order",
    "reorder_point",
    "inventory_value_amount",
    "is_stockout",
    "clean_rows",
)


def fact_sales_load(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
) -> DataFrame:
    """Load order lines for a range of order dates, resolving dimensions as of the order date.

    Unmatched natural keys map to the Unknown member, so no revenue is lost.
    """
    staging = Staging.in_folder(spark, data_dir)
    with Warehouse(spark, warehouse_dir).batch(SALES.table.name) as batch:
        load_dimensions(batch, staging)
        restate_facts(batch)
        load_sales(batch, read_clean(staging, SALES.feed), first_day, last_day)
    return StoredStar(batch).sales(*SALES_COLUMNS)


def fact_inventory_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load daily inventory snapshots, resolving the product version as of the snapshot date."""
    staging = Staging.in_folder(spark, data_dir)
    with Warehouse(spark, warehouse_dir).batch(INVENTORY.table.name) as batch:
        load_dimensions(batch, staging, [role.dimension for role in INVENTORY.roles])
        restate_facts(batch)
        load_inventory(batch, read_clean(staging, INVENTORY.feed))
    return StoredStar(batch).inventory(*INVENTORY_COLUMNS)


def fact_sales_year_backfill(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 6, 30),
) -> DataFrame:
    """Backfill a range of order dates from all loads and report the effect per year partition.

    Files for months outside the range are not modified. A warehouse with no sales table is first
    seeded with the order lines that arrived before the cutover.
    """
    staging = Staging.in_folder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.snapshot().holds(SALES.table):
        with warehouse.batch(SALES.table.name) as batch:
            load_dimensions(batch, staging)
            load_sales(batch, read_clean(staging.before(CUTOVER), SALES.feed))
    with warehouse.batch("sales_backfill") as batch:
        load_sales(batch, read_clean(staging, SALES.feed), first_day, last_day)
    before_after_df = union_all(
        snapshot.read(SALES.table).selectExpr(
            "year_partition AS partition_name",
            "dw_batch_id",
            "net_sales_amount",
            f"{snapshot is batch} AS is_after",
        )
        for snapshot in (batch.before, batch)
    )
    return aggregate(
        before_after_df,
        ["partition_name"],
        rows_before="count_if(NOT is_after)",
        rows_upserted=f"count_if(dw_batch_id = {batch.batch_id})",
        rows_after="count_if(is_after)",
        net_sales_before=total("if(is_after, NULL, net_sales_amount)"),
        net_sales_after=total("if(is_after, net_sales_amount, NULL)"),
    )
