"""Maintain the latest stock position per product and store from streamed inventory snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesmart.functions.dates import date_key
from salesmart.functions.expressions import with_columns
from salesmart.functions.measures import IS_BELOW_REORDER_POINT, IS_STOCKOUT
from salesmart.operators.latest import latest_per_key
from salesmart.quality.cleansing import get_valid_rows
from salesmart.quality.feeds import INVENTORY
from salesmart.sources.merging import bucket_expr, merge_into
from salesmart.sources.tables import LINEAGE_COLUMNS, RECENCY_ORDER, Table
from salesmart.sources.warehouse import Batch, Warehouse
from salesmart.streaming.follow import Inbox, follow

STOCK_POSITIONS = Table(
    "mart",
    "stock_positions",
    "product_id string, store_id string, snapshot_date date, quantity_on_hand int, "
    "quantity_on_order int, reorder_point int, is_stockout boolean, "
    f"is_below_reorder_point boolean, {LINEAGE_COLUMNS}, bucket int",
    partition_by=("bucket",),
    sort_by=("store_id",),
)


def stream_stock(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Incrementally update ``STOCK_POSITIONS``. Ids are not looked up, so no dimensions are needed.

    Invalid rows are skipped; the fact load is responsible for quarantining them.
    """
    return follow(
        warehouse, inbox, INVENTORY.source, "stock_positions", update_stock_positions
    )


def update_stock_positions(batch: Batch, staged: DataFrame) -> None:
    """Upsert raw snapshots. A late-arriving older snapshot never overwrites a newer one."""
    updates_df = with_columns(
        get_valid_rows(INVENTORY, staged).where(f"{date_key('snapshot_date')} > 0"),
        is_stockout=IS_STOCKOUT,
        is_below_reorder_point=IS_BELOW_REORDER_POINT,
        bucket=bucket_expr("store_id"),
    )
    merge_keys = ["product_id", "store_id"]
    order_by = ["snapshot_date", *RECENCY_ORDER]
    merge_into(
        batch,
        STOCK_POSITIONS,
        latest_per_key(updates_df, merge_keys, order_by),
        updates_df,
        merge_keys,
        order_by,
    )
