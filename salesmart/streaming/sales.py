"""Stream raw order lines into the sales fact and into running totals by channel and day."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesmart.dimensions.lookup import Lookup, join_dimensions
from salesmart.dimensions.model import CHANNEL
from salesmart.facts.loading import load_sales, with_date_keys_and_partitions
from salesmart.facts.model import SALES
from salesmart.functions.expressions import aggregate
from salesmart.functions.measures import NET_SALES, total
from salesmart.operators.combine import union_all
from salesmart.operators.latest import latest_per_key
from salesmart.quality.cleansing import clean_rows, get_rejected_rows
from salesmart.quality.feeds import ORDER_LINES
from salesmart.quality.quarantine import quarantine
from salesmart.session import run_concurrently
from salesmart.sources.merging import merge_into
from salesmart.sources.tables import LINEAGE_COLUMNS, RECENCY_ORDER, Table
from salesmart.sources.warehouse import Batch, Warehouse
from salesmart.streaming.follow import Inbox, follow

# Stores the latest version of each line, so an amended line can be removed from its previous total.
CHANNEL_LATEST_LINES = Table(
    "mart",
    "channel_standing_lines",
    "order_number string, order_line_number int, order_date_key int, channel_id string, "
    "quantity int, unit_price decimal(12,2), discount_amount decimal(12,2), "
    f"{LINEAGE_COLUMNS}, order_period_key int",
    partition_by=("order_period_key",),
    sort_by=("order_date_key",),
)
CHANNEL_DAILY_REVENUE = Table(
    "mart",
    "channel_daily_revenue",
    "channel_id string, order_date_key int, line_count bigint, units_sold bigint, "
    "revenue decimal(16,2)",
)


def stream_sales_fact(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Upsert incoming order lines into the sales fact, looking up keys in the stored dimensions."""

    def apply_micro_batch(batch: Batch, df: DataFrame) -> None:
        run_concurrently(
            batch.spark,
            [
                partial(load_sales, batch, clean_rows(ORDER_LINES, df)),
                partial(quarantine, batch, get_rejected_rows(ORDER_LINES, df)),
            ],
        )

    return follow(warehouse, inbox, ORDER_LINES.source, "sales_fact", apply_micro_batch)


def stream_channel_revenue(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Incrementally update ``CHANNEL_DAILY_REVENUE``. Only the channel dimension is required.

    Invalid lines are skipped; the fact load is responsible for quarantining them.
    """
    return follow(
        warehouse, inbox, ORDER_LINES.source, "channel_revenue", update_channel_revenue
    )


def update_channel_revenue(batch: Batch, staged: DataFrame) -> None:
    """Upsert raw order lines and recompute the totals for the affected periods only."""
    updates_df = with_date_keys_and_partitions(
        batch, SALES, clean_rows(ORDER_LINES, staged)
    )
    merge_into(
        batch,
        CHANNEL_LATEST_LINES,
        latest_per_key(updates_df, SALES.grain, RECENCY_ORDER),
        updates_df,
        SALES.grain,
    )

    channels_df = CHANNEL.real_members(batch)
    channel_lookup = Lookup(CHANNEL, channels_df, {"channel_id": "channel_id"})
    totals_df = aggregate(
        join_dimensions(batch.written(CHANNEL_LATEST_LINES), [channel_lookup]),
        ["channel_id", "order_date_key"],
        line_count="count(*)",
        units_sold="sum(quantity)",
        revenue=total(NET_SALES),
    )
    affected_days_df = (
        batch.written(CHANNEL_LATEST_LINES).select("order_date_key").distinct()
    )
    unchanged_df = batch.read(CHANNEL_DAILY_REVENUE).join(
        affected_days_df, "order_date_key", "left_anti"
    )
    batch.replace(CHANNEL_DAILY_REVENUE, union_all([unchanged_df, totals_df]))
