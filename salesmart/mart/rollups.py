"""Two materialized rollups that let the most common reports avoid scanning the sales fact table."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.model import CHANNEL, CUSTOMER, PRODUCT
from salesmart.facts.model import SALES
from salesmart.facts.star import Star, StoredStar, open_star
from salesmart.functions.dates import date_from_key
from salesmart.functions.expressions import aggregate, literal, with_columns
from salesmart.functions.measures import margin, ratio, total
from salesmart.session import run_concurrently
from salesmart.sources.tables import Table
from salesmart.sources.warehouse import Batch

SALES_MONTHLY = Table(
    "mart",
    "mv_sales_monthly",
    "year_month_number int, year_number int, month_number int, month_name string, "
    "category string, channel_name string, channel_group string, order_count bigint, "
    "line_count bigint, total_quantity bigint, gross_sales_amount decimal(16,2), "
    "total_discount_amount decimal(16,2), net_sales_amount decimal(16,2), "
    "total_cost_amount decimal(16,2), gross_profit_amount decimal(16,2), "
    "gross_margin_pct decimal(18,4), refreshed_at timestamp",
)
CUSTOMER_RFM = Table(
    "mart",
    "mv_customer_rfm",
    "customer_id string, customer_name string, loyalty_tier string, region string, "
    "first_order_date date, last_order_date date, recency_days int, order_count bigint, "
    "net_sales_amount decimal(16,2), avg_order_value decimal(14,2), refreshed_at timestamp",
)


def _build_monthly_sales(star: Star) -> DataFrame:
    month_renames = {
        "order_year_month": "year_month_number",
        "order_year": "year_number",
        "order_month": "month_number",
        "order_month_name": "month_name",
    }
    grain = [*month_renames, "category", "channel_name", "channel_group"]
    amount_cols = {
        "gross_sales_amount": "gross_sales_amount",
        "total_discount_amount": "discount_amount",
        "net_sales_amount": "net_sales_amount",
        "total_cost_amount": "total_cost_amount",
        "gross_profit_amount": "gross_profit_amount",
    }
    sales_df = star.sales(*grain, "order_number", "quantity", *amount_cols.values())
    # With a distinct count in the same aggregation, Spark shuffles partial sums for every order.
    # Computing the sums on separate rows lets them pre-aggregate to the grain before the shuffle.
    totals_df = aggregate(
        sales_df.selectExpr("*", "explode(array(false, true)) AS is_summed"),
        grain,
        order_count="count(DISTINCT if(is_summed, NULL, order_number))",
        line_count="count_if(is_summed)",
        total_quantity="sum(if(is_summed, quantity, NULL))",
        **{
            name: total(f"if(is_summed, {source}, NULL)")
            for name, source in amount_cols.items()
        },
    )
    return with_columns(
        totals_df.withColumnsRenamed(month_renames),
        gross_margin_pct=margin("gross_profit_amount", "net_sales_amount"),
    )


def _build_customer_rfm(star: Star) -> DataFrame:
    totals_df = aggregate(
        star.sales("customer_id", "order_number", "order_date_key", "net_sales_amount"),
        ["customer_id"],
        first_key="min(order_date_key)",
        last_key="max(order_date_key)",
        order_count="count(DISTINCT order_number)",
        net_sales_amount=total("net_sales_amount"),
    )
    customer_cols = ["customer_id", "customer_name", "loyalty_tier", "region"]
    current_customers_df = (
        star.members(CUSTOMER).where("is_current").selectExpr(*customer_cols)
    )
    return (
        totals_df.join(current_customers_df, "customer_id")
        .withColumn("as_of_key", star.last_date_key(SALES))
        .selectExpr(
            *customer_cols,
            f"{date_from_key('first_key')} AS first_order_date",
            f"{date_from_key('last_key')} AS last_order_date",
            f"datediff({date_from_key('as_of_key')}, {date_from_key('last_key')}) AS recency_days",
            "order_count",
            "net_sales_amount",
            f"{ratio('net_sales_amount', 'order_count', 'decimal(14,2)')} AS avg_order_value",
        )
    )


ROLLUPS: dict[Table, Callable[[Star], DataFrame]] = {
    SALES_MONTHLY: _build_monthly_sales,
    CUSTOMER_RFM: _build_customer_rfm,
}


def refresh_rollups(batch: Batch) -> None:
    """Rebuild both rollups from the warehouse, setting ``refreshed_at`` to the batch start time."""

    def refresh_table(table: Table) -> None:
        rollup_df = ROLLUPS[table](StoredStar(batch))
        batch.replace(
            table, with_columns(rollup_df, refreshed_at=literal(batch.started_at))
        )

    run_concurrently(batch.spark, (partial(refresh_table, table) for table in ROLLUPS))


def read_rollup(star: Star, table: Table) -> DataFrame:
    """Read the materialized rollup if it is up to date with its sources; otherwise recompute it."""
    if isinstance(star, StoredStar):
        source_tables = (SALES.table, CUSTOMER.table, PRODUCT.table, CHANNEL.table)
        if star.snapshot.last_written(table) >= max(
            map(star.snapshot.last_written, source_tables)
        ):
            return star.snapshot.read(table).drop("refreshed_at")
    return ROLLUPS[table](star)


def sales_monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by month, category and channel. Order counts and margins are non-additive."""
    return read_rollup(open_star(spark, data_dir), SALES_MONTHLY)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary value (RFM) per customer, excluding placeholders.

    Metrics cover all SCD versions of a customer, while attributes come from the current version.
    Recency is measured from the latest loaded order date rather than the system clock, so the
    result is deterministic.
    """
    return read_rollup(open_star(spark, data_dir), CUSTOMER_RFM)
