"""Revenue reports by store, channel and region."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from salesmart.facts.star import open_star
from salesmart.functions.expressions import aggregate
from salesmart.functions.measures import TOTAL_TYPE, percent_change, ratio, total
from salesmart.mart.rollups import sales_monthly_rollup


def store_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by net sales and compare each with the average of all stores with sales.

    The unpartitioned window holds only one row per store. To avoid rounding the average, each
    store's sales are multiplied by the store count and compared with the company total.
    """
    store_cols = ["store_id", "store_name", "store_type", "store_region"]
    totals_df = open_star(spark, data_dir).sales_totals(
        store_cols, net_sales="net_sales_amount"
    )
    company_total_expr = "sum(net_sales) OVER ()"
    store_count_expr = "count(*) OVER ()"
    return totals_df.selectExpr(
        "rank() OVER (ORDER BY net_sales DESC) AS store_rank",
        "*",
        f"{ratio(company_total_expr, store_count_expr, TOTAL_TYPE)} AS company_avg_net_sales",
        f"{percent_change(f'net_sales * {store_count_expr}', company_total_expr)} AS pct_vs_company_avg",
    )


def store_period_revenue(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 12, 31),
) -> DataFrame:
    """Return net sales by store over a range of order dates."""
    star = open_star(spark, data_dir)
    return star.sales_totals(
        ["store_id"], (first_day, last_day), revenue="net_sales_amount"
    )


def channel_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 6, 30),
) -> DataFrame:
    """Return net sales by channel and day over a range of order dates."""
    return open_star(spark, data_dir).sales_totals(
        ["channel_id", "order_date_key"],
        (first_day, last_day),
        revenue="net_sales_amount",
    )


def channel_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headline net sales and gross profit by month and channel, from the monthly rollup."""
    return aggregate(
        sales_monthly_rollup(spark, data_dir),
        ["year_month_number", "channel_name", "channel_group"],
        net_sales=total("net_sales_amount"),
        gross_profit=total("gross_profit_amount"),
    )


def region_quarter_revenue(
    spark: SparkSession, data_dir: str, year: int = 2024, quarter: int = 1
) -> DataFrame:
    """Return a quarter's net sales by the customer's region as of the order date."""
    first_day = date(year, 3 * quarter - 2, 1)
    last_day = date(year + quarter // 4, 3 * quarter % 12 + 1, 1) - timedelta(days=1)
    star = open_star(spark, data_dir)
    return star.sales_totals(
        ["customer_region"], (first_day, last_day), revenue="net_sales_amount"
    )
