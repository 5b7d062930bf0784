"""Revenue trend reports. Windows run over aggregates, so the calendar bounds their size."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.facts.star import open_star
from salesmart.functions.dates import CALENDAR_RANGE
from salesmart.functions.expressions import aggregate, listed, with_columns
from salesmart.functions.measures import margin, to_money, percent_change, total


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly net sales, growth over the previous month with data, and a running total."""
    month_window = "(ORDER BY order_year, order_month)"
    return with_columns(
        _load_monthly_revenue(spark, data_dir),
        mom_growth_pct=percent_change(
            "net_sales", f"lag(net_sales) OVER {month_window}"
        ),
        running_net_sales=to_money(f"sum(net_sales) OVER {month_window}"),
    )


def monthly_revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month with the same month of the nearest earlier year to remove seasonality."""
    prior_year_sales = (
        "lag(net_sales) OVER (PARTITION BY order_month ORDER BY order_year)"
    )
    return _with_yoy_growth(
        with_columns(
            _load_monthly_revenue(spark, data_dir),
            prior_year_net_sales=prior_year_sales,
        )
    )


def daily_revenue_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's daily net sales with the prior-year date from the date dimension.

    Both dates share a month and day, provided the 28th to the 31st are grouped together. The
    prior-year value can therefore be looked up in a window of at most 44 daily totals, avoiding a
    self-join that would scan the fact table twice.
    """
    daily_sales = open_star(spark, data_dir).sales_totals(
        ["store_id", "order_date_key", "order_prior_year_date_key", "order_month"],
        CALENDAR_RANGE,
        net_sales="net_sales_amount",
    )
    same_day_window = (
        "OVER (PARTITION BY store_id, order_month, least(order_date_key % 100, 28))"
    )
    sales_by_date = f"map_from_entries(collect_list(struct(order_date_key, net_sales)) {same_day_window})"
    with_prior_year = daily_sales.selectExpr(
        "store_id",
        "order_date_key",
        "order_prior_year_date_key AS prior_year_date_key",
        "net_sales",
        f"{sales_by_date}[order_prior_year_date_key] AS prior_year_net_sales",
    )
    return _with_yoy_growth(with_prior_year)


def margin_trend_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly margin by subcategory and by customer tier and region at purchase time.

    ``margin_change`` is relative to the previous calendar month, and is null if that has no data.
    """
    segment_columns = [
        "customer_loyalty_tier",
        "customer_region",
        "category",
        "subcategory",
    ]
    monthly_sales = open_star(spark, data_dir).sales_totals(
        [*segment_columns, "order_year_month"],
        CALENDAR_RANGE,
        net_sales="net_sales_amount",
        gross_profit="gross_profit_amount",
    )
    month_index = "order_year_month DIV 100 * 12 + order_year_month % 100"
    prior_month_window = (
        f"(PARTITION BY {listed(segment_columns)} ORDER BY {month_index} "
        "RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return with_columns(
        with_columns(
            monthly_sales, gross_margin_pct=margin("gross_profit", "net_sales")
        ),
        margin_change=(
            f"CAST(gross_margin_pct - max(gross_margin_pct) OVER {prior_month_window} AS decimal(18,4))"
        ),
    )


def order_to_ship_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales by order month and ship month (0 if unshipped), with the lag in days."""
    order_lines = open_star(spark, data_dir).sales(
        "order_date_key",
        "order_date",
        "order_year_month",
        "ship_date_key",
        "ship_date",
        "ship_year_month",
        "shipping_priority",
        "net_sales_amount",
    )
    lag_days = "if(order_date_key > 0 AND ship_date_key > 0, datediff(ship_date, order_date), NULL)"
    return aggregate(
        with_columns(
            order_lines, ship_year_month="if(ship_date_key = 0, 0, ship_year_month)"
        ),
        ["order_year_month", "ship_year_month", "shipping_priority"],
        line_count="count(*)",
        net_sales=total("net_sales_amount"),
        avg_lag_days=f"avg({lag_days})",
        max_lag_days=f"max({lag_days})",
    )


def _load_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    month_columns = ["order_year", "order_month", "order_month_name"]
    return open_star(spark, data_dir).sales_totals(
        month_columns, net_sales="net_sales_amount"
    )


def _with_yoy_growth(rows: DataFrame) -> DataFrame:
    return with_columns(
        rows, yoy_growth_pct=percent_change("net_sales", "prior_year_net_sales")
    )
