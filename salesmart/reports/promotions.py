"""Reports on the effect of promotions on volume, price and margin."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.model import PROMOTION
from salesmart.facts.star import open_star
from salesmart.functions.dates import CALENDAR_RANGE, calendar_days, date_key
from salesmart.functions.expressions import aggregate, with_columns
from salesmart.functions.measures import margin, to_money, ratio, total


def promoted_vs_unpromoted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume, price and margin across promoted, unpromoted and unknown-promotion lines."""
    promotion_totals_df = open_star(spark, data_dir).sales_totals(
        ["promotion_id"],
        lines="*",
        units="quantity",
        net_sales="net_sales_amount",
        profit="gross_profit_amount",
    )
    flag_expr = (
        "CASE promotion_id WHEN 'N/A' THEN 'No Promotion' "
        "WHEN 'UNKNOWN' THEN 'Unknown Promotion' ELSE 'Promoted' END"
    )
    return aggregate(
        with_columns(promotion_totals_df, promotion_flag=flag_expr),
        ["promotion_flag"],
        line_count="sum(lines)",
        units_sold="sum(units)",
        avg_selling_price_per_unit=ratio(
            "sum(net_sales)", "sum(units)", "decimal(18,2)"
        ),
        gross_margin_pct=margin("sum(profit)", "sum(net_sales)"),
    )


def promotion_window_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales, running total and cumulative share for every day of each promotion."""
    star = open_star(spark, data_dir)
    promotion_days_df = (
        star.members(PROMOTION)
        .selectExpr(
            "promotion_id",
            "start_date",
            f"explode({calendar_days('start_date', 'end_date')}) AS order_date",
        )
        .selectExpr("*", f"{date_key('order_date')} AS order_date_key")
    )
    join_keys = ["promotion_id", "order_date_key"]
    daily_sales_df = star.sales_totals(join_keys, lines="*", sales="net_sales_amount")
    net_sales_expr = to_money("coalesce(sales, 0)")
    running_total_expr = (
        f"sum({net_sales_expr}) OVER (PARTITION BY promotion_id ORDER BY order_date)"
    )
    promotion_total_expr = f"sum({net_sales_expr}) OVER (PARTITION BY promotion_id)"
    return promotion_days_df.join(daily_sales_df, join_keys, "left").selectExpr(
        "promotion_id",
        "order_date",
        "datediff(order_date, start_date) + 1 AS day_number",
        "coalesce(lines, 0) AS line_count",
        f"{net_sales_expr} AS net_sales",
        f"{to_money(running_total_expr)} AS running_net_sales",
        f"try_divide(CAST({running_total_expr} AS double), CAST({promotion_total_expr} AS double)) AS running_share",
    )


def promotion_window_compliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines before, during and after each promotion window, and sum discounts outside it.

    Lines with an unknown order date and promotions with no lines are excluded.
    """
    star = open_star(spark, data_dir)
    daily_sales_df = star.sales_totals(
        ["promotion_id", "order_date"],
        CALENDAR_RANGE,
        lines="*",
        discount="discount_amount",
    )
    return aggregate(
        daily_sales_df.join(star.members(PROMOTION), "promotion_id"),
        ["promotion_id", "start_date", "end_date"],
        lines_before="sum(if(order_date < start_date, lines, 0))",
        lines_during="sum(if(order_date BETWEEN start_date AND end_date, lines, 0))",
        lines_after="sum(if(order_date > end_date, lines, 0))",
        discount_outside=total(
            "if(order_date BETWEEN start_date AND end_date, 0, discount)"
        ),
    )
