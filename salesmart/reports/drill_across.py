"""Drill-across reports that combine the sales and inventory facts on conformed dimensions."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.facts.star import open_star
from salesmart.functions.expressions import aggregate
from salesmart.functions.measures import average_stock, ratio, total


def drill_across_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales lines to inventory on product, store and day; aggregate by category and month.

    A snapshot row counts once per sales line and is excluded if it has none, so the stock metrics
    are biased towards high-volume days; use ``drill_across_monthly`` for unweighted ones. Lines
    are pre-aggregated to the inventory grain, which makes the join one-to-one.
    """
    star = open_star(spark, data_dir)
    product_store_keys = ["product_id", "product_version", "store_id"]
    group_cols = ["category", "order_year_month"]
    sales_df = star.sales_totals(
        [*product_store_keys, "order_date_key", *group_cols],
        lines="*",
        net_sales="net_sales_amount",
    )
    inventory_df = star.inventory(
        *product_store_keys, "snapshot_date_key", "quantity_on_hand", "is_stockout"
    )
    inventory_df = inventory_df.withColumnRenamed("snapshot_date_key", "order_date_key")
    matched_lines_expr = "sum(if(quantity_on_hand IS NULL, 0, lines))"
    return aggregate(
        sales_df.join(inventory_df, [*product_store_keys, "order_date_key"], "left"),
        group_cols,
        net_sales=total("net_sales"),
        matched_lines=matched_lines_expr,
        avg_stock=ratio(
            "sum(quantity_on_hand * lines)", matched_lines_expr, "decimal(12,1)"
        ),
        stockout_days="sum(CAST(is_stockout AS int) * lines)",
    )


def drill_across_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and stock by category and month, aggregated separately to avoid join fan-out."""
    star = open_star(spark, data_dir)
    sales_df = star.sales_totals(
        ["category", "order_year_month"], net_sales="net_sales_amount"
    )
    inventory_df = aggregate(
        star.inventory(
            "category", "snapshot_year_month", "quantity_on_hand", "is_stockout"
        ),
        ["category", "snapshot_year_month"],
        avg_stock=average_stock("quantity_on_hand"),
        stockout_days="count_if(is_stockout)",
    )
    return sales_df.withColumnRenamed("order_year_month", "year_month").join(
        inventory_df.withColumnRenamed("snapshot_year_month", "year_month"),
        ["category", "year_month"],
        "full",
    )
