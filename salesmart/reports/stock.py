"""Inventory reports. Stock is semi-additive: it sums across products and stores, but not days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from salesmart.facts.model import INVENTORY
from salesmart.facts.star import open_star
from salesmart.functions.dates import CALENDAR_RANGE
from salesmart.functions.expressions import aggregate, with_columns
from salesmart.functions.measures import TOTAL_TYPE, average_stock, ratio, total


def stock_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows of the latest snapshot that are out of stock or have hit their reorder point."""
    star = open_star(spark, data_dir)
    inventory_df = star.inventory(
        "snapshot_date_key",
        "snapshot_date",
        "product_id",
        "product_version",
        "product_name",
        "category",
        "store_id",
        "store_name",
        "quantity_on_hand",
        "reorder_point",
        "quantity_on_order",
        "is_stockout",
        "is_below_reorder_point",
    )
    return (
        inventory_df.where(col("snapshot_date_key") == star.last_date_key(INVENTORY))
        .where("is_stockout OR is_below_reorder_point")
        .drop("snapshot_date_key")
    )


def stockout_frequency(spark: SparkSession, data_dir: str, top: int = 15) -> DataFrame:
    """Return the products with the most store-days out of stock, with their average stock level."""
    product_cols = ["product_id", "product_name", "category"]
    stockouts_df = aggregate(
        open_star(spark, data_dir).inventory(
            *product_cols, "is_stockout", "quantity_on_hand"
        ),
        product_cols,
        stockout_days="count_if(is_stockout)",
        avg_stock_position=average_stock("quantity_on_hand"),
    )
    return stockouts_df.orderBy(desc("stockout_days"), *product_cols).limit(top)


def stock_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average and closing stock by product and store.

    ``unit_days`` is stock summed over days. Use it as a weight for averages, not as a stock level.
    """
    inventory_df = open_star(spark, data_dir).inventory(
        "product_id",
        "product_version",
        "store_id",
        "snapshot_date_key",
        "quantity_on_hand",
        "is_stockout",
    )
    # Pack the date key and version into one bigint so Spark can still use hash aggregation.
    sort_key_expr = "shiftleft(CAST(snapshot_date_key AS bigint), 32) + product_version"
    return aggregate(
        inventory_df,
        ["product_id", "store_id"],
        snapshot_rows="count(*)",
        unit_days="sum(quantity_on_hand)",
        avg_stock=average_stock("quantity_on_hand"),
        closing_date_key="max(snapshot_date_key)",
        closing_balance=f"max_by(quantity_on_hand, {sort_key_expr})",
        stockout_days="count_if(is_stockout)",
    )


def product_version_stock(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Return average stock by store and product cost/price version, optionally for one product."""
    group_cols = ["product_id", "product_version", "store_id"]
    inventory_df = open_star(spark, data_dir).inventory(*group_cols, "quantity_on_hand")
    if product_id is not None:
        inventory_df = inventory_df.where(col("product_id") == product_id)
    return aggregate(
        inventory_df,
        group_cols,
        snapshot_rows="count(*)",
        avg_stock=average_stock("quantity_on_hand"),
    )


def month_end_stock_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closing and average daily stock value by month, store region and category.

    All groups in a month use the same snapshot dates, so the results are additive across groups.
    Values are not forward-filled: a group with no snapshot on the closing date closes at 0.
    """
    group_cols = ["snapshot_year_month", "store_region", "category"]
    inventory_df = open_star(spark, data_dir).inventory(
        *group_cols,
        "snapshot_date",
        "quantity_on_hand",
        "inventory_value_amount",
        period=CALENDAR_RANGE,
    )
    daily_df = aggregate(
        inventory_df,
        [*group_cols, "snapshot_date"],
        units="sum(quantity_on_hand)",
        value="sum(inventory_value_amount)",
    )
    month_window = "OVER (PARTITION BY snapshot_year_month)"
    daily_with_closing_df = with_columns(
        daily_df,
        closing_date=f"max(snapshot_date) {month_window}",
        snapshot_days=f"size(collect_set(snapshot_date) {month_window})",
    )
    return aggregate(
        daily_with_closing_df,
        [*group_cols, "closing_date"],
        closing_units="sum(if(snapshot_date = closing_date, units, 0))",
        closing_value=total("if(snapshot_date = closing_date, value, 0)"),
        avg_daily_value=ratio("sum(value)", "max(snapshot_days)", TOTAL_TYPE),
    )
