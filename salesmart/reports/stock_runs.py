"""Gaps-and-islands reports over the daily inventory history of each product and store.

A product-store pair has at most one snapshot per calendar day, which bounds every window here.
"""

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.model import is_real
from salesmart.facts.star import Star, open_star
from salesmart.functions.dates import CALENDAR_RANGE
from salesmart.functions.expressions import aggregate, with_columns
from salesmart.session import materialize

PRODUCT_STORE_KEY = ("product_id", "store_id")
PRODUCT_STORE_WINDOW = "(PARTITION BY product_id, store_id ORDER BY snapshot_date)"

DAYS_BEFORE_STOCKOUT = 7


def get_tracked_positions(star: Star, *columns: str) -> DataFrame:
    """Return the inventory positions with a known date, product and store."""
    positions = star.inventory(
        *PRODUCT_STORE_KEY, "snapshot_date", *columns, period=CALENDAR_RANGE
    )
    return positions.where(" AND ".join(map(is_real, PRODUCT_STORE_KEY)))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive stockout days, with units sold during it and the week before."""
    star = open_star(spark, data_dir)
    positions = with_columns(
        get_tracked_positions(star, "is_stockout"),
        has_next_day=f"lead(snapshot_date) OVER {PRODUCT_STORE_WINDOW} <=> date_add(snapshot_date, 1)",
    )
    # Date minus row number is constant across consecutive days, so it identifies the run.
    stockouts = with_columns(
        positions.where("is_stockout"),
        run=f"date_sub(snapshot_date, row_number() OVER {PRODUCT_STORE_WINDOW})",
    )
    spells = aggregate(
        stockouts,
        [*PRODUCT_STORE_KEY, "run"],
        start_date="min(snapshot_date)",
        end_date="max(snapshot_date)",
        spell_days="CAST(count(*) AS int)",
        is_restocked="max_by(has_next_day, snapshot_date)",
    ).drop("run")
    spell_dates = spells.selectExpr(
        "*",
        f"explode(sequence(date_sub(start_date, {DAYS_BEFORE_STOCKOUT}), end_date)) AS order_date",
    )
    daily_sales = star.sales_totals(
        [*PRODUCT_STORE_KEY, "order_date"], CALENDAR_RANGE, units="quantity"
    )
    return aggregate(
        spell_dates.join(daily_sales, [*PRODUCT_STORE_KEY, "order_date"], "left"),
        spells.columns,
        units_week_before="coalesce(sum(units) FILTER (WHERE order_date < start_date), 0)",
        units_during="coalesce(sum(units) FILTER (WHERE order_date >= start_date), 0)",
    )


def inventory_snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing date ranges for each product and store, up to the latest snapshot date.

    An inventory fact must be dense: a missing day looks like missing stock and distorts averages.
    """
    positions = with_columns(
        get_tracked_positions(open_star(spark, data_dir), "quantity_on_hand"),
        next_date=f"lead(snapshot_date) OVER {PRODUCT_STORE_WINDOW}",
    )
    # The rows that end a run are a small subset that always includes the latest snapshot date.
    run_ends = materialize(
        positions.where("next_date IS DISTINCT FROM date_add(snapshot_date, 1)"),
        "run-ends",
    )
    gap_end = "coalesce(date_sub(next_date, 1), last_date)"
    return (
        run_ends.withColumn(
            "last_date", run_ends.selectExpr("max(snapshot_date)").scalar()
        )
        .where("snapshot_date < last_date")
        .selectExpr(
            *PRODUCT_STORE_KEY,
            "date_add(snapshot_date, 1) AS gap_start",
            f"{gap_end} AS gap_end",
            f"datediff({gap_end}, snapshot_date) AS missing_days",
            "quantity_on_hand AS last_quantity_on_hand",
            "next_date IS NULL AS is_open",
        )
    )
