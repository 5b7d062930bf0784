"""Factless fact table of promotion coverage, since sales alone cannot show what did not sell."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.model import PRODUCT, PROMOTION, STORE
from salesmart.facts.star import StagedStar, Star
from salesmart.functions.dates import (
    CALENDAR_RANGE,
    calendar_days,
    date_key,
    month_from_key,
)
from salesmart.functions.expressions import aggregate, with_columns
from salesmart.operators.combine import union_all
from salesmart.operators.skew import skew_join
from salesmart.session import materialize
from salesmart.sources.staging import PROMOTION_LISTING, Staging
from salesmart.sources.tables import Table
from salesmart.sources.warehouse import Warehouse

PROMOTION_COVERAGE = Table(
    "warehouse",
    "fact_promotion_coverage",
    "date_key int, promotion_id string, product_id string, store_id string, month_key int",
    partition_by=("month_key",),
)

LISTING_KEY = ["promotion_id", "product_id", "store_id"]


def promotion_coverage_unsold(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the coverage fact table and count each listing's days with and without a sale.

    Sales are range-joined to listings by date, which avoids joining to one row per covered day.
    """
    staging = Staging.in_folder(spark, data_dir)
    star = StagedStar(staging)
    listings_df = materialize(
        _get_valid_listings(star, staging.read(PROMOTION_LISTING)), "listings"
    )
    days_df = listings_df.selectExpr(
        "*", f"explode({calendar_days('start_date', 'end_date')}) AS day"
    )
    days_df = with_columns(
        days_df, date_key=date_key("day"), month_key=month_from_key(date_key("day"))
    )
    with Warehouse(spark, warehouse_dir).batch(PROMOTION_COVERAGE.name) as batch:
        batch.replace(PROMOTION_COVERAGE, days_df)

    join_key = ["product_id", "store_id"]
    lines_df = star.sales(*LISTING_KEY, "order_date", "quantity", period=CALENDAR_RANGE)
    sales_df = lines_df.where("quantity > 0").withColumnRenamed(
        "promotion_id", "sold_under"
    )
    matched_df = skew_join(
        sales_df,
        listings_df,
        join_key,
        "inner",
        "order_date BETWEEN start_date AND end_date",
    )
    sold_days_df = aggregate(
        matched_df,
        [*LISTING_KEY, "order_date"],
        promoted="count_if(sold_under = promotion_id)",
    )
    covered_days_df = with_columns(
        listings_df, days=f"size({calendar_days('start_date', 'end_date')})"
    )
    return aggregate(
        union_all([covered_days_df, sold_days_df]),
        LISTING_KEY,
        covered_days="sum(days)",
        sold_days="count(order_date)",
        unsold_days="sum(days) - count(order_date)",
        promoted_lines="coalesce(sum(promoted), 0)",
        is_unsold="count(order_date) = 0",
    )


def _get_valid_listings(star: Star, raw_df: DataFrame) -> DataFrame:
    """Return distinct listings with valid store, product and promotion IDs, plus promotion dates."""
    listings_df = raw_df.selectExpr(
        *(f"trim({column}) AS {column}" for column in LISTING_KEY)
    ).distinct()
    for dimension in (STORE, PRODUCT):
        ids_df = star.members(dimension).select(*dimension.natural_key)
        listings_df = skew_join(listings_df, ids_df, dimension.natural_key, "left_semi")
    promotions_df = star.members(PROMOTION).select(
        "promotion_id", "start_date", "end_date"
    )
    return skew_join(listings_df, promotions_df, ["promotion_id"], "inner")
