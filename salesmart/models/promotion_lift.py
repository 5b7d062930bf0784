"""Estimate the effect of promotional discounts on units sold per order line."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.model import UNKNOWN, is_real
from salesmart.facts.star import open_star
from salesmart.functions.expressions import aggregate

# Discounts have four decimal places. In basis points all sums are exact integers, so a constant
# discount has a variance of exactly 0, with no rounding error.
BASIS_POINTS = 10_000


def promotion_lift_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least squares slope of line quantity on discount fraction for each category.

    The raw slope is confounded by which products get promoted. The adjusted slope uses product
    fixed effects, so it reflects only within-product variation.
    """
    sales_df = open_star(spark, data_dir).sales(
        "category", "product_id", "promotion_id", "promotion_discount_pct", "quantity"
    )
    observations_df = sales_df.where(
        f"quantity > 0 AND {is_real('product_id')} AND promotion_id <> '{UNKNOWN.natural_id}'"
    ).selectExpr("*", f"CAST(promotion_discount_pct * {BASIS_POINTS} AS bigint) AS x")
    sum_terms = {
        "n": "1",
        "x": "x",
        "y": "quantity",
        "xx": "x * x",
        "xy": "x * quantity",
    }
    product_stats_df = aggregate(
        observations_df,
        ["category", "product_id"],
        promoted="count_if(x > 0)",
        **{
            name: f"sum(CAST({term} AS decimal(18,0)))"
            for name, term in sum_terms.items()
        },
    )

    def slope_expr(covariance: str, variance: str) -> str:
        return f"{BASIS_POINTS} * try_divide(double({covariance}), double({variance}))"

    return aggregate(
        product_stats_df,
        ["category"],
        line_count="CAST(sum(n) AS bigint)",
        promoted_lines="sum(promoted)",
        raw_slope=slope_expr(
            "sum(n) * sum(xy) - sum(x) * sum(y)", "sum(n) * sum(xx) - sum(x) * sum(x)"
        ),
        adjusted_slope=slope_expr(
            "sum(double(n * xy - x * y) / n)", "sum(double(n * xx - x * x) / n)"
        ),
    )
