"""Approximate aggregates for non-additive measures, computed from mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from salesmart.dimensions.model import is_real
from salesmart.facts.star import open_star
from salesmart.functions.expressions import aggregate, listed, to_select_list
from salesmart.functions.measures import total

# 2 ** 13 HyperLogLog registers give distinct counts a standard error of about 1.1%.
SKETCH_BITS = 13

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def approx_distinct_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and non-placeholder customers over a month/category/channel cube.

    HLL sketches are built once at the finest grain and merged for the seven coarser grouping sets.
    ``total_level`` is the grouping ID bitmask of the rolled-up columns: 4 for month, 2 for
    category and 1 for channel.
    """
    cube_cols = ["order_year_month", "category", "channel_name"]
    customer_id_expr = f"if({is_real('customer_id')}, customer_id, NULL)"
    sketches_df = aggregate(
        open_star(spark, data_dir).sales(*cube_cols, "order_number", "customer_id"),
        cube_cols,
        lines="count(*)",
        orders=f"hll_sketch_agg(order_number, {SKETCH_BITS})",
        customers=f"hll_sketch_agg({customer_id_expr}, {SKETCH_BITS})",
    )
    agg_exprs = {
        "total_level": "CAST(grouping_id() AS int)",
        "line_count": "sum(lines)",
        "approx_orders": "hll_sketch_estimate(hll_union_agg(orders))",
        "approx_customers": "hll_sketch_estimate(hll_union_agg(customers))",
    }
    return (
        sketches_df.cube(*cube_cols)
        .agg(*map(expr, to_select_list(agg_exprs)))
        .selectExpr(
            "total_level",
            "coalesce(order_year_month, 0) AS order_year_month",
            "coalesce(category, 'ALL') AS category",
            "coalesce(channel_name, 'ALL') AS channel_name",
            "line_count",
            "approx_orders",
            "approx_customers",
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles by year and channel. The count, min and max are exact."""
    group_cols = ["order_year", "channel_name"]
    lines_df = open_star(spark, data_dir).sales(
        *group_cols, "order_number", "net_sales_amount"
    )
    orders_df = aggregate(
        lines_df, [*group_cols, "order_number"], value=total("net_sales_amount")
    )
    probabilities = listed(map(str, QUANTILES.values()))
    distribution_df = aggregate(
        orders_df,
        group_cols,
        order_count="count(*)",
        min_value="min(value)",
        quantiles=f"approx_percentile(value, array({probabilities}), {QUANTILE_ACCURACY})",
        max_value="max(value)",
    )
    quantile_exprs = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return distribution_df.selectExpr(
        *group_cols, "order_count", "min_value", *quantile_exprs, "max_value"
    )
