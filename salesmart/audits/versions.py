"""Audit SCD Type 2 history and whether facts reference the version valid on their date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.model import CUSTOMER, PRODUCT
from salesmart.facts.star import Star, open_star
from salesmart.functions.expressions import aggregate, listed, with_columns
from salesmart.functions.measures import to_money, total
from salesmart.operators.combine import union_all


def validity_periods(star: Star) -> DataFrame:
    """Return the validity periods of all customer and product versions in one DataFrame."""
    return union_all(
        star.members(dimension).selectExpr(
            f"'{dimension.table.name}' AS dimension_name",
            f"{dimension.natural_key[0]} AS natural_id",
            "version_number",
            "valid_from",
            "valid_to",
            "is_current",
        )
        for dimension in (CUSTOMER, PRODUCT)
    )


def count_validity_violations(
    periods_df: DataFrame, group_cols: Sequence[str] = ("dimension_name",)
) -> DataFrame:
    """Count rows, overlapping periods and duplicate current rows per version number.

    Either violation makes an as-of join duplicate fact rows. A sweep line counts overlaps without
    a self-join: a period overlaps all periods that start by its end, minus those that end before
    its start.
    """
    boundaries_df = periods_df.selectExpr(
        "*", "stack(2, valid_from, false, valid_to, true) AS (day, is_end)"
    )
    partition_clause = f"PARTITION BY {listed(group_cols)}, natural_id"
    running_counts_df = with_columns(
        boundaries_df,
        started=f"count_if(NOT is_end) OVER ({partition_clause} ORDER BY day, is_end)",
        ended=f"count_if(is_end) OVER ({partition_clause} ORDER BY day, is_end)",
        current_rows=f"count_if(is_end AND is_current) OVER ({partition_clause})",
    )
    return aggregate(
        running_counts_df,
        [*group_cols, "version_number"],
        rows_at_version="count_if(is_end)",
        overlap_pairs="sum(if(is_end, started - 1, -ended))",
        multi_current_rows="count_if(is_end AND is_current AND current_rows > 1)",
    )


def audit_customer_version_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales for each customer version.

    The first and last order dates must fall within the version's validity period.
    """
    star = open_star(spark, data_dir)
    join_keys = ["customer_id", "version_number"]
    sales_df = star.sales(
        "customer_id",
        "customer_version",
        "order_number",
        "order_date_key",
        "order_date",
        "net_sales_amount",
    )
    version_sales_df = aggregate(
        sales_df.withColumnRenamed("customer_version", "version_number"),
        join_keys,
        fact_rows="count(*)",
        order_count="count(DISTINCT order_number)",
        net_sales=total("net_sales_amount"),
        first_order="min(if(order_date_key > 0, order_date, NULL))",
        last_order="max(if(order_date_key > 0, order_date, NULL))",
    )
    return (
        star.members(CUSTOMER)
        .join(version_sales_df, join_keys, "left")
        .selectExpr(
            *join_keys,
            "loyalty_tier",
            "city",
            "valid_from",
            "valid_to",
            "is_current",
            "coalesce(fact_rows, 0) AS fact_rows",
            "coalesce(order_count, 0) AS order_count",
            f"{to_money('coalesce(net_sales, 0)')} AS net_sales",
            "first_order",
            "last_order",
        )
    )
