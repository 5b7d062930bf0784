"""Product reports: rankings, category subtotals and selling prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr

from salesmart.facts.star import open_star
from salesmart.functions.expressions import to_select_list
from salesmart.functions.measures import margin, total


def top_products(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the products with the highest net sales. Ties share a rank.

    A row's rank depends only on the preceding rows, so ranking is applied after the limit.
    """
    product_cols = ["product_id", "product_name", "category"]
    totals_df = open_star(spark, data_dir).sales_totals(
        product_cols, units_sold="quantity", net_sales="net_sales_amount"
    )
    top_df = totals_df.orderBy(desc("net_sales"), *product_cols).limit(top)
    return top_df.selectExpr("rank() OVER (ORDER BY net_sales DESC) AS sales_rank", "*")


def category_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product with the highest net sales in each category, including ties."""
    totals_df = open_star(spark, data_dir).sales_totals(
        ["category", "product_id", "product_name"], net_sales="net_sales_amount"
    )
    rank_expr = "rank() OVER (PARTITION BY category ORDER BY net_sales DESC) AS place"
    return totals_df.selectExpr("*", rank_expr).where("place = 1").drop("place")


def category_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue, profit and margin by subcategory (level 0), category (1) and overall (2)."""
    rollup_cols = ["category", "subcategory"]
    subcategory_totals_df = open_star(spark, data_dir).sales_totals(
        rollup_cols, net_sales="net_sales_amount", gross_profit="gross_profit_amount"
    )
    agg_exprs = {
        "total_level": "CAST(grouping(category) + grouping(subcategory) AS int)",
        "net_sales": total("net_sales"),
        "gross_profit": total("gross_profit"),
    }
    return (
        subcategory_totals_df.rollup(*rollup_cols)
        .agg(*map(expr, to_select_list(agg_exprs)))
        .selectExpr(
            "total_level",
            "if(total_level = 2, 'ALL CATEGORIES', category) AS category",
            "if(total_level > 0, 'ALL SUBCATEGORIES', subcategory) AS subcategory",
            "net_sales",
            "gross_profit",
            f"{margin('gross_profit', 'net_sales')} AS gross_margin_pct",
        )
    )


def average_selling_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volume-weighted average price (net sales per unit) by product and overall."""
    product_totals_df = open_star(spark, data_dir).sales_totals(
        ["product_id"], units_sold="quantity", net_sales="net_sales_amount"
    )
    agg_exprs = {
        "is_total": "grouping(product_id) = 1",
        "units_sold": "sum(units_sold)",
        "net_sales": total("net_sales"),
    }
    return (
        product_totals_df.rollup("product_id")
        .agg(*map(expr, to_select_list(agg_exprs)))
        .selectExpr(
            "is_total",
            "if(is_total, 'ALL', product_id) AS product_id",
            "units_sold",
            "net_sales",
            "try_divide(CAST(net_sales AS double), units_sold) AS avg_selling_price",
        )
    )
