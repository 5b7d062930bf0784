"""Customer value and loyalty tier reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from salesmart.facts.star import open_star
from salesmart.functions.expressions import aggregate
from salesmart.functions.measures import total
from salesmart.mart.rollups import customer_rfm
from salesmart.operators.ranking import add_global_row_number, ntile_expr


def customer_value_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by lifetime net sales, assign quartiles and flag the top ten."""
    sort_order = [desc("net_sales_amount"), asc("customer_id")]
    return add_global_row_number(customer_rfm(spark, data_dir), sort_order).selectExpr(
        "customer_id",
        "customer_name",
        "loyalty_tier",
        "region",
        "order_count",
        "net_sales_amount",
        "avg_order_value",
        "recency_days",
        "position AS value_position",
        f"{ntile_expr('position', 'row_total', 4)} AS value_quartile",
        "position <= 10 AS is_top_ten",
    )


def tier_revenue_as_was_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return net sales by loyalty tier at purchase time (as-was) and by current tier (as-is)."""
    tier_transitions_df = open_star(spark, data_dir).sales_totals(
        ["customer_loyalty_tier", "current_customer_loyalty_tier"],
        net_sales="net_sales_amount",
    )
    unpivoted_df = tier_transitions_df.selectExpr(
        "stack(2, customer_loyalty_tier, false, current_customer_loyalty_tier, true) "
        "AS (loyalty_tier, is_now)",
        "net_sales",
    )
    return aggregate(
        unpivoted_df,
        ["loyalty_tier"],
        net_sales_as_was=total("if(is_now, NULL, net_sales)"),
        net_sales_as_is=total("if(is_now, net_sales, NULL)"),
    )
