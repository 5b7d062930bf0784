"""Market basket analysis. A basket is the set of non-placeholder products bought in one order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from salesmart.dimensions.model import is_real
from salesmart.facts.star import open_star
from salesmart.functions.expressions import aggregate
from salesmart.operators.itemsets import frequent_itemsets
from salesmart.operators.skew import skew_join
from salesmart.session import materialize

MAX_SET_SIZE = 4


def basket_affinity(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Return product pairs found in at least ``min_orders`` orders, with confidence and lift."""
    baskets_df = _load_baskets(spark, data_dir)
    pairs_df = frequent_itemsets(baskets_df, min_orders, max_size=2).selectExpr(
        "items[0] AS product_a", "items[1] AS product_b", "baskets AS pair_orders"
    )
    item_support_df = aggregate(baskets_df, ["item"], orders="count(*)")
    for side in ("a", "b"):
        side_support_df = item_support_df.selectExpr(
            f"item AS product_{side}", f"orders AS orders_{side}"
        )
        pairs_df = skew_join(pairs_df, side_support_df, [f"product_{side}"], "left")
    return pairs_df.selectExpr(
        "*",
        "pair_orders / orders_a AS confidence_a_to_b",
        "pair_orders / orders_b AS confidence_b_to_a",
    ).withColumn(
        "lift", expr("confidence_a_to_b / orders_b") * _count_baskets(baskets_df)
    )


def frequent_baskets(
    spark: SparkSession, data_dir: str, min_orders: int = 20
) -> DataFrame:
    """Return all itemsets of two to four products found in at least ``min_orders`` orders."""
    baskets_df = _load_baskets(spark, data_dir)
    product_exprs = (
        f"coalesce(get(items, {i}), '') AS product_{i + 1}" for i in range(MAX_SET_SIZE)
    )
    return (
        frequent_itemsets(baskets_df, min_orders, MAX_SET_SIZE)
        .selectExpr(*product_exprs, "size(items) AS set_size", "baskets AS order_count")
        .withColumn("support", col("order_count") / _count_baskets(baskets_df))
    )


def _load_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    lines_df = open_star(spark, data_dir).sales(
        "order_number", "product_id", "quantity"
    )
    purchases_df = lines_df.where(f"quantity > 0 AND {is_real('product_id')}")
    basket_items_df = purchases_df.selectExpr(
        "order_number AS basket", "product_id AS item"
    ).distinct()
    return materialize(basket_items_df, "baskets")


def _count_baskets(baskets_df: DataFrame) -> Column:
    return baskets_df.selectExpr("count(DISTINCT basket)").scalar()
