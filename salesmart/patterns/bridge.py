"""Weighted bridge table for the many-to-many relationship between orders and sales reps."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.model import NOT_APPLICABLE
from salesmart.facts.star import StagedStar
from salesmart.functions.expressions import aggregate
from salesmart.functions.measures import total
from salesmart.operators.skew import skew_join
from salesmart.sources.staging import ORDER_REP, Staging
from salesmart.sources.tables import Table
from salesmart.sources.warehouse import Warehouse

REP_BRIDGE = Table(
    "warehouse",
    "bridge_order_rep",
    "order_number string, rep_id string, credit_weight int, share double",
)


def compute_rep_shares(credits_df: DataFrame) -> DataFrame:
    """Normalise each rep's maximum valid weight on an order into shares that sum to 1 per order."""
    valid_df = credits_df.selectExpr(
        "trim(order_number) AS order_number", "trim(rep_id) AS rep_id", "credit_weight"
    ).where("order_number <> '' AND rep_id <> '' AND credit_weight >= 1")
    weights_df = aggregate(
        valid_df, ["order_number", "rep_id"], credit_weight="max(credit_weight)"
    )
    order_totals_df = aggregate(
        weights_df, ["order_number"], order_weight="sum(credit_weight)"
    )
    joined_df = skew_join(weights_df, order_totals_df, ["order_number"], "inner")
    return joined_df.selectExpr(
        *weights_df.columns, "credit_weight / order_weight AS share"
    )


def rep_revenue_bridge(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the bridge table and allocate revenue to reps. Orders without a rep go to 'N/A'.

    ``allocated_net_sales`` sums to total company revenue. ``touched_net_sales`` counts a shared
    order in full for each of its reps, so it must not be summed across reps.
    """
    staging = Staging.in_folder(spark, data_dir)
    with Warehouse(spark, warehouse_dir).batch(REP_BRIDGE.name) as batch:
        batch.replace(REP_BRIDGE, compute_rep_shares(staging.read(ORDER_REP)))
    orders_df = StagedStar(staging).sales_totals(
        ["order_number"], revenue="net_sales_amount"
    )
    order_reps_df = skew_join(
        orders_df, batch.read(REP_BRIDGE), ["order_number"], "left"
    )
    return aggregate(
        order_reps_df.fillna({"rep_id": NOT_APPLICABLE.natural_id, "share": 1.0}),
        ["rep_id"],
        order_count="count(*)",
        touched_net_sales=total("revenue"),
        allocated_net_sales="sum(revenue * share)",
    )
