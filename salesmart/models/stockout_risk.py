"""Predict the probability that an in-stock product runs out at a store within a week."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession

from salesmart.facts.star import open_star
from salesmart.functions.expressions import literal, to_select_list, with_columns
from salesmart.reports.stock_runs import PRODUCT_STORE_KEY, get_tracked_positions
from salesmart.session import materialize

HORIZON_DAYS = 7

_DAILY_WINDOW_SPEC = "PARTITION BY product_id, store_id ORDER BY day"
_TWO_WEEK_WINDOW = f"OVER ({_DAILY_WINDOW_SPEC} RANGE 13 PRECEDING)"
_CUMULATIVE_WINDOW = f"OVER ({_DAILY_WINDOW_SPEC})"

# All features are backward-looking. The 0.05 avoids division by zero for stock that never sells.
_DAYS_OF_COVER = (
    f"quantity_on_hand / (coalesce(avg(daily_use) {_TWO_WEEK_WINDOW}, 0) + 0.05)"
)
_DAYS_ON_ORDER = f"day - coalesce(max(if(quantity_on_order = 0, day, NULL)) {_CUMULATIVE_WINDOW}, min(day) {_CUMULATIVE_WINDOW})"
FEATURES = {
    "days_of_cover": _DAYS_OF_COVER,
    "days_on_order": _DAYS_ON_ORDER,
    "cover_when_ordered": f"{_DAYS_OF_COVER} + {_DAYS_ON_ORDER}",
    "share_of_reorder_point": f"quantity_on_hand / (max(reorder_point) {_TWO_WEEK_WINDOW} + 1D)",
    "past_stockout_share": f"avg(CAST(is_stockout AS int)) {_CUMULATIVE_WINDOW}",
    "units_on_hand": "quantity_on_hand",
}


def stockout_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a random forest on inventory history and score the latest week with known outcomes.

    A one-week gap between the training and holdout sets prevents label leakage. If there is no
    training data, every risk defaults to 0.5.
    """
    positions_df = get_tracked_positions(
        open_star(spark, data_dir),
        "quantity_on_hand",
        "quantity_on_order",
        "reorder_point",
        "is_stockout",
    )
    features_df = materialize(build_stockout_features(positions_df), "stock-features")
    last_day = features_df.selectExpr("max(snapshot_date)").first()[0]
    age_days = f"datediff({literal(last_day)}, snapshot_date)"
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    in_stock_df = assembler.transform(features_df.where("quantity_on_hand > 0"))
    train_df = in_stock_df.where(f"{age_days} >= {3 * HORIZON_DAYS}")
    holdout_df = in_stock_df.where(
        f"{age_days} >= {HORIZON_DAYS} AND {age_days} < {2 * HORIZON_DAYS}"
    )
    if train_df.isEmpty():
        scored_df = holdout_df.selectExpr("*", "0.5D AS risk")
    else:
        regressor = RandomForestRegressor(
            predictionCol="risk",
            numTrees=12,
            maxDepth=6,
            minInstancesPerNode=10,
            featureSubsetStrategy="sqrt",
            seed=0,
        )
        labelled_df = train_df.selectExpr(
            "features", "CAST(runs_out AS double) AS label"
        )
        scored_df = regressor.fit(labelled_df).transform(holdout_df)
    return scored_df.selectExpr(
        "snapshot_date", *PRODUCT_STORE_KEY, "quantity_on_hand", "runs_out", "risk"
    )


def build_stockout_features(positions_df: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` and the ``runs_out`` label for each daily inventory position."""
    stock_decrease = f"lag(quantity_on_hand) {_CUMULATIVE_WINDOW} - quantity_on_hand"
    usage_df = with_columns(
        positions_df.selectExpr("*", "unix_date(snapshot_date) AS day"),
        daily_use=f"if({stock_decrease} >= 0, ({stock_decrease}) / (day - lag(day) {_CUMULATIVE_WINDOW}), NULL)",
    )
    horizon_window = f"OVER ({_DAILY_WINDOW_SPEC} RANGE BETWEEN 1 FOLLOWING AND {HORIZON_DAYS} FOLLOWING)"
    return usage_df.selectExpr(
        "snapshot_date",
        *PRODUCT_STORE_KEY,
        "quantity_on_hand",
        f"coalesce(bool_or(is_stockout) {horizon_window}, false) AS runs_out",
        *to_select_list(FEATURES),
    )
