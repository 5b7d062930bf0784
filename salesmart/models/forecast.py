"""Daily revenue forecasts from a linear trend with day-of-week and month seasonality."""

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from salesmart.facts.star import open_star
from salesmart.functions.dates import CALENDAR_START, CALENDAR_RANGE
from salesmart.functions.expressions import aggregate, literal
from salesmart.session import materialize

# Minimum history needed to separate the trend from monthly seasonality.
MIN_HISTORY_DAYS = 400


def category_sales_forecast(
    spark: SparkSession, data_dir: str, horizon_days: int = 28
) -> DataFrame:
    """Forecast daily net sales per category after the last order date, using least squares.

    All categories share the same date range, and a least squares forecast is linear in the observed
    values, so one weight table derived from the calendar applies to all of them. Each forecast is a
    weighted sum of the category's daily sales, and days without sales need no zero-filling.
    """
    daily_sales_df = open_star(spark, data_dir).sales_totals(
        ["category", "order_date"], CALENDAR_RANGE, net_sales="net_sales_amount"
    )
    daily_sales_df = materialize(daily_sales_df, "daily-sales")
    date_range = daily_sales_df.selectExpr("min(order_date)", "max(order_date)").first()
    first_day, last_day = (day or CALENDAR_START for day in date_range)
    history_days = (last_day - first_day).days + 1
    # Safe to broadcast: at most one row of weights per calendar day.
    weights_df = broadcast(
        spark.createDataFrame(
            _compute_forecast_weights(first_day, history_days, horizon_days)
        )
    )
    terms_df = daily_sales_df.join(weights_df, "order_date").selectExpr(
        "category",
        "CAST(net_sales AS double) AS value",
        "posexplode(weights) AS (step, weight)",
    )
    return aggregate(
        terms_df, ["category", "step"], forecast="sum(value * weight)"
    ).selectExpr(
        "category",
        f"date_add({literal(last_day)}, step + 1) AS forecast_date",
        f"{history_days} AS history_days",
        f"if({history_days >= MIN_HISTORY_DAYS}, forecast, NULL) AS forecast_net_sales",
    )


def _compute_forecast_weights(
    first_day: date, history_days: int, horizon_days: int
) -> pa.Table:
    """Return one row per historical day with its weight for each day of the forecast horizon."""
    days = [
        first_day + timedelta(days=offset)
        for offset in range(history_days + horizon_days)
    ]
    design_matrix = np.column_stack(
        [
            np.ones(len(days)),
            np.arange(len(days)) / len(days),
            np.eye(7)[[day.weekday() for day in days], 1:],
            np.eye(12)[[day.month - 1 for day in days], 1:],
        ]
    )
    weights = design_matrix[history_days:] @ np.linalg.pinv(
        design_matrix[:history_days]
    )
    return pa.table({"order_date": days[:history_days], "weights": weights.T.tolist()})
