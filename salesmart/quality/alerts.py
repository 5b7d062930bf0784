"""SLA alerts for the date ranges in which a feed is stale or exceeds its reject rate limit."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.expressions import aggregate, listed, literal, with_columns
from salesmart.operators.combine import union_all
from salesmart.quality.feeds import EXTRACT_FEEDS
from salesmart.quality.freshness import AS_OF, MAX_AGE_DAYS, feed_threshold_expr
from salesmart.quality.outcomes import profile_loads
from salesmart.session import materialize
from salesmart.sources.staging import Staging
from salesmart.sources.tables import Table
from salesmart.sources.warehouse import Warehouse

FEED_ALERTS = Table(
    "meta",
    "feed_alert",
    "source_object string, alert_type string, first_day date, last_day date, alert_days int, "
    "is_open boolean",
)

MAX_REJECT_RATES = {feed.source.name: 0.01 for feed in EXTRACT_FEEDS}


def dq_sla_alerts(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    as_of: date = AS_OF,
    max_age_days: Mapping[str, int] = MAX_AGE_DAYS,
    max_reject_rates: Mapping[str, float] = MAX_REJECT_RATES,
) -> DataFrame:
    """Write and return one alert per contiguous SLA breach from the first load to ``as_of``.

    A ``stale`` alert covers days when a feed's latest load exceeds its maximum age or the feed has
    never been loaded. A ``rejects`` alert covers days when its latest load exceeds its maximum
    reject rate. Each call overwrites the stored alerts.
    """
    staging = Staging.in_folder(spark, data_dir).where(
        f"date(_loaded_at) <= {literal(as_of)}"
    )
    loads_df = materialize(
        profile_loads(staging, EXTRACT_FEEDS).drop("outcomes"), "loads"
    )
    # Add an empty sentinel load for each feed, dated the day before the earliest load of any feed,
    # to cover the period before the feed's own first load.
    feed_names = listed(literal(feed.source.name) for feed in EXTRACT_FEEDS)
    sentinel_date_df = loads_df.selectExpr("min(load_date) - 1 AS load_date").dropna()
    sentinel_loads_df = sentinel_date_df.selectExpr(
        "*", f"explode(array({feed_names})) AS source_object"
    )

    next_load_date = (
        "lead(load_date) OVER (PARTITION BY source_object ORDER BY load_date)"
    )
    fresh_days = f"if(rows_read IS NULL, 0, {feed_threshold_expr(MAX_AGE_DAYS | max_age_days, 'int')})"
    max_reject_rate = feed_threshold_expr(
        MAX_REJECT_RATES | max_reject_rates, "decimal(9,8)"
    )
    intervals_df = with_columns(
        union_all([loads_df, sentinel_loads_df]),
        last_day=f"coalesce({next_load_date} - 1, {literal(as_of)})",
        stale=f"load_date + {fresh_days} + 1",
        rejects=f"if(rows_read - rows_valid > rows_read * {max_reject_rate}, load_date, NULL)",
    ).unpivot(
        ["source_object", "last_day"], ["stale", "rejects"], "alert_type", "first_day"
    )

    # Gaps and islands: last_day minus the cumulative day count is constant for adjacent intervals.
    alert_key = ["source_object", "alert_type"]
    interval_days = "datediff(last_day, first_day) + 1"
    cumulative_days = f"sum({interval_days}) OVER (PARTITION BY {listed(alert_key)} ORDER BY first_day)"
    alerts_df = aggregate(
        with_columns(
            intervals_df.where("first_day <= last_day"),
            run=f"unix_date(last_day) - {cumulative_days}",
        ),
        [*alert_key, "run"],
        first_day="min(first_day)",
        last_day="max(last_day)",
        alert_days=f"sum({interval_days})",
        is_open=f"max(last_day) = {literal(as_of)}",
    )
    with Warehouse(spark, warehouse_dir).batch("feed_alerts") as batch:
        batch.replace(FEED_ALERTS, alerts_df)
    return batch.read(FEED_ALERTS)
