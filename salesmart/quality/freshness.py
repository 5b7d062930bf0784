"""Feed freshness checks, which detect missing loads that row-level rules cannot catch."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.expressions import aggregate, listed, literal
from salesmart.operators.combine import union_all
from salesmart.quality.cleansing import LOAD_DATE
from salesmart.quality.feeds import EXTRACT_FEEDS, REFERENCE_FEEDS
from salesmart.sources.staging import Staging

AS_OF = date(2026, 1, 5)

# Maximum age in days of each feed's latest load. The manually maintained reference feeds have no
# threshold because they are only delivered when they change.
MAX_AGE_DAYS = {
    "stg_sales_order_line": 1,
    "stg_inventory": 1,
    "stg_customer": 7,
    "stg_product": 7,
    "stg_store": 31,
}


def feed_threshold_expr(thresholds: Mapping[str, float], sql_type: str) -> str:
    """Build a SQL expression that looks up the threshold for ``source_object`` (null if unset)."""
    entries = (
        f"{literal(name)}, CAST({threshold} AS {sql_type})"
        for name, threshold in thresholds.items()
    )
    return f"map({listed(entries)})[source_object]"


def dq_feed_freshness(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    max_age_days: Mapping[str, int] = MAX_AGE_DAYS,
) -> DataFrame:
    """Return the age and row count of each feed's latest load on or before ``as_of``.

    A feed with a maximum age is overdue if that load exceeds it or the feed has never been loaded.
    """
    staging = Staging.in_folder(spark, data_dir).where(
        f"{LOAD_DATE} <= {literal(as_of)}"
    )
    feed_names = listed(
        literal(feed.source.name) for feed in (*EXTRACT_FEEDS, *REFERENCE_FEEDS)
    )
    staged_df = union_all(
        staging.read(feed.source).selectExpr(
            f"'{feed.source.name}' AS source_object", f"{LOAD_DATE} AS load_date"
        )
        for feed in (*EXTRACT_FEEDS, *REFERENCE_FEEDS)
    )
    feed_window = "OVER (PARTITION BY source_object ORDER BY load_date)"
    loads_df = aggregate(staged_df, staged_df.columns, size="count(*)").selectExpr(
        "*",
        f"datediff(load_date, lag(load_date) {feed_window}) AS pause",
        f"lag(size) {feed_window} AS prior_size",
    )
    feed_stats_df = aggregate(
        union_all(
            [
                loads_df,
                spark.sql(f"SELECT explode(array({feed_names})) AS source_object"),
            ]
        ),
        ["source_object"],
        load_count="count(load_date)",
        last_load_date="max(load_date)",
        last_load_rows="max_by(size, load_date)",
        prior_load_rows="max_by(prior_size, load_date)",
        longest_pause_days="max(pause)",
    )
    days_behind = f"datediff({literal(as_of)}, last_load_date)"
    max_age = feed_threshold_expr(MAX_AGE_DAYS | max_age_days, "int")
    is_overdue = f"coalesce({days_behind} > {max_age}, {max_age} IS NOT NULL)"
    return feed_stats_df.selectExpr(
        "*", f"{days_behind} AS days_behind", f"{is_overdue} AS is_overdue"
    )
