"""Late-arriving sales: order lines that missed their expected load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from salesmart.facts.model import SALES
from salesmart.facts.rows import dated_lines, with_revenue
from salesmart.facts.star import StagedStar
from salesmart.functions.dates import CALENDAR_START, calendar_days
from salesmart.functions.expressions import literal
from salesmart.operators.latest import latest_with_totals
from salesmart.quality.cleansing import LOAD_DATE, read_clean
from salesmart.sources.staging import Staging
from salesmart.sources.tables import RECENCY_ORDER


def late_arriving_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales that first arrived after the earliest load that could have included them.

    Each row shows the customer version and unit cost as of its order date alongside the current
    values, which a lookup of the current dimension row would have incorrectly assigned.
    """
    staging = Staging.in_folder(spark, data_dir)
    lines = (
        dated_lines(read_clean(staging, SALES.feed))
        .where("order_date_key > 0")
        .selectExpr(
            *SALES.grain,
            *RECENCY_ORDER,
            "order_date",
            "load_date",
            "customer_id",
            "product_id",
            "quantity",
            "unit_price",
            "discount_amount",
        )
    )
    latest_lines = latest_with_totals(
        lines, SALES.grain, RECENCY_ORDER, first_load_date="min(load_date)"
    )
    # Safe to broadcast: there is at most one due date per calendar day.
    due_dates = broadcast(_get_expected_load_dates(staging.read(SALES.feed.source)))
    late_lines = latest_lines.join(due_dates, "order_date").where(
        "first_load_date > due_load_date"
    )
    attributes = (
        "customer_id",
        "customer_version",
        "current_customer_version",
        "product_id",
        "product_version",
        "unit_cost",
        "current_product_unit_cost",
    )
    return (
        StagedStar(staging)
        .describe(SALES, with_revenue(late_lines), attributes)
        .selectExpr(
            "order_number",
            "order_line_number",
            "order_date",
            "due_load_date",
            "first_load_date",
            "datediff(first_load_date, due_load_date) AS days_late",
            *attributes,
            "net_sales_amount",
        )
        .withColumnRenamed("current_product_unit_cost", "current_unit_cost")
    )


def _get_expected_load_dates(staged_lines: DataFrame) -> DataFrame:
    """Map each calendar day to the first load date on or after it."""
    load_dates = staged_lines.selectExpr(f"{LOAD_DATE} AS due_load_date").distinct()
    day_after_previous = "date_add(lag(due_load_date) OVER (ORDER BY due_load_date), 1)"
    date_ranges = load_dates.selectExpr(
        "due_load_date",
        f"coalesce({day_after_previous}, {literal(CALENDAR_START)}) AS first_day",
    )
    return date_ranges.selectExpr(
        "due_load_date",
        f"explode({calendar_days('first_day', 'due_load_date')}) AS order_date",
    )
