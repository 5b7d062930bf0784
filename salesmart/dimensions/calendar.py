"""Static date dimension, generated once from calendar rules."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.dates import CALENDAR_RANGE, Period, yyyymmdd
from salesmart.functions.expressions import listed, literal
from salesmart.sources.warehouse import Snapshot

# Warehouse property that stores the first and last date of the calendar.
CALENDAR_SPAN_PROPERTY = "dim_date.span"

# A fiscal year is named after the calendar year in which it ends.
FISCAL_YEAR_FIRST_MONTH = 7

# New Year's Day, May Day, Christmas Day and Boxing Day, as MM-dd.
HOLIDAYS = ("01-01", "05-01", "12-25", "12-26")

# Maps role-playing column names (without the role prefix) to date dimension columns.
ROLE_COLUMN_NAMES = {
    "date": "full_date",
    "year": "year_number",
    "quarter": "quarter_number",
    "month": "month_number",
    "month_name": "month_name",
    "day_of_month": "day_of_month",
    "week_of_year": "week_of_year",
    "day_name": "day_name",
    "year_month": "year_month_number",
    "is_weekend": "is_weekend",
    "is_holiday": "is_holiday",
    "fiscal_year": "fiscal_year",
    "fiscal_quarter": "fiscal_quarter",
    "prior_year_date_key": "prior_year_date_key",
}


def role_attributes(prefix: str) -> dict[str, str]:
    """Map role-prefixed aliases, such as ``order_year``, to date dimension columns."""
    return {f"{prefix}_{name}": column for name, column in ROLE_COLUMN_NAMES.items()}


def get_calendar_span(snapshot: Snapshot) -> Period:
    """Return the date range covered by this warehouse's date dimension."""
    return (
        tuple(map(date.fromisoformat, snapshot.marks.get(CALENDAR_SPAN_PROPERTY, ())))
        or CALENDAR_RANGE
    )


def calendar(spark: SparkSession, span: Period = CALENDAR_RANGE) -> DataFrame:
    """Generate one row per calendar day, excluding reserved members. Weeks are ISO weeks."""
    num_days = (span[1] - span[0]).days + 1
    dates_df = spark.range(0, num_days, numPartitions=1).selectExpr(
        f"date_add({literal(span[0])}, CAST(id AS int)) AS full_date"
    )
    fiscal_date = f"add_months(full_date, {(13 - FISCAL_YEAR_FIRST_MONTH) % 12})"
    return dates_df.selectExpr(
        f"{yyyymmdd('full_date')} AS date_key",
        "full_date",
        "year(full_date) AS year_number",
        "quarter(full_date) AS quarter_number",
        "month(full_date) AS month_number",
        "date_format(full_date, 'MMMM') AS month_name",
        "day(full_date) AS day_of_month",
        "weekofyear(full_date) AS week_of_year",
        "date_format(full_date, 'EEEE') AS day_name",
        "year(full_date) * 100 + month(full_date) AS year_month_number",
        "weekday(full_date) >= 5 AS is_weekend",
        f"date_format(full_date, 'MM-dd') IN ({listed(map(literal, HOLIDAYS))}) AS is_holiday",
        f"year({fiscal_date}) AS fiscal_year",
        f"quarter({fiscal_date}) AS fiscal_quarter",
        f"{yyyymmdd('add_months(full_date, -12)')} AS prior_year_date_key",
    )
