"""Transformations from clean rows to fact rows that need no dimension lookup."""

from pyspark.sql import DataFrame

from salesmart.dimensions.model import NOT_APPLICABLE
from salesmart.facts.model import SALES
from salesmart.functions import measures
from salesmart.functions.dates import CALENDAR_RANGE, Period, date_key
from salesmart.functions.expressions import literal, with_columns
from salesmart.operators.latest import latest_per_key
from salesmart.operators.slots import RangeBuckets
from salesmart.sources.tables import RECENCY_ORDER


def dated_lines(lines: DataFrame, calendar: Period = CALENDAR_RANGE) -> DataFrame:
    """Add order and ship date keys to clean order lines.

    A blank ship date (not shipped yet) or promotion id (no promotion) is not missing data, so it
    maps to Not Applicable. An unparseable ship date maps to Unknown.
    """
    ship_date_key = date_key("shipped_date", calendar)
    return with_columns(
        lines,
        order_date_key=date_key("order_date", calendar),
        ship_date_key=f"if(shipped_date_blank, {NOT_APPLICABLE.key}, {ship_date_key})",
        promotion_id=promotion_id_or_not_applicable("promotion_id"),
    )


def promotion_id_or_not_applicable(promotion_id: str) -> str:
    """A clean promotion id, the empty one being that of the Not Applicable member."""
    return (
        f"if({promotion_id} = '', {literal(NOT_APPLICABLE.natural_id)}, {promotion_id})"
    )


def build_line_slots(dated_df: DataFrame) -> RangeBuckets:
    """Build range buckets by order date.

    Lines with the same fact key share a bucket, as do all lines of a typically sized order.
    """
    return RangeBuckets(
        dated_df, SALES.day.key, ["order_number", "order_line_number DIV 64"]
    )


def get_latest_lines(lines: DataFrame) -> DataFrame:
    """Return the latest clean line for each sales fact key, with revenue columns added."""
    return with_revenue(latest_per_key(dated_lines(lines), SALES.grain, RECENCY_ORDER))


def with_revenue(lines: DataFrame) -> DataFrame:
    """Add gross and net sales."""
    return with_columns(
        lines,
        gross_sales_amount=measures.GROSS_SALES,
        net_sales_amount=measures.NET_SALES,
    )


def with_profit(lines: DataFrame) -> DataFrame:
    """Add cost and profit. Requires the revenue columns and the point-in-time ``unit_cost``."""
    lines_with_cost = with_columns(lines, total_cost_amount=measures.TOTAL_COST)
    return with_columns(lines_with_cost, gross_profit_amount=measures.GROSS_PROFIT)


def dated_positions(
    positions: DataFrame, calendar: Period = CALENDAR_RANGE
) -> DataFrame:
    """Add the snapshot date key to clean inventory positions."""
    return with_columns(
        positions, snapshot_date_key=date_key("snapshot_date", calendar)
    )


def with_stock_value(positions: DataFrame) -> DataFrame:
    """Add the inventory value, using the cost in the source snapshot, and a stockout flag."""
    return with_columns(
        positions,
        inventory_value_amount=measures.INVENTORY_VALUE,
        is_stockout=measures.IS_STOCKOUT,
    )
