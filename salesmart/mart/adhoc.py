"""Ad hoc queries on either fact table, with predefined measures that aggregate correctly.

Ratios are always computed as a ratio of sums. Stock levels are semi-additive: they sum across
products and stores but not across days, so they are exposed only as a closing balance or a daily
average.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from salesmart.dimensions.lookup import CURRENT_PREFIX
from salesmart.facts.model import INVENTORY, SALES, Fact
from salesmart.facts.star import Star, open_star
from salesmart.functions.dates import Period
from salesmart.functions.expressions import Value, aggregate
from salesmart.functions.measures import average_stock, margin, ratio, total


@dataclass(frozen=True)
class Measure:
    """An aggregate over fact columns. A balance also uses ``closing_key`` and ``snapshot_days``."""

    expression: str
    columns: tuple[str, ...] = ()
    is_balance: bool = False


def _amount(column: str) -> Measure:
    return Measure(total(column), (column,))


def _closing_balance_expr(column: str) -> str:
    return f"if(snapshot_date_key = closing_key, {column}, 0)"


def _daily_average_measure(column: str) -> Measure:
    return Measure(
        ratio(f"sum({column})", "max(snapshot_days)", "decimal(16,2)"), (column,), True
    )


MEASURES: dict[Fact, dict[str, Measure]] = {
    SALES: {
        "line_count": Measure("count(*)"),
        "order_count": Measure("count(DISTINCT order_number)", ("order_number",)),
        "units_sold": Measure("coalesce(sum(quantity), 0)", ("quantity",)),
        "gross_sales": _amount("gross_sales_amount"),
        "discount": _amount("discount_amount"),
        "tax": _amount("tax_amount"),
        "net_sales": _amount("net_sales_amount"),
        "total_cost": _amount("total_cost_amount"),
        "gross_profit": _amount("gross_profit_amount"),
        "gross_margin_pct": Measure(
            margin("sum(gross_profit_amount)", "sum(net_sales_amount)"),
            ("gross_profit_amount", "net_sales_amount"),
        ),
        "avg_selling_price": Measure(
            ratio("sum(net_sales_amount)", "sum(quantity)", "decimal(18,2)"),
            ("net_sales_amount", "quantity"),
        ),
        "avg_order_value": Measure(
            ratio(
                "sum(net_sales_amount)", "count(DISTINCT order_number)", "decimal(18,2)"
            ),
            ("net_sales_amount", "order_number"),
        ),
    },
    INVENTORY: {
        "position_days": Measure("count(*)"),
        "stockout_days": Measure("count_if(is_stockout)", ("is_stockout",)),
        "avg_stock_position": Measure(
            average_stock("quantity_on_hand"), ("quantity_on_hand",)
        ),
        "closing_units": Measure(
            f"sum({_closing_balance_expr('quantity_on_hand')})",
            ("quantity_on_hand",),
            True,
        ),
        "closing_units_on_order": Measure(
            f"sum({_closing_balance_expr('quantity_on_order')})",
            ("quantity_on_order",),
            True,
        ),
        "closing_value": Measure(
            total(_closing_balance_expr("inventory_value_amount")),
            ("inventory_value_amount",),
            True,
        ),
        "avg_daily_units": _daily_average_measure("quantity_on_hand"),
        "avg_daily_value": _daily_average_measure("inventory_value_amount"),
    },
}


@dataclass(frozen=True)
class Question:
    """A query for measures of a fact table, grouped by dimension attributes.

    ``where`` maps attributes to their allowed values and ``period`` limits the event dates.
    Customer and product attributes take their values as of the event, or their current values if
    ``as_is`` is set. This applies to filters too.
    """

    fact: Fact
    measures: Sequence[str]
    by: Sequence[str] = ()
    where: Mapping[str, Sequence[Value]] = field(default_factory=dict)
    period: Period | None = None
    as_is: bool = False

    def __post_init__(self) -> None:
        if not self.measures:
            raise ValueError("a question needs at least one measure")
        _validate_names(self.measures, list(MEASURES[self.fact]), "measure")
        _validate_names(
            [*self.by, *self.where], list_attributes(self.fact), "attribute"
        )


def list_attributes(fact: Fact) -> list[str]:
    """Return the attributes by which a fact table can be grouped or filtered."""
    return [name for role in fact.roles for name in role.attributes]


def answer(star: Star, question: Question) -> DataFrame:
    """Run a query and return its measures for each group present in the data.

    Queries that include a balance measure exclude inventory rows with an unknown snapshot date.
    """
    fact = question.fact
    measures = {name: MEASURES[fact][name] for name in question.measures}
    available_attributes = list_attributes(fact)
    attributes = {
        name: (
            CURRENT_PREFIX + name
            if question.as_is and CURRENT_PREFIX + name in available_attributes
            else name
        )
        for name in (*question.by, *question.where)
    }
    input_cols = {
        fact.day.key,
        *(column for measure in measures.values() for column in measure.columns),
    }
    fact_df = star.select(
        fact, sorted({*attributes.values(), *input_cols}), question.period
    ).selectExpr(
        *(f"{source} AS {name}" for name, source in attributes.items()),
        *sorted(input_cols),
    )
    fact_df = _apply_filters(fact_df, question.where)
    if any(measure.is_balance for measure in measures.values()):
        # Safe to broadcast: at most one row per calendar day.
        fact_df = fact_df.join(
            broadcast(_get_snapshot_days(star, question)), fact.day.key
        )
    return aggregate(
        fact_df,
        question.by,
        **{name: measure.expression for name, measure in measures.items()},
    )


def adhoc_star_query(
    spark: SparkSession, data_dir: str, question: Question | None = None
) -> DataFrame:
    """Run a query; by default, yearly sales by category, channel group and current loyalty tier."""
    question = question or Question(
        SALES,
        measures=[
            "order_count",
            "units_sold",
            "net_sales",
            "gross_margin_pct",
            "avg_order_value",
        ],
        by=["order_year", "category", "channel_group", "current_customer_loyalty_tier"],
    )
    return answer(open_star(spark, data_dir), question)


def _get_snapshot_days(star: Star, question: Question) -> DataFrame:
    """Return each snapshot date with the closing date and snapshot day count of its period.

    Both are computed across all products and stores, so that balances are additive within a period.
    """
    calendar_attributes = INVENTORY.day.attributes
    date_filters = {
        name: values
        for name, values in question.where.items()
        if name in calendar_attributes
    }
    group_cols = [name for name in question.by if name in calendar_attributes]
    columns = dict.fromkeys(["snapshot_date_key", *group_cols, *date_filters])
    dates_df = _apply_filters(
        star.inventory(*columns, period=question.period).distinct(), date_filters
    )
    period_window = f"(PARTITION BY {', '.join(group_cols)})" if group_cols else "()"
    return dates_df.where("snapshot_date_key > 0").selectExpr(
        "snapshot_date_key",
        f"max(snapshot_date_key) OVER {period_window} AS closing_key",
        f"count(*) OVER {period_window} AS snapshot_days",
    )


def _apply_filters(
    rows: DataFrame, filters: Mapping[str, Sequence[Value]]
) -> DataFrame:
    for name, values in filters.items():
        rows = rows.where(col(name).isin(list(values)))
    return rows


def _validate_names(
    names: Sequence[str], valid_names: Sequence[str], kind: str
) -> None:
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"unknown {kind} {name!r}; choose from {', '.join(valid_names)}"
            )
