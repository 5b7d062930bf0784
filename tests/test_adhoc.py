"""Tests that ad hoc queries respect each measure's additivity."""

from datetime import date

import pytest

from salesmart.facts.model import INVENTORY, SALES
from salesmart.facts.star import StagedStar, open_star
from salesmart.mart.adhoc import MEASURES, Question, answer
from tests.building import position, stage, store, default_master_rows
from tests.comparing import assert_same_rows


def test_inventory_is_additive_across_stores_but_not_days(spark):
    days = ("2025-10-01", "2025-10-02", "2025-10-03")
    rows = [
        position(day, store_id=store_id) for day in days for store_id in ("S-A", "S-B")
    ]
    star = StagedStar(stage(spark, *default_master_rows(), store("S-B"), *rows))
    query = Question(
        INVENTORY, ["closing_units", "avg_daily_units", "avg_stock_position"]
    )
    assert answer(star, query).collect() == [(200, 200, 100)]


def test_balances_match_month_end_report(spark, built_dir, expected):
    group_by = ["snapshot_year_month", "store_region", "category"]
    query = Question(
        INVENTORY, ["closing_units", "closing_value", "avg_daily_value"], group_by
    )
    assert_same_rows(
        answer(open_star(spark, built_dir), query).collect(),
        expected("SELECT * EXCLUDE (closing_date) FROM month_end_stock_value"),
    )


def test_as_is_applies_to_both_grouping_and_filters(spark, built_dir, expected):
    query = Question(
        SALES,
        ["line_count", "net_sales"],
        by=["category", "order_quarter"],
        where={"customer_loyalty_tier": ["Gold", "Silver"], "is_gift": [False]},
        period=(date(2025, 2, 15), date(2025, 11, 15)),
        as_is=True,
    )
    reference_sql = """
        SELECT p.category, order_quarter, count(*), sum(net_sales_amount)
        FROM sales_detail
        JOIN product_current p USING (product_id) JOIN customer_current USING (customer_id)
        WHERE loyalty_tier IN ('Gold', 'Silver') AND NOT is_gift
            AND order_date BETWEEN '2025-02-15' AND '2025-11-15'
        GROUP BY ALL
    """
    rows = answer(open_star(spark, built_dir), query).collect()
    assert rows
    assert_same_rows(rows, expected(reference_sql))


@pytest.mark.parametrize("fact", [SALES, INVENTORY], ids=["sales", "inventory"])
def test_all_measures_can_be_queried_together(spark, built_dir, fact):
    (row,) = answer(
        open_star(spark, built_dir), Question(fact, list(MEASURES[fact]))
    ).collect()
    assert None not in row


@pytest.mark.parametrize(
    "arguments",
    [
        (INVENTORY, ["quantity_on_hand"]),
        (INVENTORY, ["closing_units"], ["customer_id"]),
        (SALES, []),
    ],
)
def test_rejects_invalid_query(arguments):
    with pytest.raises(ValueError):
        Question(*arguments)
