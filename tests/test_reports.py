"""Check views, rollups and reports against reference SQL, from both staging and the warehouse."""

import math

import pytest

from salesmart import cross_checks
from salesmart.audits.reconciliation import audit_revenue_lineage
from salesmart.mart import adhoc, rollups
from salesmart.models.promotion_lift import promotion_lift_model
from salesmart.reports import (
    baskets,
    customers,
    drill_across,
    estimates,
    outlets,
    products,
    promotions,
    stock,
    stock_runs,
    trends,
)
from tests.building import values
from tests.comparing import connect_duckdb


@pytest.fixture(params=["data_dir", "built_dir"], ids=["staged", "stored"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "report",
    [
        rollups.sales_monthly_rollup,
        rollups.customer_rfm,
        adhoc.adhoc_star_query,
        trends.monthly_revenue_growth,
        trends.monthly_revenue_yoy,
        trends.daily_revenue_prior_year,
        trends.margin_trend_by_tier,
        trends.order_to_ship_months,
        products.top_products,
        products.category_best_sellers,
        products.category_subtotals,
        products.average_selling_price,
        outlets.store_ranking,
        outlets.store_period_revenue,
        outlets.channel_daily_revenue,
        outlets.channel_monthly_revenue,
        outlets.region_quarter_revenue,
        customers.customer_value_quartiles,
        customers.tier_revenue_as_was_as_is,
        promotions.promoted_vs_unpromoted,
        promotions.promotion_window_trend,
        promotions.promotion_window_compliance,
        promotion_lift_model,
        audit_revenue_lineage,
        stock.stock_alerts,
        stock.stockout_frequency,
        stock.stock_balances,
        stock.product_version_stock,
        stock.month_end_stock_value,
        stock_runs.stockout_spells,
        stock_runs.inventory_snapshot_gaps,
        drill_across.drill_across_lines,
        drill_across.drill_across_monthly,
        baskets.basket_affinity,
        baskets.frequent_baskets,
    ],
)
def test_report_matches_reference_sql(check, source, report):
    check(report, source=source)


def test_approx_distinct_counts_are_within_tolerance_at_every_rollup_level(
    spark, samples
):
    sample_dir = str(samples / "sf0.01")
    exact_rows = (
        connect_duckdb(sample_dir)
        .sql(cross_checks.build_statement("exact_distinct_rollup"))
        .fetchall()
    )
    actual = {
        row[:5]: row[5:]
        for row in estimates.approx_distinct_rollup(spark, sample_dir).collect()
    }
    assert actual.keys() == {row[:5] for row in exact_rows}
    for row in exact_rows:
        assert actual[row[:5]] == pytest.approx(row[5:], rel=0.05, abs=2)


def test_approx_order_value_quantiles_are_within_rank_tolerance(spark, samples):
    sample_dir = str(samples / "sf0.01")
    exact_rows = (
        connect_duckdb(sample_dir)
        .sql(cross_checks.build_statement("sorted_order_values"))
        .fetchall()
    )
    actual = {
        row[:2]: row
        for row in estimates.approx_order_value_quantiles(spark, sample_dir).collect()
    }
    assert len(actual) == len(exact_rows)
    for year, channel, sorted_values in exact_rows:
        row, n = actual[year, channel], len(sorted_values)
        assert (row.order_count, row.min_value, row.max_value) == (
            n,
            sorted_values[0],
            sorted_values[-1],
        )
        for name, q in estimates.QUANTILES.items():
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n) + 1, n)
            assert (
                sorted_values[min_rank - 1] <= row[name] <= sorted_values[max_rank - 1]
            )
