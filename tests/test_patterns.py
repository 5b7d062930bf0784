"""Tests for the optional dimensional modelling patterns."""

import pytest

from salesmart.audits.gate import audit_warehouse
from salesmart.facts.model import SALES
from salesmart.patterns import (
    bridge,
    coverage,
    customer_history,
    fulfilment,
    inferred_members,
)
from tests.building import values


@pytest.mark.parametrize(
    "job",
    [
        customer_history.dim_customer_type6,
        fulfilment.fact_order_fulfilment,
        inferred_members.warehouse_placeholder_load,
    ],
)
def test_job_matches_reference_sql(check, job):
    check(job)


def test_inferred_product_load_writes_complete_valid_warehouse(
    check, expected, warehouse
):
    check(inferred_members.dim_product_inferred, warehouse.root.path)
    sales_df = warehouse.snapshot().read(SALES.table)
    assert values(sales_df, "count(*)", "count_if(store_key = -1)") == expected(
        "SELECT count(*), count(*) FILTER (store_id = 'UNKNOWN') FROM fact_sales_load"
    )
    audit_warehouse(warehouse)


def test_profile_keys_map_one_to_one_to_profiles(check):
    result_df = check(customer_history.dim_customer_mini, open_columns=["profile_key"])
    profiles = set(values(result_df, "profile_key", "loyalty_tier", "customer_segment"))
    assert (
        len(profiles)
        == len({row[0] for row in profiles})
        == len({row[1:] for row in profiles})
    )


def test_coverage_fact_has_row_per_covered_day(check, warehouse):
    listings_df = check(coverage.promotion_coverage_unsold, warehouse.root.path)
    coverage_df = warehouse.snapshot().read(coverage.PROMOTION_COVERAGE)
    assert values(listings_df, "sum(covered_days)") == [coverage_df.distinct().count()]


def test_bridge_shares_sum_to_one_per_order(check, warehouse):
    check(bridge.rep_revenue_bridge, warehouse.root.path)
    order_totals_df = (
        warehouse.snapshot()
        .read(bridge.REP_BRIDGE)
        .groupBy("order_number")
        .sum("share")
    )
    assert {round(share, 12) for _, share in order_totals_df.collect()} == {1}
