"""Tests that audits match the reference SQL on valid data and fail on injected corruption."""

import itertools
import random
import shutil
from collections import Counter
from datetime import date

import pytest

from salesmart.audits import constraints, gate, reconciliation, reserved, versions
from salesmart.dimensions.model import CUSTOMER, STORE
from salesmart.facts.model import SALES
from salesmart.facts.star import StoredStar
from salesmart.functions.expressions import with_columns
from salesmart.quality.constraints import ConstraintViolationError
from salesmart.sources.warehouse import Warehouse
from tests.building import make_df, values


@pytest.fixture
def damage(spark, built_dir, tmp_path):
    """Return a function that rewrites one table in a copy of the built warehouse."""

    def rewrite_table(table, transform):
        warehouse = Warehouse(spark, str(shutil.copytree(built_dir, tmp_path / "copy")))
        with warehouse.batch("damage") as batch:
            batch.replace(table, transform(batch.read(table)))
        return warehouse

    return rewrite_table


@pytest.mark.parametrize(
    "audit",
    [
        constraints.audit_foreign_keys,
        reconciliation.audit_batch_reconciliation,
        reserved.dim_reserved_members,
        versions.audit_customer_version_sales,
    ],
)
def test_staging_audit_matches_reference_sql(check, audit):
    check(audit)


@pytest.mark.parametrize(
    "audit",
    [
        constraints.audit_check_constraints,
        constraints.audit_unique_keys,
        reconciliation.audit_revenue_totals,
    ],
)
def test_warehouse_audit_matches_reference_sql(check, built_dir, audit):
    check(audit, built_dir)


def test_overlap_counts_match_pairwise_comparison(spark):
    rng, rows = random.Random(6), []
    for natural_id, version in itertools.product("abcdefgh", range(1, 6)):
        start, end = sorted(date(2025, 1, rng.randint(1, 9)) for _ in range(2))
        rows.append(("dim", natural_id, version, start, end, rng.random() < 0.3))
    schema = (
        "dimension_name string, natural_id string, version_number int, valid_from date, "
        "valid_to date, is_current boolean"
    )
    overlaps, multi_current = Counter(), Counter()
    for _, natural_id, version, start, end, is_current in rows:
        other_versions = [
            row for row in rows if row[1] == natural_id and row[2] != version
        ]
        overlaps[version] += sum(
            max(start, row[3]) <= min(end, row[4]) for row in other_versions
        )
        multi_current[version] += is_current and any(row[5] for row in other_versions)
    violations_df = versions.count_validity_violations(make_df(spark, schema, rows))
    assert values(
        violations_df, "version_number", "overlap_pairs", "multi_current_rows"
    ) == [
        (version, overlaps[version], multi_current[version]) for version in range(1, 6)
    ]


def test_out_of_range_value_fails_range_check(damage):
    warehouse = damage(STORE.table, lambda df: with_columns(df, square_feet="-1"))
    with pytest.raises(ConstraintViolationError, match="ck_dim_store_square_feet"):
        constraints.check_ranges(warehouse)


def test_duplicate_fact_fails_unique_key_audit(spark, data_dir, damage):
    warehouse = damage(
        SALES.table, lambda df: df.union(df.where("order_number = 'SO-A'"))
    )
    with pytest.raises(ConstraintViolationError, match="fact_sales: 1 "):
        constraints.audit_unique_keys(spark, data_dir, warehouse.root.path)


def test_missing_reserved_member_fails_checks_and_orphans_facts(
    spark, data_dir, damage
):
    snapshot = damage(STORE.table, lambda df: df.where("store_key <> -1")).snapshot()
    with pytest.raises(ConstraintViolationError, match="dim_store"):
        reserved.check_reserved_members(snapshot)
    with pytest.raises(ConstraintViolationError, match="fact_sales.store"):
        gate.check_foreign_keys(StoredStar(snapshot))
    orphans_df = constraints.audit_foreign_keys(spark, data_dir, snapshot.root.path)
    assert values(orphans_df.where("orphan_rows > 0"), "role_name") == [
        "store",
        "store",
    ]
    totals_df = reconciliation.audit_revenue_totals(spark, data_dir, snapshot.root.path)
    assert values(
        totals_df.where("object_name = 'sales_detail'"), "gap_to_fact <> 0"
    ) == [True]


def test_versions_overlapping_by_one_day_fail_validity_check(damage):
    extended_valid_to = "if(is_current, valid_to, date_add(valid_to, 1))"
    warehouse = damage(
        CUSTOMER.table, lambda df: with_columns(df, valid_to=extended_valid_to)
    )
    with pytest.raises(ConstraintViolationError, match="dim_customer version 1"):
        gate.check_validity_periods(StoredStar(warehouse.snapshot()))
