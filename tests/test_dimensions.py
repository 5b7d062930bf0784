"""Tests for dimension loaders: SCD types 1 and 2, surrogate keys, reserved and inferred members."""

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from salesmart.dimensions import jobs
from salesmart.dimensions.calendar import calendar
from salesmart.dimensions.inferred import add_placeholders
from salesmart.dimensions.loading import load_dimensions, seed_reserved_members
from salesmart.dimensions.model import CUSTOMER, DIMENSIONS, ORDER_JUNK, PRODUCT, STORE
from salesmart.functions.dates import HIGH_DATE, LOW_DATE
from salesmart.quality.quarantine import REJECTED_REFERENCE_RECORD
from tests.building import (
    customer,
    flag,
    make_df,
    product,
    stage,
    store,
    default_master_rows,
    values,
)


def load(warehouse, dimension, *rows):
    with warehouse.batch("load") as batch:
        load_dimensions(batch, stage(warehouse.spark, *rows), [dimension])
    return batch.read(dimension.table).where(f"{dimension.key} > 0")


@pytest.mark.parametrize(
    "job",
    [
        jobs.dim_customer_scd2,
        jobs.dim_customer_scd2_collated,
        jobs.dim_product_scd2,
        jobs.dim_store_scd1,
        jobs.dim_channel_scd1,
    ],
)
def test_job_matches_reference_sql(check, job):
    check(job)


def test_invalid_promotions_are_quarantined(check, warehouse):
    check(jobs.dim_promotion_scd1, warehouse.root.path)
    rules = set(
        values(warehouse.snapshot().read(REJECTED_REFERENCE_RECORD), "reject_rule")
    )
    assert {"promotion_discount_pct_fraction", "promotion_end_date_not_null"} <= rules


def test_flag_combinations_have_distinct_keys_and_labels(check):
    junk_df = check(
        jobs.dim_order_junk, open_columns=["order_junk_key", "junk_description"]
    )
    keys, labels = zip(*values(junk_df, "order_junk_key", "junk_description"))
    assert keys[:2] == (-1, 0) and len(set(keys)) == len(set(labels)) == len(keys)


def test_surrogate_keys_are_stable_across_batches_and_replays(check):
    rows = check(
        jobs.dim_surrogate_keys, open_columns=["first_key", "surrogate_key"]
    ).collect()
    assert all(row.first_key == row.surrogate_key > 0 for row in rows)
    for name in ("dim_customer", "dim_product"):
        dim_rows = sorted(
            (row for row in rows if row.dimension_name == name),
            key=lambda r: r.first_key,
        )
        assert len({row.first_key for row in dim_rows}) == len(dim_rows)
        in_first_batch = [row.in_first_batch for row in dim_rows]
        assert in_first_batch == sorted(in_first_batch, reverse=True)


def test_scd2_history_matches_row_by_row_processing_regardless_of_batching(warehouse):
    rng = random.Random(4)
    days = [date(2025, 1, 1) + timedelta(days=n) for n in range(7)]
    daily_loads, expected_history = [], {}
    for day in days:
        daily_loads.append([])
        for customer_id in (f"C-{n}" for n in range(60) if rng.random() < 0.7):
            tier, city, email = (
                rng.choice(options) for options in ("AAAB", "XXXY", "12")
            )
            attributes = {
                "loyalty_tier": tier,
                "city_name": city,
                "email": email,
                "signup_date": str(day),
            }
            daily_loads[-1].append(customer(customer_id, str(day), **attributes))
            versions = expected_history.setdefault(customer_id, [])
            if not versions or versions[-1]["tracked"] != (tier, city):
                if versions:
                    versions[-1]["to"] = day - timedelta(days=1)
                valid_from = LOW_DATE if day == days[0] else day
                versions.append(
                    {
                        "tracked": (tier, city),
                        "from": valid_from,
                        "to": HIGH_DATE,
                        "day": day,
                    }
                )
            versions[-1]["email"] = email
    for start, end in ((0, 2), (2, 3), (3, 7)):
        dim_df = load(warehouse, CUSTOMER, *sum(daily_loads[start:end], []))
    columns = "customer_id version_number loyalty_tier city email signup_date valid_from valid_to"
    assert values(dim_df, *columns.split()) == sorted(
        (
            customer_id,
            version_number,
            *version["tracked"],
            version["email"],
            versions[0]["day"],
            version["from"],
            version["to"],
        )
        for customer_id, versions in expected_history.items()
        for version_number, version in enumerate(versions, start=1)
    )


def test_reload_is_idempotent_and_does_not_rewrite_closed_version_files(warehouse):
    rows = [
        customer(),
        customer(loaded="2025-07-01", loyalty_tier="Gold", city_name="Fir"),
    ]
    initial_df = load(warehouse, CUSTOMER, *rows)
    closed_files = warehouse.snapshot().read(CUSTOMER.table, [False]).inputFiles()
    reloaded_df = load(warehouse, CUSTOMER, *rows)
    assert values(reloaded_df, *reloaded_df.columns) == values(
        initial_df, *initial_df.columns
    )
    assert values(reloaded_df, "version_number", "valid_to") == [
        (1, date(2025, 6, 30)),
        (2, HIGH_DATE),
    ]
    assert (
        warehouse.snapshot().read(CUSTOMER.table, [False]).inputFiles() == closed_files
    )


def test_second_same_day_change_updates_current_version(warehouse):
    initial_df = load(
        warehouse,
        PRODUCT,
        product(),
        product(loaded="2025-10-01T01:00", unit_cost="11"),
    )
    updated_df = load(
        warehouse, PRODUCT, product(loaded="2025-10-01T02:00", unit_cost="12")
    )
    assert values(updated_df, "version_number", "unit_cost") == [(1, 10), (2, 12)]
    stable_columns = ("product_key", "valid_from", "valid_to")
    assert values(updated_df, *stable_columns) == values(initial_df, *stable_columns)


def test_same_day_revert_removes_new_version(warehouse):
    load(
        warehouse,
        CUSTOMER,
        customer(),
        customer(loaded="2025-10-01T01:00", loyalty_tier="Gold"),
    )
    dim_df = load(warehouse, CUSTOMER, customer(loaded="2025-10-01T02:00"))
    assert values(dim_df, "version_number", "loyalty_tier", "is_current") == [
        (1, "Silver", True)
    ]


def test_audit_columns_are_updated_only_for_changed_stores(warehouse):
    initial_df = load(warehouse, STORE, store("S-1"), store("S-2"), store("S-3"))
    updates = [store("S-1", "2025-07-01"), store("S-2", "2025-07-01", store_name="New")]
    updated_df = load(warehouse, STORE, *updates, store("S-4", "2025-07-01"))
    assert values(
        updated_df, "store_id", "dw_batch_id", "dw_updated_at > dw_inserted_at"
    ) == [
        ("S-1", 1, False),
        ("S-2", 2, True),
        ("S-3", 1, False),
        ("S-4", 2, False),
    ]
    stable_columns = ("store_id", "store_key", "dw_inserted_at")
    assert values(updated_df, *stable_columns)[:3] == values(
        initial_df, *stable_columns
    )
    row_counts = values(
        warehouse.batch_log(), "batch_id", "rows_inserted", "rows_updated"
    )
    assert row_counts == [(1, 3, 0), (2, 1, 1)]


def test_new_flag_values_append_combinations_without_changing_existing_rows(warehouse):
    initial_df = load(warehouse, ORDER_JUNK, *default_master_rows())
    updated_df = load(
        warehouse, ORDER_JUNK, *default_master_rows(), flag("payment_method", "Cash")
    )
    rows = values(updated_df, *updated_df.columns)
    assert len(rows) == 4 and rows[:2] == values(initial_df, *initial_df.columns)


def test_seeding_reserved_members_is_idempotent(warehouse):
    with warehouse.batch("seed") as batch:
        assert seed_reserved_members(batch) == 2 * len(DIMENSIONS)
        assert seed_reserved_members(batch) == 0


def test_inferred_member_is_updated_in_place_when_source_row_arrives(spark, warehouse):
    load(warehouse, PRODUCT, product())
    for _ in range(2):
        with warehouse.batch("infer") as batch:
            referenced_ids_df = make_df(
                spark, "product_id string", [("P-A",), ("P-NEW",), ("N/A",)]
            )
            add_placeholders(batch, PRODUCT, referenced_ids_df)
    inferred_df = PRODUCT.real_members(batch).where("product_id <> 'P-A'")
    ((inferred_key, inferred_name),) = values(
        inferred_df, "product_key", "product_name"
    )
    dim_df = load(warehouse, PRODUCT, product("P-NEW", "2025-09-01", unit_cost="4.50"))
    resolved_df = dim_df.where("product_id = 'P-NEW'")
    assert inferred_name == "Unknown"
    assert values(
        resolved_df, "product_key", "unit_cost", "valid_from", "valid_to"
    ) == [(inferred_key, Decimal("4.50"), date(2025, 9, 1), HIGH_DATE)]


def test_fiscal_periods_weeks_and_holidays(spark):
    dates_df = calendar(spark).where("date_key IN (20210101, 20250630, 20250701)")
    columns = (
        "date_key",
        "fiscal_year",
        "fiscal_quarter",
        "week_of_year",
        "is_holiday",
    )
    assert values(dates_df, *columns) == [
        (20210101, 2021, 3, 53, True),
        (20250630, 2025, 4, 27, False),
        (20250701, 2026, 1, 27, False),
    ]
