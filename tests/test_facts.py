"""Tests for fact loaders: point-in-time lookups, reserved members and upserts."""

from decimal import Decimal

import pytest

from salesmart.dimensions.loading import load_dimensions
from salesmart.dimensions.model import CUSTOMER, PRODUCT
from salesmart.facts import jobs
from salesmart.facts.late import late_arriving_sales
from salesmart.facts.loading import load_inventory, load_sales
from salesmart.facts.model import INVENTORY, SALES
from salesmart.facts.restating import restate_facts
from salesmart.facts.star import StoredStar
from salesmart.quality.cleansing import read_clean
from salesmart.quality.outcomes import QUALITY_LOG
from tests.building import (
    customer,
    line,
    position,
    product,
    stage,
    default_master_rows,
    values,
)


def load_fact_rows(warehouse, fact, *rows):
    with warehouse.batch("load") as batch:
        loader = load_sales if fact is SALES else load_inventory
        loader(batch, read_clean(stage(warehouse.spark, *rows), fact.feed))
    return batch.read(fact.table)


@pytest.mark.parametrize(
    "job", [jobs.fact_sales_load, jobs.fact_inventory_load, late_arriving_sales]
)
def test_job_matches_reference_sql(check, job):
    check(job)


def test_backfill_rewrites_only_affected_month_partitions(check, warehouse):
    check(jobs.fact_sales_year_backfill, warehouse.root.path)
    files_before, files_after = (
        set(warehouse.snapshot(n).read(SALES.table).inputFiles()) for n in (1, 2)
    )
    changed_partitions = {
        tuple(path.split("/")[-4:-2]) for path in files_before ^ files_after
    }
    assert files_before & files_after and changed_partitions == {
        ("year_partition=p_2025", f"order_month_key=20250{month}")
        for month in range(1, 7)
    }


def test_late_arriving_line_uses_versions_and_cost_as_of_order_date(spark, warehouse):
    changes = [
        customer(loaded="2025-07-01", loyalty_tier="Gold"),
        product("P-A", "2025-07-01", unit_cost="15"),
    ]
    with warehouse.batch("dimensions") as batch:
        load_dimensions(batch, stage(spark, *default_master_rows(), *changes))
    load_fact_rows(
        warehouse,
        SALES,
        line("SO-1", "2025-12-31", ordered_at="2025-06-30"),
        line(
            "SO-2",
            "2025-12-31",
            ordered_at="2025-07-01",
            shipped_date="",
            promotion_id="PR-X",
        ),
        line(
            "SO-3",
            "2025-12-31",
            product_id="P-X",
            customer_id="N/A",
            shipped_date="soon",
        ),
    )
    columns = (
        "order_number",
        "customer_loyalty_tier",
        "promotion_name",
        "ship_date_key",
        "net_sales_amount",
        "gross_profit_amount",
    )
    assert values(StoredStar(warehouse.snapshot()).sales(*columns), *columns) == [
        (
            "SO-1",
            "Silver",
            "No Promotion",
            20250312,
            Decimal("54.97"),
            Decimal("24.97"),
        ),
        ("SO-2", "Gold", "Unknown", 0, Decimal("54.97"), Decimal("9.97")),
        (
            "SO-3",
            "Not Applicable",
            "No Promotion",
            -1,
            Decimal("54.97"),
            Decimal("54.97"),
        ),
    ]


def test_upsert_preserves_surrogate_key_and_ignores_stale_rows(warehouse):
    initial_df = load_fact_rows(
        warehouse, SALES, line("SO-1", "2025-08-01"), line("SO-2", "2025-08-01")
    )
    updates = [
        line("SO-1", "2025-09-01", quantity="9"),
        line("SO-2", "2025-07-01", quantity="9"),
    ]
    updated_df = load_fact_rows(warehouse, SALES, *updates, line("SO-3", "2025-09-01"))
    assert values(updated_df, "order_number", "quantity") == [
        ("SO-1", 9),
        ("SO-2", 3),
        ("SO-3", 3),
    ]
    stable_columns = ("sales_key", "order_number", "dw_inserted_at")
    assert values(updated_df, *stable_columns)[:2] == values(
        initial_df, *stable_columns
    )
    log_columns = ("batch_id", "rows_inserted", "rows_updated", "rows_unchanged")
    assert values(warehouse.batch_log(), *log_columns) == [(1, 2, 0, 0), (2, 1, 1, 1)]


def test_facts_are_restated_after_late_same_day_dimension_change(spark, warehouse):
    with warehouse.batch("dimensions") as batch:
        load_dimensions(batch, stage(spark, *default_master_rows()))
    days = ("2025-10-01", "2025-10-02")
    load_fact_rows(
        warehouse,
        SALES,
        line("SO-0"),
        *(line(f"SO-{day}", day, ordered_at=day) for day in days),
    )
    load_fact_rows(warehouse, INVENTORY, *(position(day, day) for day in days))
    changes = [
        customer("C-A", days[1], loyalty_tier="Gold"),
        product("P-A", days[1], unit_cost="15"),
    ]
    with warehouse.batch("second batch of the day") as batch:
        load_dimensions(batch, stage(spark, *changes), [CUSTOMER, PRODUCT])
        restate_facts(batch)
    assert values(batch.written(SALES.table), "order_month_key") == [202510, 202510]
    load_fact_rows(warehouse, INVENTORY, position(days[1], quantity_on_hand="7"))

    star = StoredStar(warehouse.snapshot())
    columns = ("order_date_key", "customer_loyalty_tier", "total_cost_amount")
    assert values(star.sales(*columns), *columns) == [
        (20250310, "Silver", 30),
        (20251001, "Silver", 30),
        (20251002, "Gold", 45),
    ]
    columns = ("snapshot_date_key", "product_version", "quantity_on_hand")
    assert values(star.inventory(*columns), *columns) == [
        (20251001, 1, 100),
        (20251002, 2, 7),
    ]


def test_amount_overflow_fails_load(warehouse):
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        load_fact_rows(
            warehouse, SALES, line(quantity="2000000000", unit_price="9999999999")
        )
    assert not warehouse.snapshot().holds(SALES.table)


def test_inventory_rows_colliding_on_unknown_key_are_overwritten_with_warning(
    warehouse,
):
    quantities = {"P-X": "1", "P-Y": "2", "P-Z": "3"}
    rows = [
        position("2025-10-01", product_id=p, quantity_on_hand=n)
        for p, n in quantities.items()
    ]
    fact_df = load_fact_rows(warehouse, INVENTORY, *rows)
    assert values(fact_df, "product_key", "quantity_on_hand") == [(-1, 3)]
    log_df = warehouse.snapshot().read(QUALITY_LOG)
    assert values(log_df, "severity", "records_checked", "records_failed") == [
        ("WARN", 3, 2)
    ]


def test_inventory_key_collisions_are_counted_across_batches(warehouse):
    rows = [
        position("2025-10-01", product_id=product_id) for product_id in ("P-X", "P-Y")
    ]
    for row in (*rows, rows[1]):
        fact_df = load_fact_rows(warehouse, INVENTORY, row)
    assert values(fact_df, "clean_rows") == [2]
    assert values(warehouse.snapshot().read(QUALITY_LOG), "records_failed") == [0, 1, 1]
