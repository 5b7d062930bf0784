"""Incremental loads ingest each row once and match a full build, however the input is split."""

from datetime import date
from decimal import Decimal

import pytest
from salesmart.audits.gate import audit_warehouse
from salesmart.dimensions.model import CUSTOMER, PRODUCT
from salesmart.facts.model import INVENTORY, SALES
from salesmart.facts.star import StoredStar
from salesmart.plans.loads import LoadOptions, load_increment
from salesmart.quality.quarantine import REJECTED_RECORD
from salesmart.reports.outlets import store_ranking
from tests.building import (
    line,
    position,
    product,
    stage,
    store,
    default_master_rows,
    values,
)
from tests.comparing import connect_duckdb


def test_same_timestamp_out_of_order_and_appended_batches_are_ingested_once(
    spark, warehouse
):
    def make_line(order_number, batch_id, load_time, **overrides):
        return line(
            order_number,
            f"2025-07-01T{load_time}",
            _load_batch_id=batch_id,
            **overrides,
        )

    invalid_line = make_line("SO-BAD", 5, "02:00", quantity="0")
    initial_rows = [make_line("SO-1", 5, "02:00"), invalid_line]
    later_rows = [
        make_line("SO-2", 6, "02:00"),
        make_line("SO-3", 4, "01:59"),
        make_line("SO-4", 5, "02:00"),
        invalid_line,
    ]
    for rows in (initial_rows, initial_rows + later_rows, initial_rows + later_rows):
        batch = load_increment(warehouse, stage(spark, *rows))
    assert values(batch.read(SALES.table), "order_number") == [
        "SO-1",
        "SO-2",
        "SO-3",
        "SO-4",
    ]
    assert values(batch.read(REJECTED_RECORD), "batch_id") == [1, 2]
    counters = values(warehouse.batch_log(), "batch_id", "rows_read", "rows_inserted")
    assert counters == [(1, 2, 1), (2, 4, 3), (3, 0, 0)]


def test_late_arriving_members_restate_facts_and_rewrite_only_affected_partitions(
    spark, warehouse
):
    initial_rows = [
        *default_master_rows(),
        line("SO-1", ordered_at="2025-03-10"),
        line("SO-2", ordered_at="2025-03-11"),
        line("SO-3", ordered_at="2025-03-12", store_id="S-NEW"),
        line("SO-4", ordered_at="2099-01-01"),
        position("2025-06-29", "2025-06-30", store_id="S-NEW", quantity_on_hand="1"),
        position("2025-06-29", "2025-06-30", store_id="S-X", quantity_on_hand="2"),
    ]
    later_rows = [
        store("S-NEW", "2025-07-01"),
        product("P-A", "2025-07-01", unit_cost="15"),
        line("SO-2", "2025-07-01", ordered_at="2025-03-11", quantity="1"),
        position("2025-06-29", "2025-07-01", store_id="S-Y", quantity_on_hand="3"),
    ]
    before = load_increment(
        warehouse, stage(spark, *initial_rows), LoadOptions(by_day=True)
    )
    after = load_increment(warehouse, stage(spark, *later_rows))
    columns = ("order_number", "store_id", "total_cost_amount")
    assert values(StoredStar(after).sales(*columns), *columns) == [
        ("SO-1", "S-A", 30),
        ("SO-2", "S-A", 10),
        ("SO-3", "S-NEW", 30),
        ("SO-4", "S-A", 45),
    ]
    columns = ("store_id", "quantity_on_hand", "clean_rows")
    assert values(StoredStar(after).inventory(*columns), *columns) == [
        ("S-NEW", 1, 1),
        ("UNKNOWN", 3, 2),
    ]
    old_df, new_df = (batch.read(SALES.table) for batch in (before, after))
    assert values(old_df, "order_number", "sales_key") == values(
        new_df, "order_number", "sales_key"
    )
    (unchanged_file,) = set(old_df.inputFiles()) & set(new_df.inputFiles())
    assert "order_period_key=20250310" in unchanged_file


def test_restated_and_resent_lines_share_one_write(spark, warehouse):
    initial_rows = [
        line(order, "2025-07-02", store_id="S-NEW")
        for order in ("SO-1", "SO-2", "SO-3")
    ]
    later_rows = [
        store("S-NEW", "2025-07-03"),
        line("SO-2", "2025-07-03", store_id="S-NEW", quantity="1"),
        line("SO-3", "2025-07-01", quantity="2"),
    ]
    before = load_increment(
        warehouse, stage(spark, *default_master_rows(), *initial_rows)
    )
    after = load_increment(warehouse, stage(spark, *later_rows))
    columns = ("order_number", "store_id", "quantity")
    assert values(StoredStar(after).sales(*columns), *columns) == [
        ("SO-1", "S-NEW", 3),
        ("SO-2", "S-NEW", 1),
        ("SO-3", "S-NEW", 3),
    ]
    old_df, new_df = (batch.read(SALES.table) for batch in (before, after))
    assert values(old_df, "order_number", "sales_key") == values(
        new_df, "order_number", "sales_key"
    )
    row_counts = after.effects[SALES.table]
    assert row_counts == {"rows_inserted": 0, "rows_updated": 1, "rows_unchanged": 1}
    assert len(warehouse.root.glob("warehouse/fact_sales/write=000002-*")) == 1


def test_profit_is_independent_of_sale_and_product_arrival_order(spark, warehouse):
    loads = [
        [product(), line("SO-1", product_id="P-1"), product("P-2", "2025-07-01")],
        [product("P-1", "2025-08-01"), line("SO-2", "2025-08-01", product_id="P-2")],
    ]
    options = LoadOptions(placeholders=True)
    before, after = (
        load_increment(warehouse, stage(spark, *rows), options) for rows in loads
    )
    columns = ("order_number", "product_key", "gross_profit_amount")
    ((_, product_key, profit),) = values(before.read(SALES.table), *columns)
    first_sale, second_sale = values(after.read(SALES.table), *columns)
    assert (profit, first_sale[1:], second_sale[2]) == (
        Decimal("54.97"),
        (product_key, Decimal("24.97")),
        first_sale[2],
    )
    backfilled_df = after.read(PRODUCT.table).where(f"product_key = {product_key}")
    assert values(backfilled_df, "version_number", "category", "valid_from") == [
        (1, "Tools", date(2025, 8, 1))
    ]
    audit_warehouse(warehouse)
