"""Tests that load-time key checks do not shuffle one row per key. All rows are synthetic."""

from datetime import date

import pytest

from salesmart.dimensions.loading import seed_reserved_members
from salesmart.facts.model import INVENTORY, SALES
from salesmart.functions.expressions import literal, to_select_list
from salesmart.operators.combine import union_all
from salesmart.quality.constraints import (
    ConstraintViolationError,
    check_batch_constraints,
)
from salesmart.quality.validation import superseded_rows
from salesmart.sources.staging import Staging
from tests.building import position, values
from tests.test_shuffle_volume import measured

NUM_KEYS = 100_000


def test_uniqueness_check_limits_shuffle_and_counts_each_duplicate_key_once(
    spark, warehouse
):
    def make_sales_df(num_rows):
        df = spark.range(num_rows).selectExpr(
            "string(id DIV 50) AS order_number",
            "id % 50 + 1 AS order_line_number",
            *(f"-1 AS {role.key}" for role in SALES.roles),
        )
        return union_all([SALES.table.empty(spark), df])

    with warehouse.batch("sales") as batch:
        seed_reserved_members(batch)
        batch.append(SALES.table, make_sales_df(NUM_KEYS))
        with measured(spark) as metrics:
            check_batch_constraints(batch)
        batch.append(SALES.table, make_sales_df(3).union(make_sales_df(1)))
        with pytest.raises(ConstraintViolationError, match=r"\(unique: 3\)"):
            check_batch_constraints(batch)
    assert 0 < metrics.shuffled < NUM_KEYS


def test_counts_superseded_inventory_rows_per_load_date_with_limited_shuffle(spark):
    table, defaults = position(None)
    column_exprs = {name: literal(value) for name, value in defaults.items()} | {
        "product_id": f"id % {NUM_KEYS} DIV 50",
        "snapshot_date": "DATE'2025-03-01' + int(id % 50)",
        "quantity_on_hand": "1",
        "_source_file": "''",
        "_source_row_num": "id",
        "_loaded_at": f"if(id < {NUM_KEYS + 7}, DATE'2025-07-01', DATE'2025-07-02')",
    }
    staged_df = table.conform(
        spark.range(NUM_KEYS + 20).selectExpr(*to_select_list(column_exprs))
    )
    with measured(spark) as metrics:
        counts_df = superseded_rows(Staging(spark, lambda _: staged_df), INVENTORY.feed)
        actual = values(counts_df, "load_date", "rows_superseded")
    assert actual == [(date(2025, 7, 1), 7), (date(2025, 7, 2), 0)]
    assert 0 < metrics.shuffled < NUM_KEYS
