"""Dimensions too large to broadcast add no extra fact shuffle. All test data is synthetic."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from salesmart.dimensions.loading import load_dimensions, seed_reserved_members
from salesmart.dimensions.lookup import Lookup, join_dimensions, join_dimensions_by_slot
from salesmart.dimensions.model import CUSTOMER, PRODUCT, STORE
from salesmart.facts.loading import load_inventory, load_sales
from salesmart.facts.model import INVENTORY, SALES
from salesmart.facts.restating import restate_facts
from salesmart.facts.star import StagedStar
from salesmart.functions.expressions import literal, to_select_list
from salesmart.mart.rollups import ROLLUPS, SALES_MONTHLY
from salesmart.operators import slots
from salesmart.operators.combine import union_all
from salesmart.operators.slots import RangeBuckets
from salesmart.patterns.inferred_members import summarise_early_arriving_sales
from salesmart.quality.constraints import (
    ConstraintViolationError,
    check_batch_constraints,
)
from salesmart.quality.validation import BatchValidator
from salesmart.session import materialize
from salesmart.sources.staging import Staging
from tests.building import customer, line, position, product, stage, store, values
from tests.test_shuffle_volume import (
    PADDING_EXPR,
    PADDING_BYTES,
    ROWS,
    measured,
    make_padded_rows,
)

pytestmark = pytest.mark.usefixtures("large_dimensions")


def test_sales_load_shuffles_once_for_lookups_and_write(spark, warehouse):
    lines_df = make_padded_rows(
        spark, SALES.feed, line(), order_number="greatest(id, 20)"
    )
    with warehouse.batch("sales") as batch:
        load_dimensions(batch, stage(spark, customer(), product()), [CUSTOMER, PRODUCT])
        with measured(spark) as metrics:
            load_sales(batch, lines_df)
    matched_df = batch.read(SALES.table).where("customer_key > 0 AND unit_cost = 10")
    assert values(matched_df, "source_row_num") == list(range(20, ROWS))
    assert batch.effects[SALES.table]["rows_inserted"] == ROWS - 20
    assert 0 < metrics.shuffled < 1.4 * PADDING_BYTES


def test_slot_join_matches_regular_join_and_spreads_hot_key(spark, monkeypatch):
    monkeypatch.setattr(slots, "ROWS_PER_SLOT", 500)
    df = spark.range(ROWS).selectExpr(
        "id",
        "CASE id % 9 WHEN 0 THEN NULL WHEN 1 THEN 'N/A' WHEN 2 THEN concat('C-', id % 23) "
        "ELSE 'C-0' END AS customer_id",
        "concat('S-', id % 7) AS store_id",
        "int(nullif(id % 41, 40)) AS day_key",
        "DATE'2025-01-01' + day_key AS day",
    )
    versions_with_gaps_df = spark.range(60).selectExpr(
        "concat('C-', id DIV 3) AS customer_id",
        "DATE'2025-01-03' + int(id % 3 * 10) AS valid_from",
        "valid_from + int(8 + id % 2) AS valid_to",
        "string(id) AS city",
    )
    stores_df = spark.range(2, 90).selectExpr(
        "concat('S-', id) AS store_id", "hex(id) AS store_name"
    )
    lookups = [
        Lookup(
            CUSTOMER,
            versions_with_gaps_df,
            {"city": "city", "customer_id": "customer_id"},
        ),
        Lookup(STORE, stores_df, {"store_name": "store_name"}),
    ]
    assert all(lookup.is_large for lookup in lookups)
    joined_df = join_dimensions_by_slot(
        df, lookups, "day", RangeBuckets(df, "day_key", ["id"])
    )
    columns = ("id", "day", "customer_id", "city", "store_name")
    assert values(joined_df, *columns) == values(
        join_dimensions(df, lookups, "day"), *columns
    )
    partition_ids = values(joined_df, "spark_partition_id()")
    assert max(map(partition_ids.count, set(partition_ids))) < 700


def test_late_arriving_member_shuffles_only_affected_sales(spark, warehouse):
    overrides = {
        "order_number": "id",
        "store_id": f"if(id < 20, 'S-A', {PADDING_EXPR})",
        "_source_system": "''",
    }
    with warehouse.batch("sales") as batch:
        load_sales(batch, make_padded_rows(spark, SALES.feed, line(), **overrides))
    with warehouse.batch("stores") as batch:
        load_dimensions(batch, stage(spark, store()), [STORE])
        with measured(spark) as metrics:
            restate_facts(batch)
    assert values(batch.read(SALES.table), "count(*)", "count_if(store_key > 0)") == [
        (ROWS, 20)
    ]
    assert 0 < metrics.shuffled < PADDING_BYTES / 5


def test_inventory_load_shuffles_once_for_lookups_and_write(spark, warehouse):
    overrides = {
        "snapshot_date": "DATE'2025-03-01' + int(greatest(id, 20) % 50)",
        "product_id": "concat('P-', id DIV 50)",
        "store_id": "concat('S-', id)",
    }
    positions_df = make_padded_rows(spark, INVENTORY.feed, position(None), **overrides)
    with warehouse.batch("stock") as batch:
        load_dimensions(
            batch, stage(spark, *(product(f"P-{n}") for n in range(100))), [PRODUCT]
        )
        with measured(spark) as metrics:
            load_inventory(batch, positions_df)
    expected = [(n, 21 if n == 20 else 1) for n in range(20, ROWS)]
    assert (
        values(batch.read(INVENTORY.table), "source_row_num", "clean_rows") == expected
    )
    assert 0 < metrics.shuffled < 1.4 * PADDING_BYTES


def test_monthly_rollup_does_not_shuffle_per_order_amounts(spark):
    constant_columns = """order_year_month order_year order_month order_month_name
        category channel_name channel_group quantity""".split()
    measures = "gross_sales discount net_sales total_cost gross_profit".split()

    def measure_shuffle_bytes(cardinality):
        lines_df = spark.range(50_000).selectExpr(
            "string(id DIV 2) AS order_number",
            *(f"1 AS {name}" for name in constant_columns),
            *(
                f"pmod(xxhash64(id, '{name}'), {cardinality}) AS {name}_amount"
                for name in measures
            ),
        )
        with measured(spark) as metrics:
            (month_row,) = ROLLUPS[SALES_MONTHLY](
                SimpleNamespace(sales=lines_df.select)
            ).collect()
        assert (month_row.order_count, month_row.line_count) == (25_000, 50_000)
        return metrics.shuffled

    assert measure_shuffle_bytes(10**8) < 1.2 * measure_shuffle_bytes(1)


def test_early_arriving_sales_are_found_without_shuffling_other_sales(spark, warehouse):
    master_staging = stage(spark, product(), product("P-B", loaded="2025-08-01"))
    with warehouse.batch("sales") as batch:
        load_dimensions(batch, master_staging, [PRODUCT])
        product_keys = dict(
            values(batch.read(PRODUCT.table), "product_id", "product_key")
        )
        sales_df = spark.range(100_000).selectExpr(
            f"if(id BETWEEN 10 AND 12, {product_keys['P-B']}, {product_keys['P-A']}) AS product_key",
            "DATE'1899-12-30' + int(id) AS sent_order_date",
        )
        batch.append(SALES.table, union_all([SALES.table.empty(spark), sales_df]))
    with measured(spark) as metrics:
        assert values(
            summarise_early_arriving_sales(batch), "product_id", "fact_rows"
        ) == [("P-A", 2), ("P-B", 3)]
    assert 0 < metrics.shuffled < 50_000


def test_cleaning_large_extract_shuffles_only_duplicate_rows(spark, warehouse):
    table, constants = customer()
    columns = {name: literal(value) for name, value in constants.items()}
    columns |= {"customer_id": "greatest(id, 20)", "customer_name": PADDING_EXPR}
    columns |= {"_source_file": "''", "_source_row_num": "greatest(id, 20)"}
    staged_df = materialize(
        table.conform(spark.range(ROWS).selectExpr(*to_select_list(columns))), "staged"
    )
    with warehouse.batch("customers") as batch, measured(spark) as metrics:
        BatchValidator(batch, Staging(spark, lambda _: staged_df)).clean(
            [CUSTOMER.feed]
        )
    assert values(batch.read(CUSTOMER.feed.clean_table), "source_row_num") == list(
        range(20, ROWS)
    )
    assert 0 < metrics.shuffled < PADDING_BYTES / 5


def test_foreign_key_check_does_not_shuffle_valid_facts(spark, warehouse):
    def make_sales(row_count, **key_overrides):
        default_keys = {role.key: "-1" for role in SALES.roles}
        df = spark.range(row_count).selectExpr(
            "'SO-A' AS order_number", *to_select_list(default_keys | key_overrides)
        )
        return union_all([SALES.table.empty(spark), df])

    with warehouse.batch("sales") as batch:
        seed_reserved_members(batch)
        batch.append(SALES.table, make_sales(200_000))
        with measured(spark) as metrics, pytest.raises(
            ConstraintViolationError, match=r"\(unique: 1\)"
        ):
            check_batch_constraints(batch)
        assert 0 < metrics.shuffled < 50_000
        batch.append(
            SALES.table,
            make_sales(3, customer_key="7", product_key="nullif(-1, id - 1)"),
        )
        batch.append(SALES.table, make_sales(2, store_key="NULL"))
        with pytest.raises(ConstraintViolationError, match="foreign_key: 5"):
            check_batch_constraints(batch)


def test_staged_lines_shuffle_once_for_deduplication_and_lookups(spark):
    table, constants = line()
    columns = {name: literal(value) for name, value in constants.items()}
    columns |= {"order_number": "greatest(id, 20)", "_source_row_num": "id"}
    columns |= {"_source_file": f"concat(lpad(id, 4, '0'), {PADDING_EXPR})"}
    lines_df = materialize(
        table.conform(spark.range(ROWS).selectExpr(*to_select_list(columns))), "lines"
    )
    master_staging = stage(
        spark,
        *(
            make_row(f"{prefix}-A")
            for make_row in (customer, product)
            for prefix in "CPQRS"
        ),
    )
    star = StagedStar(
        Staging(
            spark,
            lambda source: lines_df if source is table else master_staging.read(source),
        )
    )
    output_columns = ("source_row_num", "customer_city", "brand")
    with measured(spark) as metrics:
        actual = values(star.sales(*output_columns), *output_columns)
    assert actual == [(n, "Elm", "Brand") for n in range(20, ROWS)]
    assert 0 < metrics.shuffled < 1.4 * PADDING_BYTES


def test_duplicates_exceeding_slot_size_are_dropped_before_slot_shuffle(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(slots, "ROWS_PER_SLOT", 5)
    master_rows = (
        make_row(f"{prefix}-A")
        for make_row in (customer, product)
        for prefix in "CPQRS"
    )
    star = StagedStar(
        stage(spark, *master_rows, *(line(quantity=str(n)) for n in range(1, 21)))
    )
    sales_df = star.sales("quantity", "customer_city", "brand")
    assert values(sales_df, *sales_df.columns) == [(20, "Elm", "Brand")]
    sales_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange shufflepartitionid")
    assert "WindowGroupLimit [order_number" in pre_shuffle_plan
