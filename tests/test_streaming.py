"""Test that streams match a full batch load, regardless of micro-batch boundaries and order."""

from datetime import date, datetime
from functools import partial
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salesmart.dimensions.jobs import select_history_columns
from salesmart.dimensions.loading import load_dimensions
from salesmart.dimensions.model import CHANNEL, CUSTOMER
from salesmart.facts.jobs import SALES_SUMMARY_COLUMNS
from salesmart.facts.loading import load_sales
from salesmart.facts.star import StoredStar
from salesmart.quality.cleansing import read_clean
from salesmart.quality.feeds import ORDER_LINES
from salesmart.quality.quarantine import REJECTED_RECORD
from salesmart.sources.staging import (
    STG_CUSTOMER,
    STG_INVENTORY,
    STG_ORDER_LINE,
    Staging,
)
from salesmart.streaming.change_log import MEMBER_STATUS, stream_changes
from salesmart.streaming.follow import Inbox, follow
from salesmart.streaming.history import stream_history, update_history
from salesmart.streaming.sales import (
    CHANNEL_DAILY_REVENUE,
    stream_channel_revenue,
    stream_sales_fact,
)
from salesmart.streaming.stock import STOCK_POSITIONS, stream_stock
from tests.building import (
    channel,
    customer,
    line,
    position,
    rows_for_table,
    stage,
    to_arrow,
    values,
    write_rows,
)
from tests.comparing import assert_same_rows


@pytest.fixture
def arrive(warehouse, tmp_path):
    """Provide a runner that restarts a stream per micro-batch and returns the final snapshot."""
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()

    def run_stream(start_stream, *micro_batches):
        for micro_batch in micro_batches:
            pq.write_table(
                micro_batch, inbox_dir / f"{len(list(inbox_dir.iterdir()))}.parquet"
            )
            start_stream(
                warehouse, Inbox(str(inbox_dir), files_per_piece=1)
            ).awaitTermination()
        return warehouse.snapshot()

    return run_stream


def split_newest_first(data_dir, table, num_chunks):
    rows = pq.read_table(f"{data_dir}/{table.name}.parquet").sort_by(
        [("_loaded_at", "descending")]
    )
    chunk_size = len(rows) // num_chunks + 1
    return [
        rows.slice(offset, chunk_size) for offset in range(0, len(rows), chunk_size)
    ]


def piece(table, *rows):
    return to_arrow(table.schema, rows_for_table(table, rows))


def test_order_lines_in_reverse_order(spark, data_dir, warehouse, arrive, expected):
    with warehouse.batch("dimensions") as batch:
        load_dimensions(batch, Staging.in_folder(spark, data_dir))
    snapshot = arrive(
        stream_sales_fact, *split_newest_first(data_dir, STG_ORDER_LINE, 3)
    )
    assert_same_rows(
        StoredStar(snapshot).sales(*SALES_SUMMARY_COLUMNS).collect(),
        expected(f"SELECT {', '.join(SALES_SUMMARY_COLUMNS)} FROM fact_sales_load"),
    )
    expected_totals = expected(
        "SELECT sum(rows_read), sum(rows_rejected) FROM staged_loads "
        "WHERE source_object = 'stg_sales_order_line'"
    )
    assert (
        values(warehouse.batch_log(), "sum(rows_read)", "sum(rows_rejected)")
        == expected_totals
    )
    assert snapshot.read(REJECTED_RECORD).count() == expected_totals[0][1]


def test_replayed_micro_batch_is_not_reapplied(warehouse, arrive):
    arrive(
        stream_sales_fact,
        piece(STG_ORDER_LINE, line("SO-1"), line("SO-2", quantity="0")),
    )
    # Simulate a crash between publishing a micro-batch and Spark committing it to the checkpoint.
    for commit_file in Path(
        warehouse.root.path, "meta/streams/sales_fact/commits"
    ).iterdir():
        commit_file.unlink()
    snapshot = arrive(stream_sales_fact, piece(STG_ORDER_LINE, line("SO-3")))
    assert snapshot.batch_id == 2 and snapshot.read(REJECTED_RECORD).count() == 1
    assert values(StoredStar(snapshot).sales("order_number"), "order_number") == [
        "SO-1",
        "SO-3",
    ]


def test_micro_batches_use_adaptive_query_execution(arrive):
    def record_aqe_setting(batch, rows):
        batch.marks["adaptive"] = rows.sparkSession.conf.get(
            "spark.sql.adaptive.enabled"
        )

    start_stream = partial(
        follow, source=STG_ORDER_LINE, name="probe", apply_piece=record_aqe_setting
    )
    assert (
        arrive(start_stream, piece(STG_ORDER_LINE, line())).marks["adaptive"] == "true"
    )


def test_customer_extracts_in_reverse_order(data_dir, arrive, expected):
    snapshot = arrive(stream_history, *split_newest_first(data_dir, STG_CUSTOMER, 3))
    members_df = StoredStar(snapshot).members(CUSTOMER)
    assert_same_rows(
        select_history_columns(CUSTOMER, members_df).collect(),
        expected("FROM dim_customer_scd2"),
    )
    assert values(members_df, "count(DISTINCT customer_key) = count(*)") == [True]


@pytest.mark.parametrize("resent_from", [date(2025, 10, 1), date(2025, 8, 1)])
def test_stream_extends_batch_loaded_scd2_history(
    spark, data_dir, warehouse, expected, resent_from
):
    staging = Staging.in_folder(spark, data_dir)
    with warehouse.batch("batch load") as initial_batch:
        load_dimensions(initial_batch, staging.before(date(2025, 10, 1)), [CUSTOMER])
    with warehouse.batch("piece") as stream_batch:
        update_history(
            stream_batch, staging.since(resent_from).read(STG_CUSTOMER), CUSTOMER
        )
    before_df, after_df = (
        StoredStar(batch).members(CUSTOMER) for batch in (initial_batch, stream_batch)
    )
    assert_same_rows(
        select_history_columns(CUSTOMER, after_df).collect(),
        expected("FROM dim_customer_scd2"),
    )
    key_columns = ("customer_id", "version_number", "customer_key")
    assert set(values(before_df, *key_columns)) < set(values(after_df, *key_columns))


def test_sales_are_not_orphaned_when_late_row_removes_dimension_version(
    spark, warehouse, arrive
):
    incorrect_row = customer(loaded="2025-08-01T01:00", loyalty_tier="Gold")
    arrive(stream_history, piece(STG_CUSTOMER, customer(), incorrect_row))
    with warehouse.batch("sales") as batch:
        lines = [
            line("SO-1", ordered_at="2025-09-01"),
            line("SO-2", ordered_at="2099-01-01"),
        ]
        load_sales(batch, read_clean(stage(spark, *lines), ORDER_LINES))
    snapshot = arrive(
        stream_history, piece(STG_CUSTOMER, customer(loaded="2025-08-01T02:00"))
    )
    tiers_df = StoredStar(snapshot).sales("customer_loyalty_tier")
    assert values(tiers_df, "customer_loyalty_tier") == ["Silver", "Silver"]


def test_amended_line_is_removed_from_previous_channel_totals(spark, warehouse, arrive):
    with warehouse.batch("channels") as batch:
        load_dimensions(batch, stage(spark, channel(), channel("CH-B")), [CHANNEL])
    first_rows = [
        line("SO-1", "2025-07-01"),
        line("SO-2", ordered_at="2025-01-05", channel_id="CH-X"),
    ]
    amended_line = line("SO-1", "2025-08-01", channel_id="CH-B", quantity="1")
    second_rows = [
        amended_line,
        amended_line,
        line("SO-1", "2025-06-30", quantity="50"),
    ]
    snapshot = arrive(
        stream_channel_revenue,
        *(piece(STG_ORDER_LINE, *rows) for rows in (first_rows, second_rows)),
    )
    columns = ("channel_id", "order_date_key", "line_count", "units_sold")
    assert values(snapshot.read(CHANNEL_DAILY_REVENUE), *columns) == [
        ("CH-B", 20250310, 1, 1),
        ("UNKNOWN", 20250105, 1, 3),
    ]


def test_late_arriving_stock_snapshot_does_not_overwrite_newer_one(arrive):
    newer_row = position("2025-10-02", "2025-10-02", quantity_on_hand="10")
    late_rows = [
        position("2025-10-01", "2025-12-31"),
        position("2099-01-01"),
        position("soon"),
    ]
    snapshot = arrive(
        stream_stock, piece(STG_INVENTORY, newer_row), piece(STG_INVENTORY, *late_rows)
    )
    columns = (
        "snapshot_date",
        "quantity_on_hand",
        "is_stockout",
        "is_below_reorder_point",
    )
    assert values(snapshot.read(STOCK_POSITIONS), *columns) == [
        (date(2025, 10, 2), 10, False, True)
    ]


def test_stock_snapshots_in_reverse_order(data_dir, arrive, expected):
    snapshot = arrive(stream_stock, *split_newest_first(data_dir, STG_INVENTORY, 3))
    columns = "product_id, store_id, snapshot_date, quantity_on_hand"
    assert_same_rows(
        snapshot.read(STOCK_POSITIONS).select(columns.split(", ")).collect(),
        expected(f"""
            SELECT DISTINCT ON (product_id, store_id) {columns}
            FROM valid_inventory WHERE year(snapshot_date) BETWEEN 2020 AND 2030
            ORDER BY snapshot_date DESC, _loaded_at DESC, _load_batch_id DESC, _source_row_num DESC
        """),
    )


def test_concurrent_streams_share_a_warehouse(warehouse, tmp_path):
    streams = {stream_sales_fact: line(), stream_history: customer()}
    for table, row in streams.values():
        write_rows(tmp_path / table.name / "0.parquet", table, [(table, row)])
    queries = [
        start_stream(warehouse, Inbox(str(tmp_path / row[0].name)))
        for start_stream, row in streams.items()
    ]
    for query in queries:
        query.awaitTermination()
    assert values(warehouse.batch_log(), "batch_status") == ["SUCCESS", "SUCCESS"]
    assert values(
        StoredStar(warehouse.snapshot()).sales("customer_id"), "customer_id"
    ) == ["C-A"]


def test_cdc_stream_applies_inserts_updates_and_deletes(arrive):
    log_positions = count()

    def make_cdc_batch(*events):
        rows = [
            {
                "log_position": next(log_positions),
                "committed_at": datetime(2025, 3, day),
                "table_name": "customer" if table is STG_CUSTOMER else " order_line",
                "operation": operation[0],
                "row_image": {
                    name: value for name, value in row_image.items() if name[0] != "_"
                },
            }
            for day, operation, (table, row_image) in events
        ]
        return pa.Table.from_pylist(rows)

    key_only_image = {
        "order_number": "SO-2",
        "order_line_number": "1",
        "ordered_at": "2025-03-10",
    }
    snapshot = arrive(
        stream_changes,
        make_cdc_batch(
            (10, "INSERT", customer()),
            *(
                (10, "INSERT", line(order_number))
                for order_number in ("SO-1", "SO-2", "SO-3", "SO-4")
            ),
            (12, "DELETE", line("SO-3")),
            (12, "DELETE", line("SO-4")),
        ),
        make_cdc_batch(
            (11, "UPDATE", line("SO-3", quantity="8")),
            (13, "UPDATE", customer(loyalty_tier="Gold")),
            (13, "UPDATE", line("SO-1", quantity="5")),
            (13, "DELETE", (STG_ORDER_LINE, key_only_image)),
            (13, "INSERT", line("SO-4", quantity="6")),
            (14, "INSERT", line("SO-5", ordered_at="2025-03-14")),
            (14, "INSERT", line("SO-6", quantity="0")),
            (15, "DELETE", customer()),
            (15, "MERGE", line("SO-7")),
        ),
    )
    columns = ("order_number", "quantity", "customer_loyalty_tier")
    assert values(StoredStar(snapshot).sales(*columns), *columns) == [
        ("SO-1", 5, "Silver"),
        ("SO-4", 6, "Silver"),
        ("SO-5", 3, "Gold"),
    ]
    assert values(snapshot.read(MEMBER_STATUS), "natural_id", "is_deleted") == [
        ("C-A", True)
    ]
    assert values(snapshot.read(REJECTED_RECORD), "reject_rule") == [
        "change_entry_recognised",
        "orderline_quantity_non_zero",
    ]
