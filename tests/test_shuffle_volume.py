"""Test that loads shuffle only changed rows, not the whole table. All test data is synthetic."""

from contextlib import contextmanager
from types import SimpleNamespace
from uuid import uuid4

import pyarrow.parquet as pq
import pytest

from salesmart.dimensions.loading import load_dimensions
from salesmart.dimensions.model import STORE
from salesmart.facts.loading import load_inventory, load_sales
from salesmart.facts.model import INVENTORY, SALES
from salesmart.facts.restating import restate_facts
from salesmart.functions.expressions import literal, to_select_list
from salesmart.operators import sieve
from salesmart.operators.sieve import Sieve
from salesmart.quality.cleansing import clean_rows
from salesmart.session import MAX_SPLIT_BYTES, materialize
from salesmart.sources.merging import merge_into
from salesmart.sources.tables import Table
from salesmart.streaming.follow import Inbox, follow
from tests.building import line, position, stage, store, values

ROWS = 5_000
# Padding that compresses poorly, so that it dominates the shuffle size.
PADDING_EXPR = (
    "array_join(transform(sequence(1, 16), n -> sha2(concat(id, '-', n), 512)), '')"
)
PADDING_BYTES = ROWS * 16 * 128

NOTES = Table(
    "warehouse", "notes", "id bigint, sent int, text string, day int", None, ("day",)
)


@contextmanager
def measured(spark):
    """Sum the shuffle write bytes and peak execution memory of jobs started in this context."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = SimpleNamespace()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        n
        for job in tracker.getJobIdsForGroup(job_group)
        for n in tracker.getJobInfo(job).stageIds
    }
    stages = [
        status_store.lastStageAttempt(n) for n in stage_ids if tracker.getStageInfo(n)
    ]
    metrics.shuffled = sum(attempt.shuffleWriteBytes() for attempt in stages)
    metrics.sort_memory = sum(attempt.peakExecutionMemory() for attempt in stages)


def make_padded_rows(spark, feed, template_row, **overrides):
    """Build and materialize cleaned rows from a template, with padding in `_source_system`."""
    table, defaults = template_row
    columns = {name: literal(value) for name, value in defaults.items()}
    columns |= {
        "_source_system": PADDING_EXPR,
        "_source_file": "''",
        "_source_row_num": "id",
        **overrides,
    }
    staged_df = table.conform(spark.range(ROWS).selectExpr(*to_select_list(columns)))
    return materialize(clean_rows(feed, staged_df), "clean")


@pytest.mark.parametrize("pages, most_picked", [(sieve.MAX_PAGES, 2_400), (1, 20_000)])
def test_sieve_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, pages, most_picked
):
    monkeypatch.setattr(sieve, "MAX_PAGES", pages)
    df = spark.range(20_000).selectExpr("CAST(nullif(id, 0) AS int) AS key", "id")
    keys_df = df.where("id % 10 = 0").selectExpr("CAST(key AS bigint) AS key")
    candidate_ids, unmatched_ids = (
        values(split_df, "id") for split_df in Sieve(keys_df).split(df)
    )
    assert (
        set(candidate_ids) >= set(range(0, 20_000, 10))
        and len(candidate_ids) <= most_picked
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))


def test_merge_does_not_shuffle_unchanged_rows(spark, warehouse, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    target_df = spark.range(ROWS).selectExpr(
        "id", "1 AS sent", f"{PADDING_EXPR} AS text", "1 AS day"
    )
    updates_df = spark.range(-10, 20).selectExpr(
        "id", "2 AS sent", "'new' AS text", "1 AS day"
    )
    with warehouse.batch("notes") as batch:
        batch.append(NOTES, target_df)
        with measured(spark) as metrics:
            merge_into(batch, NOTES, updates_df, updates_df, ["id"], ["sent"])
    expected = [(n, 2 if n < 20 else 1) for n in range(-10, ROWS)]
    assert values(batch.read(NOTES), "id", "sent") == expected
    assert 0 < metrics.shuffled < PADDING_BYTES / 5


def test_restatement_shuffles_only_sales_of_late_arriving_member(
    spark, warehouse, settings
):
    key_exprs = {"order_number": "id", "store_id": "if(id < 20, 'S-A', 'S-B')"}
    with warehouse.batch("sales") as batch:
        load_sales(batch, make_padded_rows(spark, SALES.feed, line(), **key_exprs))
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with warehouse.batch("stores") as batch:
        load_dimensions(batch, stage(spark, store()), [STORE])
        with measured(spark) as metrics:
            restate_facts(batch)
    assert values(batch.read(SALES.table), "count(*)", "count_if(store_key > 0)") == [
        (ROWS, 20)
    ]
    assert 0 < metrics.shuffled < PADDING_BYTES / 5


def test_unique_order_lines_are_shuffled_only_on_write(spark, warehouse):
    lines_df = make_padded_rows(
        spark, SALES.feed, line(), order_number="greatest(id, 20)"
    )
    with warehouse.batch("sales") as batch, measured(spark) as metrics:
        load_sales(batch, lines_df)
    assert values(batch.read(SALES.table), "source_row_num") == list(range(20, ROWS))
    assert 0 < metrics.shuffled < 1.4 * PADDING_BYTES


def test_unique_inventory_positions_are_shuffled_only_on_write(spark, warehouse):
    key_exprs = {
        "snapshot_date": "DATE'2025-03-01' + int(greatest(id, 20) % 50)",
        "store_id": "concat('S-', id DIV 50)",
        "product_id": "concat('P-', id)",
    }
    positions_df = make_padded_rows(spark, INVENTORY.feed, position(None), **key_exprs)
    with warehouse.batch("stock") as batch:
        load_dimensions(
            batch, stage(spark, *(store(f"S-{n}") for n in range(100))), [STORE]
        )
        with measured(spark) as metrics:
            load_inventory(batch, positions_df)
    expected = [(n, 21 if n == 20 else 1) for n in range(20, ROWS)]
    assert (
        values(batch.read(INVENTORY.table), "source_row_num", "clean_rows") == expected
    )
    assert 0 < metrics.shuffled < 1.4 * PADDING_BYTES


def test_sales_files_are_sorted_by_order_number_and_zstd_compressed(spark, warehouse):
    key_exprs = {"order_number": "id % 1000", "order_line_number": "1 + id DIV 1000"}
    with warehouse.batch("sales") as batch:
        load_sales(batch, make_padded_rows(spark, SALES.feed, line(), **key_exprs))
    for path in batch.read(SALES.table).inputFiles():
        parquet_file = pq.ParquetFile(path.removeprefix("file://"))
        order_numbers = parquet_file.read(["order_number"])["order_number"].to_pylist()
        assert order_numbers == sorted(order_numbers)
        assert parquet_file.metadata.row_group(0).column(0).compression == "ZSTD"


def test_batch_writes_two_partitions_without_sorting_and_restores_session_conf(
    spark, warehouse
):
    conf_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.maxConcurrentOutputFileWriters",
    )
    original_values = [spark.conf.get(key) for key in conf_keys]
    df = spark.range(ROWS).selectExpr(
        "id", "1 AS sent", f"{PADDING_EXPR} AS text", "id % 2 AS day"
    )
    with warehouse.batch("notes") as batch, measured(spark) as metrics:
        assert batch.append(NOTES, df) == ROWS
    assert metrics.sort_memory == 0
    assert [spark.conf.get(key) for key in conf_keys] == original_values


def test_stream_reads_micro_batches_in_small_splits(spark, warehouse, tmp_path):
    inbox = Inbox(str(tmp_path / "inbox"))
    split_limits = []
    spark.range(3).write.parquet(inbox.folder)

    def record_split_limit(batch, micro_batch_df):
        split_limits.append(
            micro_batch_df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
        )

    follow(warehouse, inbox, NOTES, "notes", record_split_limit).awaitTermination()
    assert split_limits == [str(MAX_SPLIT_BYTES)]


def test_unmaterialized_order_lines_are_computed_once(spark, warehouse):
    lines_df = make_padded_rows(spark, SALES.feed, line(), order_number="id")
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_computed.add(len(record_batch))
            yield record_batch

    with warehouse.batch("sales") as batch:
        load_sales(batch, lines_df.where("source_row_num < 20"))
        load_sales(batch, lines_df.mapInArrow(count_rows, lines_df.schema))
    assert rows_computed.value == batch.read(SALES.table).count() == ROWS
