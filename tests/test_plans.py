"""End-to-end load tests: historical and incremental loads, replay, restart and the mart."""

import shutil
from pathlib import Path

import pytest
from salesmart.dimensions.model import DATE, DIMENSIONS
from salesmart.facts.model import ARCHIVED_SALES, FACTS, SALES
from salesmart.mart.rollups import sales_monthly_rollup
from salesmart.operators.combine import union_all
from salesmart.plans import archiving, build, loads
from salesmart.quality.replay import quarantine_replay
from salesmart.sources.staging import Staging
from salesmart.sources.warehouse import Warehouse
from tests.building import values


def loaded_rows(snapshot):
    tables = [model.table for model in (*DIMENSIONS, *FACTS) if model is not DATE]
    batch_ids_df = union_all(
        snapshot.read(table).select("dw_batch_id") for table in tables
    )
    return batch_ids_df.where("dw_batch_id > 0").count()


def test_views_reflect_later_loads_and_are_available_in_new_session(check):
    check(build.mart_live_views)


def test_archiving_preserves_keys_and_does_not_rewrite_active_years(check, warehouse):
    check(archiving.fact_sales_archive, warehouse.root.path)
    files_before, files_after = (
        set(warehouse.snapshot(n).read(SALES.table).inputFiles()) for n in (1, 2)
    )
    assert files_after < files_before
    rerun_batch = archiving.archive_sales(warehouse, 2024)
    assert rerun_batch.folders == rerun_batch.before.folders
    sales_df = union_all(
        rerun_batch.read(fact.table) for fact in (SALES, ARCHIVED_SALES)
    )
    assert values(sales_df, "count(DISTINCT sales_key) = count(*)") == [True]


def test_each_refresh_replaces_rollups(check):
    refreshes_df = check(build.mart_refresh, open_columns=["refreshed_at"])
    timestamps = [
        refreshed_at
        for _, refreshed_at in values(refreshes_df, "refresh_number", "refreshed_at")
    ]
    assert timestamps == sorted(timestamps)


def test_full_build_writes_all_layers_and_reports(built_dir):
    layers = {path.name for path in Path(built_dir).iterdir()}
    assert layers == {"staging", "warehouse", "mart", "meta", "reports"}
    written_reports = {
        path.parent.name for path in Path(built_dir).glob("reports/*/*/_SUCCESS")
    }
    assert written_reports == {report.__name__ for report in build.STANDARD_REPORTS}


def test_next_load_ingests_recovered_lines_and_invalidates_rollups(
    spark, data_dir, built_dir, tmp_path
):
    warehouse_dir = str(shutil.copytree(built_dir, tmp_path / "copy"))
    assert all(
        "mv_sales_monthly" in path
        for path in sales_monthly_rollup(spark, warehouse_dir).inputFiles()
    )
    quarantine_replay(spark, data_dir, warehouse_dir)
    batch = loads.load_increment(
        Warehouse(spark, warehouse_dir), Staging.in_folder(spark, data_dir)
    )
    sales_df = batch.read(SALES.table)
    assert batch.log_record()["rows_read"] == 0
    assert values(sales_df.where("order_number = 'SO-W'"), "quantity") == [2]
    assert values(sales_monthly_rollup(spark, warehouse_dir), "sum(line_count)") == [
        sales_df.count()
    ]
