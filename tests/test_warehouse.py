"""Test that warehouse batches commit atomically."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from salesmart.session import new_scratch_dir, get_shared_dir
from salesmart.sources.tables import Table
from salesmart.sources.warehouse import Warehouse
from tests.building import make_df, values

NOTES = Table(
    "warehouse", "notes", "note_key bigint, text string, day int", "note_key", ("day",)
)


def notes(spark, *rows):
    return make_df(spark, "text string, day int", rows)


def test_batch_is_logged_as_running_and_isolated_until_commit(spark, warehouse):
    with warehouse.batch("first") as batch:
        assert values(warehouse.batch_log(), "batch_status") == ["RUNNING"]
        batch.append(NOTES, notes(spark, ("a", 1)))
        assert values(batch.read(NOTES), "text") == ["a"]
        assert warehouse.snapshot().read(NOTES).isEmpty()
    assert values(warehouse.snapshot().read(NOTES), "text") == ["a"]
    assert values(warehouse.batch_log(), "batch_status", "ended_at >= started_at") == [
        ("SUCCESS", True)
    ]


def test_failed_batch_is_rolled_back_and_logged(spark, warehouse):
    with warehouse.batch("first") as batch:
        batch.append(NOTES, notes(spark, ("kept", 1)))
    with pytest.raises(KeyError), warehouse.batch("second") as batch:
        batch.replace(NOTES, notes(spark, ("lost", 1)))
        batch.marks["position"] = 2
        raise KeyError("made-up failure")
    assert values(warehouse.snapshot().read(NOTES), "text") == ["kept"]
    assert "position" not in warehouse.snapshot().marks
    assert values(
        warehouse.batch_log(), "batch_id", "batch_status", "error_message"
    ) == [
        (1, "SUCCESS", None),
        (2, "FAILED", "KeyError: 'made-up failure'"),
    ]


def test_aborted_batch_cannot_commit(spark, warehouse):
    with pytest.raises(FileExistsError), warehouse.batch("hung") as hung_batch:
        hung_batch.append(NOTES, notes(spark, ("late", 1)))
        with Warehouse(spark, warehouse.root.path).batch("successor") as next_batch:
            next_batch.append(NOTES, notes(spark, ("on time", 1)))
    assert values(warehouse.snapshot().read(NOTES), "text") == ["on time"]
    assert values(warehouse.batch_log(), "batch_status") == ["ABORTED", "SUCCESS"]


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, warehouse
):
    with warehouse.batch("first") as batch:
        batch.append(NOTES, notes(spark, ("a", 1), ("b", 2), ("c", 3), ("d", 12)))
    with warehouse.batch("second") as batch:
        batch.replace(NOTES, notes(spark, ("B", 2)), partitions=[2, 3])
    assert values(warehouse.snapshot().read(NOTES), "day", "text") == [
        (1, "a"),
        (2, "B"),
        (12, "d"),
    ]
    assert values(warehouse.snapshot(1).read(NOTES), "text") == ["a", "b", "c", "d"]


def test_lists_directories_unreferenced_by_recent_snapshots(spark, warehouse):
    for day in (1, 2, 2):
        with warehouse.batch("load") as batch:
            batch.replace(NOTES, notes(spark, ("a", day)), partitions=[day])
    with warehouse.batch("still running") as batch:
        batch.append(NOTES, notes(spark, ("b", 3)))
        assert warehouse.unused_folders(since_batch=2) == []
        (unused_dir,) = warehouse.unused_folders(since_batch=3)
    assert "/write=000002-" in unused_dir and unused_dir.endswith("/day=2")


def test_surrogate_keys_are_unique_positive_and_never_reused(spark, warehouse):
    rows = spark.range(0, 1_000, numPartitions=5).selectExpr(
        "string(id) AS text", "1 AS day"
    )
    keys = []
    for df in (rows, rows.limit(0), rows):
        with warehouse.batch("reload") as batch:
            batch.replace(NOTES, df)
        keys += values(batch.read(NOTES), "note_key")
    assert len(keys) == 2_000 and keys == sorted(set(keys)) and keys[0] > 0


def test_surrogate_keys_and_row_counts_are_correct_after_task_retries(spark, warehouse):
    def fail_first_attempt(record_batches):
        yield from record_batches
        task_context = TaskContext.get()
        if task_context.partitionId() % 2 and not task_context.attemptNumber():
            raise RuntimeError("made-up loss of an executor")

    rows = spark.range(0, 4_000, numPartitions=4).selectExpr(
        "string(id) AS text", "1 AS day"
    )
    with warehouse.batch("load") as batch:
        assert (
            batch.append(NOTES, rows.mapInArrow(fail_first_attempt, rows.schema))
            == 4_000
        )
    assert values(batch.read(NOTES), "count(*)", "count(DISTINCT note_key)") == [
        (4_000, 4_000)
    ]


def test_batch_ids_are_sequential_and_marks_persist_across_batches(warehouse):
    for batch_id in range(1, 13):
        with warehouse.batch("count") as batch:
            assert (batch.batch_id, batch.marks.get("seen", 0)) == (
                batch_id,
                batch_id - 1,
            )
            batch.marks["seen"] = batch_id


def test_warehouse_path_supports_spaces_and_uris(spark, tmp_path):
    with Warehouse(spark, str(tmp_path / "my warehouse")).batch("first") as batch:
        batch.append(NOTES, notes(spark, ("a", 1)))
    reopened = Warehouse(spark, f"file://{tmp_path}/my warehouse/")
    assert values(reopened.snapshot().read(NOTES), "text") == ["a"]


def make_session_stub(master, checkpoint_dir):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=sc
    )


def test_scratch_dir_is_under_shared_checkpoint_dir(spark):
    assert get_shared_dir(make_session_stub("yarn", "/shared/")) == "/shared"
    assert Path(new_scratch_dir(spark, "edges")).is_relative_to(get_shared_dir(spark))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session_stub("yarn", None))
