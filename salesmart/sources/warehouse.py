"""Warehouse storage: Parquet tables updated atomically, one batch at a time.

A batch only ever writes new folders. Its end record in the batch log lists the folders that make
up each table, and readers use the latest record with status SUCCESS. Writing that record is
therefore the commit, and an incomplete batch is never visible. A warehouse supports a single
writer and any number of concurrent readers.
"""

import json
import threading
import uuid
from collections import Counter, defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from salesmart.functions.expressions import literal, to_select_list, with_columns
from salesmart.operators.latest import latest_per_key
from salesmart.session import new_scratch_dir, small_sorts
from salesmart.sources.filesystem import Folder
from salesmart.sources.tables import Table

BATCH_LOG = Table(
    "meta",
    "etl_batch",
    "batch_id bigint, batch_name string, source_system string, batch_status string, "
    "started_at timestamp, ended_at timestamp, rows_read bigint, rows_inserted bigint, "
    "rows_updated bigint, rows_unchanged bigint, rows_rejected bigint, error_message string",
)
BATCH_STATUSES = ("RUNNING", "SUCCESS", "FAILED", "ABORTED")

# Source system for rows and batches generated by the warehouse itself.
SYSTEM = "SYSTEM"

# Optional flag column on rows being written, so that identical resent rows count as unchanged.
IS_UNCHANGED = "_is_unchanged"

_LOG_FOLDER = f"{BATCH_LOG.layer}/{BATCH_LOG.name}"

# Maps session -> view name -> (warehouse URI, function that builds the view).
_registered_views: WeakKeyDictionary[SparkSession, dict] = WeakKeyDictionary()


class Snapshot:
    """The state of all tables as of one batch.

    ``marks`` holds key-value metadata carried from one batch to the next, such as the high-water
    mark of each surrogate key.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: Folder,
        batch_id: int,
        folders: dict[str, list[str]],
        marks: dict[str, Any],
    ) -> None:
        self.spark = spark
        self.root = root
        self.batch_id = batch_id
        self.folders = folders
        self.marks = marks
        self._opened: dict[tuple, DataFrame] = {}

    def holds(self, table: Table) -> bool:
        """Return whether the table has any data files."""
        return bool(self.folders.get(table.name))

    def last_written(self, table: Table) -> int:
        """Return the id of the last batch that wrote to the table, or 0 if none has."""
        return self.marks.get(f"{table.name}.batch_id", 0)

    def partitions(self, table: Table) -> list[str]:
        """Return the stored values of the table's last partition column as sorted strings."""
        return sorted(
            {
                _parse_partition_value(folder)
                for folder in self.folders.get(table.name, [])
            }
        )

    def read(
        self, table: Table, partitions: Collection[object] | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to the given values of its last partition column."""
        folders = self.folders.get(table.name, [])
        if partitions is not None:
            folders = _filter_by_partitions(folders, partitions)
        return self.read_folders(table, folders)

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read specific folders of the table, which may belong to another snapshot."""
        # Written folders are immutable, so reuse the DataFrame to avoid listing their files again.
        if (cache_key := (table, frozenset(folders))) not in self._opened:
            self._opened[cache_key] = (
                self._open(table, folders) if folders else table.empty(self.spark)
            )
        return self._opened[cache_key]

    def _open(self, table: Table, folders: Sequence[str]) -> DataFrame:
        base_path = f"{self.root.path}/{table.layer}/{table.name}"
        reader = self.spark.read.schema(f"{table.schema}, write string").option(
            "basePath", base_path
        )
        extra_columns = {
            part.partition("=")[0] for part in folders[0].split("/")
        } - set(table.types)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).drop(
            *extra_columns
        )


class Batch(Snapshot):
    """A batch in progress. It reads its own writes, which are invisible to others until commit."""

    def __init__(self, before: Snapshot, batch_id: int, name: str) -> None:
        super().__init__(
            before.spark, before.root, batch_id, {**before.folders}, {**before.marks}
        )
        self.before = before
        self._opened = before._opened
        self.name = name
        self.source_system = SYSTEM
        self.started_at = datetime.now(timezone.utc)
        # Violation counts from quality checks, and row counts from the last write to each table.
        self.violations: dict[str, int] = {}
        self.effects: dict[Table, dict[str, int]] = {}
        self._counters = Counter(
            {name: 0 for name in BATCH_LOG.types if name.startswith("rows_")}
        )
        self._accounts = defaultdict(Counter)
        self._lock = threading.Lock()

    def stamp(self, rows: DataFrame) -> DataFrame:
        """Add this batch's audit columns, using the rows' ``source_system`` column if present."""
        source_system_expr = (
            "source_system" if "source_system" in rows.columns else literal(SYSTEM)
        )
        return with_columns(
            rows,
            dw_batch_id=f"{self.batch_id}L",
            dw_source_system=f"coalesce({source_system_expr}, 'UNKNOWN')",
            dw_inserted_at=literal(self.started_at),
            dw_updated_at=literal(self.started_at),
        )

    def append(self, table: Table, rows: DataFrame) -> int:
        """Append rows to a table and return the number of rows written."""
        return self.replace(table, rows, partitions=())

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        partitions: Collection[object] | None = None,
        kept: DataFrame | None = None,
        gathered: DataFrame | None = None,
    ) -> int:
        """Overwrite the whole table or the given partitions; return the number of rows written.

        ``kept`` holds existing rows to carry over unchanged. ``gathered`` holds additional rows
        already clustered so that each task covers few partitions. Both skip the pre-write shuffle.
        """
        table_prefix = f"{table.layer}/{table.name}/"
        folder = f"{table_prefix}write={self.batch_id:06d}-{uuid.uuid4().hex[:8]}"
        metrics = self._write(table, rows, kept, gathered, f"{self.root.path}/{folder}")
        leaf_folders = self.root.glob(
            folder + "".join(f"/{column}=*" for column in table.partition_by)
        )
        self.drop(table, self.partitions(table) if partitions is None else partitions)
        with self._lock:
            self.folders[table.name] += [
                leaf.removeprefix(table_prefix) for leaf in leaf_folders
            ]
            if table.surrogate_key:
                last_key = max(self.last_key(table), metrics["last_key"] or 0)
                self.marks[f"{table.surrogate_key}.last"] = last_key
        self.effects[table] = {
            name: metrics[name] for name in metrics if name.startswith("rows_")
        }
        self.count(**self.effects[table])
        return metrics["written"]

    def drop(self, table: Table, partitions: Collection[object]) -> None:
        """Drop partitions from a table, retaining their files for readers of earlier snapshots."""
        with self._lock:
            current_folders = self.folders.get(table.name, [])
            dropped_folders = set(_filter_by_partitions(current_folders, partitions))
            self.folders[table.name] = [
                leaf for leaf in current_folders if leaf not in dropped_folders
            ]
            self.marks[f"{table.name}.batch_id"] = self.batch_id

    def wrote(self, table: Table) -> bool:
        """Return whether this batch has written to the table."""
        return self.last_written(table) == self.batch_id

    def written(self, table: Table) -> DataFrame:
        """Return only the rows that this batch has written to the table."""
        return self.read_folders(table, self._own_folders(table))

    def written_partitions(self, table: Table) -> set[str]:
        """Return the partitions that this batch has written rows to."""
        return set(map(_parse_partition_value, self._own_folders(table)))

    def changed_partitions(self, table: Table) -> set[str]:
        """Return the partitions this batch has written or dropped. All others keep their files."""
        before, after = (
            set(state.folders.get(table.name, [])) for state in (self.before, self)
        )
        return set(map(_parse_partition_value, before ^ after))

    def replaced(self, table: Table) -> DataFrame:
        """Return the previous rows of the partitions that this batch has overwritten or dropped."""
        dropped_folders = set(self.before.folders.get(table.name, [])) - set(
            self.folders.get(table.name, [])
        )
        return self.read_folders(table, sorted(dropped_folders))

    def untouched_folders(self, table: Table) -> list[str]:
        """Return the table's folders that earlier batches wrote and this batch has retained."""
        return sorted(
            set(self.folders.get(table.name, [])).difference(self._own_folders(table))
        )

    def last_key(self, table: Table) -> int:
        """Return the surrogate key's high-water mark across all tables that use it, initially 0."""
        return self.marks.get(f"{table.surrogate_key}.last", 0)

    def count(self, **rows: int) -> None:
        """Increment the row counters recorded in the batch log."""
        with self._lock:
            self._counters.update(rows)

    def account(self, feed: str, **rows: int) -> None:
        """Increment one feed's per-outcome row counts in the batch log."""
        with self._lock:
            self._accounts[feed].update(rows)

    def log_record(self) -> dict[str, Any]:
        """Return the batch's log record with status RUNNING."""
        return {
            "batch_id": self.batch_id,
            "batch_name": self.name,
            "source_system": self.source_system,
            "batch_status": "RUNNING",
            "started_at": self.started_at.isoformat(),
            **self._counters,
            "accounts": self._accounts,
            "violations": self.violations,
        }

    def _own_folders(self, table: Table) -> list[str]:
        previous_folders = self.before.folders.get(table.name, [])
        return sorted(
            set(self.folders.get(table.name, [])).difference(previous_folders)
        )

    def _write(
        self,
        table: Table,
        rows: DataFrame,
        kept: DataFrame | None,
        gathered: DataFrame | None,
        path: str,
    ) -> dict[str, Any]:
        """Write rows and return the observed write metrics.

        Surrogate keys and row counts are both computed in the write stage, after the last shuffle.
        Only one attempt of a retried task commits, so keys stay unique and counts exact. Keys may
        have gaps, which avoids an extra shuffle to number them.
        """
        metrics = {"written": "count(*)"}
        effect_expr = "''"
        if "dw_batch_id" in table.types:
            effect_expr = f"""CASE WHEN dw_batch_id <> {self.batch_id} THEN ''
                WHEN dw_inserted_at = {literal(self.started_at)} THEN 'rows_inserted'
                WHEN {IS_UNCHANGED if IS_UNCHANGED in rows.columns else False} THEN 'rows_unchanged'
                ELSE 'rows_updated' END"""
            counter_names = ("rows_inserted", "rows_updated", "rows_unchanged")
            metrics |= {name: f"count_if(_effect = '{name}')" for name in counter_names}
        rows = table.conform(rows, f"{effect_expr} AS _effect")
        if table.sort_by:
            rows = rows.hint("rebalance", *table.partition_by)
        if gathered is not None:
            rows = rows.union(table.conform(gathered, f"{effect_expr} AS _effect"))
        if kept is not None:
            rows = rows.union(table.conform(kept, "'' AS _effect"))
        if table.sort_by:
            rows = rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
        if key := table.surrogate_key:
            new_key = f"{self.last_key(table) + 1}L + monotonically_increasing_id()"
            key_expr = f"coalesce({key}, CAST({new_key} AS {table.types[key]}))"
            rows, metrics["last_key"] = (
                with_columns(rows, **{key: key_expr}),
                f"max({key})",
            )
        observation = Observation()
        observed_df = rows.observe(observation, *map(expr, to_select_list(metrics)))
        writer = observed_df.drop("_effect").write.partitionBy(*table.partition_by)
        writer.parquet(path, compression="zstd" if table.is_bulky else None)
        return observation.get


class Warehouse:
    """A warehouse rooted at ``folder``, or at a new shared scratch directory if none is given."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.root = Folder(spark, folder or new_scratch_dir(spark, "warehouse"))

    def snapshot(self, batch_id: int | None = None) -> Snapshot:
        """Return the latest committed snapshot, or the one as of ``batch_id``. It is immutable."""
        for candidate_id in range(
            self.last_batch_id() if batch_id is None else batch_id, 0, -1
        ):
            record = self._read_record(candidate_id, "end")
            if record and record["batch_status"] == "SUCCESS":
                return Snapshot(
                    self.spark,
                    self.root,
                    candidate_id,
                    record["folders"],
                    record["marks"],
                )
        return Snapshot(self.spark, self.root, 0, {}, {})

    @contextmanager
    def batch(self, name: str) -> Iterator[Batch]:
        """Log a batch as RUNNING, then commit it atomically, or log its failure and commit nothing.

        A previous batch with no end record is marked ABORTED, which also prevents it from
        committing if it is in fact still running.
        """
        last_id = self.last_batch_id()
        if last_id and not self._read_record(last_id, "end"):
            error = "the batch never reported its end"
            self._close(
                self._read_record(last_id, "start"), "ABORTED", error_message=error
            )
        batch = Batch(self.snapshot(last_id), last_id + 1, name)
        self.root.create_text(
            _log_record_path(batch.batch_id, "start"), json.dumps(batch.log_record())
        )
        try:
            with small_sorts(self.spark):
                yield batch
        except BaseException as error:
            message = f"{type(error).__name__}: {error}"
            self._close(batch.log_record(), "FAILED", error_message=message)
            raise
        self._close(
            batch.log_record(), "SUCCESS", folders=batch.folders, marks=batch.marks
        )
        self._renew_views(batch)

    def batch_log(self, *extra_fields: str) -> DataFrame:
        """Return the latest log record per batch. ``extra_fields`` adds DDL fields to the schema."""
        schema = ", ".join([BATCH_LOG.schema, *extra_fields])
        if not self.last_batch_id():
            return self.spark.createDataFrame([], schema)
        log_df = self.spark.read.schema(schema).json(f"{self.root.path}/{_LOG_FOLDER}")
        return latest_per_key(log_df, ["batch_id"], ["ended_at"])

    def unused_folders(self, since_batch: int) -> list[str]:
        """Return data folders that are safe to delete: no snapshot from ``since_batch`` on uses them.

        A dropped folder is never referenced again, so checking the oldest snapshot is enough.
        """
        oldest_snapshot = self.snapshot(since_batch)
        referenced = {
            f"{table}/{leaf}"
            for table, leaves in oldest_snapshot.folders.items()
            for leaf in leaves
        }
        all_folders = {
            name
            for depth in range(4)
            for name in self.root.glob("*/*/write=*" + "/*=*" * depth)
        }
        leaf_folders = all_folders - {name.rpartition("/")[0] for name in all_folders}
        return sorted(
            f"{self.root.path}/{name}"
            for name in leaf_folders
            if _parse_batch_id(name) <= oldest_snapshot.batch_id
            and name.partition("/")[2] not in referenced
        )

    def last_batch_id(self) -> int:
        """Return the id of the last batch that started, or 0 if the folder holds no warehouse."""
        start_files = self.root.glob(f"{_LOG_FOLDER}/*.start.json", only_last=True)
        return (
            int(start_files[0].rpartition("/")[2].partition(".")[0])
            if start_files
            else 0
        )

    def _renew_views(self, batch: Batch) -> None:
        for session, views in list(_registered_views.items()):
            snapshot = Snapshot(
                session, self.root, batch.batch_id, batch.folders, batch.marks
            )
            for name, (uri, build_view) in list(views.items()):
                if (
                    session.sparkContext is self.spark.sparkContext
                    and uri == self.root.uri
                ):
                    build_view(snapshot).createOrReplaceTempView(name)

    def _read_record(self, batch_id: int, event: str) -> dict[str, Any] | None:
        path = _log_record_path(batch_id, event)
        return json.loads(self.root.read_text(path)) if self.root.glob(path) else None

    def _close(self, record: dict[str, Any], status: str, **extra_fields: Any) -> None:
        ended_at = max(
            datetime.now(timezone.utc), datetime.fromisoformat(record["started_at"])
        )
        end_record = {
            **record,
            "batch_status": status,
            "ended_at": ended_at.isoformat(),
            **extra_fields,
        }
        self.root.create_text(
            _log_record_path(record["batch_id"], "end"), json.dumps(end_record)
        )


def register_refreshing_view(
    snapshot: Snapshot, name: str, build_view: Callable[[Snapshot], DataFrame]
) -> DataFrame:
    """Register a temp view that is refreshed after each batch this application commits."""
    view = build_view(snapshot)
    view.createOrReplaceTempView(name)
    _registered_views.setdefault(snapshot.spark, {})[name] = (
        snapshot.root.uri,
        build_view,
    )
    return view


def register_static_view(view: DataFrame, name: str) -> DataFrame:
    """Register a temp view that is not refreshed by warehouse commits."""
    _registered_views.get(view.sparkSession, {}).pop(name, None)
    view.createOrReplaceTempView(name)
    return view


def _log_record_path(batch_id: int, event: str) -> str:
    return f"{_LOG_FOLDER}/{batch_id:012d}.{event}.json"


def _parse_batch_id(folder: str) -> int:
    return int(folder.partition("write=")[2].partition("-")[0])


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _filter_by_partitions(
    folders: Sequence[str], partitions: Collection[object]
) -> list[str]:
    partition_values = {str(value).lower() for value in partitions}
    return [
        folder
        for folder in folders
        if _parse_partition_value(folder).lower() in partition_values
    ]
