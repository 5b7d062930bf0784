"""Track ingested staging rows so that each is ingested exactly once, even if it arrives late.

Landing timestamps are not used. A landing batch with an unchanged row count and checksum is
skipped, a new one is ingested in full, and only a changed one is compared row by row.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salesmart.functions.expressions import aggregate, listed, with_columns
from salesmart.operators.combine import union_all
from salesmart.session import materialize
from salesmart.sources.staging import Staging
from salesmart.sources.tables import Table
from salesmart.sources.warehouse import SYSTEM, Batch

LANDING_BATCHES = Table(
    "meta",
    "landing_batch",
    "source_object string, load_batch_id bigint, source_system string, row_count bigint, "
    "checksum bigint, first_batch_id bigint, last_batch_id bigint",
)
INGESTED_ROWS = Table(
    "meta",
    "taken_row",
    "source_object string, load_batch_id bigint, source_system string, source_file string, "
    "source_row_num bigint",
    is_bulky=True,
)

_ROW_KEY = list(INGESTED_ROWS.types)
_LANDING_KEY = _ROW_KEY[:3]


class IncrementalIngest:
    """Expose staged rows not yet ingested as ``new``. Call ``record`` in the same batch."""

    def __init__(self, batch: Batch, staging: Staging, tables: Sequence[Table]) -> None:
        self.batch, self.tables = batch, tables
        # List each table's files only once, so that every step of a load sees the same rows.
        self._landed = cache(staging.read)
        batch.replace(LANDING_BATCHES, self._landings())
        self._changes = {
            row.source_object: row for row in self._changed_ranges().collect()
        }
        source_systems = {
            row.main_sender for row in self._changes.values() if row.main_sender
        }
        batch.source_system = listed(sorted(source_systems)) or SYSTEM
        new_by_table = {table: self._new_rows(table) for table in tables}
        self.new = Staging(
            batch.spark,
            lambda t: new_by_table[t] if t in new_by_table else self._landed(t),
        )

    def landed_rows(self, table: Table) -> int:
        """Return the total row count of the table's new and changed landing batches."""
        return self._changes[table.name].rows if table.name in self._changes else 0

    def record(self) -> None:
        """Mark the new rows as ingested. Rows landed by this batch were already counted as read."""
        batch = self.batch
        for already_counted in (False, True):
            if tables := [
                table for table in self.tables if batch.wrote(table) == already_counted
            ]:
                row_keys = union_all(
                    _with_row_key(t, self.new.read(t)).select(_ROW_KEY) for t in tables
                )
                ingested_count = batch.append(INGESTED_ROWS, row_keys)
                batch.count(rows_read=0 if already_counted else ingested_count)

    def _landings(self) -> DataFrame:
        row_keys = (
            _with_row_key(table, self._landed(table)).select(_ROW_KEY)
            for table in self.tables
        )
        current_stats = aggregate(
            union_all(row_keys),
            _LANDING_KEY,
            seen_count="count(*)",
            seen_checksum="bit_xor(xxhash64(source_file, source_row_num))",
        )
        is_unchanged = "seen_count IS NULL OR (seen_count = row_count AND seen_checksum = checksum)"
        return with_columns(
            current_stats.join(self.batch.read(LANDING_BATCHES), _LANDING_KEY, "full"),
            row_count="coalesce(seen_count, row_count)",
            checksum="coalesce(seen_checksum, checksum)",
            first_batch_id=f"coalesce(first_batch_id, {self.batch.batch_id})",
            last_batch_id=f"if({is_unchanged}, last_batch_id, {self.batch.batch_id})",
        )

    def _changed_ranges(self) -> DataFrame:
        changed_filter = f"FILTER (WHERE last_batch_id = {self.batch.batch_id})"
        return aggregate(
            self.batch.read(LANDING_BATCHES),
            ["source_object"],
            first=f"min(load_batch_id) {changed_filter}",
            last=f"max(load_batch_id) {changed_filter}",
            rows=f"sum(row_count) {changed_filter}",
            main_sender=f"max_by(source_system, row_count) {changed_filter}",
            last_known=f"max(load_batch_id) FILTER (WHERE first_batch_id < {self.batch.batch_id})",
        ).where("rows > 0")

    def _new_rows(self, table: Table) -> DataFrame:
        """Return rows not yet ingested. The batch ID range filter lets Spark skip row groups."""
        if not (change := self._changes.get(table.name)):
            return table.empty(self.batch.spark)
        in_range = f"BETWEEN {change.first} AND {change.last}"
        rows = self._landed(table).where(f"_load_batch_id {in_range}")
        if change.last_known is None or change.last_known < change.first:
            return rows
        changed_batches = self.batch.read(LANDING_BATCHES).where(
            f"last_batch_id = {self.batch.batch_id}"
        )
        is_new = f"first_batch_id = {self.batch.batch_id}"
        updated_batches = changed_batches.where(f"NOT {is_new}")
        ingested = self.batch.read(INGESTED_ROWS).where(
            f"source_object = '{table.name}' AND load_batch_id {in_range}"
        )
        # A row may have landed more than once; compare counts so each duplicate is ingested once.
        landed = _with_row_key(table, rows).join(
            updated_batches, _LANDING_KEY, "left_semi"
        )
        ingested_counts = aggregate(
            ingested.join(updated_batches, _LANDING_KEY, "left_semi"),
            _ROW_KEY,
            taken="count(*)",
        )
        row_counts = aggregate(landed, landed.columns, landed="count(*)").join(
            ingested_counts.hint("merge"), _ROW_KEY, "left"
        )
        explode_pending = expr(
            "explode(array_repeat(0, int(landed - coalesce(taken, 0))))"
        )
        new_batch_rows = _with_row_key(table, rows).join(
            changed_batches.where(is_new), _LANDING_KEY, "left_semi"
        )
        pending_dfs = (
            new_batch_rows,
            row_counts.select(*rows.columns, explode_pending),
        )
        return materialize(
            union_all(df.select(rows.columns) for df in pending_dfs), table.name
        )


def _with_row_key(table: Table, rows: DataFrame) -> DataFrame:
    return with_columns(
        rows,
        source_object=f"'{table.name}'",
        load_batch_id="_load_batch_id",
        source_system="coalesce(_source_system, '')",
        source_file="coalesce(_source_file, '')",
        source_row_num="_source_row_num",
    )
