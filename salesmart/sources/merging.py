"""Incremental upserts into stored tables, with cost proportional to the incoming data."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from salesmart.functions.expressions import listed, with_columns
from salesmart.operators.combine import union_all
from salesmart.operators.sieve import Sieve
from salesmart.operators.upsert import upsert
from salesmart.sources.tables import RECENCY_ORDER, Table
from salesmart.sources.warehouse import IS_UNCHANGED, Batch

# State tables without a date column are hash-partitioned by key into this many buckets.
NUM_BUCKETS = 16


@dataclass(frozen=True)
class RowUpdates:
    """Updated values for stored ``rows``, with their ``partitions`` and cheap-to-read ``keys``."""

    rows: DataFrame
    keys: DataFrame
    partitions: Collection[int]


def bucket_expr(column: str) -> str:
    """Return the SQL expression for a row's hash bucket in a state table."""
    return f"CAST(pmod(xxhash64({column}), {NUM_BUCKETS}) AS int)"


def get_affected_partitions(batch: Batch, table: Table, rows: DataFrame) -> list[int]:
    """Return the stored partitions that ``rows`` map to, bounded by the calendar or ``NUM_BUCKETS``."""
    stored_partitions = set(map(int, batch.partitions(table)))
    incoming_partitions = (
        rows.select(table.partition_by[-1]).distinct().collect()
        if stored_partitions
        else []
    )
    return sorted(stored_partitions & {value for (value,) in incoming_partitions})


def merge_into(
    batch: Batch,
    table: Table,
    incoming: DataFrame,
    incoming_keys: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str] = RECENCY_ORDER,
    updates: RowUpdates | None = None,
    is_prepartitioned: bool = False,
) -> None:
    """Upsert ``incoming`` rows, unique on ``key_columns``, keeping the latest by ``order_by``.

    ``incoming_keys`` is a cheap-to-read DataFrame with the same keys and partitions, possibly with
    duplicates. Only its partitions are rewritten, and within them only rows with a matching key are
    merged; the rest are copied unchanged. A matched row keeps its surrogate key and insert
    timestamp, and gets this batch's ID and update timestamp whether or not its values change.

    Only the key columns of the full row set are shuffled, to find the keys present on both sides.

    ``updates`` are applied first, in the same write, so that no partition is rewritten twice.
    If ``is_prepartitioned`` is set, incoming rows with new keys are written without repartitioning.
    """
    updated_partitions = updates.partitions if updates else ()
    if not (
        partitions := {
            *get_affected_partitions(batch, table, incoming_keys),
            *updated_partitions,
        }
    ):
        if is_prepartitioned:
            batch.replace(table, incoming.limit(0), (), gathered=incoming)
        else:
            batch.append(table, incoming)
        return
    stored = batch.read(table, partitions)
    keys = incoming_keys.select(*key_columns)
    key_dfs = [stored.select(*key_columns), keys, *([updates.keys] if updates else [])]
    key_filter = Sieve.of_repeats(union_all(key_dfs), key_columns)
    stored, unmatched = key_filter.split(stored)
    incoming, inserts = key_filter.split(table.conform(incoming))
    keys = key_filter.split(keys)[0].hint("merge")
    if updates:
        stored = stored.join(updates.keys.hint("merge"), list(key_columns), "left_anti")
    merge_target = stored.join(keys, list(key_columns), "left_semi")
    if updates:
        merge_target = merge_target.unionByName(table.conform(updates.rows))
    preserved_columns = [
        name for name in (table.surrogate_key, "dw_inserted_at") if name in table.types
    ]
    value_columns = (
        n
        for n in table.types
        if n not in (*preserved_columns, *RECENCY_ORDER) and not n.startswith("dw_")
    )
    content_hash = f"xxhash64({listed(value_columns)})"
    merged = upsert(
        with_columns(merge_target, former_content=content_hash),
        incoming,
        key_columns,
        order_by,
        from_stored=[*preserved_columns, "former_content"],
        from_incoming=[
            name for name in ("dw_batch_id", "dw_updated_at") if name in table.types
        ],
    )
    merged = with_columns(
        merged, **{IS_UNCHANGED: f"former_content <=> {content_hash}"}
    )
    retained = union_all([unmatched, stored.join(keys, list(key_columns), "left_anti")])
    if is_prepartitioned:
        batch.replace(
            table,
            merged,
            partitions,
            retained,
            with_columns(inserts, **{IS_UNCHANGED: "false"}),
        )
    else:
        batch.replace(table, union_all([merged, inserts]), partitions, retained)
