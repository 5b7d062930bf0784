"""Upsert clean rows into the fact tables.

Only the period partitions that receive rows are read and rewritten. The latest source row for each
key is kept regardless of arrival order, so a load can be repeated, split or reordered without
changing the result.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row

from salesmart.dimensions.calendar import get_calendar_span
from salesmart.dimensions.inferred import (
    IS_PLACEHOLDER,
    add_placeholders,
    with_lookup_valid_from,
    has_placeholders,
)
from salesmart.dimensions.lookup import Lookup, join_dimensions, join_dimensions_by_slot
from salesmart.facts.layout import split_live_and_archived, with_partition_columns
from salesmart.facts.model import (
    INVENTORY,
    POSITION_LOG,
    PRODUCT,
    SALES,
    SOURCE_ID_PREFIX,
    Fact,
)
from salesmart.facts.rows import (
    dated_lines,
    dated_positions,
    build_line_slots,
    with_profit,
    with_revenue,
    with_stock_value,
)
from salesmart.functions.expressions import aggregate, listed, literal, with_columns
from salesmart.operators.combine import union_all
from salesmart.operators.latest import latest_per_key, latest_with_totals
from salesmart.operators.sieve import Sieve
from salesmart.operators.slots import RangeBuckets
from salesmart.quality.feeds import WARN
from salesmart.quality.outcomes import log_outcomes
from salesmart.session import materialize, run_concurrently
from salesmart.sources.merging import RowUpdates, merge_into
from salesmart.sources.tables import RECENCY_ORDER
from salesmart.sources.warehouse import IS_UNCHANGED, Batch, Snapshot

_INVENTORY_MEASURES = (
    "quantity_on_hand quantity_on_order reorder_point inventory_value_amount".split()
)


def load_sales(
    batch: Batch,
    lines: DataFrame,
    first_day: date = date.min,
    last_day: date = date.max,
    revision: RowUpdates | None = None,
    are_stored: bool = False,
) -> None:
    """Upsert clean order lines in an order date range, using the batch's dimensions.

    Updates to live sales passed as ``revision`` are applied in the same write. The lines are read
    several times, so they are materialized first unless ``are_stored`` is true.
    """
    lines = lines.where(
        f"order_date BETWEEN {literal(first_day)} AND {literal(last_day)}"
    )
    if not are_stored:
        lines = materialize(SALES.feed.clean_table.conform(lines), "lines")
    if has_placeholders(batch, PRODUCT.dimension):
        add_placeholders(batch, PRODUCT.dimension, lines)
    lookups = _build_key_lookups(batch, SALES)
    date_col = SALES.day.name
    use_buckets = any(lookup.is_large for lookup in lookups)
    for fact, source in split_live_and_archived(
        batch, with_date_keys_and_partitions(batch, SALES, lines)
    ).items():
        possible_duplicates, unique = Sieve.of_repeats(source, SALES.grain).split(
            source
        )
        deduplicated = union_all(
            [unique, latest_per_key(possible_duplicates, SALES.grain, RECENCY_ORDER)]
        )
        if use_buckets:
            resolved = join_dimensions_by_slot(
                deduplicated, lookups, date_col, build_line_slots(source)
            )
        else:
            resolved = join_dimensions(deduplicated, lookups, date_col)
        incoming = batch.stamp(_with_source_ids(with_profit(with_revenue(resolved))))
        updates = revision if fact is SALES else None
        merge_into(
            batch,
            fact.table,
            incoming,
            source,
            SALES.grain,
            RECENCY_ORDER,
            updates,
            use_buckets,
        )


def load_inventory(
    batch: Batch, positions: DataFrame, are_stored: bool = False
) -> None:
    """Upsert clean inventory positions, using the batch's dimensions.

    Positions with an unresolved date, product or store can collide on the same key, where they
    overwrite each other instead of being summed. The number overwritten is logged as a warning.
    All positions are also appended to the position log, so they can be resolved separately once
    their dimension members arrive. The input is materialized first unless ``are_stored`` is true.
    """
    if not are_stored:
        positions = materialize(
            INVENTORY.feed.clean_table.conform(positions), "positions"
        )
    incoming = with_date_keys_and_partitions(batch, INVENTORY, positions)
    days = (
        collect_distinct_days(INVENTORY, incoming) if batch.holds(POSITION_LOG) else []
    )
    all_positions = union_all(
        [read_position_log(batch, days), with_columns(incoming, is_sent="true")]
    )
    run_concurrently(
        batch.spark,
        [
            partial(batch.append, POSITION_LOG, incoming),
            partial(recount_days, batch, all_positions, days),
        ],
    )
    _log_overwritten_positions(batch)


def with_date_keys_and_partitions(
    snapshot: Snapshot, fact: Fact, clean_df: DataFrame
) -> DataFrame:
    """Add date keys and partition columns according to the warehouse's calendar and layout."""
    add_date_keys = dated_positions if fact is INVENTORY else dated_lines
    return with_partition_columns(
        snapshot, fact, add_date_keys(clean_df, get_calendar_span(snapshot))
    )


def resolve_keys(
    snapshot: Snapshot,
    fact: Fact,
    rows: DataFrame,
    key_occurrences: DataFrame | None = None,
) -> DataFrame:
    """Resolve natural keys to surrogate keys; for sales, also add the point-in-time unit cost.

    Placeholder members apply only to sales; inventory of a product that has not arrived yet
    resolves to Unknown.
    """
    return join_dimensions(
        rows, _build_key_lookups(snapshot, fact), fact.day.name, key_occurrences
    )


def collect_distinct_days(fact: Fact, rows: DataFrame) -> list[Row]:
    """Collect the distinct ``day`` and ``period`` key pairs. The calendar bounds the result size."""
    days = rows.selectExpr(f"{fact.day.key} AS day", f"{fact.period_key} AS period")
    return days.distinct().collect()


def read_position_log(snapshot: Snapshot, days: Sequence[Row]) -> DataFrame:
    """Read all logged inventory positions for the given days."""
    logged = snapshot.read(POSITION_LOG, {row.period for row in days}).where(
        _snapshot_date_filter(days)
    )
    return with_columns(logged, is_sent="false")


def recount_days(batch: Batch, positions: DataFrame, days: Sequence[Row]) -> None:
    """Rebuild the inventory facts for the given days from all of their positions.

    An existing key keeps its insert timestamp. It also keeps its other audit columns unless one of
    its positions is flagged ``is_sent``.
    """
    lookups = _build_key_lookups(batch, INVENTORY)
    date_col = INVENTORY.day.name
    if use_buckets := any(lookup.is_large for lookup in lookups):
        buckets = RangeBuckets(
            positions, INVENTORY.period_key, ["product_id", "store_id"]
        )
        resolved = materialize(
            join_dimensions_by_slot(positions, lookups, date_col, buckets), "resolved"
        )
    else:
        resolved = join_dimensions(positions, lookups, date_col)
    latest, unique = _deduplicate_positions(resolved)
    periods = {row.period for row in days}
    existing = batch.read(INVENTORY.table, periods)
    previous = existing.where(_snapshot_date_filter(days)).selectExpr(
        *INVENTORY.grain, "struct(*) AS former"
    )
    build_facts = partial(_build_inventory_facts, batch, previous)
    # With no existing rows to join to, unique positions stay clustered by period from bucketing.
    if use_buckets and periods.isdisjoint(map(int, batch.partitions(INVENTORY.table))):
        batch.replace(
            INVENTORY.table, build_facts(latest), periods, gathered=build_facts(unique)
        )
    else:
        unaffected = existing.where(f"NOT {_snapshot_date_filter(days)}")
        batch.replace(
            INVENTORY.table,
            build_facts(union_all([latest, unique])),
            periods,
            unaffected,
        )


def _build_inventory_facts(
    batch: Batch, former: DataFrame, standing: DataFrame
) -> DataFrame:
    fact_rows = with_partition_columns(batch, INVENTORY, with_stock_value(standing))
    return with_columns(
        batch.stamp(fact_rows).join(former, list(INVENTORY.grain), "left"),
        dw_inserted_at="coalesce(former.dw_inserted_at, dw_inserted_at)",
        **{
            audit_col: f"if(is_sent OR former IS NULL, {audit_col}, former.{audit_col})"
            for audit_col in ("dw_batch_id", "dw_updated_at")
        },
        **{
            IS_UNCHANGED: " AND ".join(
                f"former.{name} <=> {name}" for name in _INVENTORY_MEASURES
            )
        },
    )


def _deduplicate_positions(resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the latest position and ``clean_rows`` count for each key.

    The first DataFrame covers possibly duplicated keys; the second covers the remaining unique keys.
    """
    source_key = [*INVENTORY.feed.key, "load_date"]
    possible_duplicates, unique = Sieve.of_repeats(resolved, INVENTORY.grain).split(
        resolved
    )
    latest = latest_with_totals(
        possible_duplicates,
        INVENTORY.grain,
        RECENCY_ORDER,
        clean_rows=f"count(DISTINCT {listed(source_key)})",
        is_sent="bool_or(is_sent)",
    )
    has_source_key = " AND ".join(f"{name} IS NOT NULL" for name in source_key)
    return latest, with_columns(unique, clean_rows=f"if({has_source_key}, 1L, 0L)")


def _snapshot_date_filter(days: Sequence[Row]) -> str:
    return (
        f"snapshot_date_key IN ({listed(str(row.day) for row in days)})"
        if days
        else "false"
    )


def _build_key_lookups(snapshot: Snapshot, fact: Fact) -> list[Lookup]:
    lookups = []
    for role in fact.looked_up:
        members = role.dimension.real_members(snapshot)
        column_map = {role.key: role.dimension.key}
        if role is PRODUCT and fact is INVENTORY:
            members = members.where(f"NOT {IS_PLACEHOLDER}")
        elif role is PRODUCT:
            members, column_map["unit_cost"] = (
                with_lookup_valid_from(snapshot, role.dimension, members),
                "unit_cost",
            )
        lookups.append(Lookup(role.dimension, members, column_map))
    return lookups


def _with_source_ids(sales: DataFrame) -> DataFrame:
    """Retain the natural keys and order date needed to repeat the dimension lookups.

    A resolved key of an unversioned dimension never changes, so its natural key is stored as null.
    """
    source_ids = {
        SOURCE_ID_PREFIX
        + name: f"if({role.dimension.is_versioned} OR {role.key} = -1, {name}, NULL)"
        for role in SALES.looked_up
        for name in role.dimension.natural_key
    }
    return with_columns(
        sales, **source_ids, **{SOURCE_ID_PREFIX + SALES.day.name: SALES.day.name}
    )


def _log_overwritten_positions(batch: Batch) -> None:
    batch_rows = batch.written(INVENTORY.table).where(f"dw_batch_id = {batch.batch_id}")
    is_unresolved = " OR ".join(f"{key} = -1" for key in INVENTORY.grain)
    outcomes = aggregate(
        batch_rows.selectExpr("*", "CAST(loaded_at AS date) AS load_date"),
        ["load_date"],
        rule_name="'inventory_unresolved_position_unique'",
        rule_type="'UNIQUE'",
        target_object=literal(INVENTORY.table.name),
        severity=literal(WARN),
        records_checked="sum(clean_rows)",
        records_failed=f"sum(if({is_unresolved}, clean_rows - 1, 0))",
    )
    log_outcomes(batch, outcomes)
