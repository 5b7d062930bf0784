"""Merge staged loads into the dimension tables.

Every clean row is appended to a log. In-order loads are merged in a single window pass, using each
member's current row as its first observation. A late-arriving row, from an earlier load or for a
date that was already loaded, can split, shift or remove a version. The stored versions are not
enough to derive that, so the affected members are rebuilt from the log. Loads can therefore be
applied in any order and safely replayed.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salesmart.dimensions.calendar import calendar, get_calendar_span
from salesmart.dimensions.inferred import IS_PLACEHOLDER
from salesmart.dimensions.members import (
    build_flag_combinations,
    build_observations,
    build_versions,
)
from salesmart.dimensions.model import DATE, DIMENSIONS, ORDER_JUNK, Dimension, is_real
from salesmart.functions.expressions import listed, literal, with_columns
from salesmart.operators.combine import union_all
from salesmart.operators.history import build_scd2, build_scd1
from salesmart.operators.latest import latest_per_key
from salesmart.operators.sieve import Sieve
from salesmart.quality.cleansing import LOAD_DATE
from salesmart.quality.validation import get_clean_input
from salesmart.session import run_concurrently
from salesmart.sources.staging import REF_ORDER_FLAG, Staging
from salesmart.sources.tables import RECENCY_ORDER
from salesmart.sources.warehouse import Batch

# A version keeps its surrogate key as long as its valid_from is unchanged or it remains version 1.
_EFFECTIVE_FROM = "if(version_number = 1, DATE'0001-01-01', valid_from)"


def load_dimensions(
    batch: Batch, staging: Staging, dimensions: Iterable[Dimension] = DIMENSIONS
) -> None:
    """Apply the loads in ``staging`` to the dimension tables, creating any that are missing."""
    run_concurrently(
        batch.spark,
        (partial(_load_dimension, batch, staging, dim) for dim in dimensions),
    )


def apply_rows(
    batch: Batch, dimension: Dimension, staged: DataFrame, clean: DataFrame
) -> None:
    """Merge the ``clean`` subset of the ``staged`` rows into a dimension in load date order."""
    min_date, max_date = staged.selectExpr(
        f"min({LOAD_DATE})", f"max({LOAD_DATE})"
    ).first()
    if min_date is None:
        if not batch.holds(dimension.table):
            batch.replace(dimension.table, dimension.reserved_members(batch.spark))
        return
    property_name = f"{dimension.table.name}.load_dates"
    loaded_range = list(map(date.fromisoformat, batch.marks.get(property_name, [])))
    first_load = min([min_date, *loaded_range])
    batch.marks[property_name] = [
        first_load.isoformat(),
        max([max_date, *loaded_range]).isoformat(),
    ]
    log_table = replace(
        dimension.feed.clean_table, name=f"{dimension.feed.clean_name}_log"
    )
    log_df = batch.read(log_table)

    def has_late_rows() -> bool:
        in_overlap = (
            f"load_date BETWEEN {literal(min_date)} AND {literal(loaded_range[1])}"
        )
        row_id = f"struct({listed([*dimension.natural_key, *RECENCY_ORDER])}) AS row"
        incoming_ids_df, logged_ids_df = (
            df.where(in_overlap).selectExpr(row_id) for df in (clean, log_df)
        )
        late_ids_df = incoming_ids_df.join(
            logged_ids_df.hint("merge"), "row", "left_anti"
        )
        return min_date <= loaded_range[1] and not late_ids_df.isEmpty()

    def merge() -> None:
        if loaded_range and min_date < loaded_range[0]:
            # Only the first load is backdated, so a new first load affects every member.
            _rebuild_member_history(
                batch,
                dimension,
                log_df.limit(0),
                union_all([log_df, clean]),
                first_load,
            )
        elif not dimension.is_versioned or (loaded_range and has_late_rows()):
            _rebuild_member_history(batch, dimension, log_df, clean, first_load)
        else:
            _merge_versions(batch, dimension, clean, first_load)

    run_concurrently(batch.spark, [merge, partial(batch.append, log_table, clean)])


def get_latest_daily_rows(
    log_df: DataFrame, incoming_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the latest clean row per member and load date, for the members in ``incoming_df``.

    A batch logs at most one row per member and load date, so a member's rows fit in one task. The
    window spec matches that of ``build_scd2`` to avoid additional sorts, which a task would have
    to hold in memory at the same time.
    """
    log_df, _ = Sieve(incoming_df.select(*key).distinct()).split(log_df)
    member_window = f"PARTITION BY {listed(key)} ORDER BY {listed(RECENCY_ORDER)}"
    unbounded_window = (
        f"{member_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    flagged_df = with_columns(
        union_all([log_df, incoming_df.selectExpr("*", "true AS _is_sent")]),
        _is_sent=f"bool_or(_is_sent) OVER ({unbounded_window})",
        _ends_day=f"struct(load_date) IS DISTINCT FROM lead(struct(load_date)) OVER ({member_window})",
    )
    return flagged_df.where("_is_sent AND _ends_day").drop("_is_sent", "_ends_day")


def prepare_dimension_rows(
    batch: Batch, dimension: Dimension, members_df: DataFrame
) -> DataFrame:
    """Add audit columns, conform to the table schema and append the constant reserved members.

    A member with an existing row in the ``stored`` column keeps that row's surrogate key and insert
    timestamp. If the member is unchanged, it keeps the other audit columns too.
    """
    audited_df = batch.stamp(members_df)
    if "stored" in members_df.columns:
        validity_columns = (
            ["version_number", "valid_from", "valid_to"]
            if dimension.is_versioned
            else []
        )
        compare_columns = [*dimension.feed.column_names, *validity_columns]
        is_unchanged = f"struct({listed(compare_columns)}) = struct({listed(f'stored.{c}' for c in compare_columns)})"
        audited_df = with_columns(
            audited_df,
            dw_inserted_at="coalesce(stored.dw_inserted_at, dw_inserted_at)",
            **{dimension.key: f"stored.{dimension.key}"},
            **{
                audit_column: f"if({is_unchanged}, stored.{audit_column}, {audit_column})"
                for audit_column in ("dw_batch_id", "dw_source_system", "dw_updated_at")
            },
        )
    return dimension.with_reserved(dimension.table.conform(audited_df))


def add_flag_combinations(batch: Batch, allowed_flags_df: DataFrame) -> None:
    """Append the order flag combinations that are missing from the junk dimension."""
    table = ORDER_JUNK.table
    flag_columns = list(ORDER_JUNK.natural_key)
    missing_df = build_flag_combinations(allowed_flags_df).join(
        batch.read(table), flag_columns, "left_anti"
    )
    # Write the few combinations from one partition so their keys are consecutive and fit in an int.
    new_df = table.conform(batch.stamp(missing_df)).coalesce(1)
    batch.append(
        table, new_df if batch.holds(table) else ORDER_JUNK.with_reserved(new_df)
    )


def seed_reserved_members(batch: Batch) -> int:
    """Append any missing reserved members to each dimension and return the number added."""

    def seed_dimension(dimension: Dimension) -> int:
        existing_df = batch.read(dimension.table).where(f"{dimension.key} IN (-1, 0)")
        missing_df = dimension.reserved_members(batch.spark).join(
            existing_df, dimension.key, "left_anti"
        )
        return 0 if missing_df.isEmpty() else batch.append(dimension.table, missing_df)

    return sum(
        run_concurrently(
            batch.spark, (partial(seed_dimension, dim) for dim in DIMENSIONS)
        )
    )


def _load_dimension(batch: Batch, staging: Staging, dimension: Dimension) -> None:
    if dimension is DATE:
        if batch.last_key(DATE.table) <= 0:
            dates_df = calendar(batch.spark, get_calendar_span(batch))
            batch.replace(DATE.table, DATE.with_reserved(dates_df))
    elif dimension is ORDER_JUNK:
        add_flag_combinations(batch, staging.read(REF_ORDER_FLAG))
    else:
        feed = dimension.feed
        apply_rows(
            batch,
            dimension,
            staging.read(feed.source),
            get_clean_input(batch, staging, feed),
        )


def _merge_versions(
    batch: Batch, dimension: Dimension, clean: DataFrame, first_load: date
) -> None:
    """Expire changed versions, insert new versions and apply Type 1 updates in place."""
    observations_df = build_observations(dimension, clean, expr(literal(first_load)))
    if batch.holds(dimension.table):
        merged_df = build_scd2(
            _union_current_with_newer(
                dimension,
                batch.read(dimension.table, partitions=[True]),
                observations_df,
            ),
            dimension.natural_key,
            RECENCY_ORDER,
            dimension.tracked,
            fixed=[*dimension.fixed, "stored"],
        )
        history_df = with_columns(
            merged_df,
            version_number="version_number + coalesce(stored.version_number - 1, 0)",
            stored="if(version_number = 1, stored, NULL)",
        )
    else:
        history_df = build_versions(dimension, observations_df)
    batch.replace(
        dimension.table,
        prepare_dimension_rows(batch, dimension, history_df),
        partitions=[True],
    )


def _rebuild_member_history(
    batch: Batch,
    dimension: Dimension,
    log_df: DataFrame,
    incoming_df: DataFrame,
    first_load: date,
) -> None:
    """Rebuild the members in ``incoming_df`` from their incoming and previously logged rows."""
    key = list(dimension.natural_key)
    unaffected_df = None
    existing_df = dimension.real_members(batch)
    if dimension.is_versioned:
        # Force a sort-merge join: a full extract's ids are small on disk but too large to broadcast.
        unaffected_df = existing_df.join(
            incoming_df.select(*key).hint("merge"), key, "left_anti"
        )
        latest_daily_df = get_latest_daily_rows(log_df, incoming_df, key)
        observations_df = build_observations(
            dimension, latest_daily_df, expr(literal(first_load))
        )
        members_df = build_versions(dimension, observations_df)
    else:
        latest_daily_df = latest_per_key(
            union_all([log_df, incoming_df]), [*key, "load_date"], RECENCY_ORDER
        )
        observations_df = latest_daily_df.where(is_real(*key)).selectExpr(
            "*", "load_date AS effective_date", "load_date AS first_load_date"
        )
        compare_columns = dimension.feed.column_names
        members_df = build_scd1(
            observations_df, key, RECENCY_ORDER, compare_columns, ["first_load_date"]
        )
    version_start = f"{_EFFECTIVE_FROM if dimension.is_versioned else 0} AS opening"
    joined_df = members_df.selectExpr("*", version_start).join(
        existing_df.selectExpr(*key, version_start, "struct(*) AS stored"),
        [*key, "opening"],
        "left",
    )
    batch.replace(
        dimension.table,
        prepare_dimension_rows(batch, dimension, joined_df),
        kept=unaffected_df,
    )


def _union_current_with_newer(
    dimension: Dimension, current_df: DataFrame, observations_df: DataFrame
) -> DataFrame:
    """Union each member's current row with the observations that are newer than it.

    A placeholder is replaced by the first observation, which inherits its ``stored`` row.
    """
    seed_df = current_df.where(f"{dimension.key} > 0").selectExpr(
        "*", "struct(*) AS seed", "valid_from AS effective_date"
    )
    member_window = f"OVER (PARTITION BY {listed(dimension.natural_key)})"
    combined_df = union_all([observations_df, seed_df]).selectExpr(
        *observations_df.columns,
        "seed IS NOT NULL AS _is_seed",
        f"any_value(seed, true) {member_window} AS stored",
        f"count(*) {member_window} AS _rows",
    )
    is_newer = f"struct({listed(RECENCY_ORDER)}) > struct({listed(f'stored.{c}' for c in RECENCY_ORDER)})"
    keep_condition = f"if(_is_seed, _rows = 1 OR NOT {IS_PLACEHOLDER}, {is_newer})"
    return combined_df.where(keep_condition).drop("_is_seed", "_rows")
