"""Restate stored facts so they stay point-in-time correct after dimension changes.

A late-arriving member, a change that arrives after the facts for its effective date, a row from an
earlier load and a backfilled placeholder all change lookup results. Without restatement, facts
would remain on Unknown, show the wrong tier or cost, or reference a version that no longer exists.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from salesmart.dimensions.inferred import (
    IS_PLACEHOLDER,
    with_lookup_valid_from,
    has_placeholders,
)
from salesmart.facts.layout import UNKNOWN_PERIOD
from salesmart.facts.loading import (
    collect_distinct_days,
    read_position_log,
    recount_days,
    resolve_keys,
)
from salesmart.facts.model import (
    INVENTORY,
    POSITION_LOG,
    PRODUCT,
    SALES,
    SOURCE_ID_PREFIX,
    STORED_FACTS,
    Fact,
    Role,
)
from salesmart.facts.rows import with_profit
from salesmart.functions.expressions import aggregate, listed, literal, with_columns
from salesmart.operators.combine import union_all
from salesmart.operators.sieve import Sieve, split_by_keys
from salesmart.operators.skew import skew_join
from salesmart.session import materialize, run_concurrently
from salesmart.sources.merging import RowUpdates
from salesmart.sources.tables import RECENCY_ORDER
from salesmart.sources.warehouse import Batch


class Restatement:
    """Applies a batch's dimension changes to stored facts. Create it before loading facts."""

    def __init__(self, batch: Batch) -> None:
        self.batch = batch
        self._first_days: dict[str, date] = {}
        roles = [role for role in SALES.looked_up if batch.wrote(role.dimension.table)]
        if roles and any(batch.holds(fact.table) for fact in STORED_FACTS):
            self._changed = materialize(
                union_all(_changes(batch, r) for r in roles), "changes"
            )
            first_change_dates = aggregate(
                self._changed, ["role"], day="min(changed_from)"
            )
            self._first_days = dict(first_change_dates.collect())

    def apply(self, fact: Fact) -> None:
        """Rewrite the partitions that contain facts affected by a dimension change."""
        batch = self.batch
        if fact is INVENTORY:
            if (affected_dfs := self._concerned(fact)) and (
                days := collect_distinct_days(fact, union_all(affected_dfs))
            ):
                recount_days(batch, read_position_log(batch, days), days)
        elif updates := self.revision(fact):
            _, unaffected = split_by_keys(
                batch.read(fact.table, updates.partitions), updates.keys
            )
            batch.replace(fact.table, updates.rows, updates.partitions, unaffected)

    def revision(self, sales: Fact) -> RowUpdates | None:
        """Return the affected sales with re-resolved keys, or None. The updates are not written."""
        if not (affected_dfs := self._concerned(sales)):
            return None
        affected = materialize(
            union_all(affected_dfs).select(*sales.grain, sales.period_key), "moved"
        )
        if not (
            periods := {row.period for row in collect_distinct_days(sales, affected)}
        ):
            return None
        keys = affected.select(*sales.grain)
        existing, _ = split_by_keys(self.batch.read(sales.table, periods), keys)
        return RowUpdates(_rekey_facts(self.batch, sales, existing), keys, periods)

    def _concerned(self, fact: Fact) -> list[DataFrame]:
        """Return the affected stored rows for each role whose dimension changed."""
        roles = fact.roles if self.batch.holds(fact.table) else ()
        affected_dfs = (
            self._reached(fact, role) for role in roles if role.name in self._first_days
        )
        return [df for df in affected_dfs if df is not None]

    def _reached(self, fact: Fact, role: Role) -> DataFrame | None:
        """Return the stored rows affected by a role's changes, or None if all predate them.

        Most changes take effect after the latest stored fact, so only the rest need a join.
        """
        batch = self.batch
        first_change_date = self._first_days[role.name]
        table, prefix = (
            (POSITION_LOG, "") if fact is INVENTORY else (fact.table, SOURCE_ID_PREFIX)
        )
        first_period = first_change_date.year * 10000 + first_change_date.month * 100
        periods = [
            p
            for p in map(int, batch.partitions(table))
            if not UNKNOWN_PERIOD < p < first_period
        ]
        rows = batch.read(table, periods).dropna(
            subset=prefix + role.dimension.natural_key[0]
        )
        date_col = prefix + fact.day.name
        (last_fact_date,) = rows.selectExpr(f"max({date_col})").first()
        if last_fact_date is None or last_fact_date < first_change_date:
            return None
        change_filter = (
            f"role = '{role.name}' AND changed_from <= {literal(last_fact_date)}"
        )
        changes = self._changed.where(change_filter)
        keyed_rows = with_columns(rows, member=_member_identity_expr(role, prefix))
        candidates, _ = Sieve(changes.select("member")).split(keyed_rows)
        return skew_join(
            candidates,
            changes,
            ["member"],
            "left_semi",
            f"{date_col} >= changed_from",
            spread_by=RECENCY_ORDER,
        )


def restate_facts(batch: Batch) -> None:
    """Re-resolve facts whose dimension members changed in this batch. Call before loading facts.

    Only partitions that contain affected facts are rewritten; a regular load has none.
    """
    restatement = Restatement(batch)
    run_concurrently(
        batch.spark, (partial(restatement.apply, fact) for fact in STORED_FACTS)
    )


def _changes(batch: Batch, role: Role) -> DataFrame:
    """Return each ``member`` whose lookup result changed, with the change's effective date."""
    dimension = role.dimension
    table = role.dimension.table
    id_exprs = [f"'{role.name}' AS role", f"{_member_identity_expr(role)} AS member"]
    if not dimension.is_versioned:
        inserted = batch.written(table).where(
            f"dw_inserted_at = {literal(batch.started_at)}"
        )
        return inserted.selectExpr(*id_exprs, f"{literal(date.min)} AS changed_from")
    before, after = batch.replaced(table), batch.written(table)
    if has_placeholders(batch, dimension) != has_placeholders(batch.before, dimension):
        before, after = batch.before.read(table), batch.read(table)
    source_valid_from = f"if({IS_PLACEHOLDER}, NULL, valid_from)"
    versions = union_all(
        with_lookup_valid_from(
            snapshot,
            dimension,
            with_columns(rows.where(f"{role.key} > 0"), listed=source_valid_from),
        )
        for snapshot, rows in ((batch.before, before), (batch, after))
    )
    compare_cols = [
        role.key,
        "valid_from",
        "listed",
        *(["unit_cost"] if role is PRODUCT else []),
    ]
    version_diff = aggregate(
        versions,
        [*dimension.natural_key, *compare_cols],
        changed_from="CASE WHEN count(*) = 1 THEN valid_from "
        "WHEN min(valid_to) < max(valid_to) THEN date_add(min(valid_to), 1) END",
    )
    return version_diff.where("changed_from IS NOT NULL").selectExpr(
        *id_exprs, "changed_from"
    )


def _rekey_facts(batch: Batch, fact: Fact, existing: DataFrame) -> DataFrame:
    source_ids = {
        name.removeprefix(SOURCE_ID_PREFIX): name
        for name in existing.columns
        if name.startswith(SOURCE_ID_PREFIX)
    }
    lookup_input = with_columns(existing, **source_ids, former="struct(*)")
    return with_columns(
        with_profit(resolve_keys(batch, fact, lookup_input)),
        dw_updated_at=literal(batch.started_at),
        **{
            role.key: f"if(former.{role.key} = -1, {role.key}, former.{role.key})"
            for role in fact.looked_up
            if not role.dimension.is_versioned
        },
    )


def _member_identity_expr(role: Role, prefix: str = "") -> str:
    columns = (f"string({prefix}{name})" for name in role.dimension.natural_key)
    return f"concat_ws(chr(31), {listed(columns)})"
