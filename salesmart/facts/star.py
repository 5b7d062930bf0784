"""Star schema queries: facts joined to dimension attributes under their business names.

Catalyst is unaware of foreign keys, so it cannot eliminate unused joins from a wide view. Instead,
callers request columns and only the dimensions that supply them are joined. A star can be backed
by a published warehouse or directly by staging; both return the same rows.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc

from salesmart.dimensions.lookup import (
    Lookup,
    attribute,
    join_dimensions,
    join_dimensions_by_slot,
)
from salesmart.dimensions.members import build_staged_members
from salesmart.dimensions.model import DATE, Dimension
from salesmart.facts.model import INVENTORY, PRODUCT, SALES, Fact, Role
from salesmart.facts.rows import (
    dated_lines,
    dated_positions,
    build_line_slots,
    promotion_id_or_not_applicable,
    get_latest_lines,
    with_profit,
    with_revenue,
    with_stock_value,
)
from salesmart.functions.dates import Period, date_key, key_between
from salesmart.functions.expressions import aggregate, to_select_list
from salesmart.functions.measures import TOTAL_TYPE
from salesmart.operators.latest import latest_per_key
from salesmart.operators.slots import RANGE_BUCKET_COLUMN
from salesmart.quality.cleansing import read_valid
from salesmart.session import materialize
from salesmart.sources.staging import Staging
from salesmart.sources.tables import RECENCY_ORDER
from salesmart.sources.warehouse import Snapshot, Warehouse

_COST_DEPENDENT_COLUMNS = {
    "unit_cost",
    "total_cost_amount",
    "gross_profit_amount",
    "gross_margin_pct",
}


def open_star(spark: SparkSession, data_dir: str) -> "Star":
    """Open a star over the warehouse in ``data_dir``, falling back to the staged feeds there."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.last_batch_id():
        return StoredStar(warehouse.snapshot())
    return StagedStar(Staging.in_folder(spark, data_dir))


class Star(ABC):
    """Read access to both facts and all dimensions."""

    spark: SparkSession

    def sales(self, *columns: str, period: Period | None = None) -> DataFrame:
        """Return one row per order line, optionally filtered to an order date range."""
        return self.select(SALES, columns, period)

    def inventory(self, *columns: str, period: Period | None = None) -> DataFrame:
        """Return one row per day, product version and store, optionally filtered to a date range."""
        return self.select(INVENTORY, columns, period)

    def select(
        self, fact: Fact, columns: Sequence[str], period: Period | None = None
    ) -> DataFrame:
        """Select stored columns, derived columns and role attributes at the fact's grain."""
        rows = self._rows(fact, columns, period)
        return rows.selectExpr(
            *(f"{fact.derived.get(name, name)} AS {name}" for name in columns)
        )

    def sales_totals(
        self, by: Sequence[str], period: Period | None = None, **sums: str
    ) -> DataFrame:
        """Sum additive sales measures, given as ``alias=column``, per group; "*" counts lines."""
        columns = [column for column in sums.values() if column != "*"]
        return _sum_measures(self.sales(*by, *columns, period=period), by, sums)

    @cached_property
    def calendar(self) -> DataFrame:
        """The date dimension, including its reserved members."""
        return self.all_members(DATE, DATE.table.types)

    def last_date_key(self, fact: Fact, days: int = 1) -> Column:
        """Return a scalar subquery for the earliest of the fact's last ``days`` event date keys."""
        keys = (
            self._date_keys(fact, days).distinct().orderBy(desc("day_key")).limit(days)
        )
        return keys.selectExpr("min(day_key)").scalar()

    def all_members(self, dimension: Dimension, columns: Iterable[str]) -> DataFrame:
        """Return the given columns of a dimension, including its reserved members."""
        return dimension.with_reserved(self.members(dimension).selectExpr(*columns))

    @abstractmethod
    def members(self, dimension: Dimension) -> DataFrame:
        """Return a dimension's rows, excluding its reserved members."""

    @abstractmethod
    def link(self, role: Role) -> dict[str, str]:
        """Return a role's join keys as a mapping from fact columns to dimension columns."""

    @abstractmethod
    def _date_keys(self, fact: Fact, days: int) -> DataFrame:
        """Return a ``day_key`` column covering at least the fact's last ``days`` event dates."""

    @abstractmethod
    def _rows(
        self, fact: Fact, columns: Collection[str], period: Period | None
    ) -> DataFrame:
        """Return fact rows with at least the stored columns and attributes in ``columns``."""

    def _join_calendar(
        self,
        rows: DataFrame,
        join_keys: Mapping[str, str],
        attributes: Mapping[str, str],
    ) -> DataFrame:
        select_exprs = (
            f"{column} AS {name}"
            for name, column in {**join_keys, **attributes}.items()
        )
        # Safe to broadcast: the calendar has one row per day of a fixed range, 4,020 by default.
        return rows.join(
            broadcast(self.calendar.selectExpr(*select_exprs)), list(join_keys)
        )


class StoredStar(Star):
    """A star schema over a published warehouse, joined on surrogate keys."""

    def __init__(self, snapshot: Snapshot) -> None:
        self.spark = snapshot.spark
        self.snapshot = snapshot

    def all_members(self, dimension: Dimension, columns: Iterable[str]) -> DataFrame:
        return self.snapshot.read(dimension.table).selectExpr(*columns)

    def members(self, dimension: Dimension) -> DataFrame:
        return dimension.real_members(self.snapshot)

    def link(self, role: Role) -> dict[str, str]:
        return {role.key: role.dimension.key}

    def sales_totals(
        self, by: Sequence[str], period: Period | None = None, **sums: str
    ) -> DataFrame:
        """Sum sales, pre-aggregating by key when one non-date dimension supplies all of ``by``."""
        role = next(
            (role for role in SALES.roles if by and set(by) <= set(role.attributes)),
            None,
        )
        if role is None or role.is_date:
            return super().sales_totals(by, period, **sums)
        totals_per_key = super().sales_totals([role.key], period, **sums)
        enriched = self._join(totals_per_key, role, _get_requested_attributes(role, by))
        return _sum_measures(enriched, by, {name: name for name in sums})

    def _date_keys(self, fact: Fact, days: int) -> DataFrame:
        latest_partitions = self.snapshot.partitions(fact.table)[-days:]
        return self.snapshot.read(fact.table, latest_partitions).selectExpr(
            f"{fact.day.key} AS day_key"
        )

    def _rows(
        self, fact: Fact, columns: Collection[str], period: Period | None
    ) -> DataFrame:
        rows = self.snapshot.read(fact.table)
        if period:
            month_filter = (
                f"{fact.month_key} BETWEEN {period[0]:%Y%m} AND {period[1]:%Y%m}"
            )
            rows = rows.where(
                f"{month_filter} AND {key_between(fact.day.key, *period)}"
            )
        for role in fact.roles:
            attributes = _get_requested_attributes(role, columns)
            if attributes and role.is_date:
                # Joining on the month too lets any filter on the calendar prune fact partitions.
                month_join_key = (
                    {fact.month_key: "year_month_number"} if role is fact.day else {}
                )
                rows = self._join_calendar(
                    rows, {role.key: DATE.key, **month_join_key}, attributes
                )
            elif attributes:
                rows = self._join(rows, role, attributes)
        return rows

    def _join(
        self, rows: DataFrame, role: Role, attributes: Mapping[str, str]
    ) -> DataFrame:
        """Join a role's attributes on its surrogate key.

        Neither side is partitioned by the key, so adaptive query execution can split skewed keys.
        """
        members = self.snapshot.read(role.dimension.table).selectExpr(
            f"{role.dimension.key} AS {role.key}",
            *(
                f"{attribute(role.dimension, column)} AS {name}"
                for name, column in attributes.items()
            ),
        )
        return rows.join(members, role.key)


class StagedStar(Star):
    """A star schema computed directly from staging, equivalent to a full load but not persisted.

    Its rows belong to no warehouse batch: ``dw_batch_id`` is the staging load's batch id, and
    ``sales_key`` is unique only within a single query.
    """

    def __init__(self, staging: Staging) -> None:
        self.spark = staging.spark
        self.staging = staging

    def members(self, dimension: Dimension) -> DataFrame:
        return build_staged_members(self.staging, dimension)

    def link(self, role: Role) -> dict[str, str]:
        if role.is_date:
            return {role.key: DATE.key}
        key_cols = (*role.dimension.natural_key, "version_number")
        return {
            name: column
            for name, column in role.attributes.items()
            if column in key_cols
        }

    def describe(
        self, fact: Fact, rows: DataFrame, columns: Collection[str]
    ) -> DataFrame:
        """Add the dimension attributes in ``columns`` to rows that still have natural keys."""
        if lookups := self._lookups(fact, columns):
            rows = join_dimensions(
                rows, lookups, fact.day.name, self._mentions(fact, lookups)
            )
        return with_profit(rows) if _needs_cost(fact, columns) else rows

    def _lookups(self, fact: Fact, columns: Collection[str]) -> list[Lookup]:
        needs_cost = _needs_cost(fact, columns)
        lookups = []
        for role in fact.roles:
            cost_attribute = (
                {"unit_cost": "unit_cost"} if needs_cost and role is PRODUCT else {}
            )
            if not role.is_date and (
                attributes := _get_requested_attributes(role, columns) | cost_attribute
            ):
                lookups.append(
                    Lookup(role.dimension, self.members(role.dimension), attributes)
                )
        return lookups

    def _date_keys(self, fact: Fact, days: int) -> DataFrame:
        valid_df = read_valid(self.staging, fact.feed)
        return valid_df.selectExpr(f"{date_key(fact.day.name)} AS day_key")

    def _rows(
        self, fact: Fact, columns: Collection[str], period: Period | None
    ) -> DataFrame:
        valid_df = read_valid(self.staging, fact.feed)
        rows = (
            self._sales(valid_df, columns)
            if fact is SALES
            else self._inventory(valid_df, columns)
        )
        if period:
            rows = rows.where(key_between(fact.day.key, *period))
        rows = rows.drop(fact.day.name).selectExpr("*", "load_batch_id AS dw_batch_id")
        for role in fact.roles:
            if role.is_date and (
                attributes := _get_requested_attributes(role, columns)
            ):
                rows = self._join_calendar(rows, {role.key: DATE.key}, attributes)
        return rows

    def _mentions(self, fact: Fact, lookups: Sequence[Lookup]) -> DataFrame:
        """Return the natural keys of all staged rows for skew detection.

        Validation is skipped because it has little effect on which keys are hot.
        """
        key_cols = {
            column for lookup in lookups for column in lookup.dimension.natural_key
        }
        key_exprs = {
            column.name: column.expression
            for column in fact.feed.columns
            if column.name in key_cols
        }
        if "promotion_id" in key_exprs:
            key_exprs["promotion_id"] = promotion_id_or_not_applicable(
                key_exprs["promotion_id"]
            )
        return self.staging.read(fact.feed.source).selectExpr(
            *to_select_list(key_exprs)
        )

    def _sales(self, valid_df: DataFrame, columns: Collection[str]) -> DataFrame:
        key_exprs = (
            ["monotonically_increasing_id() + 1 AS sales_key"]
            if "sales_key" in columns
            else []
        )
        lookups = self._lookups(SALES, columns)
        large_lookups = [lookup for lookup in lookups if lookup.is_large]
        if len(large_lookups) < 2:
            return self.describe(
                SALES, get_latest_lines(valid_df).selectExpr("*", *key_exprs), columns
            )
        lines = self._standing_in_slots(valid_df, large_lookups).selectExpr(
            "*", *key_exprs
        )
        lines = join_dimensions(
            lines, [lookup for lookup in lookups if not lookup.is_large], SALES.day.name
        )
        return with_profit(lines) if _needs_cost(SALES, columns) else lines

    def _standing_in_slots(
        self, valid_df: DataFrame, lookups: Sequence[Lookup]
    ) -> DataFrame:
        """Like ``get_latest_lines``, but also join large dimensions, shuffling the lines once.

        An extra deduplication shuffle runs first only if duplicates would make a bucket too large.
        """
        feed, date_col = SALES.feed, SALES.day.name
        key_cols = [
            column for lookup in lookups for column in lookup.dimension.natural_key
        ]
        typed_df = self.staging.read(feed.source).selectExpr(
            "*", *to_select_list(feed.typed)
        )
        unvalidated_df = typed_df.selectExpr(
            *to_select_list({column.name: column.expression for column in feed.columns})
        )
        key_occurrences = materialize(
            dated_lines(unvalidated_df).select(*SALES.grain, date_col, *key_cols),
            "mentions",
        )
        buckets = build_line_slots(key_occurrences)
        lines = dated_lines(valid_df)
        if buckets.are_overfull():
            lines = latest_per_key(lines, SALES.grain, RECENCY_ORDER)
        resolved = join_dimensions_by_slot(lines, lookups, date_col, buckets)
        return with_revenue(
            latest_per_key(resolved, [*SALES.grain, RANGE_BUCKET_COLUMN], RECENCY_ORDER)
        )

    def _inventory(self, valid_df: DataFrame, columns: Collection[str]) -> DataFrame:
        grain = ["product_id", "store_id", "snapshot_date_key", "product_version"]
        resolved = self.describe(
            INVENTORY, dated_positions(valid_df), {*grain, *columns}
        )
        return with_stock_value(latest_per_key(resolved, grain, RECENCY_ORDER))


def _needs_cost(fact: Fact, columns: Collection[str]) -> bool:
    return fact is SALES and not _COST_DEPENDENT_COLUMNS.isdisjoint(columns)


def _get_requested_attributes(role: Role, columns: Collection[str]) -> dict[str, str]:
    return {name: column for name, column in role.attributes.items() if name in columns}


def _sum_measures(
    rows: DataFrame, by: Sequence[str], sums: Mapping[str, str]
) -> DataFrame:
    dtypes = dict(rows.dtypes)

    def build_agg_expr(column: str) -> str:
        if column == "*":
            return "count(*)"
        return f"CAST(sum({column}) AS {TOTAL_TYPE if 'decimal' in dtypes[column] else 'bigint'})"

    return aggregate(
        rows, by, **{name: build_agg_expr(column) for name, column in sums.items()}
    )
