"""Resolve natural keys to dimension members, using point-in-time joins for SCD Type 2."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from salesmart.dimensions.model import (
    NOT_APPLICABLE,
    UNKNOWN,
    Dimension,
    ReservedMember,
)
from salesmart.functions.expressions import (
    aggregate,
    listed,
    to_select_list,
    with_columns,
)
from salesmart.operators.combine import union_all
from salesmart.operators.skew import Salting, find_hot_keys, fits_broadcast, salted_join
from salesmart.operators.slots import RANGE_BUCKET_COLUMN, RangeBuckets
from salesmart.sources.tables import RECENCY_ORDER

# Prefix a column of a versioned dimension with this to get its value from the current version.
CURRENT_PREFIX = "current_"


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup on a dimension's non-reserved ``members``; ``wanted`` maps aliases to its columns.

    The values are packed into one struct so that each dimension needs a single fallback. With one
    fallback per column, the generated code for a wide view exceeds the JVM's compilation limit.
    """

    dimension: Dimension
    members: DataFrame
    wanted: Mapping[str, str]

    def own(self, column: str) -> str:
        """Return a temporary column name, prefixed to avoid collisions with other lookups."""
        return f"_{self.dimension.table.name}_{column}"

    @cached_property
    def candidates(self) -> DataFrame:
        """The members, projected to the join columns and a struct of the requested values."""
        validity_columns = (
            ("valid_from", "valid_to") if self.dimension.is_versioned else ()
        )
        join_columns = {
            self.own(name): name
            for name in (*self.dimension.natural_key, *validity_columns)
        }
        values = {
            name: attribute(self.dimension, column)
            for name, column in self.wanted.items()
        }
        values_struct = (
            f"struct({listed(to_select_list(values))}) AS {self.own('found')}"
        )
        return self.members.selectExpr(*to_select_list(join_columns), values_struct)

    @cached_property
    def is_large(self) -> bool:
        """Whether the candidates are too large to broadcast."""
        return not fits_broadcast(self.candidates)

    def join(
        self, rows: DataFrame, date_column: str | None, salting: Salting | None
    ) -> DataFrame:
        """Left-join the candidates to ``rows``."""
        key, is_valid = self.dimension.natural_key, "true"
        if self.dimension.is_versioned:
            is_valid = f"{date_column} >= {self.own('valid_from')} AND {date_column} <= {self.own('valid_to')}"
        lookup_key = [self.own(column) for column in key]
        return salted_join(
            rows, self.candidates, key, lookup_key, "left", is_valid, salting
        )

    def offers(self, mentions: DataFrame, date_column: str) -> DataFrame:
        """Return the candidates each range bucket may need, to be unioned and sorted with its rows."""
        key = self.dimension.natural_key
        struct_fields = f"{self.own('found')} AS found"
        conditions = [f"{column} = {self.own(column)}" for column in key]
        date_exprs = []
        if self.dimension.is_versioned:
            valid_from = self.own("valid_from")
            valid_to = self.own("valid_to")
            conditions += [f"{valid_from} <= last_day", f"{valid_to} >= first_day"]
            struct_fields = f"{struct_fields}, {valid_to} AS valid_to"
            date_exprs = [f"{valid_from} AS {date_column}"]
        keys_df = aggregate(
            mentions,
            [RANGE_BUCKET_COLUMN, *key],
            first_day=f"min({date_column})",
            last_day=f"max({date_column})",
        )
        # Force a sort-merge join: the ids of all rows are small on disk but too large to broadcast.
        matched_df = keys_df.hint("merge").join(
            self.candidates, expr(" AND ".join(conditions))
        )
        return matched_df.selectExpr(
            RANGE_BUCKET_COLUMN,
            *key,
            *date_exprs,
            f"struct({struct_fields}) AS {self.own('offer')}",
        )

    def take_offers(self, bucketed_df: DataFrame, date_column: str) -> DataFrame:
        """Like ``join``, but forward-fill each row from the last preceding candidate in its bucket."""
        candidate_column = self.own("offer")
        filled_column = self.own("taken")
        order_by = f"{candidate_column} IS NULL"
        match_expr = f"{filled_column}.found"
        if self.dimension.is_versioned:
            order_by = f"{date_column}, {order_by}"
            match_expr = (
                f"if({date_column} <= {filled_column}.valid_to, {match_expr}, NULL)"
            )
        member_window = f"PARTITION BY {listed(self.dimension.natural_key)}, {RANGE_BUCKET_COLUMN} ORDER BY {order_by}"
        last_candidate = f"last({candidate_column}, true) OVER ({member_window} ROWS UNBOUNDED PRECEDING)"
        rows = bucketed_df.selectExpr(
            "*", f"{last_candidate} AS {filled_column}"
        ).where(f"{candidate_column} IS NULL")
        return with_columns(rows, **{self.own("found"): match_expr})

    def answer(self) -> str:
        """Return post-join SQL for the matched member's struct, defaulting to a reserved member."""
        is_not_applicable = self.dimension.names_member(NOT_APPLICABLE)
        not_applicable = self._reserved(NOT_APPLICABLE)
        unknown = self._reserved(UNKNOWN)
        fallback = f"if({is_not_applicable}, {not_applicable}, {unknown})"
        return f"coalesce({self.own('found')}, {fallback})"

    def _reserved(self, member: ReservedMember) -> str:
        values = {
            name: self.dimension.reserved_value(
                member, column.removeprefix(CURRENT_PREFIX)
            )
            for name, column in self.wanted.items()
        }
        return f"struct({listed(to_select_list(values))})"


def attribute(dimension: Dimension, column: str) -> str:
    """Return SQL for a dimension column; ``current_`` columns read the member's latest version."""
    if not column.startswith(CURRENT_PREFIX):
        return column
    member_window = f"PARTITION BY {listed(dimension.natural_key)}"
    return f"max_by({column.removeprefix(CURRENT_PREFIX)}, version_number) OVER ({member_window})"


def join_dimensions(
    rows: DataFrame,
    lookups: Sequence[Lookup],
    date_column: str | None = None,
    mentions: DataFrame | None = None,
) -> DataFrame:
    """Add the requested dimension columns to rows that contain each dimension's natural key.

    Versioned dimensions match the version valid on ``date_column`` rather than the current one, so
    late-arriving facts get the correct historical values. No row is dropped or duplicated: rows
    with the Not Applicable key get that member's values, and other unmatched rows get Unknown's.

    ``mentions`` has roughly the same keys as ``rows`` and can be read without a shuffle. If given,
    its hot keys are salted in the join to any dimension that is too large to broadcast.
    """
    can_salt = mentions is not None
    large_lookups = [lookup for lookup in lookups if can_salt and lookup.is_large]
    hot_keys = find_hot_keys(
        mentions, [lookup.dimension.natural_key for lookup in large_lookups]
    )
    salting_by_lookup = {
        lookup: Salting(keys, RECENCY_ORDER)
        for lookup, keys in zip(large_lookups, hot_keys)
    }
    columns = rows.columns
    for lookup in lookups:
        rows = lookup.join(rows, date_column, salting_by_lookup.get(lookup))
    return _unpack_lookup_results(rows, lookups, columns)


def join_dimensions_by_slot(
    rows: DataFrame, lookups: Sequence[Lookup], date_column: str, buckets: RangeBuckets
) -> DataFrame:
    """Like ``join_dimensions``, but shuffle the rows once however many dimensions are large.

    Regular joins would shuffle all rows for each large dimension. Here only the distinct ids are
    joined, and the matched members are shuffled into the rows' range buckets, so hot keys cause no
    skew. ``buckets`` must be built from these rows or a superset. The result is partitioned by
    bucket and includes ``RANGE_BUCKET_COLUMN``.
    """
    large_lookups = [lookup for lookup in lookups if lookup.is_large]
    assigned_df = buckets.assign(rows)
    bucketed_df = buckets.gather(
        union_all(
            [
                assigned_df,
                *(lookup.offers(buckets.rows, date_column) for lookup in large_lookups),
            ]
        )
    )
    for lookup in large_lookups:
        bucketed_df = lookup.take_offers(bucketed_df, date_column)
    for lookup in lookups:
        if not lookup.is_large:
            bucketed_df = lookup.join(bucketed_df, date_column, None)
    return _unpack_lookup_results(bucketed_df, lookups, assigned_df.columns)


def _unpack_lookup_results(
    rows: DataFrame, lookups: Sequence[Lookup], columns: Sequence[str]
) -> DataFrame:
    passthrough_columns = [
        name for name in columns if not any(name in lookup.wanted for lookup in lookups)
    ]
    result_exprs = {lookup.own("answer"): lookup.answer() for lookup in lookups}
    resolved_df = rows.selectExpr("*", *to_select_list(result_exprs))
    return resolved_df.selectExpr(
        *passthrough_columns, *(f"{struct_column}.*" for struct_column in result_exprs)
    )
