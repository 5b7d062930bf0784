"""Definitions of the seven dimensions: schemas, SCD policies and reserved members.

Every dimension has an Unknown member (a value was expected but could not be resolved) and a
Not Applicable member (no value was expected). Facts therefore never have a null foreign key, and
joining a fact to a dimension never drops a row.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from salesmart.functions.dates import HIGH_DATE, LOW_DATE
from salesmart.functions.expressions import Value, listed, literal
from salesmart.quality import feeds
from salesmart.quality.feeds import Feed
from salesmart.sources.tables import (
    LINEAGE_COLUMNS,
    RECENCY_ORDER,
    DW_AUDIT_COLUMNS,
    Table,
)
from salesmart.sources.warehouse import SYSTEM, Snapshot


@dataclass(frozen=True)
class ReservedMember:
    """A default member with a fixed surrogate key, present in every dimension."""

    key: int
    natural_id: str
    label: str


UNKNOWN = ReservedMember(-1, "UNKNOWN", "Unknown")
NOT_APPLICABLE = ReservedMember(0, "N/A", "Not Applicable")
RESERVED_MEMBERS = (UNKNOWN, NOT_APPLICABLE)

VALIDITY_SCHEMA = (
    "version_number int, valid_from date, valid_to date, is_current boolean"
)

# Reserved member defaults, resolved by column name and then by type. Other strings use the label.
_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
_RESERVED_DEFAULTS_BY_NAME = {
    "version_number": 1,
    "valid_to": HIGH_DATE,
    "is_current": True,
    "dw_source_system": SYSTEM,
    **dict.fromkeys(RECENCY_ORDER),
}
_RESERVED_DEFAULTS_BY_TYPE = {"date": LOW_DATE, "boolean": False, "timestamp": _EPOCH}


def is_real(natural_id: str) -> str:
    """Return a SQL predicate that excludes the ids of the reserved members."""
    return f"({natural_id} NOT IN ({listed(literal(member.natural_id) for member in RESERVED_MEMBERS)}))"


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension table and its slowly changing dimension (SCD) policy.

    A change in a ``tracked`` column creates a new version (Type 2), a ``fixed`` column keeps its
    first value (Type 0), and every other column is overwritten (Type 1). ``special_values``
    overrides the default column values of reserved members.
    """

    table: Table
    natural_key: tuple[str, ...]
    feed: Feed | None = None
    tracked: tuple[str, ...] = ()
    fixed: tuple[str, ...] = ()
    special_values: Mapping[ReservedMember, Mapping[str, Value]] = field(
        default_factory=dict
    )

    @property
    def key(self) -> str:
        """The surrogate key column."""
        return self.table.surrogate_key

    @property
    def is_versioned(self) -> bool:
        """Whether the dimension keeps SCD Type 2 history."""
        return bool(self.tracked)

    def reserved_value(self, member: ReservedMember, column: str) -> str:
        """Return a reserved member's value for a column as a typed SQL literal."""
        sql_type = self.table.types[column]
        by_name = {
            **_RESERVED_DEFAULTS_BY_NAME,
            self.key: member.key,
            **self.special_values.get(member, {}),
        }
        string_default = (
            member.natural_id
            if self.feed and column in self.natural_key
            else member.label
        )
        by_type = {**_RESERVED_DEFAULTS_BY_TYPE, "string": string_default}
        return f"CAST({literal(by_name.get(column, by_type.get(sql_type, 0)))} AS {sql_type})"

    def names_member(self, member: ReservedMember) -> str:
        """Return a SQL predicate matching rows with this reserved member's natural key."""
        conditions = (
            f"{column} = {self.reserved_value(member, column)}"
            for column in self.natural_key
        )
        return f"({' AND '.join(conditions)})"

    def reserved_members(
        self, spark: SparkSession, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the two reserved rows with the given columns (all table columns by default)."""
        columns = columns or list(self.table.types)
        rows = (
            f"({listed(self.reserved_value(member, column) for column in columns)})"
            for member in RESERVED_MEMBERS
        )
        return spark.sql(
            f"VALUES {listed(rows)} AS reserved({listed(columns)})"
        ).coalesce(1)

    def real_members(self, snapshot: Snapshot) -> DataFrame:
        """Read the dimension table, excluding the reserved members."""
        return snapshot.read(self.table).where(f"{self.key} > 0")

    def with_reserved(self, members_df: DataFrame) -> DataFrame:
        """Append the reserved members to ``members_df``, which may have any of the table's columns."""
        return members_df.union(
            self.reserved_members(members_df.sparkSession, members_df.columns)
        )


def _build_dimension_table(
    name: str, feed: Feed, history_schema: str, partition_by: tuple[str, ...] = ()
) -> Table:
    attributes = listed(f"{column.name} {column.sql_type}" for column in feed.columns)
    schema = f"{name}_key bigint, {attributes}, {history_schema}, {LINEAGE_COLUMNS}, {DW_AUDIT_COLUMNS}"
    return Table("warehouse", f"dim_{name}", schema, f"{name}_key", partition_by)


def _build_type1_dimension(name: str, feed: Feed, **policy) -> Dimension:
    table = _build_dimension_table(
        name, feed, "first_load_date date, last_changed_date date"
    )
    return Dimension(table, feed.key, feed, **policy)


def _build_type2_dimension(name: str, feed: Feed, **policy) -> Dimension:
    # Partition by is_current so that in-order loads neither read nor rewrite expired versions.
    return Dimension(
        _build_dimension_table(name, feed, VALIDITY_SCHEMA, ("is_current",)),
        feed.key,
        feed,
        **policy,
    )


DATE = Dimension(
    Table(
        "warehouse",
        "dim_date",
        "date_key int, full_date date, year_number int, quarter_number int, month_number int, "
        "month_name string, day_of_month int, week_of_year int, day_name string, "
        "year_month_number int, is_weekend boolean, is_holiday boolean, fiscal_year int, "
        "fiscal_quarter int, prior_year_date_key int",
        surrogate_key="date_key",
    ),
    natural_key=("full_date",),
    special_values={
        member: {
            "full_date": sentinel_date,
            "year_number": 1900,
            "year_month_number": 190001,
            "fiscal_year": 1900,
            "prior_year_date_key": member.key,
        }
        for member, sentinel_date in (
            (UNKNOWN, LOW_DATE),
            (NOT_APPLICABLE, date(1900, 1, 2)),
        )
    },
)

ORDER_JUNK = Dimension(
    Table(
        "warehouse",
        "dim_order_junk",
        "order_junk_key int, order_status string, payment_method string, "
        f"shipping_priority string, is_gift boolean, junk_description string, {DW_AUDIT_COLUMNS}",
        surrogate_key="order_junk_key",
    ),
    natural_key=("order_status", "payment_method", "shipping_priority", "is_gift"),
    special_values={
        UNKNOWN: {"junk_description": "Unknown order attributes"},
        NOT_APPLICABLE: {"junk_description": "Not applicable order attributes"},
    },
)

STORE = _build_type1_dimension("store", feeds.STORES)

CHANNEL = _build_type1_dimension("channel", feeds.CHANNELS)

PROMOTION = _build_type1_dimension(
    "promotion",
    feeds.PROMOTIONS,
    special_values={
        UNKNOWN: {"end_date": HIGH_DATE},
        NOT_APPLICABLE: {"promotion_name": "No Promotion", "end_date": HIGH_DATE},
    },
)

ADDRESS_COLUMNS = ("city", "state_province", "country", "region")

CUSTOMER = _build_type2_dimension(
    "customer",
    feeds.CUSTOMERS,
    tracked=("loyalty_tier", *ADDRESS_COLUMNS),
    fixed=("signup_date",),
    special_values={
        UNKNOWN: {"email": "unknown@unknown.invalid"},
        NOT_APPLICABLE: {"email": "na@unknown.invalid", "postal_code": "N/A"},
    },
)

PRODUCT = _build_type2_dimension(
    "product", feeds.PRODUCTS, tracked=("unit_cost", "list_price")
)

DIMENSIONS = (CUSTOMER, PRODUCT, STORE, PROMOTION, CHANNEL, ORDER_JUNK, DATE)
