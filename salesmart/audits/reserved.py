"""Check that reserved dimension members exist and report the revenue attributed to them."""

from pyspark.sql import DataFrame, SparkSession

from salesmart.audits.constraints import assert_no_violations
from salesmart.dimensions.loading import load_dimensions, seed_reserved_members
from salesmart.dimensions.model import (
    DIMENSIONS,
    PROMOTION,
    RESERVED_MEMBERS,
    ReservedMember,
)
from salesmart.facts.loading import with_date_keys_and_partitions, resolve_keys
from salesmart.facts.model import SALES, Role
from salesmart.facts.rows import with_revenue
from salesmart.functions.expressions import aggregate, listed, literal
from salesmart.functions.measures import total
from salesmart.operators.combine import union_all
from salesmart.operators.latest import latest_per_key
from salesmart.quality.cleansing import read_clean
from salesmart.sources.staging import Staging
from salesmart.sources.tables import RECENCY_ORDER
from salesmart.sources.warehouse import Snapshot, Warehouse


def check_reserved_members(stored: Snapshot) -> DataFrame:
    """Fail unless every dimension has each reserved member once, and no other key below 1."""
    results_df = union_all(
        stored.read(dimension.table)
        .selectExpr(f"{dimension.key} AS key")
        .where("key < 1")
        .selectExpr(
            f"'{dimension.table.name}' AS table_name",
            "abs(count_if(key = -1) - 1) + abs(count_if(key = 0) - 1) + count_if(key < -1) "
            "AS missing_or_surplus",
        )
        for dimension in DIMENSIONS
    )
    return assert_no_violations(results_df, "table_name", "missing_or_surplus")


def reserved_member_usage(sales_df: DataFrame) -> DataFrame:
    """Return row counts and net sales per role and reserved member, given resolved sales facts."""
    stack_args = listed(
        f"'{role.name}', CAST(least({role.key}, 1) AS int)" for role in SALES.roles
    )
    references_df = sales_df.selectExpr(
        f"stack({len(SALES.roles)}, {stack_args}) AS (role_name, member_key)",
        "net_sales_amount",
    ).where("member_key < 1")
    member_values = listed(
        f"('{role.name}', {member.key}, {_member_label_literal(role, member)})"
        for role in SALES.roles
        for member in RESERVED_MEMBERS
    )
    members_df = sales_df.sparkSession.sql(
        f"VALUES {member_values} AS members(role_name, member_key, member_name)"
    )
    counts_df = aggregate(
        references_df,
        ["role_name", "member_key"],
        lines="count(*)",
        sales=total("net_sales_amount"),
    )
    return aggregate(
        union_all([members_df, counts_df]),
        ["role_name", "member_key"],
        member_name="max(member_name)",
        fact_rows="coalesce(sum(lines), 0)",
        net_sales=total("sales"),
    )


def dim_reserved_members(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load and seed all dimensions, and measure how many staged sales resolve to reserved members.

    Sales that resolve to Unknown indicate data quality issues; Not Applicable is expected.
    """
    staging = Staging.in_folder(spark, data_dir)
    with Warehouse(spark, warehouse_dir).batch("reserved_members") as batch:
        load_dimensions(batch, staging)
        seed_reserved_members(batch)
        check_reserved_members(batch)
    staged_df = with_date_keys_and_partitions(
        batch, SALES, read_clean(staging, SALES.feed)
    )
    latest_df = with_revenue(latest_per_key(staged_df, SALES.grain, RECENCY_ORDER))
    return reserved_member_usage(resolve_keys(batch, SALES, latest_df, staged_df))


def _member_label_literal(role: Role, member: ReservedMember) -> str:
    if role.dimension is PROMOTION:
        return PROMOTION.reserved_value(member, "promotion_name")
    return literal(member.label)
