"""Range, uniqueness and foreign key constraints, checked with queries over Parquet."""

from collections.abc import Callable, Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from salesmart.dimensions.model import (
    CHANNEL,
    CUSTOMER,
    ORDER_JUNK,
    PRODUCT,
    PROMOTION,
    STORE,
)
from salesmart.facts.model import FACTS, INVENTORY, SALES, Fact, Role
from salesmart.facts.star import StagedStar, Star, StoredStar
from salesmart.functions.expressions import aggregate, listed, to_select_list
from salesmart.functions.parsing import to_amount, to_integer
from salesmart.operators.combine import union_all
from salesmart.plans.loads import ensure_warehouse_loaded
from salesmart.quality.cleansing import read_valid
from salesmart.quality.constraints import (
    RANGE_CONSTRAINTS,
    VALUE_CONSTRAINTS,
    ConstraintViolationError,
)
from salesmart.quality.feeds import Feed
from salesmart.session import materialize
from salesmart.sources.staging import CUTOVER, Staging
from salesmart.sources.tables import Table
from salesmart.sources.warehouse import BATCH_LOG, Warehouse

# Expressions that derive the constrained columns from raw rows. Unparseable values become null
# and do not count as violations.
_RAW_VALUE_EXPRESSIONS = {
    PRODUCT: {column: to_amount(column) for column in ("unit_cost", "list_price")},
    STORE: {"square_feet": to_integer("square_feet")},
    PROMOTION: {
        column: column for column in ("discount_pct", "start_date", "end_date")
    },
    SALES: {
        **{column: to_integer(column) for column in ("quantity", "order_line_number")},
        **{
            column: to_amount(column)
            for column in ("unit_price", "discount_amount", "tax_amount")
        },
        "unit_cost": "NULL",
    },
    INVENTORY: {
        **{
            column: to_integer(column)
            for column in ("quantity_on_hand", "quantity_on_order", "reorder_point")
        },
        "inventory_value_amount": f"{to_integer('quantity_on_hand')} * {to_amount('unit_cost')}",
    },
}


def assert_no_violations(results_df: DataFrame, name: str, count_col: str) -> DataFrame:
    """Materialize and return audit results that have one row per rule.

    Raises ``ConstraintViolationError`` if ``count_col`` is positive for any rule.
    """
    results_df = materialize(results_df, "audit")
    violations = (
        results_df.where(f"{count_col} > 0").selectExpr(name, count_col).collect()
    )
    if violations:
        raise ConstraintViolationError(
            listed(f"{rule}: {count} {count_col}" for rule, count in violations)
        )
    return results_df


def check_ranges(warehouse: Warehouse) -> DataFrame:
    """Evaluate all 22 range constraints on a stored warehouse, and fail on any violation."""
    snapshot = warehouse.snapshot()

    def read_rows_to_check(table: Table) -> DataFrame:
        df = warehouse.batch_log() if table is BATCH_LOG else snapshot.read(table)
        return df.where(f"{table.surrogate_key} > 0") if table.surrogate_key else df

    results_df = union_all(
        _count_violations(read_rows_to_check(table), rules, "loaded")
        for table, rules in RANGE_CONSTRAINTS.items()
    )
    return assert_no_violations(results_df, "constraint_name", "loaded_violations")


def check_uniqueness(star: Star) -> DataFrame:
    """Count duplicate keys in every table of the star schema, and fail if there are any."""
    customers_df = star.members(CUSTOMER)
    products_df = star.members(PRODUCT)
    key_dfs = {
        "dim_date": star.calendar.select("full_date"),
        "dim_date.date_key": star.calendar.select("date_key"),
        **{
            dimension.table.name: star.members(dimension).select(*dimension.natural_key)
            for dimension in (STORE, PROMOTION, CHANNEL, ORDER_JUNK)
        },
        "dim_customer": customers_df.select("customer_id", "valid_from"),
        "dim_customer.is_current": customers_df.where("is_current").select(
            "customer_id"
        ),
        "dim_product": products_df.select("product_id", "valid_from"),
        "dim_product.is_current": products_df.where("is_current").select("product_id"),
        SALES.table.name: star.sales(*SALES.grain),
        INVENTORY.table.name: star.inventory(
            *(column for role in INVENTORY.roles for column in star.link(role))
        ),
    }
    results_df = union_all(
        aggregate(df, df.columns, copies="count(*)").selectExpr(
            f"'{name}' AS table_name",
            "coalesce(sum(copies), 0) AS loaded_rows",
            "count_if(copies > 1) AS loaded_repeated_keys",
        )
        for name, df in key_dfs.items()
    )
    return assert_no_violations(results_df, "table_name", "loaded_repeated_keys")


def count_orphans(star: Star, stale_star: Star | None = None) -> DataFrame:
    """Count the fact rows with no matching dimension member, per foreign key.

    If ``stale_star`` is given, also count the rows with no member of the same natural key and
    version in its dimensions. Facts are pre-aggregated by member, so only distinct keys are
    joined to the dimensions.
    """

    def build_key_expr(columns: Iterable[str]) -> str:
        return f"concat_ws(chr(31), {listed(columns)})"

    def count_references(fact: Fact) -> DataFrame:
        fact_df = star.select(
            fact, [column for role in fact.roles for column in star.link(role)]
        )
        key_exprs = listed(build_key_expr(star.link(role)) for role in fact.roles)
        foreign_keys_df = fact_df.selectExpr(
            f"posexplode(array({key_exprs})) AS (place, member)"
        )
        role_structs = listed(
            f"struct('{fact.table.name}' AS fact_name, '{role.name}' AS role_name, "
            f"'{role.dimension.table.name}' AS dimension_name)"
            for role in fact.roles
        )
        counts_df = aggregate(
            foreign_keys_df, ["place", "member"], facts="count(*)"
        ).selectExpr(
            f"inline(slice(array({role_structs}), place + 1, 1))", "member", "facts"
        )
        return union_all(
            [
                counts_df,
                star.spark.sql(f"SELECT inline(array({role_structs})), 0L AS facts"),
            ]
        )

    def select_member_keys(
        source_star: Star, **key_getters: Callable[[Role], Iterable[str]]
    ) -> DataFrame:
        roles = {role.dimension: role for fact in FACTS for role in fact.roles}.values()
        return union_all(
            source_star.all_members(
                role.dimension,
                {
                    name
                    for get_columns in key_getters.values()
                    for name in get_columns(role)
                },
            ).selectExpr(
                f"'{role.dimension.table.name}' AS dimension_name",
                *(
                    f"{build_key_expr(get_columns(role))} AS {name}"
                    for name, get_columns in key_getters.items()
                ),
            )
            for role in roles
        ).distinct()

    members_df = select_member_keys(
        star, member=lambda role: star.link(role).values(), identity=_identity_columns
    )
    references_df = union_all(map(count_references, FACTS)).join(
        members_df, ["dimension_name", "member"], "left"
    )
    agg_exprs = {
        "fact_rows": "sum(facts)",
        "orphan_rows": "sum(if(identity IS NULL, facts, 0))",
    }
    if stale_star:
        stale_df = select_member_keys(
            stale_star, identity=_identity_columns
        ).selectExpr("*", "true AS is_restored")
        references_df = references_df.join(
            stale_df, ["dimension_name", "identity"], "left"
        )
        agg_exprs["orphan_rows_if_stale"] = "sum(if(is_restored, 0, facts))"
    return aggregate(references_df, ["fact_name", "role_name"], **agg_exprs)


def audit_check_constraints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare range violations in raw and loaded rows to show the effect of cleansing.

    Any violation in the warehouse fails the job. Loads the warehouse first if it was never loaded.
    """
    staging = Staging.in_folder(spark, data_dir)
    warehouse = ensure_warehouse_loaded(staging, warehouse_dir)
    staged_counts_df = union_all(
        _count_violations(
            staging.read(target.feed.source).selectExpr(
                *to_select_list(_RAW_VALUE_EXPRESSIONS[target])
            ),
            constraints,
            "staged",
        )
        for target, constraints in VALUE_CONSTRAINTS.items()
    )
    joined_df = staged_counts_df.join(check_ranges(warehouse), "constraint_name")
    count_cols = joined_df.columns[1:]
    with_total_df = joined_df.selectExpr(
        "explode(array(constraint_name, 'ALL')) AS constraint_name", *count_cols
    )
    return aggregate(
        with_total_df,
        ["constraint_name"],
        **{column: f"sum({column})" for column in count_cols},
    )


def audit_unique_keys(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count duplicate keys in the input and verify that the stored tables have none.

    Loads the warehouse first if it was never loaded.
    """
    staging = Staging.in_folder(spark, data_dir)
    input_counts_df = union_all(
        _count_input_rows_per_key(staging, target.feed).selectExpr(
            f"'{target.table.name}' AS table_name",
            "count(*) AS input_keys",
            "count_if(copies > 1) AS input_repeated_keys",
            "coalesce(max(copies), 0) AS input_max_copies",
        )
        for target in (STORE, CUSTOMER, PRODUCT, *FACTS)
    )
    star = StoredStar(ensure_warehouse_loaded(staging, warehouse_dir).snapshot())
    return input_counts_df.join(check_uniqueness(star), "table_name")


def audit_foreign_keys(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    backup_day: date = CUTOVER,
) -> DataFrame:
    """Count orphan rows in the stored facts for all eleven foreign keys.

    ``orphan_rows_if_stale`` is the orphan count if the dimensions were restored from a backup
    taken just before ``backup_day``. Loads the warehouse first if it was never loaded.
    """
    staging = Staging.in_folder(spark, data_dir)
    star = StoredStar(ensure_warehouse_loaded(staging, warehouse_dir).snapshot())
    return count_orphans(star, StagedStar(staging.before(backup_day)))


def _identity_columns(role: Role) -> list[str]:
    """Return the columns that identify a role's dimension member across warehouses."""
    if role.is_date:
        return [role.dimension.key]
    return [
        *role.dimension.natural_key,
        *["version_number"] * role.dimension.is_versioned,
    ]


def _count_violations(
    rows: DataFrame, constraints: Mapping[str, str], prefix: str
) -> DataFrame:
    count_structs = listed(
        f"struct('{name}' AS constraint_name, count(*) AS {prefix}_rows, "
        f"count_if({violation_condition}) AS {prefix}_violations)"
        for name, violation_condition in constraints.items()
    )
    return rows.selectExpr(f"array({count_structs}) AS counts").selectExpr(
        "inline(counts)"
    )


def _count_input_rows_per_key(staging: Staging, feed: Feed) -> DataFrame:
    """Count valid rows per natural key, or distinct load dates if the feed deduplicates by day."""
    count_expr = "count(*)" if feed.keeps_repeats else "count(DISTINCT load_date)"
    return aggregate(read_valid(staging, feed), feed.key, copies=count_expr)
