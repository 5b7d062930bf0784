"""Database-style integrity constraints, checked before a batch is published."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from salesmart.dimensions.model import (
    CUSTOMER,
    DATE,
    DIMENSIONS,
    PRODUCT,
    PROMOTION,
    STORE,
)
from salesmart.facts.model import ARCHIVED_SALES, INVENTORY, SALES, STORED_FACTS, Fact
from salesmart.functions.expressions import aggregate, listed, literal
from salesmart.operators.combine import union_all
from salesmart.operators.repeats import summarise_key_runs
from salesmart.operators.skew import fits_broadcast
from salesmart.quality.feeds import ERROR, WARN
from salesmart.quality.outcomes import QUALITY_LOG
from salesmart.session import run_concurrently
from salesmart.sources.warehouse import BATCH_LOG, BATCH_STATUSES, Batch


class ConstraintViolationError(RuntimeError):
    """Raised when a loaded table violates an integrity constraint."""


# Range constraints per table, each expressed as the condition that a violating row matches.
# Raw source rows can also violate these.
VALUE_CONSTRAINTS = {
    PRODUCT: {"ck_dim_product_amounts": "least(unit_cost, list_price) < 0"},
    STORE: {"ck_dim_store_square_feet": "square_feet < 0"},
    PROMOTION: {
        "ck_dim_promotion_window": "end_date < start_date",
        "ck_dim_promotion_pct": "discount_pct < 0 OR discount_pct > 1",
    },
    SALES: {
        "ck_fact_sales_quantity": "quantity = 0",
        "ck_fact_sales_amounts": "least(unit_price, unit_cost, discount_amount, tax_amount) < 0",
        "ck_fact_sales_line_number": "order_line_number < 1",
    },
    INVENTORY: {
        "ck_fact_inventory_quantities": (
            "least(quantity_on_hand, quantity_on_order, reorder_point) < 0"
        ),
        "ck_fact_inventory_value": "inventory_value_amount < 0",
    },
}

# Constraints on columns generated by the warehouse.
METADATA_CONSTRAINTS = {
    DATE.table: {
        "ck_dim_date_month": "month_number < 0 OR month_number > 12",
        "ck_dim_date_quarter": "quarter_number < 0 OR quarter_number > 4",
        "ck_dim_date_week": "week_of_year < 0 OR week_of_year > 53",
        "ck_dim_date_day": "day_of_month < 0 OR day_of_month > 31",
    },
    CUSTOMER.table: {
        "ck_dim_customer_validity": "valid_to < valid_from",
        "ck_dim_customer_version": "version_number < 1",
    },
    PRODUCT.table: {
        "ck_dim_product_validity": "valid_to < valid_from",
        "ck_dim_product_version": "version_number < 1",
    },
    BATCH_LOG: {
        "ck_etl_batch_status": f"batch_status NOT IN ({listed(map(literal, BATCH_STATUSES))})",
        "ck_etl_batch_rowcounts": (
            "least(rows_read, rows_inserted, rows_updated, rows_rejected) < 0"
        ),
        "ck_etl_batch_timespan": "ended_at < started_at",
    },
    QUALITY_LOG: {
        "ck_dq_result_severity": f"severity NOT IN ('{WARN}', '{ERROR}')",
        "ck_dq_result_counts": "records_failed < 0 OR records_failed > records_checked",
    },
}

RANGE_CONSTRAINTS = METADATA_CONSTRAINTS | {
    model.table: constraints | METADATA_CONSTRAINTS.get(model.table, {})
    for model, constraints in VALUE_CONSTRAINTS.items()
}


def check_batch_constraints(batch: Batch) -> None:
    """Record violation counts for all four constraint types on the batch; raise if any are found.

    Earlier batches have already passed, so only data written by this batch is read. Other fact
    partitions are read only if a dimension key that they might reference has been removed.
    """
    checks = {
        _find_range_violations: "range",
        _find_duplicate_keys: "unique",
        _find_orphans_in_written_facts: "foreign_key",
        _find_orphans_in_existing_facts: "foreign_key",
        _find_multiple_current_versions: "one_current",
    }

    def count_violations(check: Callable[[Batch], list[DataFrame]]) -> int:
        return _count_rows(check(batch))

    counts = run_concurrently(
        batch.spark, (partial(count_violations, check) for check in checks)
    )
    batch.violations = dict.fromkeys(checks.values(), 0)
    for check_type, count in zip(checks.values(), counts):
        batch.violations[check_type] += count
    if failures := [
        f"{check_type}: {count}"
        for check_type, count in batch.violations.items()
        if count
    ]:
        raise ConstraintViolationError(
            f"the batch breaks constraints ({listed(failures)})"
        )


def _count_rows(dfs: list[DataFrame]) -> int:
    return union_all(df.select() for df in dfs).count() if dfs else 0


def _find_range_violations(batch: Batch) -> list[DataFrame]:
    constraints_by_table = RANGE_CONSTRAINTS | {
        ARCHIVED_SALES.table: RANGE_CONSTRAINTS[SALES.table]
    }
    return [
        batch.written(table).where(" OR ".join(checks.values()))
        for table, checks in constraints_by_table.items()
    ]


def _find_duplicate_keys(batch: Batch) -> list[DataFrame]:
    """Find duplicate fact keys, grouping by key only if the key-run summary shows duplicates."""
    written_facts = (
        (batch.read(fact.table, batch.written_partitions(fact.table)), fact.grain)
        for fact in STORED_FACTS
    )
    return [
        _find_duplicates(df, key_columns)
        for df, key_columns in written_facts
        if summarise_key_runs(df, key_columns).where("rows > keys").count()
    ]


def _find_multiple_current_versions(batch: Batch) -> list[DataFrame]:
    return [
        _find_duplicates(batch.read(dim.table, [True]), dim.natural_key)
        for dim in (CUSTOMER, PRODUCT)
    ]


def _find_duplicates(rows: DataFrame, key_columns: tuple[str, ...]) -> DataFrame:
    return aggregate(rows, key_columns, copies="count(*)").where("copies > 1")


def _find_orphans_in_written_facts(batch: Batch) -> list[DataFrame]:
    facts = (fact for fact in STORED_FACTS if batch.wrote(fact.table))
    return [_find_orphans(batch, fact, batch.written(fact.table)) for fact in facts]


def _find_orphans_in_existing_facts(batch: Batch) -> list[DataFrame]:
    """Find orphans in fact data the batch did not modify, if any dimension key was removed."""
    facts = [fact for fact in STORED_FACTS if batch.untouched_folders(fact.table)]
    removed_key_dfs = (
        batch.replaced(dim.table).join(batch.written(dim.table), dim.key, "left_anti")
        for dim in DIMENSIONS
        if batch.wrote(dim.table)
    )
    if not facts or not _count_rows(list(removed_key_dfs)):
        return []
    return [
        _find_orphans(
            batch,
            fact,
            batch.read_folders(fact.table, batch.untouched_folders(fact.table)),
        )
        for fact in facts
    ]


def _find_orphans(batch: Batch, fact: Fact, fact_df: DataFrame) -> DataFrame:
    """Find fact rows with a foreign key that has no matching dimension row.

    A dimension too large to broadcast is joined to the fact rows only if a check of their distinct
    keys finds one missing.
    """
    joined_df = fact_df.select(*(role.key for role in fact.roles))
    orphan_conditions = []
    for role in fact.roles:
        dim_keys_df = batch.read(role.dimension.table).selectExpr(
            f"{role.dimension.key} AS {role.key}", f"true AS has_{role.name}"
        )
        if fits_broadcast(dim_keys_df) or _has_missing_keys(
            dim_keys_df, fact_df, role.key
        ):
            joined_df = joined_df.join(dim_keys_df, role.key, "left")
            orphan_conditions.append(f"has_{role.name} IS NULL")
    return joined_df.where(" OR ".join(orphan_conditions) or "false")


def _has_missing_keys(dim_df: DataFrame, fact_df: DataFrame, join_key: str) -> bool:
    # Use a left join: Catalyst would push an anti join below the distinct and shuffle all facts.
    joined_df = (
        fact_df.select(join_key)
        .distinct()
        .join(dim_df.selectExpr(join_key, "true AS held"), join_key, "left")
    )
    return not joined_df.where("held IS NULL").isEmpty()
