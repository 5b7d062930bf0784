"""Post-load quality gate that checks all invariants of a stored warehouse."""

from functools import partial

from salesmart.audits.constraints import (
    check_ranges,
    check_uniqueness,
    count_orphans,
    assert_no_violations,
)
from salesmart.audits.reserved import check_reserved_members
from salesmart.audits.versions import validity_periods, count_validity_violations
from salesmart.facts.star import Star, StoredStar
from salesmart.session import run_concurrently
from salesmart.sources.warehouse import Warehouse


def audit_warehouse(warehouse: Warehouse) -> None:
    """Check value ranges, unique and foreign keys, reserved members and validity periods.

    Raises ``ConstraintViolationError`` if any check fails.
    """
    star = StoredStar(warehouse.snapshot())
    run_concurrently(
        warehouse.spark,
        [
            partial(check_ranges, warehouse),
            partial(check_uniqueness, star),
            partial(check_reserved_members, star.snapshot),
            partial(check_foreign_keys, star),
            partial(check_validity_periods, star),
        ],
    )


def check_foreign_keys(star: Star) -> None:
    """Fail if any fact row references a missing dimension member."""
    label_expr = "concat(fact_name, '.', role_name)"
    assert_no_violations(count_orphans(star), label_expr, "orphan_rows")


def check_validity_periods(star: Star) -> None:
    """Fail if two versions of a customer or product have overlapping validity periods."""
    label_expr = "concat(dimension_name, ' version ', version_number)"
    assert_no_violations(
        count_validity_violations(validity_periods(star)), label_expr, "overlap_pairs"
    )
