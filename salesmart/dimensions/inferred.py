"""Placeholders (inferred members) for late-arriving dimension records.

A placeholder is version 1 of a natural key that facts reference before the master feed delivers it.
It has the Unknown member's values and no source row, and the member's first source row updates it
in place. In a dimension with placeholders, version 1 also matches lookups for all dates before its
``valid_from``, so the result is the same whether the fact or the member arrives first.
"""

from datetime import date

from pyspark.sql import DataFrame

from salesmart.dimensions.model import UNKNOWN, Dimension, is_real
from salesmart.functions.expressions import literal, with_columns
from salesmart.sources.warehouse import Batch, Snapshot

# Only valid for non-reserved members: reserved members also have a null loaded_at.
IS_PLACEHOLDER = "(loaded_at IS NULL)"


def has_placeholders(snapshot: Snapshot, dimension: Dimension) -> bool:
    """Return whether placeholders are enabled for the dimension. Enabling them is permanent."""
    return snapshot.marks.get(_placeholder_property(dimension), False)


def add_placeholders(
    batch: Batch, dimension: Dimension, references_df: DataFrame
) -> None:
    """Insert a placeholder for each non-reserved id in ``references_df`` not in the dimension."""
    (natural_id,) = dimension.natural_key
    ids_df = references_df.select(natural_id).where(is_real(natural_id)).distinct()
    missing_df = ids_df.join(
        batch.read(dimension.table, [True]), natural_id, "left_anti"
    )
    defaults = {
        column: dimension.reserved_value(UNKNOWN, column)
        for column in dimension.table.types
        if column not in (dimension.key, natural_id)
    }
    batch.append(dimension.table, batch.stamp(with_columns(missing_df, **defaults)))
    batch.marks[_placeholder_property(dimension)] = True


def with_lookup_valid_from(
    snapshot: Snapshot, dimension: Dimension, members_df: DataFrame
) -> DataFrame:
    """Backdate version 1's ``valid_from`` for lookups if the dimension uses placeholders."""
    if not has_placeholders(snapshot, dimension):
        return members_df
    valid_from_expr = f"if(version_number = 1, {literal(date.min)}, valid_from)"
    return with_columns(members_df, valid_from=valid_from_expr)


def _placeholder_property(dimension: Dimension) -> str:
    return f"{dimension.table.name}.has_placeholders"
