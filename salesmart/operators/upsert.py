"""Idempotent upsert by natural key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from salesmart.functions.expressions import listed, with_columns
from salesmart.operators.combine import union_all
from salesmart.operators.latest import order_by_desc


def upsert(
    stored_df: DataFrame,
    incoming_df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    from_stored: Sequence[str] = (),
    from_incoming: Sequence[str] = (),
) -> DataFrame:
    """Merge incoming rows into stored rows. Both inputs must be unique on ``key``.

    For a key on both sides, keep the row with the greater ``order_by`` values, so the result does
    not depend on arrival order. Ties go to the incoming row. The columns in ``from_stored`` and
    ``from_incoming`` come from that side regardless of which row is kept.
    """
    stored_df = stored_df.selectExpr("*", "false AS _incoming")
    incoming_df = incoming_df.selectExpr("*", "true AS _incoming")
    window = f"(PARTITION BY {listed(key)} ORDER BY {order_by_desc([*order_by, '_incoming'])})"

    def select_from_side(column: str, is_preferred_side: str) -> str:
        return f"if({is_preferred_side}, {column}, coalesce(lead({column}) OVER {window}, {column}))"

    ranked_df = with_columns(
        union_all([stored_df, incoming_df]),
        _age=f"row_number() OVER {window}",
        **{column: select_from_side(column, "NOT _incoming") for column in from_stored},
        **{column: select_from_side(column, "_incoming") for column in from_incoming},
    )
    return ranked_df.where("_age = 1").drop("_age", "_incoming")
