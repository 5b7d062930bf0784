"""Slowly changing dimensions (SCD), computed for any number of loads in one window pass.

The input is a set of *observations*: at most one row per business key and load date. This bounds
the size of each window partition, however many times the source resent a record.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from salesmart.functions.dates import HIGH_DATE
from salesmart.functions.expressions import listed, literal, with_columns


def build_scd2(
    observations_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    tracked: Sequence[str],
    fixed: Sequence[str] = (),
    as_opened: Sequence[str] = (),
) -> DataFrame:
    """Build SCD Type 2 history, starting a new version whenever a ``tracked`` column changes.

    Observations must have an ``effective_date``. Each version takes the ``fixed`` columns from the
    key's first observation, the ``as_opened`` columns from the version's first observation, and
    all other columns from the version's last observation.

    Adds ``version_number``, ``valid_from``, ``valid_to`` and ``is_current``. A further change on a
    version's start date updates that version, so ``valid_to`` never precedes ``valid_from``.
    """
    key_window, cumulative_window = _build_window_specs(key, order)
    is_new_date = (
        f"effective_date IS DISTINCT FROM lag(effective_date) OVER {key_window}"
    )
    flagged_df = with_columns(
        observations_df,
        _opens=f"{_has_changed_expr(tracked, key_window)} AND {is_new_date}",
    )
    next_date = f"lead(effective_date) OVER {key_window}"
    versions_df = with_columns(
        flagged_df,
        version_number=f"CAST(count_if(_opens) OVER {cumulative_window} AS int)",
        valid_from=f"max(if(_opens, effective_date, NULL)) OVER {cumulative_window}",
        valid_to=f"coalesce(date_sub({next_date}, 1), {literal(HIGH_DATE)})",
        is_current=f"{next_date} IS NULL",
        _closes=f"lead(_opens, 1, true) OVER {key_window}",
        **{column: f"first({column}) OVER {cumulative_window}" for column in fixed},
        **{
            column: f"last(if(_opens, {column}, NULL), true) OVER {cumulative_window}"
            for column in as_opened
        },
    )
    return versions_df.where("_closes").drop("_opens", "_closes", "effective_date")


def build_scd1(
    observations_df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    compared: Sequence[str],
    fixed: Sequence[str] = (),
) -> DataFrame:
    """Build an SCD Type 1 dimension from the latest observation of each key.

    The ``fixed`` columns keep their values from the key's first observation.
    ``last_changed_date`` is the last ``effective_date`` on which a ``compared`` column changed.
    """
    key_window, cumulative_window = _build_window_specs(key, order)
    flagged_df = with_columns(
        observations_df, _changes=_has_changed_expr(compared, key_window)
    )
    members_df = with_columns(
        flagged_df,
        last_changed_date=f"max(if(_changes, effective_date, NULL)) OVER {cumulative_window}",
        _is_last=f"lead(effective_date) OVER {key_window} IS NULL",
        **{column: f"first({column}) OVER {cumulative_window}" for column in fixed},
    )
    return members_df.where("_is_last").drop("_changes", "_is_last", "effective_date")


def _build_window_specs(key: Sequence[str], order: Sequence[str]) -> tuple[str, str]:
    window_spec = f"PARTITION BY {listed(key)} ORDER BY {listed(order)}"
    return f"({window_spec})", f"({window_spec} ROWS UNBOUNDED PRECEDING)"


def _has_changed_expr(columns: Sequence[str], window: str) -> str:
    struct_expr = f"struct({listed(columns)})"
    return f"{struct_expr} IS DISTINCT FROM lag({struct_expr}) OVER {window}"
