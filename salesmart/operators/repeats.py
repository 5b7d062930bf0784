"""Count and find duplicate keys using bitmaps, without shuffling one row per key.

Keys tend to be sequential, such as the line numbers of an order or the dates of an inventory
position. A *run* of up to 64 keys that differ only in their first int or date column is packed into
one 64-bit bitmap. Correctness does not depend on keys being sequential: an isolated key forms its
own run. Nulls are treated as ordinary values.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from salesmart.functions.expressions import aggregate, with_columns

# SQL templates that convert each supported sequence column type to an integer ordinal and back.
_ORDINAL_CONVERSIONS = {
    "int": ("{}", "{}"),
    "date": ("unix_date({})", "date_from_unix_date({})"),
}


def summarise_key_runs(
    rows: DataFrame, key: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Return exact counts of ``rows`` and distinct ``keys`` per run, plus named aggregates.

    The result contains every key column except the sequence column.
    """
    if not (sequence_info := _find_sequence_column(rows, key)):
        return with_columns(
            aggregate(rows, key, rows="count(*)", **agg_exprs), keys="1"
        )
    sequence_col, to_ordinal, _ = sequence_info
    ordinal = to_ordinal.format(sequence_col)
    packed_df = with_columns(
        rows,
        _run=f"shiftright({ordinal}, 6)",
        _bit=f"shiftleft(1L, coalesce({ordinal}, 0) & 63)",
    )
    run_key = ["_run" if column == sequence_col else column for column in key]
    return aggregate(
        packed_df, run_key, rows="count(*)", keys="bit_count(bit_or(_bit))", **agg_exprs
    )


def find_candidate_duplicates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all duplicate keys, plus the rest of any run where a key occurs more than twice."""
    if not (sequence_info := _find_sequence_column(rows, key)):
        return summarise_key_runs(rows, key).where("rows > 1").select(*key)
    sequence_col, _, from_ordinal = sequence_info
    runs_df = summarise_key_runs(
        rows, key, _seen="bit_or(_bit)", _even="bit_or(_bit) ^ bit_xor(_bit)"
    )
    # If one duplicate per even-count key accounts for all extra rows, odd-count keys are unique.
    candidate_mask = "if(rows = keys + bit_count(_even), _even, _seen)"
    bit_positions = f"explode(filter(sequence(0, 63), place -> getbit({candidate_mask}, place) = 1)) AS _place"
    candidates_df = runs_df.where("rows > keys").selectExpr("*", bit_positions)
    return with_columns(
        candidates_df, **{sequence_col: from_ordinal.format("_run * 64 + _place")}
    ).select(*key)


def _find_sequence_column(
    rows: DataFrame, key: Sequence[str]
) -> tuple[str, str, str] | None:
    """Return the first int or date key column and its ordinal conversion templates, or None."""
    dtypes = rows.select(*key).dtypes
    return next(
        (
            (name, *_ORDINAL_CONVERSIONS[dtype])
            for name, dtype in dtypes
            if dtype in _ORDINAL_CONVERSIONS
        ),
        None,
    )
