"""Split rows by key membership with a Bloom filter, without shuffling the rows.

Most keys in a load are unique and match no existing row. Only the others need a window or a join,
and a size-bounded Bloom filter finds them map-side. It can return false positives but never false
negatives, so the exact step that follows gives the same result as it would on the full input.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from salesmart.functions.expressions import aggregate, listed
from salesmart.operators.repeats import find_candidate_duplicates
from salesmart.session import materialize

# These give a false positive rate of about 1% until the filter reaches its 16 MB limit.
BITS_PER_KEY = 16
MAX_PAGES = 1 << 15

_WORDS_PER_PAGE = 64
_WORD_INDEX_EXPR = f"CAST(pmod(shiftright(_hash, 40), {_WORDS_PER_PAGE}) AS int)"
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in (46, 52, 58)
)


class Sieve:
    """A Bloom filter over the rows of ``keys``. Nulls are treated as ordinary values."""

    def __init__(self, keys: DataFrame) -> None:
        cast_exprs = listed(f"CAST({name} AS {dtype})" for name, dtype in keys.dtypes)
        self._hash = f"xxhash64({cast_exprs}) AS _hash"
        hashes_df = materialize(keys.selectExpr(self._hash), "sieve")
        self._size = min(
            -(-hashes_df.count() * BITS_PER_KEY // (64 * _WORDS_PER_PAGE)), MAX_PAGES
        )
        self._page = f"pmod(_hash, {self._size}) AS _page"
        bit_masks_df = hashes_df.selectExpr(
            self._page, f"{_WORD_INDEX_EXPR} AS word", f"{_BIT_MASK_EXPR} AS bits"
        )
        words_df = aggregate(bit_masks_df, ["_page", "word"], bits="bit_or(bits)")
        sparse_pages_df = aggregate(
            words_df, ["_page"], used="map_from_entries(collect_list((word, bits)))"
        )
        dense_words_expr = (
            f"transform(sequence(0, {_WORDS_PER_PAGE - 1}), n -> coalesce(used[n], 0L))"
        )
        self._pages = sparse_pages_df.selectExpr(
            "_page", f"{dense_words_expr} AS _words"
        )

    @classmethod
    def of_repeats(cls, rows: DataFrame, key: Sequence[str]) -> "Sieve":
        """Build a filter for the duplicate keys in ``rows``. Only the keys are shuffled."""
        return cls(find_candidate_duplicates(rows, key))

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return possible matches and definite non-matches. Rows with one key stay together."""
        if not self._size:
            return rows.where("false"), rows
        hashed_df = rows.selectExpr("*", self._hash).selectExpr("*", self._page)
        joined_df = hashed_df.join(broadcast(self._pages), "_page", "left")
        is_candidate = (
            f"(_words[{_WORD_INDEX_EXPR}] & ({_BIT_MASK_EXPR})) <=> ({_BIT_MASK_EXPR})"
        )
        candidates_df, unmatched_df = (
            joined_df.where(condition)
            for condition in (is_candidate, f"NOT ({is_candidate})")
        )
        return candidates_df.selectExpr(*rows.columns), unmatched_df.selectExpr(
            *rows.columns
        )


def split_by_keys(rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the semi join and anti join of ``rows`` with ``keys``, shuffling only candidates."""
    candidates_df, unmatched_df = Sieve(keys).split(rows)
    matched_df, false_positives_df = (
        candidates_df.join(keys.hint("merge"), keys.columns, how)
        for how in ("semi", "anti")
    )
    return matched_df, unmatched_df.unionByName(false_positives_df)
