"""Generalized suffix array with longest common prefixes (LCP), built from sorts and joins.

Prefix doubling (Manber and Myers, 1993) ranks the first 1, 2, 4, ... symbols of every suffix. Only
irreducible LCP values are computed directly, which takes O(n log n) comparisons in total
(Kärkkäinen, Manzini and Puglisi, CPM 2009); the remaining values are derived from them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from salesmart.functions.expressions import aggregate, with_columns
from salesmart.operators.combine import union_all
from salesmart.operators.ranking import add_global_row_number
from salesmart.operators.skew import skew_join
from salesmart.session import materialize

_SEQUENCE_WINDOW = "OVER (PARTITION BY seq ORDER BY start)"
_BLOCKS_PER_PARTITION = 8


def suffix_array(sequences: DataFrame) -> DataFrame:
    """Build the suffix array of rows with a unique ``seq`` and a bigint array of ``symbols``.

    Each output row is a suffix with its ``seq``, zero-based ``start``, and one-based ``position``
    (out of ``row_total``) when ordered by symbols and then ``seq``. ``lcp`` is the length of the
    prefix shared with the preceding suffix, which belongs to ``previous_seq``.
    """
    symbols = sequences.selectExpr(
        "seq", "size(symbols) AS length", "posexplode(symbols) AS (start, symbol)"
    )
    suffixes = with_columns(
        symbols, before=f"lag(symbol) {_SEQUENCE_WINDOW}", ranks="array(symbol)"
    )
    suffixes = materialize(suffixes, "suffixes")
    sort_keys = [col("symbol"), col("ranks"), col("seq")]
    sorted_suffixes = add_global_row_number(
        _rank_by_prefix_doubling(suffixes), sort_keys
    )
    return materialize(_with_lcp(sorted_suffixes, suffixes), "suffix-array")


def add_lcp_intervals(suffixes: DataFrame) -> DataFrame:
    """Add ``interval``: the first position among suffixes sharing the row's first ``depth`` symbols.

    The input is ``suffix_array`` output with a ``depth`` column; each interval must be complete or
    entirely absent. Positions are scanned in blocks, carrying over the open interval from earlier
    blocks, so that an interval of any size is distributed across tasks.
    """
    num_partitions = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    with_starts = with_columns(
        suffixes,
        block=f"position DIV (row_total DIV {_BLOCKS_PER_PARTITION * num_partitions} + 1)",
        opens="if(lcp < depth, position, NULL)",
    )
    preceding_blocks = "PARTITION BY depth ORDER BY block ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # One row per depth and block, so this is small enough to broadcast.
    carryover = aggregate(
        with_starts, ["depth", "block"], opens="max(opens)"
    ).selectExpr("depth", "block", f"max(opens) OVER ({preceding_blocks}) AS carried")
    start_in_block = "max(opens) OVER (PARTITION BY depth, block ORDER BY position)"
    with_carryover = with_starts.join(broadcast(carryover), ["depth", "block"])
    return with_columns(
        with_carryover, interval=f"coalesce({start_in_block}, carried)"
    ).drop("block", "opens", "carried")


def _rank_by_prefix_doubling(suffixes: DataFrame) -> DataFrame:
    """Extend ``ranks`` until it covers each suffix, so that the arrays sort in suffix order.

    A fully ranked suffix gains no more ranks, and a sequence leaves the loop once all its suffixes
    are fully ranked. Prefixes are deduplicated before sorting, so frequent ones cause no skew.
    """
    max_length = suffixes.selectExpr("coalesce(max(length), 0)").first()[0]
    finished, prefix_length = [], 1
    while prefix_length < max_length:
        finished.append(suffixes.where(f"length <= {prefix_length}"))
        rank_pairs = with_columns(
            suffixes.where(f"length > {prefix_length}"),
            head="element_at(ranks, -1)",
            tail=f"lead(ranks, {prefix_length}) {_SEQUENCE_WINDOW}",
        ).where("tail IS NOT NULL")
        prefixes = rank_pairs.select("head", "tail").distinct().orderBy("head", "tail")
        ranked = materialize(
            with_columns(prefixes, rank="monotonically_increasing_id()"), "ranks"
        )
        extended = skew_join(rank_pairs, ranked, ["head", "tail"], "inner")
        extended = with_columns(extended, ranks="array_append(ranks, rank)")
        fully_ranked = suffixes.where(
            f"length > {prefix_length} AND length - start <= {prefix_length}"
        )
        suffixes = materialize(
            fully_ranked.unionByName(extended.select(fully_ranked.columns)), "suffixes"
        )
        prefix_length *= 2
    return union_all([*finished, suffixes])


def _with_lcp(sorted_suffixes: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute the LCP of each suffix and its predecessor in sort order.

    The ranks they share bound the LCP within a factor of two. If both are preceded by the same
    symbol, the LCP is reducible: one less than that of the suffixes starting one symbol earlier.
    Otherwise the symbols between the bounds are compared.
    """
    previous = sorted_suffixes.selectExpr(
        "position + 1 AS position",
        "struct(seq, start, length, before, ranks) AS previous",
    )
    pairs = with_columns(
        sorted_suffixes.join(previous, "position", "left"),
        levels="size(filter(ranks, (rank, level) -> rank = get(previous.ranks, level)))",
        shorter="least(length - start, previous.length - previous.start)",
    ).selectExpr(
        "seq",
        "start",
        "position",
        "row_total",
        "previous.seq AS previous_seq",
        "previous.start AS previous_start",
        "coalesce(before = previous.before, false) AS is_reducible",
        "least(shiftleft(1L, levels) DIV 2, shorter) AS at_least",
        "least(shiftleft(1L, levels) - 1, shorter) AS at_most",
    )
    pairs = materialize(pairs, "neighbours")

    probes = pairs.where("at_least < at_most AND NOT is_reducible").selectExpr(
        "*", "explode(sequence(at_least, at_most - 1)) AS step"
    )
    suffix_starts = "array(struct(seq, start), struct(previous_seq AS seq, previous_start AS start))"
    probes = probes.selectExpr(
        "seq", "start", "step", f"explode({suffix_starts}) AS side"
    )
    symbol_lookup = symbols.selectExpr("seq AS in_seq", "start AS at", "symbol")
    probed_symbols = probes.join(
        symbol_lookup, expr("side.seq = in_seq AND side.start + step = at")
    )
    compared = aggregate(
        probed_symbols, ["seq", "start", "step"], differs="min(symbol) <> max(symbol)"
    )
    mismatches = aggregate(
        compared.where("differs"), ["seq", "start"], mismatch="min(step)"
    )

    # start + lcp is non-decreasing along a sequence, so a running max fills in reducible values.
    prefix_end = "start + if(is_reducible, at_least, coalesce(mismatch, at_most))"
    return pairs.join(mismatches, ["seq", "start"], "left").selectExpr(
        "seq",
        "start",
        "position",
        "row_total",
        "previous_seq",
        f"CAST(max({prefix_end}) {_SEQUENCE_WINDOW} - start AS int) AS lcp",
    )
