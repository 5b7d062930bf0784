"""Deduplicate runs of lines across a corpus using a suffix array over line ids.

A line that occurs only once cannot be part of a duplicate run, so unique lines split the documents
into *segments* of duplicated lines. Identical segments are merged, which reduces any number of
copies to a single sequence. In the suffix array of these sequences, the occurrences of a run form
one longest common prefix (LCP) interval, and all but the earliest are removed.
"""

from pyspark.sql import DataFrame

from salesmart.functions.expressions import aggregate, with_columns
from salesmart.llm.corpus import DOCUMENT_KEY, TEXT_EXPR, pack_row, unpack_row
from salesmart.llm.suffix_array import add_lcp_intervals, suffix_array
from salesmart.operators.skew import skew_join
from salesmart.session import materialize

_LINES = f"split({TEXT_EXPR}, '\\n')"


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_bytes: int | None = None
) -> DataFrame:
    """Remove runs of lines from ``text`` that also occur earlier in the corpus, keeping all rows.

    By default, every duplicate run is removed, even a single short line. Runs shorter than
    ``min_lines`` are kept, unless ``min_bytes`` is set and they reach that size. An occurrence is
    earlier if it is in a document with a smaller id (nulls first, ties broken by text hash) or
    starts earlier in the same document, even if the two overlap. Lines are split on line feeds and
    compared by a 128-bit hash. Blank lines are ignored for matching and never removed.

    Adds ``n_lines``, ``removed_lines``, ``removed_runs`` (the 0-based ``first`` and ``last`` line
    of each maximal removed run, not counting blank lines) and ``longest_repeat`` (the length of the
    longest run that also occurs elsewhere). Existing columns with these names are overwritten, and
    other columns are unchanged. Null texts stay null. Duplicate rows are treated as one document
    and get the same result.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be positive")
    segments = materialize(_build_line_sequences(docs), "stretches")
    distinct_segments = aggregate(
        segments,
        ["symbols", "sizes"],
        earliest="min(struct(document, line))",
        copies="count(*)",
    )
    sequences = materialize(
        with_columns(distinct_segments, seq="monotonically_increasing_id()"),
        "sequences",
    )
    duplicate_offsets = materialize(
        _find_duplicate_offsets(sequences, min_lines, min_bytes), "repeats"
    )

    segment_offsets = skew_join(
        segments, duplicate_offsets, ["symbols"], "inner", spread_by=["document"]
    )
    offsets_expr = "if(struct(document, line) = earliest, in_earliest, in_others)"
    deletions = aggregate(
        segment_offsets,
        ["document"],
        removed=f"sort_array(flatten(collect_list(transform({offsets_expr}, at -> line + at))))",
        longest="max(longest)",
    )
    return _delete_lines(docs, materialize(deletions, "deletions"))


def _build_line_sequences(docs: DataFrame) -> DataFrame:
    """Return each ``document``'s segments: first ``line``, line ids (``symbols``) and ``sizes``."""
    digest_expr = "struct(xxhash64(line) AS high, xxhash64(1, line) AS low, octet_length(line) AS size)"
    digests = docs.selectExpr(
        f"{DOCUMENT_KEY} AS document",
        f"transform(filter({_LINES}, line -> {_is_non_blank('line')}), line -> {digest_expr}) AS digests",
    )
    lines = (
        materialize(digests.dropDuplicates(["document"]), "lines")
        .selectExpr("document", "posexplode(digests) AS (line, digest)")
        .select("document", "line", "digest.*")
    )
    duplicate_hashes = aggregate(lines, ["high", "low"], places="count(*)").where(
        "places > 1"
    )
    line_ids = materialize(
        with_columns(duplicate_hashes, symbol="monotonically_increasing_id()"), "ids"
    )
    lines_with_ids = skew_join(
        lines, line_ids, ["high", "low"], "inner", spread_by=["document", "line"]
    )
    segment_id_expr = "line - row_number() OVER (PARTITION BY document ORDER BY line)"
    return aggregate(
        with_columns(lines_with_ids, stretch=segment_id_expr),
        ["document", "stretch"],
        line="min(line)",
        parts="sort_array(collect_list(struct(line, symbol, size)))",
    ).selectExpr("document", "line", "parts.symbol AS symbols", "parts.size AS sizes")


def _find_duplicate_offsets(
    sequences: DataFrame, min_lines: int, min_bytes: int | None
) -> DataFrame:
    """Return the line offsets to delete from each sequence.

    ``in_earliest`` applies to the earliest copy and ``in_others`` to all other copies. A longer run
    is covered by its sub-runs of ``min_lines`` lines, so deeper LCP intervals are not needed.
    """

    def meets_threshold(start: str, depth: str) -> str:
        if min_bytes is None:
            return f"{depth} >= {min_lines}"
        bytes_expr = f"aggregate(sequence(0, {depth} - 1), 0L, (sum, at) -> sum + sizes[{start} + at])"
        return f"({depth} >= {min_lines} OR {bytes_expr} >= {min_bytes})"

    suffixes = suffix_array(sequences)
    depths_expr = f"sequence(1, least({min_lines}, size(sizes) - start))"
    depths_expr = f"transform(sizes, (size, start) -> filter({depths_expr}, n -> {meets_threshold('start', 'n')}))"
    runs = sequences.selectExpr(
        "seq", "earliest", f"posexplode({depths_expr}) AS (start, depths)"
    )
    runs = runs.join(suffixes, ["seq", "start"]).selectExpr(
        "*",
        "explode(depths) AS depth",
        "struct(earliest.document, earliest.line + start) AS place",
    )
    runs = add_lcp_intervals(materialize(runs.drop("earliest", "depths"), "runs"))
    runs = materialize(
        runs.select("seq", "start", "depth", "interval", "place"), "intervals"
    )
    interval_stats = aggregate(
        runs, ["depth", "interval"], first="min(place)", members="count(*)"
    )
    duplicate_intervals = interval_stats.where("members > 1")
    duplicate_runs = skew_join(
        runs,
        duplicate_intervals,
        ["depth", "interval"],
        "inner",
        "place > first",
        ["place"],
    )
    covered_offsets = duplicate_runs.selectExpr(
        "seq", "explode(sequence(start, start + depth - 1)) AS at"
    )
    deletions = aggregate(covered_offsets, ["seq"], in_earliest="collect_set(at)")

    adjacent_lcps = suffixes.selectExpr(
        "explode(array(seq, previous_seq)) AS seq", "lcp"
    )
    max_lcps = aggregate(adjacent_lcps, ["seq"], lcp="max(lcp)")
    all_offsets_expr = (
        f"if({meets_threshold('0', 'size(sizes)')}, sequence(0, size(sizes) - 1), NULL)"
    )
    return (
        sequences.join(max_lcps, "seq")
        .join(deletions, "seq", "left")
        .selectExpr(
            "symbols",
            "earliest",
            "in_earliest",
            f"{all_offsets_expr} AS in_others",
            "if(copies > 1, size(sizes), lcp) AS longest",
        )
    )


def _delete_lines(docs: DataFrame, deletions: DataFrame) -> DataFrame:
    rows = skew_join(
        pack_row(docs, document=DOCUMENT_KEY), deletions, ["document"], "left"
    )
    rows = with_columns(
        with_columns(rows, text="row.text"),
        lines=_LINES,
        removed="coalesce(removed, array())",
    )
    all_indices = "sequence(0, size(lines) - 1)"
    rows = with_columns(
        rows, filled=f"filter({all_indices}, at -> {_is_non_blank('lines[at]')})"
    )
    # Bind the array to a lambda variable so it is built once per row even if the optimizer inlines it.
    removed_indices = "transform(array(filled), places -> transform(removed, line -> places[line]))[0]"
    retained_indices = f"array_except({all_indices}, {removed_indices})"
    run_starts = "filter(removed, (line, n) -> NOT get(removed, n - 1) <=> line - 1)"
    run_ends = "filter(removed, (line, n) -> NOT get(removed, n + 1) <=> line + 1)"
    return unpack_row(
        rows,
        text=f"if(size(removed) = 0, text, array_join(transform({retained_indices}, at -> lines[at]), '\\n'))",
        n_lines="size(filled)",
        removed_lines="size(removed)",
        removed_runs=f"zip_with({run_starts}, {run_ends}, (a, b) -> struct(a AS first, b AS last))",
        longest_repeat="coalesce(longest, 0)",
    )


def _is_non_blank(line: str) -> str:
    return rf"{line} RLIKE '\\S'"
