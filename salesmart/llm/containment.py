"""An exact set containment join with prefix, length and positional filters (Xiao et al., WWW 2008).

Tokens are sorted by ascending corpus frequency. If a block contains at least ``needed`` of a
template's tokens, their first shared token is followed by at least ``needed - 1`` more in both
sets. Only those prefixes need to be joined, and they contain the rarest tokens.
"""

import math
from collections.abc import Sequence, Set
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from salesmart.functions.expressions import aggregate, listed, literal, with_columns


def template_tokens(words: str, templates: Sequence[Set[str]]) -> str:
    """Build SQL for the distinct ``words`` found in any template; others cannot affect overlap."""
    vocabulary = listed(map(literal, sorted(set().union(*templates))))
    return f"array_distinct(filter({words}, word -> word IN ({vocabulary})))"


def containment_join(
    blocks_df: DataFrame, templates: Sequence[Set[str]], threshold: float
) -> DataFrame:
    """Match each block to every template for which its token containment meets ``threshold``.

    Containment is the fraction of the template's tokens present in the block. ``blocks_df`` is
    scanned twice and must have a ``tokens`` column built with ``template_tokens``. The result has
    its other columns, plus ``template`` (an index into ``templates``) and ``containment``.
    """
    if not 0 < threshold <= 1 or not templates or not all(templates):
        raise ValueError(
            "the threshold must be above 0 and at most 1, and templates not empty"
        )
    counts_df = aggregate(
        blocks_df.selectExpr("explode(tokens) AS token"), ["token"], blocks="count(*)"
    )
    # Safe to collect: there is at most one row per template token.
    frequencies = dict(counts_df.collect())
    sorted_tokens = sorted(
        set().union(*templates), key=lambda token: (frequencies.get(token, 0), token)
    )
    token_ranks = {token: rank for rank, token in enumerate(sorted_tokens)}
    min_overlaps = [
        math.ceil(Fraction(str(threshold)) * len(template)) for template in templates
    ]

    template_values = listed(
        f"({template_id}, {min_overlap}, array({listed(map(str, sorted(map(token_ranks.get, template))))}))"
        for template_id, (template, min_overlap) in enumerate(
            zip(templates, min_overlaps)
        )
    )
    prefix_index_df = blocks_df.sparkSession.sql(
        "SELECT *, posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_at, rank) "
        f"FROM VALUES {template_values} AS templates (template, needed, wanted)"
    )
    rank_map = f"map({listed(f'{literal(token)}, {token_ranks[token]}' for token in reversed(sorted_tokens))})"
    eligible_df = blocks_df.where(f"size(tokens) >= {min(min_overlaps)}")
    ranked_df = with_columns(
        eligible_df, held=f"sort_array(transform(tokens, t -> {rank_map}[t]))"
    )
    probes_df = ranked_df.selectExpr(
        "*",
        f"posexplode(slice(held, 1, size(held) - {min(min_overlaps)} + 1)) AS (held_at, rank)",
    )
    candidates_df = (
        probes_df.join(broadcast(prefix_index_df), "rank")
        .where("size(held) >= needed")
        .where("least(size(held) - held_at, size(wanted) - wanted_at) >= needed")
    )
    # A pair can join on several tokens; deduplicate by keeping only its first shared token.
    verified_df = with_columns(
        candidates_df, shared="array_intersect(held, wanted)"
    ).where("size(shared) >= needed AND array_min(shared) = rank")
    passthrough_columns = (name for name in blocks_df.columns if name != "tokens")
    return verified_df.selectExpr(
        *passthrough_columns, "template", "size(shared) / size(wanted) AS containment"
    )
