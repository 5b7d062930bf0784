"""Near-duplicate detection by SimHash (Charikar, STOC 2002) and deletion-variant signatures.

If two fingerprints differ in at most ``d`` bits and are split into ``d // 2 + 1`` segments, some
segment differs by at most one bit. They therefore share a *variant*: that segment with one bit
replaced by a wildcard. An equi-join on variants yields candidate pairs, which are then verified.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.functions.expressions import aggregate, listed, with_columns
from salesmart.llm.batches import slice_batches, lengths_to_offsets, sum_rows
from salesmart.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_TYPE,
    TEXT_EXPR,
    ascii_lower,
    pack_row,
    unpack_row,
    extract_words,
)
from salesmart.operators.combine import union_all
from salesmart.operators.components import connected_components
from salesmart.operators.skew import skew_join
from salesmart.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Buckets with more fingerprints than this are subdivided using a longer signature.
MAX_BUCKET_SIZE = 256

_BITS = 64
_HASHES_PER_SLICE = 1 << 17


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row.

    Documents are linked when their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is identified by its smallest ID, and its size is its row count. A text
    shorter than a shingle counts as one shingle. Null or blank text has fingerprint zero and is
    linked normally. Duplicate rows are preserved, null IDs are linked but skipped when choosing
    the component ID, and other columns are ignored.
    """
    return _assign_components(docs, shingle_words, max_distance).selectExpr(
        "document.doc_id",
        "fingerprint",
        "keeper.doc_id AS component_id",
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``near_duplicate_groups``.

    The row with the smallest ID is kept; null IDs sort last, and a hash of the text breaks ties.
    """
    representatives = _assign_components(docs, shingle_words, max_distance).where(
        "document = keeper"
    )
    # Cast the join key to the exact stored type so the inner join reuses the window's shuffle.
    deduplicated = with_columns(
        pack_row(docs, document=f"CAST({DOCUMENT_KEY} AS {DOCUMENT_KEY_TYPE})"),
        repeat="row_number() OVER (PARTITION BY document ORDER BY document)",
    ).where("repeat = 1")
    return unpack_row(
        deduplicated.join(representatives.select("document").distinct(), "document")
    )


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's ``document`` key and SimHash ``fingerprint``.

    The fingerprint is the bitwise majority of the XXH64 hashes of the document's shingles.
    """
    shingle = listed(f"get(words, start + {n})" for n in range(shingle_words))
    starts = f"sequence(0, greatest(size(words) - {shingle_words}, 0))"
    hashes = f"transform({starts}, start -> xxhash64(concat_ws(' ', {shingle})))"
    return (
        docs.selectExpr(
            f"{DOCUMENT_KEY} AS document",
            f"{extract_words(ascii_lower(TEXT_EXPR))} AS words",
        )
        .selectExpr("document", f"if(size(words) = 0, array(), {hashes}) AS hashes")
        .mapInArrow(
            _compute_simhash_batches,
            f"document {DOCUMENT_KEY_TYPE}, fingerprint bigint",
        )
    )


def find_similar_pairs(
    simhashes: DataFrame, max_distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return all ``fingerprint`` pairs ``a`` < ``b`` within ``max_distance``; pairs may repeat.

    Near-duplicates share whole segments, forming hot buckets whose self-join would be quadratic.
    Two similar fingerprints also agree on at least one of any ``max_distance + 1`` blocks of their
    remaining bits, so hot buckets are subdivided by each such block until none remain.
    """
    num_segments = max_distance // 2 + 1
    bounds = [_BITS * n // num_segments for n in range(num_segments + 1)]
    segments = listed(
        f"struct({low} AS low, {high} AS high, {_bitmask_expr(f'sequence({low}, {high - 1})')} AS mask)"
        for low, high in zip(bounds, bounds[1:])
    )
    entries = simhashes.selectExpr("fingerprint", f"inline(array({segments}))")
    pairs = []
    while True:
        entries = with_columns(entries, cell="fingerprint & mask")
        bucket_key = ["low", "mask", "cell"]
        hot_buckets = aggregate(entries, bucket_key, members="count(*)").where(
            f"members > {max_bucket_size} AND bit_count(~mask) > {max_distance}"
        )
        hot_buckets = materialize(hot_buckets.select(*bucket_key), "crowds")
        if hot_buckets.isEmpty():
            return union_all([*pairs, _join_variants(entries, entries, max_distance)])
        hot_entries = materialize(
            skew_join(entries, hot_buckets, bucket_key, "left_semi"), "crowded"
        )
        cold_entries = skew_join(entries, hot_buckets, bucket_key, "left_anti")
        pairs.append(_join_variants(cold_entries, entries, max_distance))
        pairs.append(_join_variants(hot_entries, cold_entries, max_distance))
        entries = _extend_masks(hot_entries, blocks=max_distance + 1)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the rows of ``fingerprints`` with their component's ``keeper`` and ``component_size``.

    There are nearly as many components as documents, so always use a sort-merge join for them.
    """
    if shingle_words < 1 or not 0 <= max_distance < _BITS:
        raise ValueError(
            "shingle_words must be positive, and max_distance from 0 to 63"
        )
    doc_simhashes = materialize(fingerprints(docs, shingle_words), "fingerprints")
    first_doc = "min(struct(document.doc_id IS NULL AS unnamed, document))"
    simhashes = materialize(
        aggregate(doc_simhashes, ["fingerprint"], first=first_doc, rows="count(*)"),
        "prints",
    )
    membership = connected_components(find_similar_pairs(simhashes, max_distance))
    simhashes = simhashes.join(
        membership.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    simhashes = with_columns(
        simhashes.drop("size"), component="coalesce(component, fingerprint)"
    )
    simhashes = materialize(simhashes, "linked")
    components = aggregate(
        simhashes,
        ["component"],
        keeper="min(first).document",
        component_size="sum(rows)",
    ).hint("merge")
    labeled = skew_join(
        simhashes, components, ["component"], "inner", spread_by=["fingerprint"]
    )
    return skew_join(
        doc_simhashes,
        labeled.hint("merge"),
        ["fingerprint"],
        "inner",
        spread_by=["document"],
    )


def _compute_simhash_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute SimHashes, counting bits ``n`` and ``n + 32`` in the two halves of one 64-bit sum."""
    half_width = np.uint64(32)
    lane_mask = np.uint64(1 << 32 | 1)
    for batch in slice_batches(batches, "hashes", _HASHES_PER_SLICE):
        hashes = batch["hashes"].flatten().to_numpy().view(np.uint64)
        lengths = batch["hashes"].value_lengths().to_numpy()
        offsets = lengths_to_offsets(lengths)
        simhashes = np.zeros(len(batch), np.uint64)
        for bit in np.arange(half_width, dtype=np.uint64):
            counts = sum_rows((hashes >> bit) & lane_mask, offsets, np.uint64)
            simhashes |= (counts.astype(np.uint32) > lengths // 2) << bit
            simhashes |= (counts >> half_width > lengths // 2) << (bit + half_width)
        yield pa.record_batch(
            {"document": batch["document"], "fingerprint": simhashes.view(np.int64)}
        )


def _join_variants(left: DataFrame, right: DataFrame, max_distance: int) -> DataFrame:
    """Join left and right entries on shared variants and keep the pairs within ``max_distance``.

    Equal segments share all their variants but should match only once. Only a segment's first
    wildcard therefore matches any bit; the others pair a 0 on the left with a 1 on the right.

    Spark estimates the size of the variants from their source fingerprints, although there are
    about 33 times as many. Without the merge hint it would broadcast millions of rows.
    """

    def explode_variants(entries: DataFrame, alias: str, bit: int) -> DataFrame:
        variant_mask = "mask ^ shiftleft(1L, wildcard)"
        variant = f"xxhash64({variant_mask}, fingerprint & ({variant_mask}))"
        return (
            entries.selectExpr("*", "explode(sequence(low, high - 1)) AS wildcard")
            .where(f"wildcard = low OR getbit(fingerprint, wildcard) = {bit}")
            .selectExpr(f"{variant} AS variant", f"fingerprint AS {alias}")
        )

    return (
        explode_variants(left, "one", 0)
        .join(explode_variants(right, "other", 1).hint("merge"), "variant")
        .where(f"bit_count(one ^ other) BETWEEN 1 AND {max_distance}")
        .selectExpr("least(one, other) AS a", "greatest(one, other) AS b")
    )


def _extend_masks(entries: DataFrame, blocks: int) -> DataFrame:
    """Explode each entry into one row per block of unmasked bits, adding that block to its mask."""
    unmasked_bits = (
        f"filter(sequence(0, {_BITS - 1}), place -> getbit(mask, place) = 0)"
    )
    block_mask = _bitmask_expr(
        f"filter({unmasked_bits}, (place, n) -> n % {blocks} = block)"
    )
    return (
        entries.selectExpr("*", f"explode(sequence(0, {blocks - 1})) AS block")
        .selectExpr("fingerprint", "low", "high", f"mask | {block_mask} AS mask")
        .distinct()
    )


def _bitmask_expr(bit_positions: str) -> str:
    return (
        f"aggregate({bit_positions}, 0L, (bits, place) -> bits | shiftleft(1L, place))"
    )
