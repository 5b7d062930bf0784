"""Detect benchmark contamination in documents with word-level fuzzy matching.

A document contains an item if the edit distance (word insertions, deletions and substitutions)
between the item and some span of the document is at most ``edit_rate`` times the item's length.
Words are lowercased runs of letters and digits, so case, punctuation and layout are ignored.

A sliding window of each item size starts at every word. Window signatures are computed with the
CGK embedding, signature collisions produce candidates, and each candidate is verified by exact edit
distance. A trigram prefilter skips the CGK walk only for windows that provably cannot match.

Item signatures are also computed on the executors. For a small benchmark they are broadcast and
looked up during the scan; for a larger one they stay distributed and are joined to the window
signatures.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame

from salesmart.functions.expressions import aggregate, with_columns
from salesmart.llm.batches import (
    tokenize_lowercase,
    slice_batches,
    mixed,
    lengths_to_offsets,
    spans,
)
from salesmart.llm.cgk import Signer
from salesmart.llm.corpus import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_TYPE,
    TEXT_EXPR,
    pack_row,
    unpack_row,
)
from salesmart.operators.skew import skew_join
from salesmart.session import materialize

EDIT_RATE = 0.1
RECALL = 0.99
# Maximum benchmark size for which the index is broadcast; larger benchmarks use a join.
BLOCK_BYTES = 16 * 1024 * 1024

_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"
# Item lengths are rounded down to these widths, so items of similar size share one CGK walk.
_WINDOW_WIDTHS = (1, 2, 3, 4, 5, 6, 8, 10, 12, 15, 20, 25, 30, 40, 50)
_MAX_SEGMENT_WORDS = 59
_SLICE_BYTES = 4 * 1024 * 1024
_MAX_CELLS_PER_CHUNK = 1 << 17
_NGRAM_SIZE = 3
# A denser n-gram bitmap yields more false positives, but never false negatives.
_MAX_NGRAM_BITS = 28
_SEGMENT_SIGNATURE_SCHEMA = "signature bigint, item bigint, offset int"
_WINDOW_SIGNATURE_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, at bigint, signature bigint"
_MATCH_SCHEMA = f"document {DOCUMENT_KEY_TYPE}, item_id bigint, item_words bigint, edits bigint, end_word bigint"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    edit_rate: float = EDIT_RATE,
    recall: float = RECALL,
    seed: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    The output has ``doc_id``, ``text_hash``, ``item_id``, ``item_words``, the minimum ``edits``
    found and that match's exclusive ``end_word``. There are no false positives. Exact copies are
    always found; a copy with the maximum allowed edits at random positions is found with
    probability ``recall``.

    Items may be as short as one word. Null texts are treated as empty, and empty items never match.
    Duplicate rows in either input count once, null ids are treated as ordinary ids, and other
    columns are ignored. A benchmark larger than ``block_bytes`` is joined instead of broadcast,
    with identical results.
    """
    if not (0 <= edit_rate < 0.5 and 0 < recall < 1):
        raise ValueError("edit_rate must be below 0.5 and recall below 1")
    texts = docs.selectExpr(f"{DOCUMENT_KEY} AS document", f"{TEXT_EXPR} AS text")
    items = benchmark.selectExpr(
        "CAST(item_id AS bigint)", f"{TEXT_EXPR} AS text"
    ).distinct()
    benchmark_bytes = items.selectExpr(
        "coalesce(sum(octet_length(text) + 8), 1)"
    ).first()[0]
    items = with_columns(
        _with_hashed_words(items, "item_id bigint").where("size(words) > 0"),
        item="monotonically_increasing_id()",
        allowed=f"floor(size(words) * {edit_rate}D + 1e-9)",
    )
    items = materialize(items, "items")
    segments = _split_into_segments(items)
    scheme = _Scheme.fit(items, segments, recall, seed)
    scheme_bc = docs.sparkSession.sparkContext.broadcast(scheme)
    signatures = segments.mapInArrow(
        lambda batches: scheme_bc.value.sign_pieces(batches), _SEGMENT_SIGNATURE_SCHEMA
    )
    match_fn = _match_by_broadcast if benchmark_bytes <= block_bytes else _match_by_join
    matches = materialize(
        match_fn(texts, items, materialize(signatures, "signatures"), scheme_bc),
        "matches",
    )
    best_match_expr = "min(struct(edits, end_word, item_words))"
    return aggregate(matches, ["document", "item_id"], best=best_match_expr).select(
        "document.*", "item_id", "best.item_words", "best.edits", "best.end_word"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_item_words: int = 1, **options: float
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` with ``options``, leaving the rest unchanged.

    By default, any match drops a row. Raise ``min_item_words`` if the benchmark's short items are
    common phrases.
    """
    matches = find_contamination(docs, benchmark, **options).where(
        f"item_words >= {min_item_words}"
    )
    flagged = matches.selectExpr("struct(doc_id, text_hash) AS document")
    flagged = materialize(flagged.distinct(), "flagged")
    return unpack_row(
        skew_join(
            pack_row(docs, document=DOCUMENT_KEY), flagged, ["document"], "left_anti"
        )
    )


def _with_hashed_words(texts: DataFrame, key: str) -> DataFrame:
    """Replace ``text`` with hashed ``words``. ``key`` is the DDL definition of the key column."""

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            words, offsets = _hash_words(batch["text"])
            word_lists = pa.ListArray.from_arrays(
                offsets.astype(np.int32), words.view(np.int64)
            )
            yield batch.drop_columns("text").append_column("words", word_lists)

    return texts.mapInArrow(tokenize_batches, f"{key}, words array<bigint>")


def _split_into_segments(items: DataFrame) -> DataFrame:
    """Split each ``item`` into segments of ``words``, with ``width``, ``offset`` and ``edits``.

    CGK walks over long sequences rarely resynchronize, so long items are split into equal segments.
    By the pigeonhole principle, at least one segment has no more than its share of the edits. The
    item is still verified as a whole.
    """
    items = with_columns(items, pieces=f"ceil(size(words) / {_MAX_SEGMENT_WORDS})")
    length_expr = "(size(words) DIV pieces)"
    width_expr = (
        f"array_max(filter(array{_WINDOW_WIDTHS}, width -> width <= {length_expr}))"
    )
    offset_expr = f"CAST(n * {length_expr} AS int)"
    segment_expr = f"struct({offset_expr} AS offset, slice(words, {offset_expr} + 1, width) AS words)"
    return with_columns(items, width=width_expr).selectExpr(
        "item",
        "width",
        "allowed DIV pieces AS edits",
        f"inline(transform(sequence(0, pieces - 1), n -> {segment_expr}))",
    )


@dataclass(frozen=True)
class _Scheme:
    """Signature scheme: a signer and edit limit per segment width, and a bitmap of item n-grams."""

    signers: dict[int, Signer]
    edits: dict[int, int]
    gram_bits: int
    grams: np.ndarray

    @classmethod
    def fit(
        cls, items: DataFrame, pieces: DataFrame, recall: float, seed: int
    ) -> "_Scheme":
        """Build the scheme for a benchmark. Its size is bounded regardless of the item count."""
        width_stats = aggregate(
            pieces, ["width"], edits="max(edits)", words="sum(width)"
        ).collect()
        max_edits = {row.width: row.edits for row in width_stats}
        signers = {
            width: Signer.for_recall(width, max_edits[width], recall, seed)
            for width in max_edits
        }
        bits = min(
            max((32 * sum(row.words for row in width_stats)).bit_length(), 16),
            _MAX_NGRAM_BITS,
        )

        def extract_ngram_bits(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "words", _MAX_CELLS_PER_CHUNK):
                words, starts, lengths = _flatten_lists(batch["words"])
                for size in range(1, _NGRAM_SIZE + 1):
                    size_mask = np.minimum(lengths, _NGRAM_SIZE) == size
                    positions = spans(starts[size_mask], lengths[size_mask] - size + 1)
                    hashes = _hash_ngrams(
                        [words[positions + n] for n in range(size)], bits
                    )
                    yield pa.record_batch({"cell": hashes >> 6, "bit": hashes & 63})

        ngram_bits = items.select("words").mapInArrow(
            extract_ngram_bits, "cell bigint, bit bigint"
        )
        cells = aggregate(
            ngram_bits, ["cell"], bits="bit_or(shiftleft(1L, int(bit)))"
        ).toArrow()
        bitmap = np.zeros(1 << (bits - 6), "<i8")
        bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
        return cls(signers, max_edits, bits, bitmap.view(np.uint8))

    def sign_pieces(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield every ``signature`` of each segment, with its ``item`` and ``offset``."""
        for batch in slice_batches(batches, "words", _MAX_CELLS_PER_CHUNK):
            for width, signer in self.signers.items():
                segments = batch.filter(batch["width"].to_numpy() == width)
                signatures = signer.sign(
                    _flatten_lists(segments["words"])[0].reshape(-1, width)
                )
                segment_idx = np.tile(np.arange(len(segments)), len(signatures))
                locations = segments.select(["item", "offset"]).take(segment_idx)
                yield locations.add_column(
                    0, "signature", pa.array(signatures.ravel().view(np.int64))
                )

    def sign_texts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield every ``signature`` of each candidate window, with its document and word offset."""
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            for rows, positions, signatures in self.sign_windows(
                *_hash_words(batch["text"])
            ):
                document = batch["document"].take(rows)
                yield pa.record_batch(
                    {"document": document, "at": positions, "signature": signatures}
                )

    def sign_windows(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the text index, word offset and signature per candidate window and repetition.

        One edit affects at most three trigrams, which gives a lower bound on the number of
        benchmark trigrams in a matching window. An item shorter than a trigram allows no edits and
        is treated as a single n-gram.
        """
        # Zero-pad each text so that windows can extend past its ends, where words were deleted.
        starts = offsets[:-1] + _MAX_SEGMENT_WORDS * np.arange(1, len(offsets))
        symbols = np.insert(words, np.repeat(offsets, _MAX_SEGMENT_WORDS), 0)
        ngram_sizes = {min(width, _NGRAM_SIZE) for width in self.signers}
        hits_by_size = {
            size: lengths_to_offsets(self._has_grams(symbols, size))
            for size in ngram_sizes
        }
        for width, signer in self.signers.items():
            size, edits, repetitions = (
                min(width, _NGRAM_SIZE),
                self.edits[width],
                len(signer.coins),
            )
            cum_hits = hits_by_size[size]
            num_ngrams = width - size + 1
            lookahead = num_ngrams + edits
            candidates = np.flatnonzero(
                cum_hits[lookahead:] - cum_hits[:-lookahead]
                >= num_ngrams - size * edits
            )
            chunk_size = max(_MAX_CELLS_PER_CHUNK // repetitions, 1)
            for chunk_start in range(0, len(candidates), chunk_size):
                windows = candidates[chunk_start : chunk_start + chunk_size]
                signatures = signer.sign(
                    sliding_window_view(symbols, width)[windows]
                ).T.ravel()
                rows = (
                    np.searchsorted(
                        starts, windows + _MAX_SEGMENT_WORDS // 2, "right"
                    ).clip(1)
                    - 1
                )
                rows, positions = np.repeat(
                    [rows, windows - starts[rows]], repetitions, axis=1
                )
                yield rows, positions, signatures.view(np.int64)

    def _has_grams(self, symbols: np.ndarray, size: int) -> np.ndarray:
        hashes = _hash_ngrams(sliding_window_view(symbols, size).T, self.gram_bits)
        return (self.grams[hashes >> 3] >> (hashes.astype(np.uint8) & 7)) & 1


def _match_by_broadcast(
    texts: DataFrame, items: DataFrame, signed: DataFrame, scheme: Broadcast
) -> DataFrame:
    index = ItemIndex(
        items.orderBy("item").toArrow(), signed.orderBy("signature").toArrow()
    )
    index_bc = texts.sparkSession.sparkContext.broadcast(index)
    return texts.mapInArrow(
        lambda batches: index_bc.value.scan(batches, scheme.value), _MATCH_SCHEMA
    )


def _match_by_join(
    texts: DataFrame, items: DataFrame, signed: DataFrame, scheme: Broadcast
) -> DataFrame:
    """Match a benchmark of any size in two scans: compute signatures, then verify candidates."""
    windows = texts.mapInArrow(
        lambda batches: scheme.value.sign_texts(batches), _WINDOW_SIGNATURE_SCHEMA
    )
    collisions = windows.join(signed, "signature").selectExpr(
        "document", "item", "at - offset AS start"
    )
    candidates = materialize(collisions.distinct(), "candidates")
    candidate_keys = materialize(candidates.select("document").distinct(), "wanted")
    candidate_docs = skew_join(texts, candidate_keys, ["document"], "left_semi")
    candidate_docs = _with_hashed_words(
        candidate_docs, f"document {DOCUMENT_KEY_TYPE}"
    ).dropDuplicates(["document"])
    patterns = items.withColumnRenamed("words", "pattern")
    pairs = skew_join(
        candidates, patterns, ["item"], "inner", spread_by=["document", "start"]
    )
    pairs = with_columns(
        skew_join(pairs, candidate_docs, ["document"], "inner"),
        low="least(greatest(start - 2 * allowed, 0), size(words))",
        high="least(greatest(start + size(pattern) + 2 * allowed, 0), size(words))",
    )
    context_expr = "slice(words, int(low + 1), int(high - low)) AS words"
    pairs = pairs.selectExpr(
        "document", "item_id", "allowed", "pattern", "low", context_expr
    )
    return pairs.mapInArrow(_verify_pairs, _MATCH_SCHEMA)


class ItemIndex:
    """In-memory index of a small benchmark: items ordered by ``item``, and sorted signatures."""

    def __init__(self, items: pa.Table, signed: pa.Table) -> None:
        self.ids = items["item_id"].combine_chunks()
        self.symbols, self.starts, self.lengths = _flatten_lists(
            items["words"].combine_chunks()
        )
        self.allowed = items["allowed"].to_numpy()
        self.signatures = signed["signature"].to_numpy()
        self.offsets = signed["offset"].to_numpy()
        self.items = np.searchsorted(items["item"], signed["item"]).astype(np.int32)

    def scan(
        self, batches: Iterable[pa.RecordBatch], scheme: _Scheme
    ) -> Iterator[pa.RecordBatch]:
        """Yield verified matches for batches with ``document`` and ``text`` columns."""
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            words, offsets = _hash_words(batch["text"])
            for row, item, start in self._candidates(
                scheme.sign_windows(words, offsets)
            ):
                lengths = self.lengths[item]
                margin = 2 * self.allowed[item]
                bounds = [start - margin, start + lengths + margin]
                low, high = np.clip(bounds, 0, offsets[row + 1] - offsets[row])
                patterns = (self.symbols, self.starts[item], lengths)
                edits, end = _verify_candidates(
                    patterns, (words, offsets[row] + low, high - low)
                )
                matches = np.array([row, item, edits, low + end])[
                    :, edits <= self.allowed[item]
                ]
                row, item, edits, end = np.unique(matches, axis=1)
                yield pa.record_batch(
                    {
                        "document": batch["document"].take(row),
                        "item_id": self.ids.take(item),
                        "item_words": self.lengths[item],
                        "edits": edits,
                        "end_word": end,
                    }
                )

    def _candidates(
        self, windows: Iterable[tuple[np.ndarray, ...]]
    ) -> Iterator[np.ndarray]:
        """Yield the text index, item index and implied item start for signature collisions."""
        for rows, positions, signatures in windows:
            first = np.searchsorted(self.signatures, signatures, "left")
            counts = np.searchsorted(self.signatures, signatures, "right") - first
            # Many items may share a signature, so collisions are also processed in chunks.
            hits = np.flatnonzero(counts)
            chunk_ids = lengths_to_offsets(counts[hits])[:-1] // _MAX_CELLS_PER_CHUNK
            for chunk in (
                hits[chunk_ids == chunk_id] for chunk_id in np.unique(chunk_ids)
            ):
                entry_idx = spans(first[chunk], counts[chunk])
                window_idx = np.repeat(chunk, counts[chunk])
                start = positions[window_idx] - self.offsets[entry_idx]
                yield np.unique(
                    [rows[window_idx], self.items[entry_idx], start], axis=1
                )


def _verify_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield matches of an item's ``pattern`` in the document ``words`` starting at ``low``."""
    for batch in slice_batches(batches, "pattern", _MAX_CELLS_PER_CHUNK):
        patterns = _flatten_lists(batch["pattern"])
        edits, end = _verify_candidates(patterns, _flatten_lists(batch["words"]))
        yield pa.record_batch(
            {
                "document": batch["document"],
                "item_id": batch["item_id"],
                "item_words": patterns[2],
                "edits": edits,
                "end_word": batch["low"].to_numpy() + end,
            }
        ).filter(edits <= batch["allowed"].to_numpy())


def _verify_candidates(
    patterns: tuple[np.ndarray, ...], texts: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Return the edit distance and end offset of each pattern's best match.

    Both arguments are ``(values, starts, lengths)`` tuples.
    """
    (symbols, starts, lengths), (words, text_starts, text_lengths) = patterns, texts
    best = np.zeros((2, len(lengths)), np.int64)
    remaining = np.argsort(-lengths)
    while len(remaining):
        chunk, remaining = np.split(
            remaining, [max(_MAX_CELLS_PER_CHUNK // lengths[remaining[0]], 1)]
        )
        padded_patterns = _pad_sequences(symbols, starts[chunk], lengths[chunk])
        padded_texts = _pad_sequences(words, text_starts[chunk], text_lengths[chunk])
        best[:, chunk] = find_best_matches(
            padded_patterns, lengths[chunk], padded_texts
        )
    return best


def find_best_matches(
    patterns: np.ndarray, lengths: np.ndarray, texts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pattern's minimum edit distance to a span of its text, and the span's end."""
    columns = np.arange(texts.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(texts), len(columns)), np.int32)
    final_costs = costs.copy()
    for prefix_len in range(1, lengths.max() + 1):
        substitution_costs = costs[:, :-1] + (
            texts != patterns[:, prefix_len - 1, None]
        )
        costs += 1
        np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
        # Each inserted text word costs 1, so insertions reduce to a cumulative minimum.
        costs = np.minimum.accumulate(costs - columns, axis=1) + columns
        final_costs[lengths == prefix_len] = costs[lengths == prefix_len]
    return final_costs.min(axis=1), final_costs.argmin(axis=1)


def _pad_sequences(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((len(starts), lengths.max()), values.dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values[spans(starts, lengths)]
    return matrix


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of hashed words into ``(values, starts, lengths)``."""
    lengths = lists.value_lengths().to_numpy().astype(np.int64)
    return (
        lists.flatten().to_numpy().view(np.uint64),
        lengths_to_offsets(lengths)[:-1],
        lengths,
    )


def _hash_ngrams(words: Iterable[np.ndarray], bits: int) -> np.ndarray:
    return (mixed(*words) >> np.uint64(64 - bits)).view(np.int64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and per-text offsets. Hashes are odd, so they are never zero."""
    vocabulary, words, offsets = tokenize_lowercase(texts, _SEPARATOR_PATTERN)
    hashes = map(xxhash.xxh3_64_intdigest, vocabulary.cast(pa.binary()).to_numpy(False))
    return (np.fromiter(hashes, np.uint64, len(vocabulary)) | np.uint64(1))[
        words
    ], offsets
