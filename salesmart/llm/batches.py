"""Helpers for processing Arrow batches of text in Spark tasks.

Variable-length rows are stored as a flat array plus ``offsets``: row ``i`` is the slice from
``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# An odd 64-bit constant (2^64 divided by the golden ratio) for multiplicative hashing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Scripts written without spaces; each character is treated as a separate word.
UNSPACED_SCRIPT_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def batches_of(spark: SparkSession, size: int) -> Iterator[None]:
    """Limit Arrow batches to about ``size`` bytes for actions run inside this context.

    Rows are never split. Each batch is held off-heap in the JVM's Arrow buffers, its socket buffer
    and the Python worker, so executor memory overhead is several times the batch size per core.
    """
    previous_size = spark.conf.get(_BATCH_BYTES_SETTING)
    spark.conf.set(_BATCH_BYTES_SETTING, size)
    try:
        yield
    finally:
        spark.conf.set(_BATCH_BYTES_SETTING, previous_size)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by row so that ``column`` holds about ``target_size`` bytes or list items."""
    for batch in batches:
        # Workers are reused, and Arrow's allocator would otherwise retain earlier tasks' memory.
        pa.default_memory_pool().release_unused()
        values = batch[column]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        row_starts = lengths_to_offsets(length_fn(values).to_numpy())[:-1]
        boundaries = [
            *np.unique(row_starts // target_size, return_index=True)[1],
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def take_rows(
    values: np.ndarray, offsets: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of the selected rows, in the given order."""
    lengths = np.diff(offsets)[rows]
    return values[spans(offsets[rows], lengths)], lengths_to_offsets(lengths)


def sum_rows(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.float64
) -> np.ndarray:
    """Sum the values in each row. Empty rows sum to zero."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    sums[non_empty_rows] = np.add.reduceat(
        values, offsets[non_empty_rows], axis=0, dtype=dtype
    )
    return sums


def mixed(*arrays: np.ndarray) -> np.ndarray:
    """Combine integer arrays into element-wise 64-bit hashes. Only the high bits are well mixed."""
    state = np.uint64(1)
    for array in arrays:
        state = (state ^ array.astype(np.uint64)) * HASH_MULTIPLIER
    return state


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
    return words.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def tokenize_lowercase(
    texts: pa.Array, separator: str
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenise texts and return the lowercase vocabulary, word IDs and per-text offsets.

    Words are split on whitespace and on the ``separator`` regex. The regex runs only on distinct
    whitespace-delimited tokens, which are a small fraction of any long text.
    """
    tokens, text_offsets = split_words(texts)
    tokens = tokens.dictionary_encode()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokens.dictionary), separator, " "
    )
    words, word_offsets = split_words(
        pc.replace_substring_regex(normalized, UNSPACED_SCRIPT_PATTERN, r" \1 ")
    )
    words = words.dictionary_encode()
    word_ids, offsets = take_rows(
        words.indices.to_numpy(), word_offsets, tokens.indices.to_numpy()
    )
    return words.dictionary, word_ids, offsets[text_offsets]
