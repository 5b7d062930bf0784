"""Score documents with a self-attention language model and a unigram baseline."""

import os
from collections.abc import Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from salesmart.functions.expressions import aggregate, with_columns
from salesmart.llm.batches import (
    batches_of,
    slice_batches,
    lengths_to_offsets,
    split_words,
    sum_rows,
    take_rows,
)
from salesmart.llm.corpus import TEXT_EXPR
from salesmart.llm.lm_training import ID_TYPE, SubwordModel, TrainingConfig, train_model
from salesmart.operators.skew import skew_join
from salesmart.session import materialize

TOKENIZER_FILE = "piece_bpe_32k.model"
# Maximum number of frequent words shipped to every task with their counts and subword ids.
# Counts for the remaining words are looked up with a join.
MAX_COMMON_WORDS = 1 << 18

_COMMON_WORD_BYTES = 48
_BATCH_BYTES = 6 * 1024 * 1024
_SLICE_BYTES = 2 * 1024 * 1024
_PASSTHROUGH_SCHEMA = "doc_id bigint, held_out boolean, draw bigint"
_ENCODED_SCHEMA = (
    "words bigint, common bigint, log_counts double, rare array<string>, ids binary"
)


def score_documents(
    docs: DataFrame,
    held_out: str = "false",
    tokenizer_file: str | None = None,
    training: TrainingConfig = TrainingConfig(),
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Train on the rows where the SQL predicate ``held_out`` is not true, then score every row.

    Text is ASCII-lowercased, split on ASCII whitespace and terminated with an EOS token. ``score``
    is the attention model's log10 probability of the text's ``n_subwords`` subwords, including
    EOS. ``base_score`` is the log10 probability of its ``n_tokens`` tokens under an add-one
    smoothed unigram model fitted on ``train_tokens`` tokens; ``n_known`` of the text's tokens
    occur in the training data.

    ``tokenizer_file`` is a SentencePiece model and defaults to ``TOKENIZER_FILE`` in the directory
    given by the ``TOKENIZER_DIR`` environment variable. Null text is treated as empty, duplicate
    rows are each counted and scored, and extra columns are ignored. If the training set is empty,
    all subwords are equally likely.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    texts = docs.selectExpr(
        "CAST(doc_id AS bigint)",
        f"({held_out}) <=> true AS held_out",
        f"xxhash64({training.seed}, doc_id, text) AS draw",
        f"{TEXT_EXPR} AS text",
    )
    with batches_of(docs.sparkSession, _BATCH_BYTES):
        word_counts = _compute_word_counts(texts.where("NOT held_out"))
        short_words = word_counts.where(
            f"octet_length(word) BETWEEN 1 AND {_COMMON_WORD_BYTES}"
        )
        encoder = _Encoder(
            tokenizer_path.read_bytes(),
            _get_most_frequent_words(short_words, common_words),
        )
        encoded = texts.mapInArrow(
            encoder.encode, f"{_PASSTHROUGH_SCHEMA}, {_ENCODED_SCHEMA}"
        )
        encoded = materialize(
            with_columns(encoded, row="monotonically_increasing_id()"), "encoded"
        )
        model = train_model(
            encoded.where("NOT held_out"), encoder.vocabulary_size, training
        )
        scored = _score_encoded(encoded.drop("draw", "rare"), model)

    n_train_tokens, n_distinct, n_eos = word_counts.selectExpr(
        "coalesce(sum(n), 0)", "count(*)", "coalesce(max(if(word = '', n, 0)), 0)"
    ).first()
    rare_df = encoded.selectExpr("row", "explode(rare) AS word")
    rare_df = skew_join(rare_df, word_counts, ["word"], "inner", spread_by=["row"])
    rare_df = aggregate(
        rare_df, ["row"], rare_known="count(*)", rare_logs="sum(log10(n + 1))"
    )
    log_numerator = f"log_counts + coalesce(rare_logs, 0) + log10({n_eos + 1})"
    return scored.join(rare_df, "row", "left").selectExpr(
        "doc_id",
        "held_out",
        "words + 1 AS n_tokens",
        f"common + coalesce(rare_known, 0) + {min(n_eos, 1)} AS n_known",
        f"{n_train_tokens}L AS train_tokens",
        f"{log_numerator} - (words + 1) * log10({n_train_tokens + n_distinct + 1}) AS base_score",
        "score",
        "n_subwords",
    )


def _score_encoded(encoded: DataFrame, model: SubwordModel) -> DataFrame:
    """Replace ``ids`` with ``score`` and ``n_subwords``, materializing to avoid rescoring."""
    passthrough_schema = encoded.drop("ids").schema

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "ids", _SLICE_BYTES // 2):
            byte_lengths = pc.binary_length(batch["ids"]).to_numpy()
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in passthrough_schema.names},
                    "score": model.log10_probabilities(batch["ids"]),
                    "n_subwords": byte_lengths // np.int64(ID_TYPE.itemsize),
                }
            )

    scored = encoded.mapInArrow(
        score_batches, f"{passthrough_schema.toDDL()}, score double, n_subwords bigint"
    )
    return materialize(scored, "scored")


def _compute_word_counts(texts: DataFrame) -> DataFrame:
    partial_counts = texts.select("text").mapInArrow(
        _count_batch_words, "word string, n bigint"
    )
    return materialize(aggregate(partial_counts, ["word"], n="sum(n)"), "word-counts")


def _count_batch_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield word counts per batch. EOS is counted as the empty string, which is never a word."""
    for batch in slice_batches(batches, "text", _BATCH_BYTES):
        yield pa.record_batch(
            split_words(pc.ascii_lower(batch["text"]))[0].value_counts().flatten(),
            ["word", "n"],
        )
        yield pa.record_batch({"word": [""], "n": [len(batch)]})


def _get_most_frequent_words(word_counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent words, dropping ties that would exceed it.

    A corpus of N tokens has fewer than sqrt(2N) distinct counts, so their histogram is small
    enough to collect to the driver.
    """
    histogram = (
        aggregate(word_counts, ["n"], words="count(*)").orderBy(desc("n")).toArrow()
    )
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["words"].to_numpy()) > limit
    ]
    return word_counts.where(f"n > {excluded_counts.max(initial=0)}").toArrow()


class _Encoder:
    """Encodes texts as subword ids, word by word, and looks up the counts of common words."""

    def __init__(self, tokenizer_model: bytes, common: pa.Table) -> None:
        self.tokenizer_model = tokenizer_model
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=tokenizer_model)
        self.vocabulary_size = tokenizer.vocab_size()
        if self.vocabulary_size > np.iinfo(ID_TYPE).max + 1 or tokenizer.eos_id() < 0:
            raise ValueError(
                "the tokenizer must have an end token and at most 65,536 ids"
            )
        self.words = common["word"].combine_chunks()
        self.log_counts = np.append(np.log10(common["n"].to_numpy() + 1), 0)
        self.ids, self.lengths = self._tokenise(tokenizer, self.words)

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with subword ``ids``, common-word totals and the ``rare`` word list."""
        tokenizer = sentencepiece.SentencePieceProcessor(
            model_proto=self.tokenizer_model
        )
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            words, offsets = split_words(pc.ascii_lower(batch["text"]))
            lookup_indices = (
                pc.index_in(words, self.words).fill_null(-1).to_numpy().astype(np.intp)
            )
            log_counts = sum_rows(self.log_counts[lookup_indices], offsets)
            rare_positions = np.flatnonzero(lookup_indices < 0)
            rare_words = words.take(rare_positions)
            rare_offsets = np.searchsorted(rare_positions, offsets)

            rare_encoded = rare_words.dictionary_encode()
            lookup_indices[rare_positions] = (
                len(self.words) + rare_encoded.indices.to_numpy()
            )
            rare_ids, rare_lengths = self._tokenise(tokenizer, rare_encoded.dictionary)
            lookup_table = np.append(self.ids, rare_ids), lengths_to_offsets(
                np.append(self.lengths, rare_lengths)
            )
            ids, word_offsets = take_rows(*lookup_table, lookup_indices)
            eos_bytes = np.array(tokenizer.eos_id(), ID_TYPE).tobytes()
            packed_ids = [
                text_ids.tobytes() + eos_bytes
                for text_ids in np.split(ids, word_offsets[offsets[1:-1]])
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("doc_id", "held_out", "draw")},
                    "words": np.diff(offsets),
                    "common": np.diff(offsets - rare_offsets),
                    "log_counts": log_counts,
                    "rare": pa.ListArray.from_arrays(rare_offsets, rare_words),
                    "ids": pa.array(packed_ids, pa.binary()),
                }
            )

    @staticmethod
    def _tokenise(
        tokenizer: sentencepiece.SentencePieceProcessor, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        pieces = tokenizer.encode(words.to_numpy(False).tolist(), num_threads=1)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        return np.fromiter(chain.from_iterable(pieces), ID_TYPE), lengths
