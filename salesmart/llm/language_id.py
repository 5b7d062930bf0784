"""Word-level language identification, with support for mixed-language documents.

A linear-chain conditional random field (CRF) scores each word by its hashed affixes, character
n-grams and lexicon membership, and each pair of adjacent words by a learned transition weight.
Only document-level labels are available, so the model is trained on synthetic sequences that
concatenate spans from several documents.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, struct

from salesmart.functions.expressions import aggregate, listed, literal, with_columns
from salesmart.llm.batches import (
    tokenize_lowercase,
    slice_batches,
    mixed,
    lengths_to_offsets,
    sum_rows,
)
from salesmart.llm.corpus import TEXT_EXPR, unpack_row
from salesmart.llm.crf import ChainPosterior

UNDETERMINED = "und"
# Training sample limits: maximum number of passages, and maximum characters per passage.
SAMPLE_PASSAGES = 4_000
PASSAGE_CHARACTERS = 1_000
LEXICON_WORDS = 2_000
TRAINING_STEPS = 80
# Minimum share of the dominant language to keep a document; low enough to allow long quotations.
MIN_SHARE = 0.6

_SEPARATOR_PATTERN = r"[^\p{L}\p{M}]+\p{M}*|^\p{M}+"
_FEATURE_BITS = 18
_MAX_NGRAM_SIZE = 5
_SPANS_PER_STEP = 400
_SPANS_PER_SEQUENCE = 3
_MEAN_SPAN_WORDS = 20
_LEARNING_RATE = 0.1
_LABEL_BYTES_PER_SLICE = 8 * 1024 * 1024
_MAX_LETTERS_PER_CHUNK = 1 << 18
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, first: int, words: int>>"


@dataclass(frozen=True)
class LanguageModel:
    """CRF parameters: ``languages``, their ``lexicons``, and feature and transition weights."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of paired indices into ``words`` and the columns of ``weights``.

        Words are padded with spaces, so n-grams that contain a space represent prefixes and
        suffixes. Word-internal n-grams are limited to three characters.
        """
        for lexicon_idx, lexicon in enumerate(self.lexicons):
            word_idx = np.flatnonzero(pc.is_in(words, lexicon).to_numpy(False))
            yield word_idx, np.full(len(word_idx), (1 << _FEATURE_BITS) + lexicon_idx)
        padded_text = f" {' '.join(words.to_numpy(False))} " if len(words) else " "
        codepoints = np.frombuffer(
            f"{padded_text}{' ' * _MAX_NGRAM_SIZE}".encode("utf-32-le"), np.uint32
        )
        is_space = codepoints == ord(" ")
        char_to_word = np.cumsum(is_space, dtype=np.int32) - 1
        for chunk_start in range(0, len(padded_text) - 1, _MAX_LETTERS_PER_CHUNK):
            starts = np.arange(
                chunk_start,
                min(chunk_start + _MAX_LETTERS_PER_CHUNK, len(padded_text) - 1),
            )
            hashes = np.zeros(len(starts), np.uint64)
            for offset in range(_MAX_NGRAM_SIZE):
                hashes = mixed(hashes, codepoints[starts + offset])
                is_prefix = is_space[starts]
                is_suffix = is_space[starts + offset] & (offset > 0)
                is_feature = (
                    (is_prefix | is_suffix | (offset < 3)) if offset else ~is_prefix
                )
                feature_idx = hashes[is_feature] >> np.uint64(64 - _FEATURE_BITS)
                yield char_to_word[starts[is_feature]], feature_idx.view(np.int64)
                starts = starts[~is_suffix]
                hashes = hashes[~is_suffix]

    def scores(self, words: pa.Array) -> np.ndarray:
        """Return emission scores: the sum of feature weights for each word and language."""
        scores = np.zeros((len(self.languages), len(words)))
        for word_idx, feature_idx in self.features(words):
            for language_idx, weights in enumerate(self.weights):
                scores[language_idx] += np.bincount(
                    word_idx, weights[feature_idx], len(words)
                )
        return scores.T


def train_language_model(
    labelled: DataFrame,
    sample_passages: int = SAMPLE_PASSAGES,
    passage_characters: int = PASSAGE_CHARACTERS,
    steps: int = TRAINING_STEPS,
    seed: int = 0,
) -> LanguageModel:
    """Fit the model on a bounded sample of the rows that have a ``lang`` and a letter in ``text``.

    The sample is stratified, with roughly the same number of distinct passages per language, each
    taken from the middle of its text. It depends only on texts and labels, not on ids or
    partitioning.
    """
    valid_rows = labelled.selectExpr(
        "CAST(lang AS string)", f"{TEXT_EXPR} AS text"
    ).where(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
    sample = _sample_passages(valid_rows, sample_passages, passage_characters, seed)
    labels = sample["lang"].combine_chunks().dictionary_encode()
    vocabulary, words, offsets = tokenize_lowercase(
        sample["text"].combine_chunks(), _SEPARATOR_PATTERN
    )
    bounds = offsets[lengths_to_offsets(np.bincount(labels.indices.to_numpy()))]
    corpora = {
        language: words[start:end]
        for language, start, end in zip(
            labels.dictionary.to_pylist(), bounds, bounds[1:]
        )
        if start < end
    }
    model = LanguageModel(
        list(corpora),
        [vocabulary.take(_build_lexicon(corpus)) for corpus in corpora.values()],
        np.zeros((len(corpora), (1 << _FEATURE_BITS) + len(corpora)), np.float32),
        np.zeros((len(corpora), len(corpora))),
    )
    if len(corpora) > 1:
        _fit(
            model,
            vocabulary,
            list(corpora.values()),
            steps,
            np.random.default_rng(seed),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` to each row, based only on its full text.

    Words are runs of letters. ``lang_pred`` is the language with the largest expected share of
    words, with ties broken by name, and ``score`` is that share. ``spans`` lists the runs of words
    with the same most probable ``lang``, each with its ``first`` word (0-based) and its length in
    ``words``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Existing columns with any of the three names are overwritten.
    """
    output_columns = ("lang_pred", "score", "spans")
    return unpack_row(
        _with_predictions(docs, model),
        **{name: f"guess.{name}" for name in output_columns},
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Iterable[str] | None = None,
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Keep rows whose dominant language is in ``languages`` with a share of at least ``min_share``.

    ``languages`` defaults to all of the model's languages. Rows are returned unchanged.
    """
    allowed_languages = listed(
        map(literal, [None, *(model.languages if languages is None else languages)])
    )
    predicate = (
        f"guess.lang_pred IN ({allowed_languages}) AND guess.score >= {min_share}"
    )
    return unpack_row(_with_predictions(docs, model).where(predicate))


def _with_predictions(docs: DataFrame, model: LanguageModel) -> DataFrame:
    max_slice_bytes = _LABEL_BYTES_PER_SLICE // max(len(model.languages), 4)

    @arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        slices = slice_batches(
            [pa.record_batch({"text": texts})], "text", max_slice_bytes
        )
        return pa.concat_arrays(
            [_predict_batch(model, batch["text"]) for batch in slices]
        )

    return docs.select(
        struct("*").alias("row"), predict(expr(TEXT_EXPR)).alias("guess")
    )


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    label_names = pa.array([*model.languages, UNDETERMINED])
    marginals = np.zeros((0, 1))
    offsets = np.zeros(len(texts) + 1, np.int64)
    if model.languages:
        vocabulary, words, offsets = tokenize_lowercase(texts, _SEPARATOR_PATTERN)
        scores = model.scores(vocabulary).T.take(words, axis=1).T
        marginals = ChainPosterior(scores, model.transitions, offsets).marginals()
    lengths = np.diff(offsets)
    shares = sum_rows(marginals, offsets) / lengths.clip(1)[:, None]
    doc_labels = np.where(lengths > 0, shares.argmax(axis=1), len(model.languages))

    word_labels = marginals.argmax(axis=1)
    starts = np.union1d(
        np.flatnonzero(np.diff(word_labels)) + 1, offsets[:-1][lengths > 0]
    )
    span_offsets = np.searchsorted(starts, offsets)
    relative_starts = starts - np.repeat(offsets[:-1], np.diff(span_offsets))
    span_lengths = np.diff(starts, append=len(word_labels))
    spans = pa.StructArray.from_arrays(
        [
            label_names.take(word_labels[starts]),
            relative_starts.astype(np.int32),
            span_lengths.astype(np.int32),
        ],
        ["lang", "first", "words"],
    )
    spans = pa.ListArray.from_arrays(span_offsets, spans)
    return pa.StructArray.from_arrays(
        [label_names.take(doc_labels), shares.max(axis=1).clip(0, 1), spans],
        ["lang_pred", "score", "spans"],
    )


def _sample_passages(
    labelled: DataFrame, max_passages: int, max_chars: int, seed: int
) -> pa.Table:
    """Return a sample of passages stratified by language, selected by a seeded hash of the text."""
    # Safe to collect: there is only one row per language.
    text_counts = aggregate(
        labelled, ["lang"], texts="approx_count_distinct(text)"
    ).collect()
    map_entries = listed(
        f"{literal(lang)}, {count}L" for lang, count in text_counts or [("", 0)]
    )
    ranked = with_columns(
        labelled,
        place=f"shiftrightunsigned(xxhash64({seed}, text), 1) / pow(2, 63) * map({map_entries})[lang]",
        text=f"substr(text, greatest(length(text) - {max_chars}, 0) DIV 2 + 1, {max_chars})",
    )
    candidates = (
        ranked.where(f"place < {2 * max_passages}")
        .distinct()
        .orderBy("place", "lang", "text")
    )
    sample = candidates.limit(max_passages).toArrow()
    return sample.sort_by([("lang", "ascending"), ("text", "ascending")])


def _build_lexicon(words: np.ndarray) -> np.ndarray:
    """Return the most frequent words.

    Words seen only once are excluded so that the model also trains on out-of-lexicon words.
    """
    unique_words, counts = np.unique(words, return_counts=True)
    top_idx = np.argsort(-counts, kind="stable")[:LEXICON_WORDS]
    return unique_words[top_idx[counts[top_idx] > 1]]


def _fit(
    model: LanguageModel,
    vocabulary: pa.Array,
    corpora: list[np.ndarray],
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Maximize conditional likelihood in place with AdaGrad, sampling new sequences each step."""
    num_languages = len(corpora)
    weight_grad_sq = np.ones_like(model.weights)
    transition_grad_sq = np.ones((num_languages, num_languages))
    for _ in range(steps):
        words, labels, offsets = _generate_mixed_sequences(corpora, rng)
        unique_words, words = np.unique(words, return_inverse=True)
        batch_vocabulary = vocabulary.take(unique_words)
        posterior = ChainPosterior(
            model.scores(batch_vocabulary)[words], model.transitions, offsets
        )

        errors = (labels[:, None] == np.arange(num_languages)) - posterior.marginals()
        word_idx, feature_idx = map(
            np.concatenate, zip(*model.features(batch_vocabulary))
        )
        active_features, feature_idx = np.unique(feature_idx, return_inverse=True)
        gradient = np.array(
            [
                np.bincount(feature_idx, np.bincount(words, e)[word_idx])
                for e in errors.T
            ]
        )
        weight_grad_sq[:, active_features] += gradient**2
        model.weights[:, active_features] += (
            _LEARNING_RATE * gradient / np.sqrt(weight_grad_sq[:, active_features])
        )

        label_pairs = np.delete(
            labels[:-1] * num_languages + labels[1:], offsets[1:-1] - 1
        )
        observed = np.bincount(label_pairs, minlength=num_languages**2).reshape(
            num_languages, num_languages
        )
        gradient = observed - posterior.expected_transitions()
        transition_grad_sq += gradient**2
        # A word has dozens of features but one transition, so transitions get a higher learning rate.
        model.transitions[:] += (
            10 * _LEARNING_RATE * gradient / np.sqrt(transition_grad_sq)
        )


def _generate_mixed_sequences(
    corpora: list[np.ndarray], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return words, labels and offsets of sequences built from a few spans in random languages."""
    languages = rng.integers(len(corpora), size=_SPANS_PER_STEP)
    target_lengths = rng.geometric(1 / _MEAN_SPAN_WORDS, _SPANS_PER_STEP)
    starts = rng.integers([len(corpora[language]) for language in languages])
    spans = [
        corpora[lang][start : start + size]
        for lang, start, size in zip(languages, starts, target_lengths)
    ]
    lengths = np.array(list(map(len, spans)))
    offsets = lengths_to_offsets(lengths)
    sequence_offsets = np.append(offsets[:-1:_SPANS_PER_SEQUENCE], offsets[-1])
    return np.concatenate(spans), np.repeat(languages, lengths), sequence_offsets
