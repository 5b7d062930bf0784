import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

from salesmart.llm.attention import STRIDE, Blocks, ForwardPass, init_weights
from salesmart.llm.cross_checks import UNIGRAM_SCORES
from salesmart.llm.lm_scoring import TOKENIZER_FILE, score_documents
from salesmart.llm.lm_training import SubwordModel, TrainingConfig
from salesmart.llm.queries import document_likelihoods
from tests.comparing import assert_same_rows, connect_duckdb
from tests.llm.corpora import documents, edge_case_documents


@pytest.fixture(scope="module")
def model():
    """Return a randomly initialized model with ten subwords in four classes."""
    rng = np.random.default_rng(0)
    initial_weights = init_weights(11, 6, np.full(4, 0.25), seed=0)
    weights = {
        name: rng.normal(0, 0.5, value.shape) for name, value in initial_weights.items()
    }
    classes = np.arange(10) % 4
    return SubwordModel(
        np.arange(1, 11), classes, -np.log(np.bincount(classes))[classes], weights
    )


def reference_log_probability(model, token_ids, pos):
    """Compute the log probability of one token using only its context window."""
    w = model.weights
    embedding_ids = [0, *model.rows[token_ids[:pos]]]
    context = w["embedding"][embedding_ids[max(pos // STRIDE - 1, 0) * STRIDE :]]
    attention = np.exp(
        context @ (context[-1] @ w["query"]) + w["distance"][: len(context)][::-1]
    )
    hidden = context[-1] + attention @ context / attention.sum() @ w["value"]
    exp_logits = np.exp(hidden @ w["output"] + w["bias"])
    return (
        math.log(exp_logits[model.classes[token_ids[pos]]] / exp_logits.sum())
        + model.log_shares[token_ids[pos]]
    )


def test_batched_windows_score_each_token_once_with_causal_context(model):
    rng = np.random.default_rng(1)
    sequences = [rng.integers(10, size=size) for size in (1, 16, 17, 5_000, 33)]
    offsets = np.cumsum([0, *map(len, sequences)])
    expected = [
        reference_log_probability(model, seq, pos)
        for seq in sequences
        for pos in range(len(seq))
    ]
    assert model.token_log_probabilities(
        np.concatenate(sequences), offsets
    ) == pytest.approx(expected)


def test_next_token_probabilities_sum_to_one(model):
    sequences = (
        np.array([*range(10), *range(9), last_token]) for last_token in range(10)
    )
    log_probs = [
        model.token_log_probabilities(ids, np.array([0, 20]))[-1] for ids in sequences
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradients_match_finite_differences(model):
    rng = np.random.default_rng(2)
    offsets = np.array([0, 7, 60])
    blocks = Blocks.of(rng.integers(1, 11, 60), rng.integers(4, size=60), offsets)
    for name, gradient in ForwardPass(model.weights, blocks).gradients().items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_plus, loss_minus = (
            -ForwardPass(
                model.weights | {name: model.weights[name] + delta}, blocks
            ).log_probabilities()
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus).mean() / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_sample_corpus_matches_reference_sql_and_beats_unigram_baseline(
    spark, corpus_dir
):
    rows = document_likelihoods(spark, corpus_dir).collect()
    connection = connect_duckdb(corpus_dir)
    texts = dict(connection.sql("SELECT doc_id, text FROM documents").fetchall())
    held_out = {n: zlib.crc32(str(n).encode()) % 7 == 2 for n in texts}
    folds = pa.table({"doc_id": list(held_out), "held_out": list(held_out.values())})
    connection.register("folds", folds)
    assert_same_rows(
        (row[:6] for row in rows), connection.sql(UNIGRAM_SCORES).fetchall()
    )

    tokenizer_path = Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(tokenizer_path))
    subwords = {
        n: tokenizer.encode(
            b" ".join(text.encode().lower().split()).decode(), add_eos=True
        )
        for n, text in texts.items()
    }
    assert all(row.n_subwords == len(subwords[row.doc_id]) for row in rows)
    counts = Counter(
        subword for n in texts if not held_out[n] for subword in subwords[n]
    )
    smoothed_total = counts.total() + tokenizer.vocab_size()
    held_out_subwords = [
        subword for n in texts if held_out[n] for subword in subwords[n]
    ]
    unigram_score = sum(
        math.log10((counts[subword] + 1) / smoothed_total)
        for subword in held_out_subwords
    )
    assert sum(row.score for row in rows if row.held_out) > 0.85 * unigram_score


def test_attention_learns_dependency_three_words_back(spark):
    rng = random.Random(0)
    vocab = "red green blue black white brown".split()
    texts = [rng.choices(vocab, k=3) * 12 for _ in range(600)]
    texts += [rng.sample(text, len(text)) for text in texts[550:]]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    config = TrainingConfig(epochs=3, turns=1, batch_tokens=256)
    rows = score_documents(docs, "doc_id >= 550", training=config).collect()
    scores = [row.score for row in sorted(rows)]
    assert np.mean(scores[550:600]) > -8 and np.mean(scores[600:]) < -25


def test_handles_edge_case_rows_and_rare_words(spark):
    rows = edge_case_documents()
    docs = documents(spark, rows)
    result = score_documents(docs, "doc_id IN (904, 908)", common_words=20).collect()
    tokens = [[*(row[1] or "").encode().lower().split(), b""] for row in rows]
    counts = Counter(
        t
        for row, doc_tokens in zip(rows, tokens)
        if row[0] not in (904, 908)
        for t in doc_tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = (
        (
            row[0],
            row[0] in (904, 908),
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
            sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
            ),
        )
        for row, doc_tokens in zip(rows, tokens)
    )
    assert_same_rows((row[:6] for row in result), expected)
    assert all(-math.inf < row.score < 0 for row in result)


def test_handles_empty_training_set(spark):
    docs = documents(spark, [(1, "red green")])
    (row,) = score_documents(docs, held_out="true").collect()
    assert (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
    assert row.score == pytest.approx(-3 * math.log10(32_000))
    assert score_documents(docs.limit(0)).count() == 0
