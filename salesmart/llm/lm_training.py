"""Distributed training of the attention model on a full corpus with Spark.

Corpus-wide subword and bigram counts determine the embedding rows and output classes. The weights
are then trained with iterative parameter mixing (McDonald, Hall and Mann, NAACL 2010): in each
round, every task trains a model replica on its partition of that round's texts, and Spark averages
the replicas.
"""

import math
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salesmart.llm.attention import (
    STRIDE,
    Adam,
    Blocks,
    ForwardPass,
    Weights,
    init_weights,
)
from salesmart.llm.batches import slice_batches, lengths_to_offsets, spans, sum_rows

# Subword ids are serialized as the raw bytes of an array with this dtype.
ID_TYPE = np.dtype("<u2")

_SLICE_BYTES = 2 * 1024 * 1024
_SCORING_BATCH_SIZE = 4_096
_PASSAGE_TOKENS = 16 * STRIDE
_CLUSTERING_PASSES = 15
_TREE_FAN_IN = 8


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    ``embeddings`` is the number of embedding rows. Frequent subwords get their own row, and rare
    ones share the last eighth of the table. Each epoch is split into ``turns`` rounds, and the
    replicas are averaged after every round.
    """

    width: int = 16
    classes: int = 48
    embeddings: int = 1_024
    epochs: int = 1
    turns: int = 3
    batch_tokens: int = 4_096
    task_tokens: int = 8_000_000
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class SubwordModel:
    """Model weights, plus each subword's embedding row, class and within-class log probability."""

    rows: np.ndarray
    classes: np.ndarray
    log_shares: np.ndarray
    weights: Weights

    def log10_probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the log10 probability of each text, given as packed subword ids."""
        ids, offsets = unpack_ids(texts)
        return sum_rows(self.token_log_probabilities(ids, offsets), offsets) / math.log(
            10
        )

    def token_log_probabilities(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each token, computed in bounded-size batches."""
        blocks = self.blocks(ids, offsets)
        scores = self.log_shares[ids]
        for start in range(0, len(blocks.inputs) - STRIDE, _SCORING_BATCH_SIZE):
            end = start + _SCORING_BATCH_SIZE
            token_slice = slice(*np.searchsorted(blocks.places, [start, end]))
            text_slice = slice(
                *np.searchsorted(blocks.first_blocks, [start // STRIDE, end // STRIDE])
            )
            batch = Blocks(
                blocks.inputs[start : end + STRIDE],
                blocks.targets[token_slice],
                blocks.places[token_slice] - start,
                blocks.first_blocks[text_slice] - start // STRIDE,
            )
            scores[token_slice] += ForwardPass(self.weights, batch).log_probabilities()
        return scores

    def blocks(self, ids: np.ndarray, offsets: np.ndarray) -> Blocks:
        """Convert texts to the block layout that the attention layer expects."""
        return Blocks.of(self.rows[ids], self.classes[ids], offsets)


def unpack_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packed texts into a flat array of subword ids and per-text offsets."""
    lengths = pc.binary_length(texts).to_numpy() // ID_TYPE.itemsize
    return np.frombuffer(b"".join(texts.to_pylist()), ID_TYPE).astype(
        np.intp
    ), lengths_to_offsets(lengths)


def train_model(
    texts: DataFrame, vocabulary_size: int, training: TrainingConfig
) -> SubwordModel:
    """Train a model on the packed ``ids`` of all texts, shuffled by the random key ``draw``."""
    counts = _tree_sum_vectors(
        texts, partial(_count_subwords, size=vocabulary_size), vocabulary_size
    )
    embedding_rows = _assign_embedding_rows(counts, training.embeddings)
    count_bigrams = partial(
        _count_bigrams, rows=embedding_rows, size=training.embeddings
    )
    bigrams = _tree_sum_vectors(texts, count_bigrams, training.embeddings**2).reshape(
        training.embeddings, -1
    )
    classes = np.unique(
        _cluster_bigrams(bigrams, training.classes)[embedding_rows], return_inverse=True
    )[1]
    # Smooth to avoid zero probabilities, using a small pseudocount so that thousands of unseen
    # subwords do not dominate their class.
    smoothed_counts = counts + 0.01
    class_counts = np.bincount(classes, smoothed_counts)
    weights = init_weights(
        training.embeddings,
        training.width,
        class_counts / class_counts.sum(),
        training.seed,
    )
    model = SubwordModel(
        embedding_rows,
        classes,
        np.log(smoothed_counts / class_counts[classes]),
        weights,
    )

    n_partitions = max(
        math.ceil(counts.sum() / training.turns / training.task_tokens), 1
    )
    n_rounds = training.epochs * training.turns
    for round_index in range(n_rounds):
        round_df = texts.where(
            f"pmod(draw, {training.turns}) = {round_index % training.turns}"
        )
        shuffled_df = round_df.repartition(n_partitions, "draw").sortWithinPartitions(
            "draw"
        )
        model = _run_training_round(
            model,
            shuffled_df,
            training,
            training.learning_rate * (1 - round_index / n_rounds) ** 2,
        )
    return model


def _run_training_round(
    model: SubwordModel, texts: DataFrame, training: TrainingConfig, rate: float
) -> SubwordModel:
    """Train one replica per partition and return their average, weighted by token count."""
    end_offsets = np.cumsum([value.size for value in model.weights.values()])
    train_partition = partial(_train_replica, model=model, training=training, rate=rate)
    *weighted_sums, n_tokens = np.split(
        _tree_sum_vectors(texts, train_partition, end_offsets[-1] + 1), end_offsets
    )
    if not n_tokens[0]:
        return model
    averaged_weights = {
        name: (total / n_tokens).reshape(previous.shape).astype(previous.dtype)
        for (name, previous), total in zip(model.weights.items(), weighted_sums)
    }
    return replace(model, weights=averaged_weights)


def _tree_sum_vectors(
    texts: DataFrame, partition_fn: Callable[..., np.ndarray], size: int
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the resulting fixed-size vectors.

    Each vector is serialized as one row. A tree reduction ensures no task receives more than a few.
    """

    def serialize(vector: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"vector": [zlib.compress(vector, level=1)]})

    def sum_vectors(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        buffers = (
            zlib.decompress(row.as_py()) for batch in batches for row in batch["vector"]
        )
        return sum(map(np.frombuffer, buffers), np.zeros(size))

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_batches(batches, "ids", _SLICE_BYTES)
        yield serialize(partition_fn(unpack_ids(batch["ids"]) for batch in slices))

    def reduce_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield serialize(sum_vectors(batches))

    vectors = texts.select("ids").mapInArrow(map_partition, "vector binary")
    n_partitions = max(
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), _TREE_FAN_IN
    )
    while n_partitions := n_partitions // _TREE_FAN_IN:
        vectors = vectors.repartition(n_partitions + 1).mapInArrow(
            reduce_partition, vectors.schema
        )
    return sum_vectors(vectors.toArrow().to_batches())


def _count_subwords(slices: Iterable[tuple], size: int) -> np.ndarray:
    return sum((np.bincount(ids, minlength=size) for ids, _ in slices), np.zeros(size))


def _count_bigrams(slices: Iterable[tuple], rows: np.ndarray, size: int) -> np.ndarray:
    counts = np.zeros(size * size)
    for ids, offsets in slices:
        current = rows[ids]
        previous = np.roll(current, 1)
        previous[offsets[:-1]] = 0
        counts += np.bincount(current * size + previous, minlength=len(counts))
    return counts


def _train_replica(
    slices: Iterable[tuple], model: SubwordModel, training: TrainingConfig, rate: float
) -> np.ndarray:
    """Train a replica and return its flat weights times the token count, followed by that count.

    Texts are split into passages and shuffled so that each mini-batch samples from many texts.
    """
    optimiser = Adam(model.weights, rate)
    rng = np.random.default_rng(training.seed)
    n_tokens = 0
    for ids, offsets in slices:
        passage_counts = -(-np.diff(offsets) // _PASSAGE_TOKENS)
        passage_indices = spans(np.zeros_like(passage_counts), passage_counts)
        starts = (
            np.repeat(offsets[:-1], passage_counts) + passage_indices * _PASSAGE_TOKENS
        )
        lengths = np.diff(starts, append=len(ids))
        order = rng.permutation(len(starts))
        for batch in np.array_split(
            order, min(-(-len(ids) // training.batch_tokens), len(order))
        ):
            batch_ids = ids[spans(starts[batch], lengths[batch])]
            optimiser.step(model.blocks(batch_ids, lengths_to_offsets(lengths[batch])))
        n_tokens += len(ids)
    return (
        np.concatenate([*map(np.ravel, optimiser.weights.values()), [1.0]]) * n_tokens
    )


def _assign_embedding_rows(counts: np.ndarray, size: int) -> np.ndarray:
    """Map subwords to embedding rows by descending frequency, reserving row 0 for start of text."""
    ranks = np.argsort(np.argsort(-counts, kind="stable")) + 1
    n_shared_rows = max(size // 8, 1)
    return np.where(
        ranks < size - n_shared_rows, ranks, size - 1 - ranks % n_shared_rows
    )


def _cluster_bigrams(bigrams: np.ndarray, n_classes: int) -> np.ndarray:
    """Cluster embedding rows by the distribution of their predecessors.

    Uses likelihood-based k-means, initialized from the most frequent rows.
    """
    centroids = bigrams[1 : n_classes + 1]
    for _ in range(_CLUSTERING_PASSES):
        smoothed = centroids + 0.01
        assignments = np.argmax(
            bigrams @ np.log(smoothed / smoothed.sum(axis=1)[:, None]).T, axis=1
        )
        # Reseed each empty cluster with its initial row.
        empty_clusters = np.setdiff1d(
            np.arange(len(centroids)), assignments[bigrams.any(axis=1)]
        )
        assignments[empty_clusters + 1] = empty_clusters
        centroids = (np.arange(len(centroids))[:, None] == assignments) @ bigrams
    return assignments
