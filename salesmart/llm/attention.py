"""A single-layer causal self-attention language model with manual backpropagation.

Texts are split into blocks of ``STRIDE`` tokens. Each block attends to itself and the previous
block, so windows overlap by half, each token is predicted exactly once, and all windows in a batch
are computed in one batched matmul. The model predicts the next token's class and takes the token's
within-class probability from corpus counts (Goodman, ICASSP 2001), avoiding a full-vocabulary
softmax.
"""

import math
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import as_strided

from salesmart.llm.batches import lengths_to_offsets, spans

STRIDE = 16
WINDOW = 2 * STRIDE

Weights = dict[str, np.ndarray]

# Relative distance from each query position to each key position; negative for future tokens.
_DISTANCE = STRIDE + np.arange(STRIDE)[:, None] - np.arange(WINDOW)
# Exponentials are computed in base 2 because exp2 is faster than exp.
_LOG2_E = math.log2(math.e)
# Scores are clipped to this bound so the softmax stays finite without subtracting the maximum.
_SCORE_LIMIT = 30 * _LOG2_E
# Tiles of this size fit in the CPU cache, and BLAS multiplies them without repacking the operands.
_TILE_ROWS = 1_024


@dataclass(frozen=True)
class Blocks:
    """Model inputs padded to whole blocks, with a target for each token position in ``places``."""

    inputs: np.ndarray
    targets: np.ndarray
    places: np.ndarray
    first_blocks: np.ndarray

    @classmethod
    def of(
        cls, embedding_ids: np.ndarray, class_ids: np.ndarray, offsets: np.ndarray
    ) -> "Blocks":
        """Build blocks from non-empty texts, given each token's embedding ID and class ID.

        Inputs are shifted right by one token; the first position of each text uses embedding 0.
        """
        lengths = np.diff(offsets)
        block_offsets = lengths_to_offsets(-(-lengths // STRIDE))
        positions = spans(block_offsets[:-1] * STRIDE, lengths)
        shifted_ids = np.roll(embedding_ids, 1)
        shifted_ids[offsets[:-1]] = 0
        inputs = np.zeros((block_offsets[-1] + 1) * STRIDE, np.uint16)
        inputs[STRIDE:][positions] = shifted_ids
        return cls(inputs, class_ids, positions, block_offsets[:-1])


def init_weights(
    num_embeddings: int, dim: int, class_priors: np.ndarray, seed: int
) -> Weights:
    """Initialise weights to predict the class priors and attend mostly to nearby tokens."""
    rng = np.random.default_rng(seed)
    weights = {
        "embedding": rng.normal(0, 0.3, (num_embeddings, dim)),
        "query": rng.normal(0, 0.1 / np.sqrt(dim), (dim, dim)),
        "value": rng.normal(0, 1 / np.sqrt(dim), (dim, dim)),
        "distance": -np.log1p(np.arange(WINDOW)),
        "output": np.zeros((dim, len(class_priors))),
        "bias": np.log(class_priors),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


class ForwardPass:
    """A forward pass over a batch of blocks.

    With a single head, the key projection can be merged into the query projection and the value
    projection applied after attention, so each window is just a view of the token embeddings.
    """

    def __init__(self, weights: Weights, blocks: Blocks) -> None:
        self.weights, self.blocks = weights, blocks
        embedded = weights["embedding"].take(blocks.inputs, axis=0)
        self.own = embedded[STRIDE:]
        self.windows = _sliding_windows(embedded)
        # Use a column-major copy for the keys, since matmul with a transposed operand is slow.
        self.keys = _sliding_windows(np.asfortranarray(embedded)).mT
        self.queries = _project(self.own, weights["query"]).reshape(
            -1, STRIDE, embedded.shape[1]
        )

        self.attention = _clipped_exp2((self.queries * _LOG2_E) @ self.keys)
        distance_weights = _clipped_exp2(weights["distance"] * _LOG2_E)
        self.attention *= distance_weights[_DISTANCE] * (_DISTANCE >= 0)
        self.attention[blocks.first_blocks, :, :STRIDE] = 0
        self.attention *= 1 / _sum_last_axis(self.attention)
        self.mixed = (self.attention @ self.windows).reshape(self.own.shape)
        self.hidden = _project(self.mixed, weights["value"])
        self.hidden += self.own

        logits = _project(self.hidden, weights["output"] * _LOG2_E)
        block_logits = logits.reshape(len(self.queries), -1)
        block_logits += np.tile(weights["bias"] * _LOG2_E, STRIDE)
        self.odds = _clipped_exp2(logits)
        self.totals = _sum_last_axis(self.odds).take(blocks.places)
        self.hits = blocks.places * self.odds.shape[1] + blocks.targets

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each token's target class."""
        return np.log(self.odds.take(self.hits) / self.totals)

    def gradients(self) -> Weights:
        """Backpropagate the mean cross-entropy loss. Call only once: this consumes ``odds``."""
        weights = self.weights
        blocks = self.blocks
        d_logits = self.odds
        del self.odds
        scale = np.zeros(len(d_logits), d_logits.dtype)
        scale[blocks.places] = 1 / (self.totals * len(self.hits))
        d_logits *= scale[:, None]
        d_logits.ravel()[self.hits] -= 1 / len(self.hits)
        d_output = _sum_outer_products(self.hidden, d_logits)
        d_bias = _sum_first_axis(d_logits.reshape(len(self.queries), STRIDE, -1)).sum(
            axis=0
        )
        d_hidden = _project(d_logits, weights["output"].T)
        d_value = _sum_outer_products(self.mixed, d_hidden)
        d_mixed = _project(d_hidden, weights["value"].T).reshape(self.queries.shape)

        d_windows = self.attention.mT @ d_mixed
        d_scores = d_mixed @ self.keys
        d_mixed *= self.mixed.reshape(d_mixed.shape)
        d_scores -= _sum_last_axis(d_mixed)
        d_scores *= self.attention
        d_distance = np.bincount(
            _DISTANCE.clip(0).ravel(), _sum_first_axis(d_scores).ravel()
        )
        d_queries = (d_scores @ self.windows).reshape(self.own.shape)
        d_windows += d_scores.mT @ self.queries

        d_hidden += _project(d_queries, weights["query"].T)
        d_embedded = np.zeros(
            (len(d_windows) + 1, *self.queries.shape[1:]), d_windows.dtype
        )
        np.add(
            d_hidden.reshape(self.queries.shape),
            d_windows[:, STRIDE:],
            out=d_embedded[1:],
        )
        d_embedded[:-1] += d_windows[:, :STRIDE]
        return {
            "embedding": _scatter_add(d_embedded, blocks.inputs, weights["embedding"]),
            "query": _sum_outer_products(self.own, d_queries),
            "value": d_value,
            "distance": d_distance,
            "output": d_output,
            "bias": d_bias,
        }


class Adam:
    """Adam optimiser (Kingma and Ba, ICLR 2015). Updates its own copy of the weights."""

    def __init__(self, weights: Weights, rate: float) -> None:
        self.weights = {name: value.copy() for name, value in weights.items()}
        self.rate, self.steps = rate, 0
        self._moments = {
            name: np.zeros((2, *w.shape), w.dtype) for name, w in weights.items()
        }

    def step(self, blocks: Blocks) -> None:
        """Run one optimisation step on a batch."""
        self.steps += 1
        step_size = self.rate * (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in ForwardPass(self.weights, blocks).gradients().items():
            # The epsilon keeps the moments of unused rows out of the slow subnormal float range.
            gradient = gradient.astype(np.float32) + 1e-15
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self.weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-7)
            )


def _sliding_windows(embedded: np.ndarray) -> np.ndarray:
    """Return a read-only view in which each window spans a block and the previous block."""
    shape = (len(embedded) // STRIDE - 1, WINDOW, embedded.shape[1])
    strides = (STRIDE * embedded.strides[0], *embedded.strides)
    return as_strided(embedded, shape, strides, writeable=False)


def _clipped_exp2(scores: np.ndarray) -> np.ndarray:
    """Clip and apply exp2 in place. A bounds check is much cheaper than always clipping."""
    if max(scores.max(), -scores.min()) > _SCORE_LIMIT:
        scores.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=scores)
    return np.exp2(scores, out=scores)


def _split_into_tiles(rows: np.ndarray) -> list[np.ndarray]:
    return [
        rows[start : start + _TILE_ROWS] for start in range(0, len(rows), _TILE_ROWS)
    ]


def _project(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` one tile at a time."""
    matrix = np.ascontiguousarray(matrix)
    projected = np.empty((len(rows), matrix.shape[1]), rows.dtype)
    for tile, out_tile in zip(_split_into_tiles(rows), _split_into_tiles(projected)):
        np.matmul(tile, matrix, out=out_tile)
    return projected


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute ``left.T @ right`` one tile at a time."""
    return sum(
        a.T @ b for a, b in zip(_split_into_tiles(left), _split_into_tiles(right))
    )


def _scatter_add(values: np.ndarray, rows: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Sum ``values`` by row index into a new array with the shape of ``table``."""
    flat_indices = np.arange(table.size).reshape(table.shape).take(rows, axis=0)
    sums = np.zeros(table.size, values.dtype)
    np.add.at(sums, flat_indices.ravel(), values.ravel())
    return sums.reshape(table.shape)


def _sum_first_axis(values: np.ndarray) -> np.ndarray:
    sums = np.ones(len(values), values.dtype) @ values.reshape(len(values), -1)
    return sums.reshape(values.shape[1:])


def _sum_last_axis(values: np.ndarray) -> np.ndarray:
    """Sum over the last axis using a matmul, which is several times faster for a short axis."""
    size = values.shape[-1]
    return (values.reshape(-1, size) @ np.ones(size, values.dtype)).reshape(
        *values.shape[:-1], 1
    )
