"""Maximum inner product search with RaBitQ one-bit quantisation (Gao and Long, SIGMOD 2024).

Each vector is mean-centred, randomly rotated and reduced to its sign bits. Together with two
scalars per vector, those bits give an unbiased estimate of any inner product and an error bound.
Exact products are only computed for candidates that the bound cannot prune.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.functions.expressions import aggregate, with_columns
from salesmart.llm.batches import slice_batches
from salesmart.session import materialize

DEFAULT_K = 20
# Error bound in standard deviations. A borderline true neighbour is missed about 1 time in 160.
CONFIDENCE = 2.5
# Low-dimensional vectors are rotated into this many dimensions, as error scales with 1/sqrt(bits).
MIN_BITS = 256
INDEX_BLOCK_ROWS = 16_384
QUERY_BLOCK_ROWS = 2_048

_ENCODED_SCHEMA = (
    "vec_id bigint, vector array<double>, code binary, scale double, error double"
)
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_MAX_ELEMENTS_PER_CHUNK = 1 << 20


@dataclass(frozen=True)
class Quantiser:
    """One-bit quantiser with a centroid and a row-orthonormal rotation into code space."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def around(cls, centre: np.ndarray, seed: int) -> "Quantiser":
        """Create a quantiser for ``centre`` with a uniformly random rotation."""
        n_bits = max(MIN_BITS, 64 * math.ceil(len(centre) / 64))
        gaussian = np.random.default_rng(seed).standard_normal((n_bits, len(centre)))
        q, r = np.linalg.qr(gaussian)
        return cls(centre, (q * np.sign(np.diag(r))).T)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the packed sign bits, ``scale`` and ``error`` of each vector.

        For a rotated unit query, ``scale * (signs @ query)`` estimates its inner product with the
        centred vector, with a standard deviation of at most ``error``.
        """
        rotated = (vectors - self.centre) @ self.rotation
        n_bits = rotated.shape[1]
        squared_norms = np.square(rotated).sum(axis=1)
        scale = squared_norms / np.maximum(
            np.abs(rotated).sum(axis=1), np.finfo(float).tiny
        )
        error = np.sqrt(np.maximum(n_bits * scale**2 - squared_norms, 0) / (n_bits - 1))
        return np.packbits(rotated > 0, axis=1), scale, error

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to the rows of a dense matrix, zero-padding shorter ones."""
        lengths = vectors.value_lengths().to_numpy()
        matrix = np.zeros((len(vectors), len(self.centre)))
        matrix[np.arange(len(self.centre)) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return matrix


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_K,
    confidence: float = CONFIDENCE,
    seed: int = 0,
    index_block_rows: int = INDEX_BLOCK_ROWS,
    query_block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Scores are exact, in
    double precision. Ties are broken by the smaller id, and a query never matches its own id. Rows
    are dropped if the id is null, or the vector is null, all zeros, or contains a null or
    non-finite value. Duplicate ids keep the lexicographically greatest vector, and shorter vectors
    are zero-padded.

    Both sides are hash-partitioned into blocks, and each block pair is searched independently.
    Memory use is therefore bounded by the block sizes, however many vectors are identical.
    """
    vectors = materialize(_clean_vectors(vectors), "vectors")
    queries = materialize(_clean_vectors(queries), "queries")
    (n_vectors, vector_dim), (n_queries, query_dim) = (
        df.selectExpr("count(*)", "max(size(vector))").first()
        for df in (vectors, queries)
    )
    centre = np.zeros(max(vector_dim or 1, query_dim or 1))
    components = vectors.selectExpr("posexplode(vector)")
    for pos, total in aggregate(components, ["pos"], total="sum(col)").collect():
        centre[pos] = total / n_vectors
    quantiser = Quantiser.around(centre, seed)

    index = vectors.mapInArrow(
        partial(_quantise_batches, quantiser=quantiser), _ENCODED_SCHEMA
    )
    n_index_blocks = max(math.ceil(n_vectors / index_block_rows), 1)
    n_query_blocks = max(math.ceil(n_queries / query_block_rows), 1)

    def search_block_pair(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        return _search_block(query_block, index_block, quantiser, k, confidence)

    candidates = (
        _group_by_block_pair(
            queries, "query_block", n_query_blocks, "index_block", n_index_blocks
        )
        .cogroup(
            _group_by_block_pair(
                index, "index_block", n_index_blocks, "query_block", n_query_blocks
            )
        )
        .applyInArrow(search_block_pair, _RESULT_SCHEMA)
    )
    rank_expr = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    return candidates.selectExpr(
        "query_id", f"{rank_expr} AS rank", "vec_id", "score"
    ).where(f"rank <= {k}")


def _clean_vectors(rows: DataFrame) -> DataFrame:
    valid_df = rows.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "CAST(embedding AS array<double>) AS vector"
    ).where(
        "vec_id IS NOT NULL AND exists(vector, x -> x <> 0) "
        "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    return aggregate(valid_df, ["vec_id"], vector="max(vector)")


def _group_by_block_pair(
    rows: DataFrame,
    block_col: str,
    n_blocks: int,
    other_block_col: str,
    n_other_blocks: int,
):
    """Hash rows into blocks, replicate them per block of the other side and group by block pair."""
    return with_columns(
        rows,
        **{
            block_col: f"CAST(pmod(xxhash64(vec_id), {n_blocks}) AS int)",
            other_block_col: f"explode(sequence(0, {n_other_blocks - 1}))",
        },
    ).groupBy("query_block", "index_block")


def _quantise_batches(
    batches: Iterable[pa.RecordBatch], quantiser: Quantiser
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "vector", _MAX_ELEMENTS_PER_CHUNK):
        codes, scale, error = quantiser.encode(quantiser.matrix(batch["vector"]))
        columns = [
            *batch.columns,
            pa.array(map(bytes, codes), pa.binary()),
            scale,
            error,
        ]
        yield pa.record_batch(
            columns, names=["vec_id", "vector", "code", "scale", "error"]
        )


def _search_block(
    query_block: pa.Table,
    index_block: pa.Table,
    quantiser: Quantiser,
    k: int,
    confidence: float,
) -> pa.Table:
    """Return the top ``k`` matches in the index block for each query in the query block."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(query_block) and len(index_block):
        index_block = index_block.sort_by("vec_id")
        vec_ids = index_block["vec_id"].to_numpy()
        query_ids = query_block["vec_id"].to_numpy()
        vectors = quantiser.matrix(index_block["vector"].combine_chunks())
        queries = quantiser.matrix(query_block["vector"].combine_chunks())
        codes = np.frombuffer(
            b"".join(index_block["code"].to_pylist()), np.uint8
        ).reshape(len(vec_ids), -1)
        signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
        scale = index_block["scale"].to_numpy()
        error_bound = confidence * index_block["error"].to_numpy()
        unit_queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit_queries /= np.linalg.norm(unit_queries, axis=1, keepdims=True)
        rotated_queries = (unit_queries @ quantiser.rotation).astype(np.float32)

        chunk_size = max(_MAX_ELEMENTS_PER_CHUNK // len(vec_ids), 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(queries), chunk_size)
        ):
            upper_bounds = (rotated_queries[chunk] @ signs.T) * scale + error_bound
            upper_bounds[query_ids[chunk, None] == vec_ids] = -np.inf
            query_idx, vector_idx = _select_candidates(
                upper_bounds, unit_queries[chunk], vectors, quantiser.centre, k
            )
            scores = _exact_inner_products(
                queries[chunk], query_idx, vectors, vector_idx
            )
            order = np.lexsort((-scores, query_idx))
            top_k = order[
                np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
            ]
            results.append(
                (
                    query_ids[chunk][query_idx[top_k]],
                    vec_ids[vector_idx[top_k]],
                    scores[top_k],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _select_candidates(
    upper_bounds: np.ndarray,
    unit_queries: np.ndarray,
    vectors: np.ndarray,
    centre: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and vector indices of the pairs to rerank exactly.

    For each query, keep the top ``k`` vectors by upper bound, plus any vector whose upper bound
    reaches the lowest exact score among those ``k``.
    """
    k = min(k, len(vectors))
    query_idx = np.repeat(np.arange(len(unit_queries)), k)
    vector_idx = np.argpartition(upper_bounds, -k, axis=1)[:, -k:].ravel()
    min_score = (
        _exact_inner_products(unit_queries, query_idx, vectors, vector_idx)
        .reshape(-1, k)
        .min(axis=1)
    )
    min_upper_bound = upper_bounds[query_idx, vector_idx].reshape(-1, k).min(axis=1)
    threshold = np.minimum(min_score - unit_queries @ centre, min_upper_bound)
    return np.nonzero(
        upper_bounds >= np.maximum(threshold, np.finfo(float).min)[:, None]
    )


def _exact_inner_products(
    queries: np.ndarray,
    query_idx: np.ndarray,
    vectors: np.ndarray,
    vector_idx: np.ndarray,
) -> np.ndarray:
    """Compute each pair's inner product. A fixed summation order lets equal vectors tie exactly."""
    products = np.empty(len(query_idx))
    chunk_size = max(_MAX_ELEMENTS_PER_CHUNK // vectors.shape[1], 1)
    for chunk in (
        slice(start, start + chunk_size)
        for start in range(0, len(query_idx), chunk_size)
    ):
        products[chunk] = (queries[query_idx[chunk]] * vectors[vector_idx[chunk]]).sum(
            axis=1
        )
    return products
