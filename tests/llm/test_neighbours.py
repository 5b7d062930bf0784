import math

import numpy as np
import pytest

from salesmart.llm.cross_checks import EXACT_NEIGHBOURS
from salesmart.llm.neighbours import CONFIDENCE, Quantiser, nearest_neighbours
from salesmart.llm.queries import embedding_neighbours
from tests.comparing import connect_duckdb
from tests.llm.corpora import make_df

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, vector string, score string"


def test_recall_on_sample_embeddings(spark, samples):
    data_dir = str(samples / "sf0.1")
    exact = {
        (q, v): score
        for q, v, score in connect_duckdb(data_dir).sql(EXACT_NEIGHBOURS).fetchall()
    }
    actual = {
        (r.query_id, r.vec_id): r.score
        for r in embedding_neighbours(spark, data_dir).collect()
    }
    common_pairs = exact.keys() & actual.keys()
    assert len(actual) == len(exact) and len(common_pairs) >= 0.99 * len(exact)
    assert all(
        actual[pair] == pytest.approx(exact[pair], rel=1e-12) for pair in common_pairs
    )


def test_recall_across_blocks_of_unnormalised_uncentred_vectors(spark):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(0.5, 1, (900, 24)) * rng.lognormal(0, 1, (900, 1))).astype(
        "f4"
    )
    vectors = make_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    rows = nearest_neighbours(
        vectors,
        vectors.where("vec_id < 50"),
        k=10,
        index_block_rows=200,
        query_block_rows=20,
    ).collect()
    scores = matrix[:50].astype(float) @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    exact_top_k = np.argsort(-scores, axis=1)[:, :10]
    assert (
        sum(row.vec_id in exact_top_k[row.query_id] for row in rows)
        >= 0.98 * exact_top_k.size
    )


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(1)
    vectors = rng.normal(1, 2, (500, 64))
    queries = rng.normal(size=(100, 64))
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    quantiser = Quantiser.around(vectors.mean(axis=0), seed=3)
    codes, scale, error = quantiser.encode(vectors)
    estimates = (
        (queries @ quantiser.rotation)
        @ (np.unpackbits(codes, axis=1) * 2.0 - 1).T
        * scale
    )
    z_scores = (estimates - queries @ (vectors - quantiser.centre).T) / error
    assert abs(z_scores.mean()) < 0.02 and (abs(z_scores) > CONFIDENCE).mean() < 0.0125
    assert z_scores.std() > 0.7


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    rows = [
        (0, [1, 2]),
        (5, [2, 2]),
        (3, [2, 2]),
        (3, [2, 2]),
        (4, [-1]),
        (None, [9, 9]),
    ]
    vectors = make_df(spark, VECTORS_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    result = nearest_neighbours(vectors, vectors.where("vec_id = 0 OR vec_id >= 10"))
    assert sorted(map(tuple, result.collect())) == [
        (0, 1, 3, 6),
        (0, 2, 5, 6),
        (0, 3, 4, -1),
    ]


def test_handles_identical_vectors_and_empty_inputs(spark):
    vectors = make_df(
        spark, VECTORS_SCHEMA, [(n, [0.1, 0.7, -0.3]) for n in range(300)]
    )
    result = nearest_neighbours(
        vectors, vectors.where("vec_id = 2"), k=4, index_block_rows=100
    )
    assert [row.vec_id for row in result.orderBy("rank").collect()] == [0, 1, 3, 4]
    assert nearest_neighbours(vectors.limit(0), vectors).count() == 0
    assert nearest_neighbours(vectors, vectors.limit(0)).count() == 0
