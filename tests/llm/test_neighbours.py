"""Test Hilbert curve properties and nearest-neighbour recall against brute-force search."""

from itertools import product

import numpy as np
import pytest

from ratingspark.llm import jobs, neighbours
from ratingspark.llm.corpus import read_corpus
from ratingspark.llm.hilbert import hilbert_keys
from tests.support.compare import assert_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(result, vectors, k):
    """Return recall@k, and assert that the ranking order and scores are correct.

    Row i of ``vectors`` has ID i, and every 20th vector is a query.
    """
    by_query = result.toPandas().sort_values("rank").groupby("query_id")
    hits = []
    assert list(by_query.groups) == list(range(0, len(vectors), 20))
    for query_id, rows in by_query:
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        assert list(rows["rank"]) == list(range(1, k + 1)) and rows.vec_id.is_unique
        assert rows.score.is_monotonic_decreasing
        np.testing.assert_allclose(rows.score, scores[rows.vec_id], rtol=1e-12)
        hits.append(np.isin(np.argsort(-scores)[:k], rows.vec_id))
    return np.mean(hits)


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 5), (3, 3), (7, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=n_axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_recall_on_sample_embeddings(spark, sample_folder):
    rows = read_corpus(spark, sample_folder, "embeddings").orderBy("vec_id").collect()
    vectors = np.array([row.embedding for row in rows])
    assert (
        compute_recall(jobs.embedding_neighbours(spark, sample_folder), vectors, 20)
        >= 0.9
    )


def test_small_window_reaches_target_recall_on_unnormalized_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "NUMBERS_PER_STRETCH", 24 * 700)
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(150, 24))
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    vectors = centroids[rng.integers(150, size=6000)] + rng.normal(0, 0.03, (6000, 24))
    corpus = spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    queries = corpus.where("vec_id % 20 = 0")
    result = neighbours.nearest_neighbours(corpus, queries, k=10, sample_queries=60)
    assert compute_recall(result.neighbours, vectors, 10) >= 0.9
    assert result.sample_recall >= 0.95 and result.window < 40


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (4, [-3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_vectors, start=10), (None, [9.0, 9.0])]
    corpus = spark.createDataFrame(rows, VECTORS_SCHEMA).selectExpr(
        "*", "'x' AS score", "1 AS indexed"
    )
    result = neighbours.nearest_neighbours(
        corpus, corpus.where("vec_id NOT IN (2, 3, 4)")
    )
    assert_rows(result.neighbours, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, -3.0)])


def test_duplicate_vectors_break_ties_by_smallest_id(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "NUMBERS_PER_STRETCH", 3 * 40)
    corpus = spark.createDataFrame(
        [(i, [0.1, 0.7, 0.3]) for i in range(150)], VECTORS_SCHEMA
    )
    result = neighbours.nearest_neighbours(corpus, corpus, k=2, n_curves=2).neighbours
    expected = [
        (i, vec_id) for i in range(150) for vec_id in sorted({0, 1, 2} - {i})[:2]
    ]
    assert_rows(result.select("query_id", "vec_id"), expected)


def test_empty_table(spark):
    empty_df = spark.createDataFrame([], VECTORS_SCHEMA)
    assert neighbours.nearest_neighbours(empty_df, empty_df).neighbours.count() == 0
