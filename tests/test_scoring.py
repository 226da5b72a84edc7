"""Predictions and recommendations from the saved MLP match a reference forward pass."""

import numpy as np
import pandas as pd
import pytest

from ratingspark.operators import retrieval
from ratingspark.plans import recommendations, scoring
from tests.support import brute_force
from tests.support.compare import assert_same_table
from tests.support.dataset import read_reference_sql

TABLES = ["awkward", "sf0.001"]


def saved(dataset, model_type):
    users, movies = (
        brute_force.get_saved_vectors(dataset, entity, model_type)
        for entity in ("user", "movie")
    )
    layers = brute_force.get_saved_layers(dataset) if model_type == "mlp" else ()
    return users, movies, [tuple(map(np.array, layer)) for layer in layers]


def assert_lists(actual, expected):
    table = actual.toArrow()
    rows = [dict(zip(table.column_names, row, strict=True)) for row in expected]
    assert_same_table(table, table.from_pylist(rows, table.schema))


def rerank_by_brute_force(dataset):
    dot_users, dot_movies, _ = saved(dataset, "dot")
    users, movies, layers = saved(dataset, "mlp")
    movie_ids = np.sort(
        dataset.frame("FROM movies JOIN movie_vectors USING (movie_id)").movie_id
    )
    watched_by_user = dict(
        dataset.rows("SELECT user_id, list(movie_id) FROM ratings GROUP BY user_id")
    )
    dot_matrix, mlp_matrix = (
        brute_force.stack_vectors(vectors, movie_ids)
        for vectors in (dot_movies, movies)
    )
    for user, vector in dot_users.items():
        dot_scores = dot_matrix @ vector
        order = np.argsort(-dot_scores, kind="stable")
        watched = [
            movie for movie in watched_by_user.get(user, []) if movie is not None
        ]
        candidates = np.sort(order[~np.isin(movie_ids[order], watched)][:100])
        scores = brute_force.run_forward_pass(
            layers, np.array(users[user]), mlp_matrix[candidates]
        )
        for rank, i in enumerate(np.argsort(-scores, kind="stable")[:10], start=1):
            yield user, rank, movie_ids[candidates[i]], dot_scores[
                candidates[i]
            ], scores[i]


def test_mlp_predicts_every_user_movie_pair(spark, dataset):
    pairs = dataset.frame(
        "SELECT DISTINCT user_id, movie_id FROM ratings WHERE user_id NOTNULL AND movie_id NOTNULL"
    )
    pairs["prediction"] = brute_force.predict(pairs, *saved(dataset, "mlp"))
    expected = dataset.query(
        "SELECT *, CAST(round_even(prediction, 0) AS BIGINT) AS rounded_prediction FROM pairs",
        pairs=pairs,
    )
    assert_same_table(scoring.predict_mlp(spark, dataset.folder), expected)


def test_saved_model_metrics_match_reference(spark, dataset):
    test = brute_force.get_labelled_ratings(dataset).query("split == 'test'")
    expected = []
    for model_type in ("dot", "mlp"):
        predictions = np.rint(brute_force.predict(test, *saved(dataset, model_type)))
        errors, ratings = (predictions - test.rating).dropna(), test.rating[
            ~np.isnan(predictions)
        ]
        mse = (errors**2).mean()
        metrics = [errors.abs().mean(), mse, mse**0.5, 1 - mse / ratings.var(ddof=0)]
        metrics = [
            None if pd.isna(value) else value
            for value in (*metrics, (errors == 0).mean())
        ]
        expected.append((model_type, len(errors), len(test) - len(errors), *metrics))
    assert_lists(scoring.saved_model_metrics(spark, dataset.folder), expected)


def test_mlp_recommends_top_movies_for_each_requested_user(spark, dataset):
    users, movies, layers = saved(dataset, "mlp")
    candidates = dataset.rows(
        "FROM movies SEMI JOIN movie_vectors USING (movie_id) ORDER BY 1"
    )
    matrix = brute_force.stack_vectors(movies, [row[0] for row in candidates])
    expected = []
    for user in users.keys() & {
        user for (user,) in dataset.rows("SELECT user_id FROM requests")
    }:
        scores = brute_force.run_forward_pass(layers, np.array(users[user]), matrix)
        top_n = enumerate(np.argsort(-scores, kind="stable")[:10], start=1)
        expected += [(user, rank, *candidates[i], scores[i]) for rank, i in top_n]
    assert_lists(recommendations.recommend_mlp(spark, dataset.folder), expected)


def test_mlp_reranks_dot_model_candidates(spark, dataset):
    recs = recommendations.retrieve_and_rerank(spark, dataset.folder)
    assert_lists(recs, rerank_by_brute_force(dataset))


class TestCatalogueTooLargeToBroadcast:
    @pytest.fixture(autouse=True)
    def tiny_blocks(self, monkeypatch):
        monkeypatch.setattr(retrieval, "MAX_BLOCK_NUMBERS", 100)

    @pytest.mark.parametrize(
        "job", [recommendations.recommend_all_users, recommendations.similar_movies]
    )
    def test_recommendations_match_reference_sql(self, spark, awkward, job):
        assert_same_table(
            job(spark, awkward.folder), awkward.query(read_reference_sql(job))
        )

    def test_reranking_matches_brute_force(self, spark, awkward):
        recs = recommendations.retrieve_and_rerank(spark, awkward.folder)
        assert_lists(recs, rerank_by_brute_force(awkward))
