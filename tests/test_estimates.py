"""Tests that the approximate jobs stay within their documented error bounds."""

import numpy as np
import pytest

from ratingspark.models import recommend
from ratingspark.models.storage import load_imported_model
from ratingspark.operators import overlaps, retrieval
from ratingspark.plans import cowatch, genres, profiles, recommendations
from ratingspark.sources.tables import read_tables
from tests.support import brute_force
from tests.support.dataset import Dataset

TABLES = ["awkward", "sf0.01"]

EXACT_SHARES_SQL = """
    WITH watched AS (
        SELECT *, count(*) OVER (PARTITION BY movie_id) AS n_audience
        FROM (SELECT DISTINCT user_id, movie_id FROM ratings JOIN movies USING (movie_id))
        WHERE user_id IS NOT NULL
    )
    SELECT seed.movie_id AS seed_movie_id, seed.n_audience, other.movie_id,
           100 * count(*) / seed.n_audience AS share,
           row_number() OVER (PARTITION BY seed.movie_id ORDER BY share DESC) AS rank
    FROM watched AS seed JOIN watched AS other USING (user_id)
    WHERE seed.n_audience > 30 AND seed.movie_id <> other.movie_id
    GROUP BY 1, 2, 3
"""


def assert_shares_are_close(estimates, dataset):
    exact = dataset.frame(EXACT_SHARES_SQL)
    seed_keys = ["seed_movie_id", "n_audience"]
    estimates = estimates.toPandas().sort_values(
        ["perc_who_watched", "movie_id"], ascending=[False, True]
    )
    assert (estimates.groupby(seed_keys).cumcount() + 1 == estimates["rank"]).all()
    assert not estimates.duplicated([*seed_keys, "movie_id"]).any()
    joined = estimates.merge(exact.drop(columns="rank"), on=[*seed_keys, "movie_id"])
    joined = joined.merge(exact, on=[*seed_keys, "rank"], suffixes=("", "_at_rank"))
    assert len(estimates) == len(joined) == (exact["rank"] <= 10).sum()
    errors = np.maximum(
        abs(joined.perc_who_watched - joined.share), joined.share_at_rank - joined.share
    )
    assert (errors <= 2).all()


def count_hits_per_user(recs, dataset):
    """Validate the recommendations and count how many are in each user's exact top 10."""
    users, movies = (
        brute_force.get_saved_vectors(dataset, side, "dot")
        for side in ("user", "movie")
    )
    recs = recs.toPandas().sort_values(
        ["prediction", "movie_id"], ascending=[False, True]
    )
    movie_ids = dataset.frame(
        "FROM movies JOIN movie_vectors USING (movie_id)"
    ).movie_id
    assert recs.movie_id.isin(movie_ids).all()
    assert recs.groupby("user_id").movie_id.nunique().to_dict() == dict.fromkeys(
        users, 10
    )
    assert (recs.groupby("user_id").cumcount() + 1 == recs["rank"]).all()
    np.testing.assert_allclose(
        recs.prediction, brute_force.predict(recs, users, movies)
    )
    matrix = brute_force.stack_vectors(movies, movie_ids)
    cutoffs = {
        user: np.partition(matrix @ vector, -10)[-10] for user, vector in users.items()
    }
    return (
        (recs.prediction >= recs.user_id.map(cutoffs) - 1e-12)
        .groupby(recs.user_id)
        .sum()
    )


def test_audience_sizes(spark, dataset):
    exact = dataset.frame("""
        WITH names AS (
            SELECT DISTINCT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies
        ), visits AS (
            SELECT genre, year(rated_at) AS rating_year, user_id, count(*) AS n,
                   rating_year = min(rating_year) OVER (PARTITION BY genre, user_id) AS is_first
            FROM ratings JOIN names USING (movie_id)
            WHERE genre <> '' AND user_id IS NOT NULL AND rated_at IS NOT NULL
            GROUP BY 1, 2, 3
        )
        SELECT genre, rating_year, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS exact,
               (sum(count_if(is_first)) OVER (PARTITION BY genre ORDER BY rating_year))::BIGINT
                   AS exact_to_date
        FROM visits GROUP BY 1, 2
    """)
    estimates = genres.approx_audience_sizes(spark, dataset.folder).toPandas()
    joined = estimates.merge(exact, on=["genre", "rating_year", "n_rows"])
    assert len(joined) == len(estimates) == len(exact)
    np.testing.assert_allclose(joined.n_users, joined.exact, rtol=0.05, atol=2)
    np.testing.assert_allclose(
        joined.n_users_to_date, joined.exact_to_date, rtol=0.05, atol=2
    )


def test_count_percentiles(spark, dataset):
    estimates = (
        profiles.approx_count_percentiles(spark, dataset.folder)
        .orderBy("pct")
        .collect()
    )
    for side in ("user", "movie"):
        counts = dataset.frame(
            f"SELECT count(rating) AS n FROM ratings WHERE {side}_id NOTNULL GROUP BY {side}_id"
        ).n
        rows = [row for row in estimates if row.side == side]
        assert [row.pct for row in rows] == ([50, 70, 90, 99] if len(counts) else [])
        for row in rows:
            target_rank = row.pct * len(counts) / 100
            tolerance = 1 + 0.001 * len(counts)
            assert row.n_ids == len(counts) and row.n_ratings in set(counts)
            assert (counts < row.n_ratings).sum() + 1 <= target_rank + tolerance
            assert (counts <= row.n_ratings).sum() >= target_rank - tolerance


def test_cowatch_shares(spark, dataset):
    assert_shares_are_close(cowatch.approx_also_watched(spark, dataset.folder), dataset)


def test_cowatch_shares_when_audience_exceeds_sample_size(spark, tmp_path):
    draws = np.random.default_rng(1).random((3 * overlaps.compute_sample_size(2), 14))
    ratings = [
        (*pair, None, None) for pair in np.argwhere(draws < np.linspace(0.1, 0.9, 14))
    ]
    dataset = Dataset.write(
        tmp_path, {"ratings": ratings, "movies": [(i,) for i in range(14)]}
    )
    assert_shares_are_close(cowatch.approx_also_watched(spark, dataset.folder), dataset)


def test_falls_back_to_exact_counts_when_sample_misses_rare_pairs(spark, tmp_path):
    ratings = [(user, 0) for user in range(2000)] + [
        (user, user) for user in range(1, 6)
    ]
    dataset = Dataset.write(
        tmp_path, {"ratings": ratings, "movies": [(i,) for i in range(6)]}
    )
    ratings_df, movies_df = read_tables(spark, dataset.folder, "ratings", "movies")
    estimates = overlaps.estimate_also_watched(
        ratings_df, movies_df, min_audience=30, max_error=45
    )
    assert sorted(estimates.collect()) == [
        (0, movie, 2000, movie, 0.05) for movie in range(1, 6)
    ]


def test_approx_recommendations_meet_recall_targets(spark, dataset):
    hits = count_hits_per_user(
        recommendations.approx_recommend_all_users(spark, dataset.folder), dataset
    )
    assert hits.sum() >= 9.5 * len(hits)
    assert (hits >= 5).sum() >= 0.98 * len(hits)


@pytest.mark.parametrize("block_numbers", [1200, 10**6])
def test_full_recall_with_diverse_user_vectors(
    spark, tmp_path, monkeypatch, block_numbers
):
    monkeypatch.setattr(retrieval, "MAX_BLOCK_NUMBERS", block_numbers)
    monkeypatch.setattr(retrieval, "MOVIES_PER_STRIPE", 7)
    rows = list(enumerate(np.random.default_rng(2).normal(size=(3400, 5)).tolist()))
    movies = [(key,) for key, _ in rows[:400]]
    dataset = Dataset.write(
        tmp_path,
        {"movies": movies, "movie_vectors": rows[:400], "user_vectors": rows[400:]},
    )
    model = load_imported_model(spark, dataset.folder, "dot")
    assert (count_hits_per_user(recommend.approx_recommend(model), dataset) == 10).all()
