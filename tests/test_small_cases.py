"""Operator tests on a nine-rating dataset that is small enough to verify by hand."""

import pytest
from pyspark.sql.functions import expr

from ratingspark.operators import (
    baselines,
    cowatch,
    genres,
    indexing,
    leaderboards,
    metrics,
    overlaps,
    picks,
    profile,
)
from ratingspark.operators import ratings as log
from ratingspark.plans import recommendations
from tests.support.compare import assert_rows
from tests.support.dataset import Dataset


@pytest.fixture
def movies(spark):
    rows = [
        (10, "Alpha (2001)", "Drama|Musical"),
        (20, 'Beta "B", The (2002)', "Music"),
        (30, "Gamma (2003)", "Drama"),
        (40, "Gamma (2003)", "Comedy|"),
        (50, "Unrated (2005)", "drama"),
    ]
    return spark.createDataFrame(rows, ["movie_id", "title", "genres"]).coalesce(1)


@pytest.fixture
def ratings(spark):
    rows = [
        *[(1, 10, 4.0), (1, 10, 5.0), (1, 20, 3.0)],
        *[(2, 10, 4.5), (2, 30, 2.5), (2, 40, 1.0)],
        *[(7, 20, 3.5), (7, 30, 0.5), (7, 99, 3.0)],
    ]
    return spark.createDataFrame(rows, ["user_id", "movie_id", "rating"]).coalesce(1)


def test_weighted_score_shrinks_toward_mean_and_threshold_is_exclusive(ratings, movies):
    top_df = leaderboards.top_movies(
        leaderboards.movie_scores(ratings, movies, min_ratings=1)
    )
    assert [
        (row.rank, row.movie_id, row.weighted_score) for row in top_df.collect()
    ] == [
        (1, 10, 4.125),
        (2, 20, pytest.approx(19 / 6)),
        (3, 30, 2.0),
    ]


@pytest.mark.parametrize(
    ("match", "expected"), [("substring", [10, 20]), ("token", [20])]
)
def test_music_matches_musical_only_in_substring_mode(ratings, movies, match, expected):
    scores_df = leaderboards.movie_scores(ratings, movies, min_ratings=1)
    top_df = leaderboards.get_top_movies_for_genre(scores_df, "Music", match=match)
    assert [row.movie_id for row in top_df.collect()] == expected


def test_unknown_match_mode_raises(movies):
    with pytest.raises(ValueError, match="substring"):
        genres.filter_by_genre(movies, "Music", "fuzzy")


def test_genres_differing_only_in_case_get_separate_flag_columns(movies):
    flagged_df = genres.add_genre_flags(movies, ["Drama", "drama"])
    flags_df = flagged_df.select(
        "movie_id",
        genres.get_flag_column_name("Drama"),
        genres.get_flag_column_name("drama"),
    )
    assert_rows(flags_df, [(10, 1, 0), (20, 0, 0), (30, 1, 0), (40, 0, 0), (50, 0, 1)])


def test_yearly_leaderboards_use_cumulative_ratings_and_mean(ratings, movies):
    # Users 1, 2 and 7 rate in 2001, 2002 and 2007, giving cumulative means of 4, 10/3 and 3.
    dated_df = ratings.withColumn("rated_at", expr("make_date(2000 + user_id, 12, 31)"))
    yearly_df = leaderboards.build_yearly_leaderboards(
        dated_df, movies, n=2, min_ratings=1
    )
    assert sorted(
        yearly_df.select("as_of_year", "rank", "movie_id", "weighted_score").collect()
    ) == [
        (2001, 1, 10, pytest.approx((9 + 4) / 3)),
        (2002, 1, 10, pytest.approx((13.5 + 10 / 3) / 4)),
        (2007, 1, 10, pytest.approx((13.5 + 3) / 4)),
        (2007, 2, 20, pytest.approx((6.5 + 3) / 3)),
    ]


def test_percentile_threshold_uses_deduplicated_counts(ratings, movies):
    # Deduplication drops user 1's 4.0 rating, leaving counts of 1, 1, 2, 2, 2 and a mean of 23 / 8.
    leaderboard_df = leaderboards.build_percentile_leaderboard(ratings, movies, 0.375)
    assert sorted(leaderboard_df.collect()) == [
        (rank, movie_id, 2, mean, 1.5, pytest.approx((2 * mean + 1.5 * 23 / 8) / 3.5))
        for rank, movie_id, mean in [(1, 10, 4.75), (2, 20, 3.25), (3, 30, 1.5)]
    ]


def test_recommends_unseen_movies_from_most_watched_genre(ratings, movies):
    # User 2 has seen both dramas. For the other users, the tie-break on genre name selects Drama.
    scores_df = leaderboards.movie_scores(ratings, movies, min_ratings=1)
    recommendations_df = picks.recommend_from_favourite_genre(
        ratings, movies, scores_df
    )
    assert_rows(
        recommendations_df, [(1, 1, "Drama", 30, 2.0), (7, 1, "Drama", 10, 4.125)]
    )


def test_unseen_movies_are_scored_by_cooccurrence_with_user_history(ratings, movies):
    # Movie 10 co-occurs with 20, 30 and 40, and movie 30 with 20 and 40. Each pair shares one user.
    assert_rows(
        overlaps.recommend_by_cowatch(ratings, movies),
        [(1, 1, 30, 2), (1, 2, 40, 1), (2, 1, 20, 2), (7, 1, 10, 2), (7, 2, 40, 1)],
    )


def test_only_requested_genres_are_matched(spark, movies):
    requests_df = spark.createDataFrame(
        [("Music", 1), ("Mus", 1), ("Drama", 0)], ["genre", "top_n"]
    )
    assert_rows(
        leaderboards.requested_genres(requests_df, movies),
        [(10, "Music"), (20, "Music")],
    )


def test_baselines_fall_back_to_global_mean_for_cold_start_movie(spark):
    rows = [("train", 1, 5.0), ("train", 1, 3.0), ("train", 2, 1.0)]
    rows += [("test", 1, 5.0), ("test", 3, 2.0)]
    labelled_df = spark.createDataFrame(rows, ["split", "movie_id", "rating"])
    # The three baselines predict 3, 4 and 3.5 for movie 1, and all predict 3 for movie 3.
    assert sorted(baselines.baseline_errors(labelled_df, prior_weight=2).collect()) == [
        ("global_mean", 2, 1.5, pytest.approx(2.5**0.5)),
        ("movie_mean", 2, 1.0, 1.0),
        ("weighted_score", 2, 1.25, pytest.approx(1.625**0.5)),
    ]


def test_hit_rates_count_only_previously_unseen_movies(spark, tmp_path):
    # The model favours high IDs and recommends 12 down to 3. The leaderboard has only movies 1 and 2.
    rows_by_table = {
        "movies": [(movie_id,) for movie_id in range(1, 14)],
        "movie_vectors": [
            (movie_id, [movie_id, 0, 0, 0, 0]) for movie_id in range(1, 14)
        ],
        "user_vectors": [(1, [1, 0, 0, 0, 0])],
        "ratings": [(1, 13, 3.0), *[(2, 1, 5.0), (2, 2, 4.0)] * 31],
        "new_ratings": [(1, 1), (1, 1), (1, 2), (1, 3), (1, 13), (1, 99), (5, 3)],
    }
    hit_rates_df = recommendations.top_ten_hit_rates(
        spark, Dataset.write(tmp_path, rows_by_table).folder
    )
    assert_rows(
        hit_rates_df, [("dot", 1, 1, 0.1, 1 / 3), ("leaderboard", 1, 2, 0.2, 2 / 3)]
    )


def test_percentile_is_interpolated(ratings):
    stats = profile.compute_count_percentile(
        profile.compute_movie_stats(ratings), 0.9, threshold=1
    ).first()
    assert stats == (5, pytest.approx(2.6), 3)


def test_also_watched_multiplies_repeat_viewings_and_groups_by_title(ratings, movies):
    also_watched_df = cowatch.also_watched(
        ratings, movies, seeds=movies.filter("movie_id = 10")
    )
    assert_rows(
        also_watched_df.drop("seed_title"),
        [
            (1, "Alpha (2001)", 5, 100.0),
            (2, 'Beta "B", The (2002)', 2, 40.0),
            (3, "Gamma (2003)", 2, 40.0),
        ],
    )


def test_indices_follow_numeric_id_order(ratings):
    encoded_df = indexing.encode_ids(
        ratings.filter("user_id = 7"), indexing.build_id_indices(ratings)
    )
    assert_rows(encoded_df, [(2, 1, 3.5), (2, 2, 0.5), (2, 4, 3.0)])


def test_history_excludes_movies_missing_from_catalogue(ratings, movies):
    history_df = log.user_history(ratings, movies, users=ratings.filter("user_id = 7"))
    assert_rows(history_df.select("movie_id", "n_rated"), [(20, 2), (30, 2)])


def test_summary_per_user(ratings):
    summary = (
        profile.summarise_ratings(ratings, by=["user_id"]).filter("user_id = 1").first()
    )
    assert summary == (1, 3, 3, 1, 2, 4.0, 5.0)


@pytest.mark.parametrize(
    ("rounded", "mae", "mse"), [(True, 3 / 3, 5 / 3), (False, 2.75 / 3, 3.5625 / 3)]
)
def test_error_metrics_round_half_to_even_and_skip_null_predictions(
    spark, rounded, mae, mse
):
    rows = [(3.0, 2.5), (4.0, 3.5), (5.0, 6.75), (1.0, None)]
    scored_df = spark.createDataFrame(rows, ["rating", "prediction"])
    expected = (3, 1, mae, mse, mse**0.5, 1 - mse / (2 / 3), 1 / 3)
    assert tuple(
        metrics.compute_error_metrics(scored_df, rounded=rounded).first()
    ) == pytest.approx(expected)


def test_r2_is_null_for_constant_ratings(spark):
    scored_df = spark.createDataFrame([(0.1, 1.0)] * 7, ["rating", "prediction"])
    assert metrics.compute_error_metrics(scored_df).first().r2 is None


def test_masked_rmse_ignores_unrated_cells(spark):
    scored_df = spark.createDataFrame(
        [(0.0, 9.0), (2.0, 1.75)], ["rating", "prediction"]
    )
    assert metrics.compute_masked_rmse(scored_df).first() == (1, 0.25)
