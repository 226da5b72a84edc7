"""Jobs that rank movies by weighted score.

A job given precomputed ``scores`` from ``movie_scores`` does not read the ratings. It ignores
``min_ratings``, so the threshold used to compute those scores applies.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratingspark.cluster import run_concurrently
from ratingspark.operators import genres, leaderboards
from ratingspark.operators.leaderboards import MIN_RATINGS
from ratingspark.sources.store import Store
from ratingspark.sources.tables import Source, read_tables


def movie_scores(
    spark: SparkSession,
    source: Source,
    min_ratings: float = MIN_RATINGS,
    with_flags: bool = False,
) -> DataFrame:
    """Score every catalogued movie that has enough ratings, optionally adding genre flags."""
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    scores = leaderboards.movie_scores(ratings, movies, min_ratings)
    return (
        genres.add_genre_flags(scores, genres.collect_sorted_genres(movies))
        if with_flags
        else scores
    )


def top_movies(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    min_ratings: float = MIN_RATINGS,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Write the weighted scores of all qualifying movies, and return the top ten."""
    if scores is None:
        scores = movie_scores(spark, source, min_ratings)
    return leaderboards.top_movies(
        Store(spark, out_dir).publish("movie_scores", scores)
    )


def top_movies_by_genre(
    spark: SparkSession,
    source: Source,
    min_ratings: float = MIN_RATINGS,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Return the requested number of top movies for each distinct genre request."""
    requests, movies = read_tables(spark, source, "requests", "movies")
    scores, genre_matches = run_concurrently(
        spark,
        lambda: movie_scores(spark, source, min_ratings) if scores is None else scores,
        partial(leaderboards.requested_genres, requests, movies),
    )
    return leaderboards.answer_genre_requests(requests, scores, genre_matches)


def all_genre_leaderboards(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    min_ratings: float = MIN_RATINGS,
) -> DataFrame:
    """Publish the top ten movies in every genre, matching genre names exactly."""
    rankings = leaderboards.genre_leaderboards(movie_scores(spark, source, min_ratings))
    return Store(spark, out_dir).publish("genre_leaderboards", rankings)


def percentile_leaderboard(spark: SparkSession, source: Source) -> DataFrame:
    """Rank movies on one rating per user, with the 70th percentile of counts as the threshold."""
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    return leaderboards.build_percentile_leaderboard(ratings, movies, 0.7)


def leaderboard_by_year(
    spark: SparkSession, source: Source, min_ratings: float = MIN_RATINGS
) -> DataFrame:
    """Compute the top ten movies as of the end of each year."""
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    return leaderboards.build_yearly_leaderboards(
        ratings, movies, min_ratings=min_ratings
    )
