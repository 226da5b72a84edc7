"""Per-user recommendations from a shared leaderboard, excluding movies the user has seen."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, isnull, lit, zeroifnull

from ratingspark.cluster import materialise
from ratingspark.functions.genres import explode_genres
from ratingspark.operators.genres import match_movie_genres
from ratingspark.operators.leaderboards import (
    build_genre_leaderboards,
    get_top_positions,
)
from ratingspark.operators.ranking import get_top_n_per_group
from ratingspark.operators.ratings import (
    PAIR_COLUMNS,
    get_distinct_pairs,
    get_distinct_values,
    filter_by_catalogue,
)
from ratingspark.operators.skew import repartition_by_user, enrich_lists, lookup_join


def recommend_from_leaderboard(
    users: DataFrame, scores: DataFrame, seen: DataFrame, n: int
) -> DataFrame:
    """Return the ``n`` highest-scoring unseen movies for each ``user_id`` in ``users``.

    ``seen`` holds distinct user-movie pairs. It is read twice, so materialise it first.
    """
    seen_counts = seen.groupBy("user_id").agg(count("*").alias("n_seen"))
    user_genres = get_distinct_values(users, "user_id").join(
        seen_counts, "user_id", "left"
    )
    user_genres = user_genres.withColumns(
        {"genre": lit(""), "n_seen": zeroifnull("n_seen")}
    )
    return _get_top_unseen_movies(
        user_genres, scores.withColumn("genre", lit("")), seen, n
    ).drop("genre")


def recommend_from_favourite_genre(
    ratings: DataFrame, movies: DataFrame, scores: DataFrame, n: int = 10
) -> DataFrame:
    """Return each user's top ``n`` unseen movies in their most-watched genre."""
    seen = materialise(get_distinct_pairs(ratings))
    histories = repartition_by_user(filter_by_catalogue(seen, movies), movies)
    with_genres = lookup_join(
        histories, materialise(match_movie_genres(movies)), "movie_id", skewed_like=seen
    )
    genre_counts = with_genres.groupBy("user_id", "genre").agg(
        count("*").alias("n_seen")
    )
    favourites = get_top_n_per_group(
        genre_counts, "user_id", [desc("n_seen"), "genre"], 1
    )
    return _get_top_unseen_movies(
        favourites, scores.select("*", explode_genres()), seen, n
    )


def _get_top_unseen_movies(
    user_genres: DataFrame, scores: DataFrame, seen: DataFrame, n: int
) -> DataFrame:
    """Return the top ``n`` unseen movies from the leaderboard for each user's ``genre``.

    A user who has seen at most ``n_seen`` of its movies only needs the first ``n + n_seen``
    positions. The cost therefore scales with the number of ratings, not with users times movies.
    """
    leaderboards = build_genre_leaderboards(
        scores.select("genre", "movie_id", "weighted_score")
    )
    user_genres = materialise(
        user_genres.select("user_id", "genre", (col("n_seen") + n).alias("depth"))
    )
    candidates = lookup_join(
        get_top_positions(user_genres, leaderboards), leaderboards, "place"
    ).select(*PAIR_COLUMNS, "place")
    exclusions = filter_by_catalogue(seen, leaderboards).select(
        *PAIR_COLUMNS, lit(None).alias("place")
    )
    unseen = (
        repartition_by_user(candidates.union(exclusions), leaderboards)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max("place").alias("place"), bool_or(isnull("place")).alias("is_seen"))
        .filter("NOT is_seen")
    )
    top_unseen = get_top_n_per_group(
        unseen.select("user_id", "place"), "user_id", ["place"], n
    )
    recommendations = enrich_lists(top_unseen, leaderboards, "place")
    return recommendations.select(
        "user_id", "rank", "genre", "movie_id", "weighted_score"
    )
