"""Row-level views of the ratings log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count

from ratingspark.cluster import materialise
from ratingspark.operators.ranking import SortOrder, get_top_n
from ratingspark.operators.skew import lookup_join

SIDES = ("user", "movie")
PAIR_COLUMNS = ["user_id", "movie_id"]


def project_ratings(ratings: DataFrame) -> DataFrame:
    """Select only the user id, movie id and rating columns."""
    return ratings.select(*PAIR_COLUMNS, "rating")


def filter_complete_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows usable for training: those with a non-null user id, movie id and rating."""
    return ratings.filter(
        "user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL"
    )


def drop_null_ids(ratings: DataFrame) -> DataFrame:
    """Drop rows with a null user id or movie id. Null ratings are kept."""
    return ratings.filter("user_id IS NOT NULL AND movie_id IS NOT NULL")


def get_distinct_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct non-null user-movie pairs."""
    return drop_null_ids(ratings).select(*PAIR_COLUMNS).distinct()


def get_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of a column."""
    return df.select(column).filter(col(column).isNotNull()).distinct()


def dedup_ratings(ratings: DataFrame) -> DataFrame:
    """Deduplicate by user and movie, keeping the highest rating, or null if there is none."""
    return (
        drop_null_ids(ratings)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.max("rating").alias("rating"))
    )


def filter_by_catalogue(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep rows whose ``movie_id`` is in ``movies``."""
    return lookup_join(df, movies.select("movie_id"), "movie_id", "left_semi")


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep rows whose ``user_id`` is in ``users``, which may contain duplicates."""
    return lookup_join(
        df, get_distinct_values(users, "user_id"), "user_id", "left_semi"
    )


def join_movie_details(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Inner-join ratings to the catalogue to add each movie's title and genres."""
    enriched = lookup_join(project_ratings(ratings), movies, "movie_id")
    return enriched.select(*PAIR_COLUMNS, "rating", "title", "genres")


def user_history(ratings: DataFrame, movies: DataFrame, users: DataFrame) -> DataFrame:
    """Return the given users' ratings of catalogued movies, with each user's count as ``n_rated``.

    Titles and genres are joined last, so that only narrow rows are shuffled.
    """
    user_ratings = materialise(
        filter_by_users(filter_by_catalogue(project_ratings(ratings), movies), users)
    )
    counts = user_ratings.groupBy("user_id").agg(count("*").alias("n_rated"))
    history = lookup_join(
        lookup_join(user_ratings, counts, "user_id"),
        movies,
        "movie_id",
        skewed_like=user_ratings,
    )
    return history.select(*PAIR_COLUMNS, "rating", "title", "genres", "n_rated")


def preview(df: DataFrame, order_by: SortOrder, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by ``order_by``, ascending with nulls last, with a ``row_no``."""
    return get_top_n(df, [asc_nulls_last(column) for column in order_by], n, "row_no")
