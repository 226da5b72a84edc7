"""Genre vocabulary, flag columns and audience statistics for the movie catalogue."""

import hashlib
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    sequence,
    substr,
    year,
)

from ratingspark.cluster import materialise
from ratingspark.functions.genres import GenreMatch, explode_genres, has_genre
from ratingspark.operators.ratings import PAIR_COLUMNS, project_ratings
from ratingspark.operators.skew import lookup_join

# HyperLogLog sketches with 2**14 registers count distinct users with a standard error below 1%.
SKETCH_LOG_SIZE = 14


def get_genre_names(movies: DataFrame) -> DataFrame:
    """Return the vocabulary of distinct ``genre`` names across all movies."""
    return movies.select(explode_genres()).distinct()


def filter_by_genre(
    movies: DataFrame, genre: str, match: GenreMatch = "substring"
) -> DataFrame:
    """Return the rows whose ``genres`` match the given genre."""
    return movies.filter(has_genre("genres", genre, match))


def match_movie_genres(
    movies: DataFrame, match: GenreMatch = "token", among: DataFrame | None = None
) -> DataFrame:
    """Return one ``(movie_id, genre)`` row per movie and matching genre in the vocabulary.

    For substring matching, ``among`` can supply the distinct genres to search for instead.
    """
    movie_genres = movies.select("movie_id", explode_genres())
    if match == "token":
        return movie_genres
    vocabulary = get_genre_names(movies)
    substring_matches = materialise(
        _match_genre_substrings(vocabulary, vocabulary if among is None else among)
    )
    matched = lookup_join(
        movie_genres.withColumnRenamed("genre", "name"), substring_matches, "name"
    )
    return matched.select("movie_id", "genre").distinct()


def _match_genre_substrings(
    vocabulary: DataFrame, target_genres: DataFrame
) -> DataFrame:
    """Pair each vocabulary ``name`` with every ``genre`` in ``target_genres`` that it contains.

    Substrings are generated only for the lengths found in ``target_genres`` and matched with an
    equi-join, which avoids a quadratic comparison of all names.
    """
    lengths = target_genres.agg(collect_set(length("genre"))).scalar()
    start_positions = sequence(lit(1), length("name") - col("length") + 1)
    return (
        vocabulary.select(col("genre").alias("name"), lengths.alias("lengths"))
        .select("name", explode("lengths").alias("length"))
        .filter(col("length") <= length("name"))
        .withColumn("start", explode(start_positions))
        .select("name", substr("name", "start", "length").alias("genre"))
        .distinct()
        .join(target_genres, "genre", "left_semi")
    )


def count_movies_per_genre(movies: DataFrame) -> DataFrame:
    """Count movies per genre by token match (``n_named``) and substring match (``n_flagged``)."""
    token_counts = (
        match_movie_genres(movies, "token")
        .groupBy("genre")
        .agg(count("*").alias("n_named"))
    )
    substring_groups = match_movie_genres(movies, "substring").groupBy("genre")
    return token_counts.join(
        substring_groups.agg(count("*").alias("n_flagged")), "genre"
    )


def collect_sorted_genres(movies: DataFrame) -> list[str]:
    """Collect sorted genres for naming columns. The list is no larger than the resulting schema."""
    return sorted(row.genre for row in get_genre_names(movies).collect())


def cross_join_genres(movies: DataFrame, genre_names: DataFrame) -> DataFrame:
    """Pair each movie with each ``genre`` in ``genre_names``, with a 0/1 substring match ``flag``."""
    with_genre_names = movies.withColumn(
        "names", genre_names.agg(collect_set("genre")).scalar()
    )
    flag = coalesce("genres", lit("")).contains(col("genre")).cast("int")
    return (
        with_genre_names.withColumn("genre", explode("names"))
        .drop("names")
        .withColumn("flag", flag)
    )


def get_flag_column_name(genre: str) -> str:
    """Return the name of a genre's flag column, such as ``is_sci_fi_b3fcc2ca``.

    Column names are case-insensitive, so a hash suffix stops ``Drama`` and ``drama`` colliding.
    """
    words = re.findall(r"[a-z0-9]+", genre.lower())
    return "_".join(["is", *words, hashlib.sha256(genre.encode()).hexdigest()[:8]])


def add_genre_flags(
    movies: DataFrame, genres: Sequence[str], match: GenreMatch = "substring"
) -> DataFrame:
    """Add a 0/1 column per genre. Each column's metadata holds the exact name of its genre."""
    flags = [
        has_genre("genres", genre, match)
        .cast("int")
        .alias(get_flag_column_name(genre), metadata={"genre": genre})
        for genre in genres
    ]
    return movies.select("*", *flags)


def compute_genre_rating_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the movie count, rating count, distinct user count and mean rating per genre."""
    movie_genres = materialise(match_movie_genres(movies))
    rating_stats = (
        lookup_join(
            project_ratings(ratings).filter("rating IS NOT NULL"),
            movie_genres,
            "movie_id",
        )
        .groupBy("genre")
        .agg(
            count("*").alias("n_ratings"),
            count_distinct("user_id").alias("n_users"),
            avg("rating").alias("mean_rating"),
        )
    )
    movie_counts = movie_genres.groupBy("genre").agg(count("*").alias("n_movies"))
    return movie_counts.join(rating_stats, "genre", "left").fillna(
        0, ["n_ratings", "n_users"]
    )


def estimate_audience_sizes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct user counts per genre.

    One scan aggregates the ratings into a HyperLogLog sketch per genre and year. The cumulative
    count merges these sketches, so user ids are never shuffled.
    """
    dated_ratings = ratings.select(
        *PAIR_COLUMNS, year("rated_at").alias("rating_year")
    ).dropna()
    yearly_sketches = (
        lookup_join(dated_ratings, materialise(match_movie_genres(movies)), "movie_id")
        .groupBy("genre", "rating_year")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("user_id", SKETCH_LOG_SIZE).alias("users"),
        )
    )
    cumulative_sketch = hll_union_agg("users").over(
        Window.partitionBy("genre").orderBy("rating_year")
    )
    return yearly_sketches.select(
        "genre",
        "rating_year",
        "n_rows",
        hll_sketch_estimate("users").alias("n_users"),
        hll_sketch_estimate(cumulative_sketch).alias("n_users_to_date"),
    )
