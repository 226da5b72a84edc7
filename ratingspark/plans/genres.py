"""Jobs that analyse the genres in the movie catalogue."""

from pyspark.sql import DataFrame, SparkSession

from ratingspark.operators import genres
from ratingspark.sources.store import Store
from ratingspark.sources.tables import Source, read_table, read_tables


def genre_vocabulary(spark: SparkSession, source: Source) -> DataFrame:
    """Count the movies in each genre, by exact match and by substring match."""
    return genres.count_movies_per_genre(read_table(spark, source, "movies"))


def genre_flags(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write ``flagged_movies`` with a 0/1 column per genre, and return the flags in long format."""
    movies = read_table(spark, source, "movies")
    flagged_movies = genres.add_genre_flags(
        movies, genres.collect_sorted_genres(movies)
    )
    Store(spark, out_dir).commit({"flagged_movies": flagged_movies})
    flags = genres.cross_join_genres(movies, genres.get_genre_names(movies))
    return flags.select("movie_id", "genre", "flag")


def genre_rating_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the movie, rating and user counts and the mean rating for each genre."""
    return genres.compute_genre_rating_profile(
        *read_tables(spark, source, "ratings", "movies")
    )


def approx_audience_sizes(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the yearly and cumulative distinct user counts for each genre."""
    return genres.estimate_audience_sizes(
        *read_tables(spark, source, "ratings", "movies")
    )
