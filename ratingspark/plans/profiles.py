"""Jobs that profile the ratings log."""

from pyspark.sql import DataFrame, SparkSession

from ratingspark.operators import profile, tags
from ratingspark.operators import ratings as log
from ratingspark.operators.leaderboards import MIN_RATINGS
from ratingspark.sources.tables import Source, read_table, read_tables


def ratings_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the five earliest ratings in a deterministic order."""
    ratings = read_table(spark, source, "ratings")
    return log.preview(ratings, ["rated_at", "user_id", "movie_id", "rating"])


def ratings_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the row, user and movie counts, and the mean and maximum rating."""
    return profile.summarise_ratings(read_table(spark, source, "ratings"))


def rating_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count the occurrences of each rating value, including values outside the rating scale."""
    return profile.compute_rating_distribution(read_table(spark, source, "ratings"))


def dedup_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the ratings, keeping the highest for each user-movie pair."""
    return log.dedup_ratings(read_table(spark, source, "ratings"))


def movie_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rating count and mean per movie, including movies not in the catalogue."""
    return profile.compute_movie_stats(read_table(spark, source, "ratings"))


def rating_count_percentile(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the exact 70th percentile of ratings per movie with the leaderboard threshold."""
    stats = profile.compute_movie_stats(read_table(spark, source, "ratings"))
    summary = profile.compute_count_percentile(stats, 0.7, MIN_RATINGS)
    return summary.toDF("n_movies", "p70", f"n_over_{MIN_RATINGS}")


def approx_count_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate percentiles of rating counts per user and per movie, to help choose thresholds."""
    return profile.estimate_count_percentiles(
        read_table(spark, source, "ratings"), [50, 70, 90, 99]
    )


def rated_movies(spark: SparkSession, source: Source) -> DataFrame:
    """Join the title and genres onto every rating of a catalogued movie."""
    return log.join_movie_details(*read_tables(spark, source, "ratings", "movies"))


def user_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each requested user's rating history and its size."""
    return log.user_history(
        *read_tables(spark, source, "ratings", "movies", "requests")
    )


def movie_top_tags(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten tags for each catalogued movie, ranked by user count."""
    return tags.get_top_tags(*read_tables(spark, source, "movie_tags", "movies"))
