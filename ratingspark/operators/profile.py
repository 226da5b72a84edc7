"""Counts, means and percentiles that describe the ratings log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    percentile,
    percentile_approx,
)

from ratingspark.cluster import checkpoint
from ratingspark.functions.scores import percentage
from ratingspark.operators.ratings import SIDES

# The rank error of an approximate percentile is at most 1/10,000 of the number of ids.
PERCENTILE_ACCURACY = 10_000


def count_by_rating(ratings: DataFrame) -> DataFrame:
    """Count the non-null user ids and non-null movie ids for each rating value."""
    return (
        ratings.filter("rating IS NOT NULL")
        .groupBy("rating")
        .agg(
            count("user_id").alias("n_user_ids"), count("movie_id").alias("n_movie_ids")
        )
    )


def compute_rating_distribution(ratings: DataFrame) -> DataFrame:
    """Return ``count_by_rating`` plus each value's percentage of all ratings with a user id."""
    counts = checkpoint(count_by_rating(ratings))
    total = counts.agg(F.sum("n_user_ids")).scalar()
    return counts.withColumn("perc_total", percentage(col("n_user_ids"), total))


def summarise_ratings(ratings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row and rating counts, exact distinct users and movies, and mean and max rating.

    Returns one row for the whole table, or one for each group of ``by``, such as a split.
    """
    return ratings.groupBy(*by).agg(
        count("*").alias("n_rows"),
        count("rating").alias("n_ratings"),
        count_distinct("user_id").alias("n_users"),
        count_distinct("movie_id").alias("n_movies"),
        avg("rating").alias("mean_rating"),
        F.max("rating").alias("max_rating"),
    )


def compute_movie_stats(ratings: DataFrame) -> DataFrame:
    """Compute the count and mean of each movie's non-null ratings."""
    return (
        ratings.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(count("rating").alias("n_ratings"), avg("rating").alias("mean_rating"))
    )


def compute_count_percentile(
    stats: DataFrame, fraction: float, threshold: int
) -> DataFrame:
    """Aggregate rating counts to ``n_movies``, an interpolated ``percentile`` and ``n_above``.

    Spark keeps one counter per distinct count, and N ratings allow at most sqrt(2N) of those.
    """
    return stats.agg(
        count("*").alias("n_movies"),
        percentile("n_ratings", fraction).alias("percentile"),
        count_if(col("n_ratings") > threshold).alias("n_above"),
    )


def estimate_count_percentiles(
    ratings: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Compute approximate percentiles of the number of ratings per user and per movie."""
    fractions = [percent / 100 for percent in percents]
    user_stats, movie_stats = (
        ratings.filter(isnotnull(f"{side}_id"))
        .groupBy(f"{side}_id")
        .agg(count("rating").alias("n_ratings"))
        .agg(
            lit(side).alias("side"),
            count("*").alias("n_ids"),
            percentile_approx("n_ratings", fractions, PERCENTILE_ACCURACY).alias(
                "values"
            ),
        )
        for side in SIDES
    )
    percentile_map = map_from_arrays(lit(list(percents)), "values")
    exploded = user_stats.union(movie_stats).select(
        "*", explode(percentile_map).alias("pct", "n_ratings")
    )
    return exploded.select("side", "pct", "n_ids", "n_ratings")
