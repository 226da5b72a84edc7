"""Co-watch jobs, which find movies watched by the same users."""

from pyspark.sql import DataFrame, SparkSession

from ratingspark.cluster import materialise
from ratingspark.operators import cowatch, overlaps
from ratingspark.operators.leaderboards import MIN_RATINGS
from ratingspark.sources.store import Store
from ratingspark.sources.tables import Source, read_tables


def also_watched(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten co-watched titles for each requested title."""
    return cowatch.also_watched(
        *read_tables(spark, source, "ratings", "movies", "requests")
    )


def also_watched_all_titles(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Precompute and publish every title's also-watched list to serve requests by lookup."""
    cowatched_titles = cowatch.also_watched(
        *read_tables(spark, source, "ratings", "movies")
    )
    return Store(spark, out_dir).publish("also_watched", cowatched_titles)


def approx_also_watched(
    spark: SparkSession,
    source: Source,
    min_ratings: float = MIN_RATINGS,
    max_error: float = overlaps.MAX_ERROR,
) -> DataFrame:
    """Sample viewers to estimate the top ten co-watched movies per movie with enough ratings."""
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    return overlaps.estimate_also_watched(
        ratings, movies, min_ratings, max_error=max_error
    )


def title_audiences(spark: SparkSession, source: Source) -> DataFrame:
    """Return the users who watched each requested title, with their watch counts."""
    return cowatch.title_audiences(
        *read_tables(spark, source, "ratings", "movies", "requests")
    )


def audience_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Return all ratings by viewers of the most watched title."""
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    seed_title = materialise(cowatch.get_most_watched_title(ratings, movies))
    return cowatch.get_audience_ratings(ratings, movies, seed_title)


def cowatch_recommendations(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend the unseen movies most often co-watched with those in each user's history."""
    return overlaps.recommend_by_cowatch(
        *read_tables(spark, source, "ratings", "movies")
    )
