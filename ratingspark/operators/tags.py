"""Aggregations over users' free-text movie tags."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc, lower, trim

from ratingspark.operators.ranking import get_top_n_per_group
from ratingspark.operators.ratings import filter_by_catalogue, drop_null_ids


def get_top_tags(tags: DataFrame, movies: DataFrame, n: int = 10) -> DataFrame:
    """Return each catalogued movie's top ``n`` trimmed, lowercased tags by distinct user count."""
    counts = (
        drop_null_ids(tags)
        .withColumn("tag", lower(trim("tag")))
        .filter(col("tag") != "")
        .groupBy("movie_id", "tag")
        .agg(count_distinct("user_id").alias("n_users"))
    )
    top_tags = get_top_n_per_group(counts, "movie_id", [desc("n_users"), "tag"], n)
    return filter_by_catalogue(top_tags, movies).select(
        "movie_id", "rank", "tag", "n_users"
    )
