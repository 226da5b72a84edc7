"""Change detection and upserts for merging incoming batches into existing tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, struct, when

from ratingspark.operators.ratings import PAIR_COLUMNS


def detect_rating_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming rows that are new (``inserted``) or have a higher rating (``updated``).

    Both inputs must have one row per user-movie pair. Any rating is considered higher than null.
    """
    previous = existing.select(*PAIR_COLUMNS, struct("rating").alias("before"))
    is_higher = coalesce(col("rating") > col("before.rating"), isnotnull("rating"))
    change_type = when(isnull("before"), "inserted").when(is_higher, "updated")
    classified = incoming.join(previous, PAIR_COLUMNS, "left").select(
        *PAIR_COLUMNS, "rating", change_type.alias("outcome")
    )
    return classified.filter("outcome IS NOT NULL")


def get_latest_catalogue_records(records: DataFrame) -> DataFrame:
    """Return the latest record per movie, by ``delivered_at``, ``file_id``, then ``record_no``."""
    latest = F.max(struct("delivered_at", "file_id", "record_no", "title", "genres"))
    return (
        records.filter("movie_id IS NOT NULL")
        .groupBy("movie_id")
        .agg(latest.alias("latest"))
        .select("movie_id", "latest.title", "latest.genres")
    )


def merge_catalogue(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into the catalogue and label each movie with its ``outcome``.

    An update overwrites both title and genres, even with null. Movies are never deleted.
    """
    attributes = struct("title", "genres")
    joined = existing.select("movie_id", attributes.alias("old")).join(
        changes.select("movie_id", attributes.alias("new")), "movie_id", "full"
    )
    change_type = (
        when(isnull("old"), "inserted")
        .when(col("new") != col("old"), "updated")
        .otherwise("unchanged")
    )
    merged = joined.withColumn("final", coalesce("new", "old"))
    return merged.select(
        "movie_id", "final.title", "final.genres", change_type.alias("outcome")
    )
