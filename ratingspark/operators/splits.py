"""Deterministic train, validation and test splits, and the rating matrices built from them."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    lit,
    md5,
    pmod,
    when,
    xxhash64,
)

from ratingspark.cluster import is_large, materialise
from ratingspark.operators.ranking import number_rows
from ratingspark.operators.ratings import (
    PAIR_COLUMNS,
    filter_complete_ratings,
    dedup_ratings,
    project_ratings,
)
from ratingspark.operators.skew import (
    count_copies,
    lookup_join,
    repeat_rows,
    repartition_by_size,
)

HOLDOUT_FRACTION = 0.2
TEST_SEED = 42
VALIDATION_SEED = 43
# An exact-size split hashes the rows into this many buckets, and sorts at most two of them.
N_SPLIT_BUCKETS = 4096


def is_held_out(fraction: float, seed: int) -> Column:
    """Return a predicate that is true for about ``fraction`` of all user-movie pairs.

    It uses the MD5 of ``<seed>:<user_id>:<movie_id>``, so other tools can reproduce it, new rows
    never reassign existing ones, and a pair that was rated twice cannot leak across splits.
    """
    if not 0 <= fraction < 1:
        raise ValueError(f"fraction must be at least 0 and below 1, not {fraction}")
    hash_inputs = [lit(str(seed)), *(col(key).cast("string") for key in PAIR_COLUMNS)]
    return md5(concat_ws(":", *hash_inputs)) < f"{int(fraction * 2**32):08x}"


def train_test_split(
    ratings: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = TEST_SEED
) -> DataFrame:
    """Add ``split``: ``test`` for about ``fraction`` of the pairs, else ``train``."""
    split = when(is_held_out(fraction, seed), "test").otherwise("train")
    return ratings.withColumn("split", split)


def validation_split(
    labelled: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = VALIDATION_SEED
) -> DataFrame:
    """Relabel about ``fraction`` of the train pairs as ``validation``."""
    is_validation = (col("split") == "train") & is_held_out(fraction, seed)
    return labelled.withColumn(
        "split", when(is_validation, "validation").otherwise(col("split"))
    )


def holdout_split(ratings: DataFrame) -> DataFrame:
    """Split the complete ratings into about 64% ``train``, 16% ``validation`` and 20% ``test``."""
    return validation_split(
        train_test_split(project_ratings(filter_complete_ratings(ratings)))
    )


def filter_by_split(labelled: DataFrame, split: str) -> DataFrame:
    """Return the rows of one split, without the ``split`` column."""
    return labelled.filter(col("split") == split).drop("split")


def exact_size_split(
    ratings: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = TEST_SEED
) -> DataFrame:
    """Assign the complete ratings pseudo-randomly to three splits of exact sizes.

    ``fraction`` of the rows, rounded up, is ``test``, and the same fraction of the rest is
    ``validation``. Rows are bucketed by a hash of their content, so the result does not depend on
    their physical layout. Duplicates are numbered and hashed separately, so even a row that makes
    up much of the log is split proportionally. Buckets are then assigned to splits in order, and
    only those that contain a split boundary need to be sorted.
    """
    columns = ratings.columns
    copies = repeat_rows(
        count_copies(filter_complete_ratings(ratings), "count"), "count"
    )
    row_hash = xxhash64(lit(seed), *columns, "copy_no")
    bucketed = materialise(copies.drop("count")).withColumn(
        "pile", pmod(row_hash, N_SPLIT_BUCKETS)
    )
    sizes = bucketed.groupBy("pile").count().toArrow().sort_by("pile").to_pydict()

    n_rows = sum(sizes["count"])
    exact_fraction = Fraction(str(fraction))
    n_test = math.ceil(n_rows * exact_fraction)
    n_held_out = n_test + math.ceil((n_rows - n_test) * exact_fraction)
    boundaries = [
        _find_bucket_offset(offset, sizes["pile"], sizes["count"])
        for offset in (n_test, n_held_out)
    ]
    boundary_buckets = {bucket for bucket, _ in boundaries}
    indexed = bucketed.filter(~col("pile").isin(boundary_buckets)).withColumn(
        "place", lit(0)
    )
    if is_large(indexed):
        # Limit partition size, since a write partitioned by split sorts each task's rows.
        indexed = repartition_by_size(indexed, row_hash)
    for bucket in boundary_buckets:
        bucket_rows = bucketed.filter(col("pile") == bucket)
        indexed = indexed.union(
            number_rows(bucket_rows, [row_hash, *columns, "copy_no"], "place")
        )

    is_test, is_holdout = (
        (col("pile") < bucket) | ((col("pile") == bucket) & (col("place") < offset))
        for bucket, offset in boundaries
    )
    split = when(is_test, "test").when(is_holdout, "validation").otherwise("train")
    return indexed.select(*columns, split.alias("split"))


def _find_bucket_offset(
    offset: int, buckets: list[int], sizes: list[int]
) -> tuple[int, int]:
    """Convert a global row ``offset`` to a bucket and an offset within that bucket."""
    for bucket, size in zip(buckets, sizes):
        if offset < size:
            return bucket, offset
        offset -= size
    return N_SPLIT_BUCKETS, 0


def profile_splits(labelled: DataFrame) -> DataFrame:
    """Compute each split's size, mean and max rating, and cold-start rows (an id not in train)."""
    labelled = materialise(labelled)
    movie_splits = materialise(labelled.select("movie_id", "split").distinct())
    train_movies = filter_by_split(movie_splits, "train").withColumn(
        "is_trained", lit(True)
    )
    user_stats = (
        lookup_join(labelled, train_movies, "movie_id", "left")
        .groupBy("user_id", "split")
        .agg(
            count("*").alias("n_rows"),
            count("is_trained").alias("n_warm"),
            F.sum("rating").alias("total"),
            F.max("rating").alias("top"),
        )
    )
    is_train_user = bool_or(col("split") == "train").over(Window.partitionBy("user_id"))
    movie_counts = movie_splits.groupBy("split").agg(count("*").alias("n_movies"))
    return (
        user_stats.withColumn("n_warm", when(is_train_user, col("n_warm")).otherwise(0))
        .groupBy("split")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_users"),
            (F.sum("total") / F.sum("n_rows")).alias("mean_rating"),
            F.max("top").alias("max_rating"),
            (F.sum("n_rows") - F.sum("n_warm")).alias("n_cold_rows"),
        )
        .join(movie_counts, "split")
        .select(
            "split",
            "n_rows",
            "n_users",
            "n_movies",
            "mean_rating",
            "max_rating",
            "n_cold_rows",
        )
    )


def build_matrix_cells(ratings: DataFrame) -> DataFrame:
    """Deduplicate rated pairs, keeping the highest rating, and label each ``train`` or ``test``."""
    return train_test_split(dedup_ratings(filter_complete_ratings(ratings)))
