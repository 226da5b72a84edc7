"""Recommendations based on audience overlap: the number of users who watched both of two movies.

Unlike in ``cowatch``, movies are keyed by id, and viewings are deduplicated per user and movie.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    desc,
    isnull,
    lit,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from ratingspark.cluster import materialise
from ratingspark.operators.cooccurrence import cooccurrences
from ratingspark.operators.ranking import get_top_n_per_group, number_rows
from ratingspark.operators.ratings import PAIR_COLUMNS, drop_null_ids
from ratingspark.operators.skew import repartition_by_user, enrich_lists, lookup_join

# The margin of error for an estimated share, in percentage points, and its z-score.
# Sampling error exceeds four standard errors in about 1 in 16,000 estimates.
MAX_ERROR = 2.0
Z_SCORE = 4


def compute_sample_size(max_error: float) -> int:
    """Return the sample size needed to estimate any share within ``max_error`` percentage points."""
    if not max_error > 0:
        raise ValueError(f"The allowed error must be positive, not {max_error}")
    return math.ceil((Z_SCORE * 50 / max_error) ** 2)


def recommend_by_cowatch(
    ratings: DataFrame, movies: DataFrame, n: int = 10, n_neighbours: int = 10
) -> DataFrame:
    """Recommend the ``n`` unseen movies that overlap most with each user's watch history.

    Each watched movie adds its overlap counts to the scores of its ``n_neighbours`` most co-watched
    movies, and is itself excluded by a self-pair with a null count. Histories are repartitioned by
    user first, to avoid shuffling the expanded candidate rows.
    """
    codes, watched = _encode_watched_movies(ratings, movies)
    neighbours = cooccurrences(
        watched, [("once", "once")], "different", top=n_neighbours
    )
    seen_markers = codes.selectExpr("code", "code AS partner", "NULL AS n")
    neighbour_lookup = materialise(
        neighbours.selectExpr("seed AS code", "partner", "n").union(seen_markers)
    )

    history = repartition_by_user(watched.select("user_id", "code"), codes)
    candidates = (
        lookup_join(history, neighbour_lookup, "code", skewed_like=watched)
        .groupBy("user_id", col("partner").alias("code"))
        .agg(F.sum("n").alias("score"), bool_or(isnull("n")).alias("is_seen"))
        .filter("NOT is_seen")
    )
    recommendations = get_top_n_per_group(
        candidates, "user_id", [desc("score"), "code"], n
    )
    return enrich_lists(recommendations, codes, "code").select(
        "user_id", "rank", "movie_id", "score"
    )


def estimate_also_watched(
    ratings: DataFrame,
    movies: DataFrame,
    min_audience: int,
    n: int = 10,
    max_error: float = MAX_ERROR,
) -> DataFrame:
    """Estimate the top ``n`` co-watched movies for each movie with over ``min_audience`` viewers.

    Each seed's viewers are sampled for a margin of error of ``max_error`` percentage points, so the
    number of pairs counted per seed stops growing with the input. Exact counts are used for
    audiences below the sample size, and for seeds whose sample yields fewer than ``n`` other movies.
    """
    sample_size = compute_sample_size(max_error)
    codes, watched = _encode_watched_movies(ratings, movies)
    audience_sizes = watched.groupBy("code").agg(count("*").alias("n_audience"))
    seeds = audience_sizes.filter(col("n_audience") > min_audience).join(codes, "code")
    seeds = materialise(seeds.withColumn("rate", sample_size / col("n_audience")))
    shares = materialise(_estimate_cowatch_shares(watched, seeds, n))
    undersampled_seeds = seeds.filter("rate < 1").join(
        shares.filter(col("rank") == n), "code", "left_anti"
    )
    if not undersampled_seeds.isEmpty():
        exact_shares = _estimate_cowatch_shares(
            watched, undersampled_seeds.withColumn("rate", lit(1.0)), n
        )
        shares = shares.join(undersampled_seeds, "code", "left_anti").unionByName(
            exact_shares
        )
    return (
        enrich_lists(shares, codes.withColumnRenamed("code", "partner"), "partner")
        .join(seeds.withColumnRenamed("movie_id", "seed_movie_id"), "code")
        .select("seed_movie_id", "rank", "n_audience", "movie_id", "perc_who_watched")
    )


def _encode_watched_movies(
    ratings: DataFrame, movies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return dense codes for catalogued movies in id order, and the distinct user-code pairs."""
    codes = number_rows(movies.select("movie_id"), ["movie_id"], "code")
    encoded = lookup_join(
        drop_null_ids(ratings).select(*PAIR_COLUMNS), codes, "movie_id"
    )
    watched = materialise(encoded.select("user_id", "code").distinct())
    return codes, watched.withColumn("once", lit(1).cast("tinyint"))


def _estimate_cowatch_shares(watched: DataFrame, seeds: DataFrame, n: int) -> DataFrame:
    """Estimate the shares of each seed's top ``n`` partners, sampling its viewers at its ``rate``.

    All seeds use the same user hash, so the samples overlap and most users are in none of them.
    """
    user_hash = shiftrightunsigned(xxhash64(lit("audience"), "user_id"), 11) / 2**53
    interactions = lookup_join(watched, seeds.select("code", "rate"), "code", "left")
    interactions = interactions.withColumn(
        "is_sampled", (user_hash < zeroifnull("rate")).cast("tinyint")
    )
    top_pairs = cooccurrences(
        interactions, [("is_sampled", "once")], "different", top=n
    )
    sample_sizes = interactions.filter("is_sampled = 1").groupBy("code").count()
    with_sample_sizes = top_pairs.withColumnRenamed("seed", "code").join(
        sample_sizes, "code"
    )
    share = (100 * col("n") / col("count")).alias("perc_who_watched")
    return with_sample_sizes.select("code", "rank", "partner", share)
