"""Title-level co-watch counts: what the viewers of a title also watched.

A *viewing* is a ratings row with a user id and a catalogued movie that has a title, even if the
rating is null. Movies that share a title are merged, and repeated viewings are counted. Titles are
encoded as dense integer codes during counting, so the strings are never shuffled with the ratings.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, first, lit, rank, row_number, zeroifnull

from ratingspark.cluster import fits_broadcast, materialise, run_concurrently
from ratingspark.functions.scores import percentage
from ratingspark.functions.tiles import PairMode
from ratingspark.operators.cooccurrence import cooccurrences
from ratingspark.operators.ranking import number_rows
from ratingspark.operators.ratings import (
    PAIR_COLUMNS,
    get_distinct_values,
    filter_by_catalogue,
    project_ratings,
    join_movie_details,
    drop_null_ids,
)
from ratingspark.operators.skew import (
    count_copies,
    enrich_lists,
    lookup_join,
    repeat_rows,
    repartition_by_size,
)


def title_codes(movies: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Assign a dense ``code`` to each title in sorted order, preserving the codes in ``known``."""
    titles = get_distinct_values(movies, "title")
    if known is None:
        return number_rows(titles, ["title"], "code")
    new_titles = titles.join(known, "title", "left_anti")
    if new_titles.isEmpty():
        return known
    new_codes = number_rows(new_titles, ["title"], "code")
    return known.unionByName(new_codes.withColumn("code", col("code") + known.count()))


def viewings(ratings: DataFrame, movies: DataFrame, codes: DataFrame) -> DataFrame:
    """Count viewings (``n``) per user and title ``code``."""
    movie_codes = lookup_join(movies.select("movie_id", "title"), codes, "title").drop(
        "title"
    )
    encoded = lookup_join(
        drop_null_ids(ratings).select(*PAIR_COLUMNS),
        materialise(movie_codes),
        "movie_id",
    )
    return count_copies(encoded.select("user_id", "code"), "n")


def title_audiences(
    ratings: DataFrame, movies: DataFrame, titles: DataFrame
) -> DataFrame:
    """Count viewings per user for each ``title`` in ``titles``."""
    seed_movies = lookup_join(
        movies, get_distinct_values(titles, "title"), "title", "left_semi"
    )
    seed_viewings = join_movie_details(drop_null_ids(ratings), seed_movies)
    return count_copies(seed_viewings.select("title", "user_id"), "n_viewings")


def get_most_watched_title(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ``title`` with the most viewings (at most one row), breaking ties by code point."""
    movie_counts = drop_null_ids(ratings).groupBy("movie_id").count()
    with_titles = movie_counts.join(movies.filter("title IS NOT NULL"), "movie_id")
    title_counts = with_titles.groupBy("title").agg(F.sum("count").alias("n"))
    return title_counts.orderBy(desc("n"), "title").limit(1).select("title")


def get_audience_ratings(
    ratings: DataFrame, movies: DataFrame, titles: DataFrame
) -> DataFrame:
    """Return all ratings by each seed title's viewers, repeated once per viewing of that title."""
    audiences = title_audiences(ratings, movies, titles).withColumnRenamed(
        "title", "seed_title"
    )
    audience_ratings = lookup_join(
        project_ratings(ratings), materialise(audiences), "user_id"
    )
    with_titles = lookup_join(
        audience_ratings,
        movies.select("movie_id", "title"),
        "movie_id",
        skewed_like=ratings,
    )
    return repeat_rows(with_titles, "n_viewings").select(
        "seed_title", *PAIR_COLUMNS, "rating", "title"
    )


def also_watched(
    ratings: DataFrame, movies: DataFrame, seeds: DataFrame | None = None, n: int = 10
) -> DataFrame:
    """Return the top ``n`` co-watched titles for each ``title`` in ``seeds`` (default: all titles).

    The seed is ranked in its own list, where it normally comes first and is the 100% reference.
    """
    if seeds is None:
        codes = title_codes(movies)
        interactions = viewings(ratings, movies, codes)
        seed_weight_col = "n"
    else:
        jobs = partial(title_codes, movies), partial(
            _get_audience_viewings, ratings, movies, seeds
        )
        codes, (audience_ratings, seed_titles) = run_concurrently(
            ratings.sparkSession, *jobs
        )
        interactions = viewings(audience_ratings, movies, codes)
        seed_weight_col = "n_as_seed"
        interactions = _with_seed_weights(interactions, codes, seed_titles, "n")
    return add_percent_of_max(
        decode_titles(
            cooccurrences(interactions, [(seed_weight_col, "n")], top=n), codes
        )
    )


def _get_audience_viewings(
    ratings: DataFrame, movies: DataFrame, titles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the ratings of users who watched any of ``titles``, and the deduplicated titles.

    Filtering early avoids shuffling other users' rows. If the audience is too large to broadcast,
    the filter itself would shuffle and sort the ratings, so it is skipped and those users are
    dropped later, when the baskets are built.
    """
    seed_titles = materialise(get_distinct_values(titles, "title"))
    seed_viewings = filter_by_catalogue(
        ratings, lookup_join(movies, seed_titles, "title", "left_semi")
    )
    audience = materialise(get_distinct_values(seed_viewings, "user_id"))
    if fits_broadcast(audience):
        ratings = lookup_join(ratings, audience, "user_id", "left_semi")
    return ratings, seed_titles


def compute_count_deltas(
    old_viewings: DataFrame | None,
    new_viewings: DataFrame,
    codes: DataFrame,
    seeds: DataFrame | None = None,
    pairs: PairMode = "all",
) -> DataFrame:
    """Compute the co-occurrence count increment from ``new_viewings`` for each pair of title codes.

    ``old_viewings`` only needs the history of the users in ``new_viewings``, because
    (old + new)^T (old + new) - old^T old = new^T new + new^T old + old^T new. It may also contain
    other users, and a few rows per user and title.
    """
    interactions = new_viewings.withColumn("is_new", lit(True))
    seed_weight_col = "n"
    if old_viewings is not None:
        interactions = interactions.unionByName(
            old_viewings.withColumn("is_new", lit(False))
        )
    if seeds is not None:
        seed_titles = get_distinct_values(seeds, "title")
        interactions = _with_seed_weights(interactions, codes, seed_titles, "n")
        seed_weight_col = "n_as_seed"
    if old_viewings is None:
        return cooccurrences(interactions, [(seed_weight_col, "n")], pairs)
    new_seed_col = f"new_{seed_weight_col}"
    old_seed_col = f"old_{seed_weight_col}"
    terms = [(new_seed_col, "new_n"), (new_seed_col, "old_n"), (old_seed_col, "new_n")]
    return cooccurrences(
        _build_user_histories(interactions, seed_weight_col), terms, pairs
    )


def _build_user_histories(interactions: DataFrame, seed_weight_col: str) -> DataFrame:
    """Sum ``old_<weight>`` and ``new_<weight>`` per title, in separate rows, for users with new data.

    The partitioning matches that of ``cooccurrences``, so both share one shuffle. Sorting by
    ``is_new`` and ``is_seed`` lets the weights compress when they are shuffled to the tiles.
    """
    user_window = Window.partitionBy("user_id").orderBy(
        desc("is_new"), "is_seed", "code"
    )
    title_window = user_window.rangeBetween(Window.currentRow, Window.currentRow)
    weight_cols = sorted({"n", seed_weight_col})
    summed = (
        repartition_by_size(interactions, "user_id")
        .withColumn("is_seed", col(seed_weight_col) > 0)
        .select(
            "user_id",
            "code",
            "is_new",
            *(F.sum(weight).over(title_window).alias(weight) for weight in weight_cols),
            first("is_new").over(user_window).alias("has_new"),
            (row_number().over(user_window) > rank().over(user_window)).alias(
                "is_repeat"
            ),
        )
    )
    return summed.filter("has_new AND NOT is_repeat").selectExpr(
        "user_id",
        "code",
        *(f"IF(is_new, {weight}, 0) AS new_{weight}" for weight in weight_cols),
        *(f"IF(is_new, 0, {weight}) AS old_{weight}" for weight in weight_cols),
    )


def decode_titles(counts: DataFrame, codes: DataFrame) -> DataFrame:
    """Replace the ``seed`` and ``partner`` codes with ``seed_title`` and ``title``."""
    partners = codes.select(col("code").alias("partner"), "title")
    seeds = codes.select(col("code").alias("seed"), col("title").alias("seed_title"))
    return (
        enrich_lists(counts, partners, "partner")
        .join(seeds, "seed")
        .drop("seed", "partner")
    )


def add_percent_of_max(ranked_pairs: DataFrame) -> DataFrame:
    """Add each ranked pair's count as a percentage of the maximum count for its seed."""
    max_count = F.max("n").over(Window.partitionBy("seed_title"))
    return ranked_pairs.select(
        "seed_title",
        "rank",
        "title",
        col("n").alias("n_watched"),
        percentage(col("n"), max_count).alias("perc_who_watched"),
    )


def _with_seed_weights(
    interactions: DataFrame, codes: DataFrame, seeds: DataFrame, *weight_cols: str
) -> DataFrame:
    """Add ``<weight>_as_seed``: the weight if the row's title is in ``seeds``, otherwise 0."""
    seed_codes = codes.join(seeds, "title", "left_semi")
    flagged = lookup_join(
        interactions, seed_codes.select("code", lit(1).alias("is_seed")), "code", "left"
    )
    seed_weights = {
        f"{weight}_as_seed": col(weight) * zeroifnull("is_seed")
        for weight in weight_cols
    }
    return flagged.withColumns(seed_weights)
