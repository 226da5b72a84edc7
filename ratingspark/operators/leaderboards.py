"""Movie leaderboards ranked by weighted score.

All leaderboards are derived from ``movie_totals``. These totals are additive, so batch, incremental
and streaming jobs share the same scoring logic and read each rating once.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    inline,
    lead,
    least,
    lit,
    percentile,
    struct,
    try_divide,
    year,
)

from ratingspark.cluster import checkpoint, materialise
from ratingspark.functions.genres import GenreMatch, explode_genres
from ratingspark.functions.scores import leaderboard_order, weighted_score
from ratingspark.operators.genres import (
    filter_by_genre,
    get_genre_names,
    match_movie_genres,
)
from ratingspark.operators.ranking import get_top_n_per_group, get_top_n, number_rows
from ratingspark.operators.ratings import filter_complete_ratings, dedup_ratings
from ratingspark.operators.skew import lookup_join, repeat_rows

# A movie needs strictly more ratings than this to be ranked. It is also the weight of the prior.
MIN_RATINGS = 30

SCORE_COLUMNS = ["n_ratings", "mean_rating", "weighted_score"]
_TOTAL_COLUMNS = ("n_ratings", "rating_sum")


def movie_totals(ratings: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Compute the count and sum of each movie's ratings.

    Ratings with a null ``movie_id`` form their own group, because they count toward the global mean.
    """
    return (
        ratings.filter("rating IS NOT NULL")
        .groupBy("movie_id", *extra_group_cols)
        .agg(count("*").alias("n_ratings"), F.sum("rating").alias("rating_sum"))
    )


def aggregate_totals(totals: DataFrame, group_col: str) -> DataFrame:
    """Sum the rows of ``movie_totals``, grouped by ``group_col``."""
    return totals.groupBy(group_col).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )


def global_mean(totals: DataFrame) -> Column:
    """Return the mean of all ratings aggregated in ``totals``, as a scalar subquery."""
    return totals.agg(try_divide(F.sum("rating_sum"), F.sum("n_ratings"))).scalar()


def filter_min_ratings(
    stats: DataFrame, min_ratings: Column | float = MIN_RATINGS
) -> DataFrame:
    """Return the movies with strictly more than ``min_ratings`` ratings."""
    return stats.filter(col("n_ratings") > min_ratings)


def compute_scores_from_totals(
    totals: DataFrame, movies: DataFrame, min_ratings: Column | float = MIN_RATINGS
) -> DataFrame:
    """Score every qualifying catalogued movie. ``totals`` is read twice, so materialise it first."""
    scores = with_scores(totals, min_ratings, global_mean(totals))
    return scores.join(movies, "movie_id").select(
        "movie_id", "title", *SCORE_COLUMNS, "genres"
    )


def movie_scores(
    ratings: DataFrame, movies: DataFrame, min_ratings: float = MIN_RATINGS
) -> DataFrame:
    """Return the count, mean, weighted score, title and genres of each qualifying catalogued movie."""
    return compute_scores_from_totals(
        checkpoint(movie_totals(ratings)), movies, min_ratings
    )


def top_movies(scores: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rows of ``movie_scores``, with their rank."""
    return get_top_n(scores, leaderboard_order(), n)


def get_top_movies_for_genre(
    scores: DataFrame, genre: str, n: int = 10, match: GenreMatch = "substring"
) -> DataFrame:
    """Return the top ``n`` movies in a genre. Scores still use the global prior."""
    return top_movies(filter_by_genre(scores, genre, match), n).drop("genres")


def genre_leaderboards(scores: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` movies per genre, using exact token matching."""
    ranked = get_top_n_per_group(
        scores.select("*", explode_genres()), "genre", leaderboard_order(), n
    )
    return ranked.select("genre", "rank", "movie_id", "title", *SCORE_COLUMNS)


def build_genre_leaderboards(scores: DataFrame) -> DataFrame:
    """Assign a global row index (``place``) to genre-movie rows, ordered by ``genre`` and rank."""
    return number_rows(scores, ["genre", *leaderboard_order()], "place")


def get_top_positions(requests: DataFrame, leaderboards: DataFrame) -> DataFrame:
    """Return the ``rank`` and ``place`` of the top ``depth`` movies in each request's ``genre``.

    Only the requested positions are generated, so the cost scales with the output size rather than
    with requests times movies.
    """
    genre_ranges = leaderboards.groupBy("genre").agg(
        F.min("place").alias("start"), count("*").alias("size")
    )
    capped_requests = lookup_join(requests, genre_ranges, "genre").withColumn(
        "depth", least("depth", "size")
    )
    return repeat_rows(capped_requests, "depth").select(
        *requests.drop("genre", "depth").columns,
        (col("copy_no") + 1).cast("int").alias("rank"),
        (col("start") + col("copy_no")).alias("place"),
    )


def requested_genres(requests: DataFrame, movies: DataFrame) -> DataFrame:
    """Return the ``movie_id`` of every substring match for each requested ``genre`` in the catalogue."""
    distinct_genres = requests.filter("top_n > 0").select("genre").distinct()
    valid_genres = get_genre_names(movies).join(distinct_genres, "genre", "left_semi")
    return match_movie_genres(movies, "substring", among=materialise(valid_genres))


def answer_genre_requests(
    requests: DataFrame, scores: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the ``top_n`` movies per request, using ``matches`` from ``requested_genres``.

    Retried requests are deduplicated. A request for a genre not in the catalogue returns no rows.
    """
    valid_requests = requests.filter("top_n > 0").selectExpr(
        "request_id", "genre", "top_n AS depth"
    )
    leaderboards = build_genre_leaderboards(
        scores.drop("genres").join(matches, "movie_id")
    )
    results = lookup_join(
        get_top_positions(valid_requests.distinct(), leaderboards),
        leaderboards,
        "place",
    )
    return results.select(
        "request_id", "rank", "genre", "movie_id", "title", *SCORE_COLUMNS
    )


def build_percentile_leaderboard(
    ratings: DataFrame, movies: DataFrame, quantile: float
) -> DataFrame:
    """Rank movies on deduplicated ratings, using a quantile of the rating counts as the threshold."""
    totals = checkpoint(movie_totals(dedup_ratings(filter_complete_ratings(ratings))))
    threshold = totals.agg(F.round(percentile("n_ratings", quantile), 1)).first()[0]
    threshold = lit(threshold).cast("double")
    catalogue_totals = totals.join(movies, "movie_id", "left_semi")
    scores = with_scores(catalogue_totals, threshold, global_mean(totals))
    return number_rows(scores, leaderboard_order(), "place").select(
        (col("place") + 1).cast("int").alias("rank"),
        "movie_id",
        "n_ratings",
        "mean_rating",
        threshold.alias("threshold"),
        "weighted_score",
    )


def build_yearly_leaderboards(
    ratings: DataFrame, movies: DataFrame, n: int = 10, min_ratings: float = MIN_RATINGS
) -> DataFrame:
    """Return a snapshot of the top ``n`` movies as of the end of each year that has ratings.

    Ratings are pre-aggregated per movie and year. All windows run over those totals, so each window
    partition has at most one row per calendar year.
    """
    dated_ratings = ratings.filter("rated_at IS NOT NULL")
    yearly_totals = checkpoint(
        movie_totals(dated_ratings, year("rated_at").alias("year"))
    )
    movie_window = Window.partitionBy("movie_id").orderBy("year")
    # Forward-fill each movie's running totals until the next year in which it is rated.
    effective_years = F.filter(
        "year_ends",
        lambda year_end: year_end.as_of_year.between(
            col("year"), coalesce("until", year_end.as_of_year)
        ),
    )
    snapshots = (
        _compute_running_totals(
            yearly_totals.join(movies, "movie_id", "left_semi"), movie_window
        )
        .withColumn("until", lead("year").over(movie_window) - 1)
        .withColumn("year_ends", _compute_year_end_priors(yearly_totals))
        .select("*", inline(effective_years))
    )
    scores = with_scores(snapshots, min_ratings, col("prior_mean"))
    ranked = get_top_n_per_group(scores, "as_of_year", leaderboard_order(), n)
    return ranked.select("as_of_year", "rank", "movie_id", *SCORE_COLUMNS)


def _compute_year_end_priors(yearly_totals: DataFrame) -> Column:
    """Return an array of each ``as_of_year`` with its cumulative mean rating (``prior_mean``)."""
    running_totals = _compute_running_totals(
        aggregate_totals(yearly_totals, "year"), Window.orderBy("year")
    )
    mean = col("rating_sum") / col("n_ratings")
    year_end = struct(col("year").alias("as_of_year"), mean.alias("prior_mean"))
    return running_totals.agg(collect_list(year_end)).scalar()


def _compute_running_totals(totals: DataFrame, window: WindowSpec) -> DataFrame:
    return totals.withColumns(
        {name: F.sum(name).over(window) for name in _TOTAL_COLUMNS}
    )


def with_scores(
    totals: DataFrame, min_ratings: Column | float, prior_mean: Column
) -> DataFrame:
    """Filter ``totals`` by ``min_ratings`` and add ``mean_rating`` and ``weighted_score``."""
    mean = col("rating_sum") / col("n_ratings")
    score = weighted_score(col("n_ratings"), mean, min_ratings, prior_mean)
    qualifying_totals = filter_min_ratings(totals, min_ratings)
    return qualifying_totals.withColumns({"mean_rating": mean, "weighted_score": score})
