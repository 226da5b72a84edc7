"""Data quality checks for input issues that would distort scores and recommendations.

Each ``find_*`` function returns the distinct offending rows of one table, with the failed
``check_name`` and ``n_rows``, the number of occurrences that fail it.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    size,
    when,
)

from ratingspark.functions.genres import split_genres
from ratingspark.operators.ratings import (
    PAIR_COLUMNS,
    get_distinct_values,
    drop_null_ids,
)
from ratingspark.operators.skew import lookup_join

RATING_SCALE = [half_stars / 2 for half_stars in range(1, 11)]

_LOG_CHECKS = ("null_id", "unknown_movie", "repeated_row")
CHECKS = {
    "ratings": (*_LOG_CHECKS, "null_rating", "off_scale", "repeated_pair"),
    "movie_tags": _LOG_CHECKS,
    "movies": ("null_title", "no_genre", "shared_title", "unrated"),
}


def _run_checks(
    df: DataFrame, columns: list[str], checks: Mapping[str, Column]
) -> DataFrame:
    """Return a row for each failed check. A check evaluates to a violation count, or null."""
    counts = map_from_arrays(
        lit(list(checks)), array(*checks.values()).cast("array<bigint>")
    )
    invalid_rows = df.filter(greatest(*checks.values()) > 0)
    exploded = invalid_rows.select(
        *columns, explode(counts).alias("check_name", "n_rows")
    )
    return exploded.filter("n_rows > 0")


def _find_log_violations(
    log: DataFrame, movies: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    known_movies = movies.select("movie_id", lit(True).alias("is_known"))
    row_counts = lookup_join(
        log.groupBy(*log.columns).count(),
        known_movies,
        "movie_id",
        "left",
        skewed_like=log,
    )
    conditions = {
        "null_id": isnull("user_id") | isnull("movie_id"),
        "unknown_movie": isnotnull("movie_id") & isnull("is_known"),
        **conditions,
    }
    checks = {
        name: when(condition, col("count")) for name, condition in conditions.items()
    }
    return _run_checks(
        row_counts, log.columns, checks | {"repeated_row": col("count") - 1}
    )


def find_rating_violations(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Find ratings that fail a check. A ``repeated_pair`` is reported once, by its two ids."""
    conditions = {
        "null_rating": isnull("rating"),
        "off_scale": ~col("rating").isin(RATING_SCALE),
    }
    repeated_pairs = (
        drop_null_ids(ratings)
        .groupBy(*PAIR_COLUMNS)
        .agg(lit("repeated_pair").alias("check_name"), (count("*") - 1).alias("n_rows"))
        .filter("n_rows > 0")
    )
    row_violations = _find_log_violations(ratings, movies, conditions)
    return row_violations.unionByName(repeated_pairs, allowMissingColumns=True)


def find_tag_violations(tags: DataFrame, movies: DataFrame) -> DataFrame:
    """Find tags that fail a check."""
    return _find_log_violations(tags, movies, {})


def find_movie_violations(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Find catalogue entries that fail a check."""
    title_counts = movies.groupBy("title").agg(count("*").alias("n_with_title"))
    rated_movies = get_distinct_values(ratings, "movie_id").withColumn(
        "is_rated", lit(True)
    )
    enriched = lookup_join(movies, title_counts, "title", "left").join(
        rated_movies, "movie_id", "left"
    )
    conditions = {
        "null_title": isnull("title"),
        "no_genre": size(split_genres()) == 0,
        "shared_title": col("n_with_title") > 1,
        "unrated": isnull("is_rated"),
    }
    checks = {name: when(condition, 1) for name, condition in conditions.items()}
    return _run_checks(enriched, movies.columns, checks)


def count_violations(violations: DataFrame, table: str) -> DataFrame:
    """Count a table's violations per check, with 0 where nothing failed."""
    totals = (
        violations.groupBy()
        .pivot("check_name", list(CHECKS[table]))
        .sum("n_rows")
        .fillna(0)
    )
    counts = totals.unpivot([], list(CHECKS[table]), "check_name", "n_rows")
    return counts.select(lit(table).alias("table_name"), "check_name", "n_rows")
