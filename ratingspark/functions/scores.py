"""Scores, percentages and rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, rint, try_divide

# Scores equal to this many decimal places tie, so summation order cannot change a ranking.
TIE_DIGITS = 9


def round_half_even(value: Column | str, digits: int = 0) -> Column:
    """Round half to even (banker's rounding): 2.5 becomes 2 and 3.5 becomes 4."""
    return rint(value) if digits == 0 else bround(value, digits)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total`` to one decimal place, or null if ``total`` is 0.

    Rounding is done in tenths of a percent, because a double represents 1.5 exactly but not 0.15.
    """
    return round_half_even(try_divide(part.cast("double") * 1000, total)) / 10


def weighted_score(
    n_ratings: Column,
    mean_rating: Column,
    prior_weight: Column | float,
    prior_mean: Column,
) -> Column:
    """Return the Bayesian average, adding ``prior_weight`` pseudo-ratings of ``prior_mean``.

    Movies with few ratings shrink towards the prior, so a few high ratings cannot top a ranking.
    """
    return (n_ratings * mean_rating + prior_mean * prior_weight) / (
        n_ratings + prior_weight
    )


def leaderboard_order(score_col: str = "weighted_score") -> list[Column]:
    """Return the deterministic leaderboard order: score descending, then ``movie_id`` ascending."""
    return [F.round(score_col, TIE_DIGITS).desc(), col("movie_id").asc()]
