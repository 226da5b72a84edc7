"""Tests for column expressions and the NumPy helpers that run on executors."""

from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit

from ratingspark.functions import arrow
from ratingspark.functions.scores import percentage, weighted_score
from ratingspark.functions.selection import top_n_per_row
from ratingspark.functions.vectors import MAX_UNROLLED_LENGTH, dot, hashed_vector

NEARLY_TIED = st.sampled_from(
    [-np.inf, -1.0, 0.0, 1.0, 1.001, 1.004, 1.006, 2.0, 3.0, 4.0]
)


@settings(max_examples=300)
@given(
    scores=arrays(
        float, st.tuples(st.integers(1, 4), st.integers(0, 70)), elements=NEARLY_TIED
    ),
    n=st.integers(1, 5),
    digits=st.sampled_from([None, 2]),
)
def test_top_n_per_row_matches_full_stable_sort(scores, n, digits):
    expected = [
        (row, column, rank)
        for row, values in enumerate(scores if digits is None else scores.round(digits))
        for rank, column in enumerate(np.argsort(-values, kind="stable")[:n], start=1)
        if values[column] > -np.inf
    ]
    assert list(zip(*top_n_per_row(scores, n, digits))) == expected


def test_matrix_round_trips_through_sliced_arrow_array():
    matrix = np.arange(12.0).reshape(4, 3)
    np.testing.assert_array_equal(
        arrow.to_matrix(arrow.from_matrix(matrix)[1:3]), matrix[1:3]
    )


def test_percentage_rounds_half_to_even(spark):
    shares = spark.range(2001).select("id", percentage(col("id"), lit(2000)))
    assert all(
        share == float(round(Fraction(part, 20), 1)) for part, share in shares.collect()
    )


def test_percentage_is_null_for_zero_denominator(spark):
    assert spark.range(1).select(percentage(col("id"), col("id"))).first()[0] is None


def test_weighted_score_converges_from_prior_to_mean(spark):
    score_col = weighted_score(col("id"), lit(5.0), 30, lit(3.0))
    scores = [
        score for (score,) in spark.range(0, 3000, 30).select(score_col).collect()
    ]
    assert (
        scores[:2] == [3.0, 4.0] and scores == sorted(scores) and 4.9 < scores[-1] < 5
    )


@pytest.mark.parametrize("length", [1, 5, MAX_UNROLLED_LENGTH + 1])
def test_dot_product_of_hashed_vectors(spark, length):
    vector_cols = (
        hashed_vector("id", length, seed, centre=2, reach=0.5) for seed in (1, 2)
    )
    vectors = spark.range(20).select(*vector_cols).toDF("a", "b")
    for a, b, product in vectors.withColumn("product", dot("a", "b", length)).collect():
        assert product == pytest.approx(np.dot(a, b))
        assert a != b and len(a) == length and 1.5 <= min(a) <= max(a) <= 2.5
