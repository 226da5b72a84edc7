"""Truncated singular value decomposition (SVD) of a sparse rating matrix.

Unrated entries are treated as zeros and the data is not centred, so scores rank movies but are not
on the rating scale. Subspace iteration (Halko, Martinsson and Tropp, 2011) runs on A^T A until the
residuals are small. The matrix and both sets of singular vectors stay distributed. Only square
matrices of the subspace dimension are factorised on the driver.

A^T A squares the condition number, so one extreme outlier could lose all other components to
rounding error. Dominant components are therefore *locked* once they reach machine precision, and
projected out (deflation) before the iteration restarts for the remaining ones.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, arrow_udf, col, concat, lit, posexplode

from ratingspark.cluster import checkpoint, release_scratch_files
from ratingspark.functions.arrow import from_matrix, to_matrix
from ratingspark.functions.vectors import hashed_vector
from ratingspark.models.alternation import (
    VECTORS_SCHEMA,
    Edges,
    Sweep,
    group_by_degree,
    sum_vectors,
)
from ratingspark.models.model import SEED, RatingModel
from ratingspark.models.shards import Shard, Shards, pack
from ratingspark.operators.ratings import PAIR_COLUMNS
from ratingspark.operators.skew import repartition_evenly

logger = logging.getLogger(__name__)

# The subspace dimension is twice the requested rank, with at least this many extra columns.
MIN_OVERSAMPLING = 20
# Thresholds relative to an iteration's largest singular value. Directions below the rank loss
# threshold are lost to rounding error. If values below the reliability threshold are needed,
# components above the locking threshold are locked first.
RANK_LOSS_THRESHOLD = 3e-7
RELIABILITY_THRESHOLD = 1e-4
LOCKING_THRESHOLD = 1e-2
# Singular values below this fraction of the matrix norm are numerically zero in double precision.
ZERO_THRESHOLD = 1e-13
# Spectral shifts, cycled across passes, as fractions of the basis's smallest eigenvalue. Spacing
# them like Chebyshev nodes damps all unwanted directions faster than any single shift does.
SHIFTS = (0.4, 0.5, 0.85, 0.15)
NUMBERS_PER_BATCH = 1 << 16

_PREDICTIONS_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, predictions array<double>"
)


@dataclass(frozen=True)
class MatrixProduct:
    """Update rule that computes each target vector as the rating-weighted sum of source vectors.

    Ratings are divided by ``unit`` so that powers of very large ratings do not overflow.
    """

    unit: float = 1.0

    def gather(self, edges: Edges, vectors: np.ndarray) -> np.ndarray:
        sums = np.zeros((edges.n_targets, vectors.shape[1]))
        ratings = edges.ratings / self.unit
        for targets, edge_idx in group_by_degree(
            edges, NUMBERS_PER_BATCH // max(vectors.shape[1], 1)
        ):
            products = ratings[edge_idx][:, None] @ vectors.take(
                edges.sources[edge_idx], axis=0
            )
            sums[targets] = products[:, 0]
        return sums

    def finish(self, sums: np.ndarray) -> np.ndarray:
        return sums


@dataclass(frozen=True)
class Decomposition:
    """Singular values in descending order, and a sweep that computes U Sigma = A V from V.

    Components beyond the matrix's rank have a singular value of 0 and zeros in all vectors.
    """

    sigma: np.ndarray
    sweep: Sweep

    def model(self) -> RatingModel:
        """Return the dot-product model that predicts U Sigma V^T."""
        return self.sweep.model()

    def predict_held_out(self, ranks: Sequence[int]) -> DataFrame:
        """Predict each held-out entry from the first ``k`` components, for each ``k`` in ``ranks``.

        Users and movies without training ratings have zero vectors, so their ``prediction`` is 0.
        """

        def predict_shard(shard: Shard, user_vectors: np.ndarray) -> pa.RecordBatch:
            user_idx, movie_idx, ratings = shard.held_out
            component_mask = np.arange(user_vectors.shape[1])[:, None] < np.array(ranks)
            predictions = (
                user_vectors[user_idx] * shard.movie_vectors[movie_idx]
            ) @ component_mask
            columns = shard.user_ids[user_idx], shard.movie_ids[movie_idx], ratings
            return pa.record_batch(
                [*columns, from_matrix(predictions)],
                [*PAIR_COLUMNS, "rating", "predictions"],
            )

        prediction_per_rank = posexplode("predictions").alias("place", "prediction")
        scored = self.sweep.map(predict_shard, _PREDICTIONS_SCHEMA).select(
            "*", prediction_per_rank
        )
        k = lit(list(ranks))[col("place")]
        return scored.select(*PAIR_COLUMNS, "rating", k.alias("k"), "prediction")

    def singular_vectors(self, side: str, unrated_ids: DataFrame) -> DataFrame:
        """Return the rows of U (``user``) or V (``movie``), including rows for ``unrated_ids``.

        The columns are orthonormal. Those for zero singular values complete the basis arbitrarily.
        """
        id_column = f"{side}_id"
        rank = len(self.sigma)
        n_positive = int(np.count_nonzero(self.sigma))
        vectors = self.sweep.movies.withColumnRenamed("id", id_column)
        if side == "user":
            sigma_inv = np.divide(
                1, self.sigma, out=np.zeros(rank), where=self.sigma > 0
            )
            scaled = _multiply_by_matrix(self.sweep.movies, np.diag(sigma_inv))
            vectors = replace(self.sweep, movies=scaled).model().users
        vectors = with_zero_vectors(vectors, unrated_ids, rank)
        if n_positive == rank:
            return vectors
        random_padding = hashed_vector(id_column, rank - n_positive, SEED + 1)
        vectors = vectors.withColumn(
            "vector", concat(F.slice("vector", 1, n_positive), random_padding)
        )
        # Orthonormalise with Cholesky QR. The second pass removes the rounding error of the first.
        for _ in range(2):
            vectors = checkpoint(vectors)
            vectors = _multiply_by_matrix(
                vectors, np.linalg.inv(np.linalg.cholesky(_gram_matrix(vectors)).T)
            )
        return vectors


def with_zero_vectors(vectors: DataFrame, ids: DataFrame, rank: int) -> DataFrame:
    """Append a zero vector to ``vectors`` for each row of ``ids``."""
    return vectors.unionByName(ids.withColumn("vector", array_repeat(lit(0.0), rank)))


def truncated_svd(
    ratings: DataFrame,
    rank: int,
    held_out: Column | None = None,
    tolerance: float = 0.01,
) -> Decomposition:
    """Compute the ``rank`` leading singular triplets of a rating matrix.

    Args:
        ratings: One rating per user-movie pair. Scanned more than once, so pass a stored table.
        rank: Number of components.
        held_out: Predicate for entries to treat as 0 and score later with ``predict_held_out``.
        tolerance: Iteration stops when ||A^T A v - sigma^2 v|| <= tolerance * sigma^2 for every
            component. The error in sigma itself is on the order of tolerance^2.
    """
    shards = pack(ratings, held_out)
    if shards.n_movies:
        sigma, movies = _compute_components(shards, rank, tolerance)
    else:
        sigma = np.zeros(rank)
        movies = ratings.sparkSession.createDataFrame([], VECTORS_SCHEMA)
    return Decomposition(sigma, Sweep(shards, MatrixProduct(), movies, rank))


def _compute_components(
    shards: Shards, rank: int, tolerance: float
) -> tuple[np.ndarray, DataFrame]:
    """Compute the singular values and the rows of V.

    Typical ratings need a single solver run. Each locking step adds another.
    """
    update_rule = MatrixProduct(math.ldexp(0.5, math.frexp(shards.largest_rating)[1]))
    eigvals = np.empty(0)
    eigvecs = None
    is_complete = False
    while not is_complete and len(eigvals) < shards.n_movies:
        solver = _SubspaceIteration(shards, update_rule, eigvecs, eigvals)
        new_eigvals, new_eigvecs, is_complete = solver.run(
            rank - len(eigvals), tolerance
        )
        eigvals = np.append(eigvals, new_eigvals)
        eigvecs = checkpoint(_hstack(eigvecs, new_eigvecs))
    shards.uncache()
    n_zero = rank - len(eigvals)
    padded = eigvecs.withColumn(
        "vector", concat("vector", array_repeat(lit(0.0), n_zero))
    )
    return np.pad(update_rule.unit * np.sqrt(eigvals), (0, n_zero)), padded


@dataclass(frozen=True)
class _SubspaceIteration:
    """Subspace iteration orthogonal to the ``locked`` eigenvectors of A^T A."""

    shards: Shards
    rule: MatrixProduct
    locked: DataFrame | None
    locked_squares: np.ndarray

    def run(self, rank: int, tolerance: float) -> tuple[np.ndarray, DataFrame, bool]:
        """Return the next eigenvalues, their eigenvectors and a completion flag.

        The flag is true when no further positive eigenvalues are needed.
        """
        remaining_dims = self.shards.n_movies - len(self.locked_squares)
        width = min(remaining_dims, max(2 * rank, rank + MIN_OVERSAMPLING))
        random_vector = hashed_vector("id", width, SEED + 2 * len(self.locked_squares))
        ids = repartition_evenly(self.shards.movie_ids, "id")
        basis = stacked = checkpoint(ids.withColumn("vector", random_vector))
        # Estimated size of each vector's component outside its target subspace.
        errors = np.full(width, math.sqrt(remaining_dims))
        for n_passes, shift in enumerate(cycle(SHIFTS), start=1):
            previous = stacked
            stacked = self._with_image(basis, width)
            release_scratch_files(previous)
            gram = _gram_matrix(stacked)
            eigvals, coeffs, residuals = _ritz_pairs(gram)
            ritz_transform = np.pad(coeffs, ((0, width), (0, 0)))
            max_eigval = eigvals[0]
            zero_cutoff = ZERO_THRESHOLD**2 * self.locked_squares.max(initial=0)
            if max_eigval <= zero_cutoff:
                return (
                    eigvals[:0],
                    _multiply_by_matrix(stacked, ritz_transform[:, :0]),
                    True,
                )
            logger.info(
                "Finished pass %d, with %d locked", n_passes, len(self.locked_squares)
            )

            n_required = min(rank, remaining_dims)
            if (
                np.count_nonzero(
                    eigvals > max(RELIABILITY_THRESHOLD**2 * max_eigval, zero_cutoff)
                )
                >= n_required
            ):
                max_residuals = np.maximum(
                    tolerance * eigvals, math.sqrt(zero_cutoff * max_eigval)
                )
                # Never stop on pass 1: the random basis is too ill-conditioned to be accurate.
                if n_passes > 1 and not (residuals > max_residuals)[:n_required].any():
                    return (
                        eigvals[:n_required],
                        _multiply_by_matrix(stacked, ritz_transform[:, :n_required]),
                        True,
                    )
            else:
                n_dominant = np.count_nonzero(
                    eigvals > max(LOCKING_THRESHOLD**2 * max_eigval, zero_cutoff)
                )
                if errors[n_dominant - 1] < np.finfo(float).eps:
                    return (
                        eigvals[:n_dominant],
                        _multiply_by_matrix(stacked, ritz_transform[:, :n_dominant]),
                        False,
                    )

            # Skip the shift once the basis covers the numerical rank, as nothing is left to damp.
            spans_range = eigvals[-1] <= RANK_LOSS_THRESHOLD**2 * max_eigval or len(
                eigvals
            ) < len(errors)
            basis_transform = _next_basis(
                gram, eigvals, coeffs, 0 if spans_range else shift
            )
            basis = _multiply_by_matrix(stacked, basis_transform)
            width = basis_transform.shape[1]
            errors[:width] *= (
                RANK_LOSS_THRESHOLD**2 * max_eigval if spans_range else eigvals[-1]
            ) / eigvals[:width]

    def _with_image(self, basis: DataFrame, width: int) -> DataFrame:
        """Compute and checkpoint [X, A^T A X] for the basis X.

        Columns are multiplied in slices narrow enough for a task to hold for all movies, so each
        value is sent to a partition once and returned as a single partial sum.
        """
        basis = self._unlocked(basis)
        slice_width = self.shards.width_per_task
        stacked, sweeps = basis, []
        for start in range(0, width, slice_width):
            n_columns = min(slice_width, width - start)
            basis_slice = basis.withColumn(
                "vector", F.slice("vector", start + 1, n_columns)
            )
            sweeps.append(Sweep(self.shards, self.rule, basis_slice, n_columns))
            stacked = _hstack(stacked, self._unlocked(sweeps[-1].next_movies()))
        stacked = checkpoint(stacked)
        for sweep in sweeps:
            sweep.release()
        return stacked

    def _unlocked(self, vectors: DataFrame) -> DataFrame:
        """Orthogonalise the columns of ``vectors`` against the locked eigenvectors."""
        if self.locked is None:
            return vectors
        stacked = checkpoint(_hstack(self.locked, vectors))
        n_locked = len(self.locked_squares)
        gram = _gram_matrix(stacked)[:n_locked]
        coeffs = np.linalg.solve(gram[:, :n_locked], gram[:, n_locked:])
        return _multiply_by_matrix(
            stacked, np.vstack([-coeffs, np.eye(coeffs.shape[1])])
        )


def _hstack(left: DataFrame | None, right: DataFrame) -> DataFrame:
    """Join two matrices on ``id`` and concatenate their columns. ``left`` may be None."""
    if left is None:
        return right
    joined = right.withColumnRenamed("vector", "more").join(left.hint("merge"), "id")
    return joined.select("id", concat("vector", "more").alias("vector"))


def _ritz_pairs(gram: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the Ritz pairs of A^T A in a basis X from the Gram matrix of [X, A^T A X].

    Returns the eigenvalues in descending order, the coefficients of the unit eigenvectors in the
    basis X, and the residual norm of each pair.
    """
    width = len(gram) // 2
    whitening = _whitening_matrix(gram[:width, :width])
    eigvals, rotation = np.linalg.eigh(whitening.T @ gram[:width, width:] @ whitening)
    eigvals = np.maximum(eigvals[::-1], 0)
    coeffs = whitening @ rotation[:, ::-1]
    image_sq_norms = (coeffs * (gram[width:, width:] @ coeffs)).sum(axis=0)
    return eigvals, coeffs, np.sqrt(np.abs(image_sq_norms - eigvals**2))


def _next_basis(
    gram: np.ndarray, eigvals: np.ndarray, coeffs: np.ndarray, shift: float
) -> np.ndarray:
    """Return the transform from [X, A^T A X] to the next basis, with roughly unit-norm columns.

    Directions in the numerical null space of A^T A are dropped.
    """
    coeffs = coeffs[:, eigvals > RANK_LOSS_THRESHOLD**2 * eigvals[0]]
    transform = np.vstack([-shift * eigvals[-1] * coeffs, coeffs])
    norms = np.sqrt(np.abs((transform * (gram @ transform)).sum(axis=0)))
    return transform / np.maximum(norms, (1 - shift) * eigvals[: len(norms)])


def _whitening_matrix(gram: np.ndarray) -> np.ndarray:
    """Return the matrix that orthonormalises a basis, dropping numerically dependent directions."""
    eigvals, eigvecs = np.linalg.eigh(gram)
    is_significant = eigvals > 1e-12 * eigvals[-1]
    return eigvecs[:, is_significant] / np.sqrt(eigvals[is_significant])


def _gram_matrix(vectors: DataFrame) -> np.ndarray:
    """Compute M^T M for the tall matrix M whose rows are the ``vector`` column."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = (to_matrix(batch["vector"]) for batch in batches)
        gram = sum(block.T @ block for block in blocks)
        if np.ndim(gram):
            yield pa.record_batch(
                {"id": np.arange(len(gram)), "vector": from_matrix(gram)}
            )

    gram_rows = sum_vectors(
        vectors.select("vector").mapInArrow(compute_partial_gram, VECTORS_SCHEMA)
    )
    return to_matrix(gram_rows.toArrow().sort_by("id")["vector"])


def _multiply_by_matrix(vectors: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Multiply each ``vector`` by a small matrix."""

    @arrow_udf("array<double>")
    def multiply(rows: pa.Array) -> pa.Array:
        return from_matrix(to_matrix(rows) @ matrix)

    return vectors.withColumn("vector", multiply("vector"))
