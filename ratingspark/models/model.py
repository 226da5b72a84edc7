"""Rating model definition and inference."""

from dataclasses import dataclass, replace
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from ratingspark.functions.arrow import to_matrix
from ratingspark.functions.vectors import dot
from ratingspark.models import network
from ratingspark.operators.ratings import get_distinct_values
from ratingspark.operators.retrieval import ScoreMatrixFn, dot_grid
from ratingspark.operators.skew import lookup_join

# By default, a model has five latent factors per user and movie and trains for ten epochs.
RANK = 5
EPOCHS = 10
SEED = 42


@dataclass(frozen=True)
class RatingModel:
    """User and movie embedding vectors, with a scoring function that predicts ratings from them.

    Attributes:
        users: ``user_id`` and ``vector``.
        movies: ``movie_id`` and ``vector``.
        rank: The dimension of every vector.
        layers: The network layers that score a pair of vectors. If empty, the prediction is the
            dot product of the vectors.
    """

    users: DataFrame
    movies: DataFrame
    rank: int
    layers: tuple[network.Layer, ...] = ()

    def predict(
        self,
        pairs: DataFrame,
        output_column: str = "prediction",
        skewed_like: DataFrame | None = None,
    ) -> DataFrame:
        """Add the unrounded prediction to each row. It is null for an unknown user or movie.

        If ``pairs`` is expensive to compute, pass its source ratings as ``skewed_like`` to detect
        key skew from those instead.
        """
        skew_reference = pairs if skewed_like is None else skewed_like
        users = self.users.select("user_id", col("vector").alias("user_vector"))
        movies = self.movies.select("movie_id", col("vector").alias("movie_vector"))
        with_users = lookup_join(
            pairs, users, "user_id", "left", skewed_like=skew_reference
        )
        with_vectors = lookup_join(
            with_users, movies, "movie_id", "left", skewed_like=skew_reference
        )
        score = self._score("user_vector", "movie_vector")
        return with_vectors.select(*pairs.columns, score.alias(output_column))

    @property
    def score_grid(self) -> ScoreMatrixFn:
        """A function that scores all pairs from matrices of user and movie vectors."""
        return partial(network.score_grid, self.layers) if self.layers else dot_grid

    def for_users(self, users: DataFrame) -> "RatingModel":
        """Return the model filtered to the ``user_id`` values in ``users``."""
        user_ids = get_distinct_values(users, "user_id")
        return replace(self, users=self.users.join(user_ids, "user_id", "left_semi"))

    def for_movies(self, movies: DataFrame) -> "RatingModel":
        """Return the model filtered to the ``movie_id`` values in ``movies``."""
        return replace(self, movies=self.movies.join(movies, "movie_id", "left_semi"))

    def truncated(self, rank: int) -> "RatingModel":
        """Return the dot-product model truncated to its first ``rank`` factors."""
        if self.layers or not 0 < rank <= self.rank:
            raise ValueError(
                f"Only a dot model can be cut, and only to a rank of 1 to {self.rank}"
            )
        sliced = {"vector": F.slice("vector", 1, rank)}
        return RatingModel(
            self.users.withColumns(sliced), self.movies.withColumns(sliced), rank
        )

    def covering_users(self, users: DataFrame) -> "RatingModel":
        """Extend the model to every ``user_id`` given, using the mean vector for cold-start users."""
        unknown_users = get_distinct_values(users, "user_id").join(
            self.users, "user_id", "left_anti"
        )
        imputed_users = unknown_users.withColumn(
            "vector", lit(self.average_vector("user"))
        )
        return replace(self, users=self.users.unionByName(imputed_users))

    def average_vector(self, side: str) -> list[float]:
        """Return the mean ``user`` or ``movie`` vector, or all ones if that side is empty."""
        vectors = self.users if side == "user" else self.movies
        means = (f"coalesce(avg(vector[{i}]), 1)" for i in range(self.rank))
        return list(vectors.selectExpr(*means).first())

    def vectors(self) -> DataFrame:
        """Return all vectors as ``side`` (``user`` or ``movie``), ``entity_id`` and ``vector``."""
        users = self.users.selectExpr(
            "'user' AS side", "user_id AS entity_id", "vector"
        )
        return users.union(self.movies.selectExpr("'movie'", "movie_id", "vector"))

    def _score(self, user_vector: str, movie_vector: str) -> Column:
        if not self.layers:
            return dot(user_vector, movie_vector, self.rank)
        layers, rank = self.layers, self.rank

        @arrow_udf("double")
        def predict_batch(users: pa.Array, movies: pa.Array) -> pa.Array:
            has_vectors = pc.and_(users.is_valid(), movies.is_valid())
            vectors = (
                to_matrix(side.filter(has_vectors), rank) for side in (users, movies)
            )
            predictions = pa.array(network.forward(layers, *vectors))
            return pc.replace_with_mask(
                pa.nulls(len(has_vectors), pa.float64()), has_vectors, predictions
            )

        return predict_batch(user_vector, movie_vector)
