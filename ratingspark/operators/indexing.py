"""Mappings from sparse user and movie ids to dense matrix indices."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from ratingspark.cluster import run_concurrently
from ratingspark.operators.ranking import number_rows
from ratingspark.operators.ratings import SIDES, get_distinct_values
from ratingspark.operators.skew import lookup_join


class Indices(NamedTuple):
    """The ``(user_id, user_index)`` and ``(movie_id, movie_index)`` lookup tables."""

    user_index: DataFrame
    movie_index: DataFrame

    def as_one_table(self) -> DataFrame:
        """Union both tables as ``side``, ``entity_id`` and ``dense_index``, plus any extra columns."""
        users, movies = (
            index.select(lit(side).alias("side"), "*").withColumnsRenamed(
                {f"{side}_id": "entity_id", f"{side}_index": "dense_index"}
            )
            for side, index in zip(SIDES, self)
        )
        return users.unionByName(movies)

    def shape(self) -> DataFrame:
        """Return the matrix dimensions as a single row with ``n_users`` and ``n_movies``."""
        count_exprs = (
            count_if(col("side") == side).alias(f"n_{side}s") for side in SIDES
        )
        return self.as_one_table().agg(*count_exprs)


def dense_index(
    ratings: DataFrame, side: str, taken: DataFrame | None = None
) -> DataFrame:
    """Assign consecutive zero-based indices to the ``user`` or ``movie`` ids, in ascending order.

    If an existing index is passed as ``taken``, only new ids are returned, with indices that
    continue after the existing ones.
    """
    id_col, index_col = f"{side}_id", f"{side}_index"
    ids = get_distinct_values(ratings, id_col)
    if taken is None:
        return number_rows(ids, [id_col], index_col)
    new_index = number_rows(ids.join(taken, id_col, "left_anti"), [id_col], index_col)
    return new_index.withColumn(index_col, col(index_col) + taken.count())


def build_id_indices(ratings: DataFrame, taken: Indices | None = None) -> Indices:
    """Build the ``dense_index`` for users and movies concurrently."""
    sides = zip(SIDES, taken or (None, None))
    jobs = [
        partial(dense_index, ratings, side, existing_index)
        for side, existing_index in sides
    ]
    return Indices(*run_concurrently(ratings.sparkSession, *jobs))


def attach_indices(
    ratings: DataFrame, indices: Indices, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add ``user_index`` and ``movie_index``. Rows that lack either id are dropped."""
    skew_reference = ratings if skewed_like is None else skewed_like
    with_movie_index = lookup_join(
        ratings, indices.movie_index, "movie_id", skewed_like=skew_reference
    )
    indexed = lookup_join(
        with_movie_index, indices.user_index, "user_id", skewed_like=skew_reference
    )
    return indexed.select(*ratings.columns, "user_index", "movie_index")


def encode_ids(ratings: DataFrame, indices: Indices) -> DataFrame:
    """Replace the user and movie ids in ``ratings`` with their dense indices."""
    return attach_indices(ratings, indices).select(
        "user_index", "movie_index", "rating"
    )


def lookup_user_index(
    user_index: DataFrame, train: DataFrame, users: DataFrame
) -> DataFrame:
    """Return the matrix row index of each user in ``users`` who has a rating in ``train``."""
    train_users = get_distinct_values(train, "user_id").join(
        get_distinct_values(users, "user_id"), "user_id"
    )
    return user_index.join(train_users, "user_id", "left_semi")
