"""Alternating updates of user and movie vectors in a single pass over the shards.

Both least squares and singular value decomposition compute each vector from a sum over ratings.
Ratings are sharded by user, so each shard computes its user vectors locally and emits only a partial
sum per movie. Users split across shards are handled first, in a small separate pass.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ratingspark.cluster import checkpoint
from ratingspark.functions.arrow import from_matrix, to_matrix
from ratingspark.models.history import ERRORS_SCHEMA, measure
from ratingspark.models.model import RatingModel
from ratingspark.models.shards import Shard, Shards, SuppliedShards

VECTORS_SCHEMA = "id bigint, vector array<double>"
# Each task combines its shards' partial sums and flushes once they exceed this many values (256 MB).
MAX_COMBINED_NUMBERS = 32_000_000

# Ids in ascending order, and a matrix with one row of sums per id.
PartialSums = tuple[np.ndarray, np.ndarray]


class Edges(NamedTuple):
    """Ratings as bipartite graph edges, from source indices to ``n_targets`` target indices."""

    sources: np.ndarray
    targets: np.ndarray
    ratings: np.ndarray
    n_targets: int


class UpdateRule(Protocol):
    """Interface for computing target vectors from ratings and source vectors."""

    def gather(self, edges: Edges, vectors: np.ndarray) -> np.ndarray:
        """Return one row of partial sums per target. Rows are additive across shards."""

    def finish(self, sums: np.ndarray) -> np.ndarray:
        """Return one vector per row of fully aggregated sums. A row may cover zero ratings."""


@dataclass(frozen=True)
class Sweep:
    """One iteration of an update rule, starting from the ``(id, vector)`` rows in ``movies``."""

    shards: Shards
    rule: UpdateRule
    movies: DataFrame
    width: int

    def map(
        self, func: Callable[[Shard, np.ndarray], pa.RecordBatch], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard and its matrix of user vectors."""
        rule = self.rule
        return self._supplied.map(
            lambda shard: func(shard, _compute_user_vectors(rule, shard)), schema
        )

    def model(self) -> RatingModel:
        """Build a dot-product model from the movie vectors and the derived user vectors."""

        def select_unsplit_users(shard: Shard, users: np.ndarray) -> pa.RecordBatch:
            indices = shard.n_split + np.flatnonzero(shard.user_rows[shard.n_split :])
            # Identical ratings give identical vectors, which compress better when adjacent.
            indices = indices[np.argsort(users.sum(axis=1)[indices], kind="stable")]
            return _to_vector_batch(shard.user_ids[indices], users[indices])

        split_users = self._supplied.shared.filter("side = 'user'").select(
            "id", "vector"
        )
        users = self.map(select_unsplit_users, VECTORS_SCHEMA).union(split_users)
        return RatingModel(
            users.withColumnRenamed("id", "user_id"),
            self.movies.withColumnRenamed("id", "movie_id"),
            self.width,
        )

    def errors(self) -> DataFrame:
        """Return the model's error totals per shard."""
        return self.map(measure, ERRORS_SCHEMA)

    def next_movies(self) -> DataFrame:
        """Compute each movie's updated ``(id, vector)`` from the user vectors."""
        rule = self.rule

        def compute_movie_sums(shard: Shard) -> PartialSums:
            users, movies, ratings = shard.train
            edges = Edges(users, movies, ratings, len(shard.movie_ids))
            return _partial_sums(
                rule, edges, shard.movie_ids, _compute_user_vectors(rule, shard)
            )

        return _aggregate_partial_sums(self._supplied, compute_movie_sums, rule)

    def release(self) -> None:
        """Release the vectors sent to the shards. Materialise all derived results first."""
        if supplied := vars(self).pop("_supplied", None):
            supplied.release()

    @cached_property
    def _supplied(self) -> SuppliedShards:
        """The shards with the movie vectors and the derived split-user vectors attached."""
        rule = self.rule
        movies = self.movies.select(lit("movie").alias("side"), "id", "vector")
        with_movies = self.shards.given(movies, self.width)
        if not self.shards.n_split_users:
            return with_movies

        def compute_split_user_sums(shard: Shard) -> PartialSums:
            is_split_user = shard.train.users < shard.n_split
            users, movies, ratings = (column[is_split_user] for column in shard.train)
            edges = Edges(movies, users, ratings, shard.n_split)
            return _partial_sums(
                rule, edges, shard.user_ids[: shard.n_split], shard.movie_vectors
            )

        users = checkpoint(
            _aggregate_partial_sums(with_movies, compute_split_user_sums, rule)
        )
        with_movies.release()
        return self.shards.given(
            movies.union(users.select(lit("user"), "*")), self.width
        )


def sum_vectors(
    vectors: DataFrame, finalise: Callable[[np.ndarray], np.ndarray] = np.asarray
) -> DataFrame:
    """Sum vectors by ``id`` with a streaming sort-based aggregation, then apply ``finalise``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids, sums = np.empty(0, np.int64), None
        for batch in batches:
            next_ids, starts = np.unique(batch["id"].to_numpy(), return_index=True)
            next_sums = np.add.reduceat(to_matrix(batch["vector"]), starts)
            if len(ids) and ids[-1] == next_ids[0]:
                next_sums[0] += sums[-1]
                ids, sums = ids[:-1], sums[:-1]
            if len(ids):
                yield _to_vector_batch(ids, finalise(sums))
            ids, sums = next_ids, next_sums
        if len(ids):
            yield _to_vector_batch(ids, finalise(sums))

    return (
        vectors.repartition("id")
        .sortWithinPartitions("id")
        .mapInArrow(aggregate_partition, VECTORS_SCHEMA)
    )


def group_by_degree(
    edges: Edges, max_edges: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield groups of targets with the same degree, each with its matrix of edge indices.

    Each group covers about ``max_edges`` edges and can be computed as one batched matrix product.
    """
    degrees = np.bincount(edges.targets, minlength=edges.n_targets)
    targets = np.argsort(degrees, kind="stable")
    # Use the smallest dtype, since NumPy radix-sorts integers of up to 16 bits in linear time.
    positions = np.empty(len(targets), np.min_scalar_type(len(targets)))
    positions[targets] = np.arange(len(targets))
    order = np.argsort(positions.take(edges.targets), kind="stable")
    for degree, bucket_size in np.transpose(
        np.unique(degrees, return_counts=True)
    ).tolist():
        bucket = targets[:bucket_size]
        edge_indices = order[: bucket_size * degree].reshape(bucket_size, degree)
        targets = targets[bucket_size:]
        order = order[edge_indices.size :]
        if degree:
            group_size = max(1, max_edges // degree)
            for start in range(0, bucket_size, group_size):
                yield bucket[start : start + group_size], edge_indices[
                    start : start + group_size
                ]


def _aggregate_partial_sums(
    shards: SuppliedShards,
    compute_sums: Callable[[Shard], PartialSums],
    rule: UpdateRule,
) -> DataFrame:
    """Combine partial sums map-side, reduce them across tasks and apply ``rule.finish``."""

    def combine(task_shards: Iterable[Shard]) -> Iterator[pa.RecordBatch]:
        acc = None
        for shard in task_shards:
            acc = (
                compute_sums(shard)
                if acc is None
                else _merge_partial_sums(acc, compute_sums(shard))
            )
            if acc[1].size > MAX_COMBINED_NUMBERS:
                yield _to_vector_batch(*acc)
                acc = None
        if acc is not None:
            yield _to_vector_batch(*acc)

    return sum_vectors(shards.map_runs(combine, VECTORS_SCHEMA), rule.finish)


def _partial_sums(
    rule: UpdateRule, edges: Edges, ids: np.ndarray, vectors: np.ndarray
) -> PartialSums:
    """Compute partial sums for the targets that have at least one edge."""
    has_edges = np.bincount(edges.targets, minlength=edges.n_targets) > 0
    targets = (np.cumsum(has_edges) - 1)[edges.targets]
    reindexed_edges = edges._replace(
        targets=targets, n_targets=np.count_nonzero(has_edges)
    )
    return ids[has_edges], rule.gather(reindexed_edges, vectors)


def _merge_partial_sums(acc: PartialSums, other: PartialSums) -> PartialSums:
    ids, sums = np.union1d(acc[0], other[0]), acc[1]
    if len(ids) > len(sums):
        sums = np.zeros((len(ids), sums.shape[1]))
        sums[np.searchsorted(ids, acc[0])] = acc[1]
    sums[np.searchsorted(ids, other[0])] += other[1]
    return ids, sums


def _compute_user_vectors(rule: UpdateRule, shard: Shard) -> np.ndarray:
    users, movies, ratings = shard.train
    edges = Edges(movies, users, ratings, len(shard.user_ids))
    vectors = rule.finish(rule.gather(edges, shard.movie_vectors))
    vectors[: shard.n_split] = shard.split_vectors
    return vectors


def _to_vector_batch(ids: np.ndarray, matrix: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"id": ids, "vector": from_matrix(matrix)})
