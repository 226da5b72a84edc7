"""Top-N movie retrieval for vector models, without a user-movie cross join.

A task scores a batch of users against a block of movies as one matrix and emits only the top N.
A catalogue within the size limit is broadcast as a single block and scored against each user batch.
A larger one is split into blocks that are cogrouped with user shards, and the results are merged.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64

from ratingspark.cluster import materialise, task_count
from ratingspark.functions.arrow import list_parent_indices, flatten_lists, to_matrix
from ratingspark.functions.selection import top_n_per_row
from ratingspark.operators.ranking import get_top_n_per_group
from ratingspark.operators.ratings import filter_by_catalogue, drop_null_ids
from ratingspark.operators.skew import repeat_rows, repartition_evenly

# Maximum number of vector elements in a movie block or user shard: 32 MB of doubles.
MAX_BLOCK_NUMBERS = 4_000_000
SCORES_PER_BATCH = 1 << 19
MOVIES_PER_STRIPE = 128

MATCHES_SCHEMA = "user_id bigint, rank int, movie_id bigint, score double"

ScoreMatrixFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class TopNResult(NamedTuple):
    """Parallel arrays with one entry per match: user row, movie column, rank and score."""

    rows: np.ndarray
    columns: np.ndarray
    ranks: np.ndarray
    scores: np.ndarray


def dot_grid(users: np.ndarray, movies: np.ndarray) -> np.ndarray:
    """Compute the dot product of every user vector with every movie vector."""
    return users @ movies.T


@dataclass(frozen=True)
class TopNSearch:
    """A search for the top ``n`` movies by ``score_grid``, over vectors of dimension ``width``.

    Ties are broken by lowest ``movie_id``, after rounding scores to ``tie_digits`` if it is set.
    """

    n: int
    width: int
    score_grid: ScoreMatrixFn = dot_grid
    tie_digits: int | None = None

    def winners(self, users: pa.RecordBatch, block: pa.Table) -> TopNResult:
        """Find each user's top movies within ``block``, which must be sorted by movie id."""
        movie_ids = block["movie_id"].to_numpy()
        movie_vectors = to_matrix(block["vector"], self.width)
        duplicate_indices, first_indices = _find_duplicate_rows(movie_vectors)
        batch_size = max(1, SCORES_PER_BATCH // max(1, len(block)))
        results = []
        for start in range(0, len(users), batch_size):
            batch = users.slice(start, batch_size)
            scores = self.score_grid(to_matrix(batch["vector"]), movie_vectors)
            # Rounding in a matrix product depends on position, but equal vectors must tie.
            scores[:, duplicate_indices] = scores[:, first_indices]
            if "seen" in batch.schema.names:
                seen_columns = np.searchsorted(movie_ids, flatten_lists(batch["seen"]))
                scores[list_parent_indices(batch["seen"]), seen_columns] = -np.inf
            rows, columns, ranks = top_n_per_row(scores, self.n, self.tie_digits)
            results.append((start + rows, columns, ranks, scores[rows, columns]))
        return TopNResult(*map(np.concatenate, zip(*results)))

    def matches(self, users: pa.RecordBatch, block: pa.Table) -> pa.RecordBatch:
        """Return the result of ``winners`` as a record batch with ``MATCHES_SCHEMA``."""
        rows, columns, ranks, scores = self.winners(users, block)
        return pa.record_batch(
            {
                "user_id": users["user_id"].to_numpy()[rows],
                "rank": ranks,
                "movie_id": block["movie_id"].to_numpy()[columns],
                "score": scores,
            }
        )


class PrunedTopNSearch(TopNSearch):
    """A dot product search that scores movies in descending norm order and stops early.

    A score is bounded by the product of its vectors' norms, so a user's search ends once that bound
    falls to their n-th best score. Only a movie that at best ties with that score can be missed.
    """

    def winners(self, users: pa.RecordBatch, block: pa.Table) -> TopNResult:
        if "seen" in users.schema.names:
            raise ValueError("A pruned search cannot leave out seen movies")
        user_vectors = to_matrix(users["vector"])
        movie_vectors = to_matrix(block["vector"], self.width)
        user_norms = np.linalg.norm(user_vectors, axis=1)
        movie_norms = np.linalg.norm(movie_vectors, axis=1)
        norm_order = np.argsort(-movie_norms, kind="stable")
        top_scores = np.full((len(users), self.n), -np.inf)
        top_columns = np.full((len(users), self.n), -1)
        active_users = np.arange(len(users))
        for start in range(0, len(movie_vectors), MOVIES_PER_STRIPE):
            stripe = norm_order[start : start + MOVIES_PER_STRIPE]
            active_users = active_users[
                top_scores[active_users, -1]
                < user_norms[active_users] * movie_norms[stripe[0]]
            ]
            if not len(active_users):
                break
            scores = np.hstack(
                [
                    top_scores[active_users],
                    user_vectors[active_users] @ movie_vectors[stripe].T,
                ]
            )
            columns = np.hstack(
                [top_columns[active_users], np.tile(stripe, (len(active_users), 1))]
            )
            rows, selected, ranks = top_n_per_row(scores, self.n)
            top_scores[active_users[rows], ranks - 1] = scores[rows, selected]
            top_columns[active_users[rows], ranks - 1] = columns[rows, selected]
        # Rescore the matches pair by pair, so that equal vectors tie exactly.
        rows, positions = np.nonzero(top_columns >= 0)
        columns = top_columns[rows, positions]
        scores = (user_vectors[rows] * movie_vectors[columns]).sum(axis=1)
        order = np.lexsort((columns, -scores, rows))
        return TopNResult(
            rows, columns[order], (positions + 1).astype(np.int32), scores[order]
        )


def find_top_matches(
    users: DataFrame,
    movies: DataFrame,
    search: TopNSearch,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return the exact top movies for each user, as ``(user_id, rank, movie_id, score)``.

    Args:
        users: One ``vector`` per ``user_id``.
        movies: One ``vector`` per candidate ``movie_id``.
        search: The number of matches to return and how to score them.
        seen: Pairs of ``user_id`` and ``movie_id`` to exclude.
    """
    block = broadcast_block(movies.select("movie_id", "vector"), search.width)
    if block is None:
        return _find_top_matches_blockwise(users, movies, search, seen)

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield search.matches(batch, block.value)

    query_users = with_seen(users.select("user_id", "vector"), seen, movies)
    return query_users.mapInArrow(match_batches, MATCHES_SCHEMA)


def broadcast_block(movies: DataFrame, width: int) -> Broadcast | None:
    """Broadcast movies as an Arrow table sorted by id, or return None if they exceed one block."""
    max_rows = MAX_BLOCK_NUMBERS // max(width, 1)
    block = movies.limit(max_rows + 1).toArrow()
    if len(block) > max_rows:
        return None
    return movies.sparkSession.sparkContext.broadcast(
        block.sort_by("movie_id").combine_chunks()
    )


def with_seen(users: DataFrame, seen: DataFrame | None, block: DataFrame) -> DataFrame:
    """Repartition users and, if ``seen`` is given, add each user's seen movies within ``block``."""
    users = repartition_evenly(users, "user_id")
    if seen is None:
        return users
    return users.join(_aggregate_seen_sets(seen, block, "user_id"), "user_id", "left")


def _aggregate_seen_sets(seen: DataFrame, movies: DataFrame, *keys: str) -> DataFrame:
    """Collect the set of seen candidate movies per key. Each set is bounded by the block size."""
    candidates = filter_by_catalogue(
        drop_null_ids(seen).select(*keys, "movie_id"), movies
    )
    return (
        candidates.groupBy(*keys)
        .agg(collect_set("movie_id").alias("seen"))
        .hint("merge")
    )


def _find_duplicate_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of duplicate rows and, for each, the index of its first occurrence."""
    _, first_indices, inverse = np.unique(
        matrix, axis=0, return_index=True, return_inverse=True
    )
    duplicate_indices = np.flatnonzero(first_indices[inverse] != np.arange(len(matrix)))
    return duplicate_indices, first_indices[inverse[duplicate_indices]]


def _find_top_matches_blockwise(
    users: DataFrame, movies: DataFrame, search: TopNSearch, seen: DataFrame | None
) -> DataFrame:
    """Implement ``find_top_matches`` for a catalogue too large to broadcast."""
    users = materialise(users.select("user_id", "vector"))
    movies = materialise(movies.select("movie_id", "vector"))
    n_blocks = math.ceil(movies.count() * search.width / MAX_BLOCK_NUMBERS)
    min_shards_for_memory = (
        users.count() * (search.width + search.n) / MAX_BLOCK_NUMBERS
    )
    n_shards = math.ceil(
        max(min_shards_for_memory, task_count(users.sparkSession) / n_blocks)
    )
    block_id = pmod(xxhash64("movie_id"), n_blocks)
    shard_id = pmod(xxhash64("user_id"), n_shards)

    shards = users.withColumns({"shard": shard_id, "copies": lit(n_blocks)})
    shards = repeat_rows(shards, "copies", "block")
    if seen is not None:
        seen_sets = _aggregate_seen_sets(
            seen.withColumn("block", block_id), movies, "user_id", "block"
        )
        shards = shards.join(seen_sets, ["user_id", "block"], "left")
    blocks = movies.withColumns({"block": block_id, "copies": lit(n_shards)})
    blocks = repeat_rows(blocks, "copies", "shard")

    def match_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        block = block.sort_by("movie_id").combine_chunks()
        results = [
            search.matches(batch, block) for batch in shard.to_batches() if len(batch)
        ]
        return pa.Table.from_batches(results) if results else pa.table({})

    keys = "shard", "block"
    cogrouped = (
        repartition_evenly(shards, *keys)
        .groupBy(*keys)
        .cogroup(repartition_evenly(blocks, *keys).groupBy(*keys))
    )
    block_matches = cogrouped.applyInArrow(match_shard, MATCHES_SCHEMA)
    digits = search.tie_digits
    score = col("score") if digits is None else F.round("score", digits)
    return get_top_n_per_group(
        block_matches, "user_id", [score.desc(), "movie_id"], search.n
    )
