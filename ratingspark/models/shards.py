"""Shard ratings once for reuse across training passes.

Ratings are hash-partitioned by user into *shards* of bounded size, each stored as one row of
arrays. This co-locates each user's data, so ratings are shuffled once and user vectors stay local.
Only shared vectors are exchanged between passes: those of the movies and of the few *split users*,
skewed keys whose ratings are too many for one shard and are distributed across all shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from ratingspark.cluster import checkpoint, core_count, materialise, task_count
from ratingspark.functions.arrow import to_single_list_array, flatten_lists, to_matrix
from ratingspark.operators.ratings import PAIR_COLUMNS, SIDES, filter_complete_ratings
from ratingspark.operators.skew import lookup_join

# Training rows are sharded using only training counts, so neither cluster size nor held-out rows
# affect the model.
ROWS_PER_SHARD = 125_000
SHARD_MULTIPLE = 8
# Add another wave of tasks only once each task has this many shards.
SHARDS_PER_TASK = 32
MAX_SHARDS_PER_TASK = 128
# Split a user across shards if their ratings exceed this fraction of one shard.
MAX_USER_SHARE = 0.25
# Hash buckets for skew detection. Per-user counts run only if a bucket exceeds the split threshold.
N_USER_GROUPS = 1 << 16
# Broadcast shared vectors up to this many values (256 MB). Above it, join them to the shards.
MAX_BROADCAST_NUMBERS = 32_000_000
# When vectors are joined, a task holds up to this many values (256 MB), or one shard's if larger.
MAX_JOINED_NUMBERS = 32_000_000
ROWS_PER_BATCH = 8192
# A task buffers this many ratings (30 MB) before flushing one bundle per shard.
ROWS_PER_BUNDLING = 1_000_000

MEMBERS_SCHEMA = (
    "shard int, n_split int, n_train int, "
    "user_ids array<bigint>, user_rows array<int>, movie_ids array<bigint>, movie_rows array<int>"
)
SHARD_SCHEMA = (
    f"{MEMBERS_SCHEMA}, users array<int>, movies array<int>, ratings array<double>"
)

# Maps each side (user or movie) to its sorted ids and the matching matrix of vectors.
SharedVectors = dict[str, tuple[np.ndarray, np.ndarray]]


class Rows(NamedTuple):
    """Ratings whose users and movies are encoded as indices into a shard's id arrays."""

    users: np.ndarray
    movies: np.ndarray
    ratings: np.ndarray


class Shard:
    """In-memory view of one shard within a task.

    Attributes:
        train: Training rows.
        held_out: Rows used only for scoring.
        user_ids: User ids in the shard. The first ``n_split`` also occur in other shards.
        movie_ids: Movie ids in the shard.
        user_rows: Training row count per user in this shard. ``movie_rows`` is the same per movie.
        movie_vectors: Current vector of each movie, or zeros if it is missing from the model.
        split_vectors: Current vector of each split user, or zeros if it is missing from the model.
        is_scorable: Mask of held-out rows whose user and movie are both in the model.
    """

    def __init__(self, row: pa.RecordBatch, shared_vectors: SharedVectors):
        self.row = row
        self.number = row["shard"][0].as_py()
        self.n_split = row["n_split"][0].as_py()
        self.user_ids, self.movie_ids = (
            flatten_lists(row[f"{side}_ids"]) for side in SIDES
        )
        self.user_rows, self.movie_rows = (
            flatten_lists(row[f"{side}_rows"]) for side in SIDES
        )
        n_train = row["n_train"][0].as_py()
        columns = [flatten_lists(row[c]) for c in Rows._fields]
        self.train = Rows(*(column[:n_train] for column in columns))
        self.held_out = Rows(*(column[n_train:] for column in columns))

        self.movie_vectors, is_known_movie = _lookup_vectors(
            self.movie_ids, *shared_vectors["movie"]
        )
        self.split_vectors, is_known_split = _lookup_vectors(
            self.user_ids[: self.n_split], *shared_vectors["user"]
        )
        is_known_user = np.concatenate(
            [is_known_split, self.user_rows[self.n_split :] > 0]
        )
        self.is_scorable = (
            is_known_user[self.held_out.users] & is_known_movie[self.held_out.movies]
        )


@dataclass(frozen=True)
class Shards:
    """Checkpointed shards, with the ``side`` and ``id`` of each trained vector that they share."""

    rows: DataFrame
    shared_ids: DataFrame
    n_partitions: int
    n_movies: int
    n_split_users: int
    mean_rating: float
    largest_rating: float
    _placed: dict[int, DataFrame] = field(default_factory=dict, init=False)
    _routes: dict[int, DataFrame] = field(default_factory=dict, init=False)

    @property
    def movie_ids(self) -> DataFrame:
        return self.shared_ids.filter("side = 'movie'").select("id")

    def given(
        self,
        shared_vectors: DataFrame,
        width: int,
        shard_state: DataFrame | None = None,
    ) -> "SuppliedShards":
        """Attach a ``vector`` of length ``width`` for each of ``shared_ids``.

        The vectors are broadcast if they are small enough. ``shard_state`` may provide extra
        columns per ``shard``, such as the parameters it has learned so far.
        """
        broadcast, n_runs = None, self.n_partitions
        n_values = (self.n_movies + self.n_split_users) * (width + 1)
        if n_values <= MAX_BROADCAST_NUMBERS:
            sc = self.rows.sparkSession.sparkContext
            broadcast = sc.broadcast(
                _group_vectors_by_side(shared_vectors.toArrow(), width)
            )
        elif n_values > MAX_JOINED_NUMBERS:
            shards_per_run = max(
                1, MAX_JOINED_NUMBERS // (ROWS_PER_SHARD * (width + 1))
            )
            n_runs *= math.ceil(MAX_SHARDS_PER_TASK / shards_per_run)
        return SuppliedShards(
            self, shared_vectors, width, broadcast, shard_state, n_runs
        )

    @property
    def width_per_task(self) -> int:
        """Maximum width at which all shared vectors fit in a task and are sent to it only once."""
        return max(
            1, MAX_JOINED_NUMBERS // max(self.n_movies + self.n_split_users, 1) - 1
        )

    def in_runs(self, rows: DataFrame, n_runs: int) -> DataFrame:
        """Repartition rows by ``run``, a group of shards that are read together."""
        with_run = rows.withColumn("run", col("shard") % n_runs)
        return with_run.repartitionById(self.n_partitions, "run")

    def placed(self, n_runs: int) -> DataFrame:
        """Partition the shards by ``run`` and cache them, so joins on ``run`` do not shuffle them.

        Caching is needed because Spark does not preserve a checkpoint's partitioning. Lost cache
        partitions are recomputed from the checkpoint.
        """
        if n_runs not in self._placed:
            self._placed[n_runs] = self.in_runs(self.rows, n_runs).persist(
                StorageLevel.DISK_ONLY
            )
            self._placed[n_runs].count()
        return self._placed[n_runs]

    def routes(self, n_runs: int) -> DataFrame:
        """Return the distinct shared vector keys (``side``, ``id``) each ``target`` run needs."""
        if n_runs not in self._routes:
            shared_members = build_shard_members(self.rows).filter("is_shared")
            by_run = shared_members.selectExpr(
                f"shard % {n_runs} AS target", "side", "id"
            )
            self._routes[n_runs] = checkpoint(by_run.distinct())
        return self._routes[n_runs]

    def uncache(self) -> None:
        """Unpersist the cached shards after the last pass. The shards remain usable."""
        for rows in list(self._placed.values()):
            rows.unpersist()


@dataclass(frozen=True)
class SuppliedShards:
    """Shards paired with a snapshot of their shared vectors."""

    shards: Shards
    shared: DataFrame
    width: int
    broadcast: Broadcast | None
    own: DataFrame | None
    n_runs: int

    def release(self) -> None:
        """Destroy the broadcast. Call only after all ``map`` results are stored or collected."""
        if self.broadcast is not None:
            self.broadcast.destroy()

    def map(self, func: Callable[[Shard], pa.RecordBatch], schema: str) -> DataFrame:
        """Apply ``func`` to each shard and return the output as a DataFrame."""
        return self.map_runs(lambda shards: map(func, shards), schema)

    def map_runs(
        self, func: Callable[[Iterable[Shard]], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each run, a group of shards that a task reads together."""
        broadcast, width = self.broadcast, self.width

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for output in func(_iter_shards(batches, broadcast.value)):
                yield from pa.table(output).to_batches(ROWS_PER_BATCH)

        def map_cogroup(shard_rows: pa.Table, vectors: pa.Table) -> pa.Table:
            outputs = func(
                _iter_shards(
                    shard_rows.to_batches(), _group_vectors_by_side(vectors, width)
                )
            )
            return pa.Table.from_batches(
                pa.Table.from_batches(outputs).to_batches(ROWS_PER_BATCH)
            )

        shards = self.shards
        if broadcast is not None and self.own is None:
            return shards.rows.mapInArrow(map_partition, schema)
        rows = shards.placed(self.n_runs)
        if self.own is not None:
            shard_state = shards.in_runs(self.own, self.n_runs).withColumnRenamed(
                "shard", "owner"
            )
            # A direct equality would make the shard a join key and force a shuffle of the ratings.
            rows = rows.join(shard_state.hint("shuffle_hash"), "run").filter(
                "shard - owner = 0"
            )
        if broadcast is not None:
            return rows.mapInArrow(map_partition, schema)
        vectors = shards.routes(self.n_runs).join(
            self.shared.hint("merge"), ["side", "id"]
        )
        by_run = vectors.repartitionById(shards.n_partitions, "target").groupBy(
            "target"
        )
        return rows.groupBy("run").cogroup(by_run).applyInArrow(map_cogroup, schema)


def pack(ratings: DataFrame, held_out: Column | None = None) -> Shards:
    """Partition the complete rows of ``ratings`` into shards, preserving duplicates.

    Rows matching ``held_out`` are excluded from training, but are co-located with their user so
    that they can be scored without a join.
    """
    is_held_out = lit(False) if held_out is None else held_out
    ratings = filter_complete_ratings(ratings).select(
        *PAIR_COLUMNS, "rating", is_held_out.alias("is_held_out")
    )
    train_rating = when(~col("is_held_out"), col("rating"))
    count_exprs = count("*").alias("n"), count(train_rating).alias("n_train")
    bucket_stats = ratings.groupBy(pmod(xxhash64("user_id"), N_USER_GROUPS)).agg(
        *count_exprs,
        F.sum(train_rating).alias("total"),
        F.max(F.abs(train_rating)).alias("largest"),
    )
    mean_expr = try_divide(F.sum("total"), F.sum("n_train"))
    global_stats = bucket_stats.agg(
        F.sum("n_train"), F.max("n"), mean_expr, F.max("largest")
    )
    n_train, max_bucket_rows, mean_rating, max_abs_rating = global_stats.fillna(
        0
    ).first()
    n_shards = SHARD_MULTIPLE * max(
        1, math.ceil(n_train / (SHARD_MULTIPLE * ROWS_PER_SHARD))
    )
    n_partitions = _partition_count(ratings.sparkSession, n_shards)

    sharded = ratings.withColumns(
        {
            "shard": pmod(xxhash64("user_id"), n_shards).cast("int"),
            "copies": lit(1),
            "is_split": lit(False),
        }
    )
    if max_bucket_rows > (skew_threshold := MAX_USER_SHARE * n_train / n_shards):
        user_counts = ratings.groupBy("user_id").agg(*count_exprs)
        # If a user is skewed only because of held-out rows, keep their training rows in one shard.
        is_train_skewed = (col("n_train") > skew_threshold).alias("trains_apart")
        skewed_users = user_counts.filter(col("n") > skew_threshold).select(
            "user_id", is_train_skewed
        )
        flagged = lookup_join(
            sharded, materialise(skewed_users), "user_id", "left", skewed_like=ratings
        )
        flagged = flagged.withColumn("is_split", isnotnull("trains_apart"))
        should_distribute = col("is_split") & (col("trains_apart") | col("is_held_out"))
        distributed = _distribute_ratings(
            flagged.filter(should_distribute).select(*ratings.columns), n_shards
        )
        sharded = (
            flagged.filter(~should_distribute)
            .drop("trains_apart")
            .unionByName(distributed)
        )

    by_shard = (
        _bundle_by_shard(sharded)
        .repartitionById(n_partitions, "shard")
        .groupBy("shard")
    )
    rows = checkpoint(by_shard.applyInArrow(_merge_bundles, SHARD_SCHEMA))
    shared_members = build_shard_members(rows).filter("is_shared AND n_rows > 0")
    shared_ids = checkpoint(shared_members.select("side", "id").distinct())
    side_counts = shared_ids.agg(*(count_if(col("side") == side) for side in SIDES))
    n_split_users, n_movies = side_counts.first()
    return Shards(
        rows,
        shared_ids,
        n_partitions,
        n_movies,
        n_split_users,
        mean_rating,
        max_abs_rating,
    )


def build_shard_members(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode each ``shard`` into one row per user or movie, users first, indexed by ``place``.

    Also returns ``side``, ``id``, ``n_rows`` (training rows in the shard) and ``is_shared``.
    """
    exploded = rows.select(
        "*", posexplode(concat("user_ids", "movie_ids")).alias("place", "id")
    )
    is_user = "place < size(user_ids)"
    return exploded.selectExpr(
        "shard",
        "place",
        f"IF({is_user}, 'user', 'movie') AS side",
        "id",
        f"IF({is_user}, user_rows[place], movie_rows[place - size(user_ids)]) AS n_rows",
        f"place < n_split OR NOT {is_user} AS is_shared",
        *extra_columns,
    )


def _partition_count(spark: SparkSession, n_shards: int) -> int:
    """Return the smallest partition count that keeps the cores busy.

    Fewer partitions are cheaper because each emits a partial sum per movie on every pass.
    """
    n_cores = core_count(spark)
    n_waves = math.ceil(n_shards / (n_cores * SHARDS_PER_TASK))
    n_tasks = min(n_waves * n_cores, task_count(spark), n_shards)
    return max(n_tasks, math.ceil(n_shards / MAX_SHARDS_PER_TASK))


def _distribute_ratings(ratings: DataFrame, n_shards: int) -> DataFrame:
    """Hash rows across all shards, spreading duplicates evenly over consecutive shards."""
    shard_offsets = explode(sequence(lit(0), least("count", lit(n_shards)) - 1))
    first_shard = pmod(xxhash64(*ratings.columns), n_shards)
    copies = expr(f"(count - turn + {n_shards - 1}) DIV {n_shards}")
    return (
        ratings.groupBy(*ratings.columns)
        .count()
        .withColumn("turn", shard_offsets)
        .select(
            *ratings.columns,
            ((first_shard + col("turn")) % n_shards).cast("int").alias("shard"),
            copies.cast("int").alias("copies"),
            lit(True).alias("is_split"),
        )
    )


def _bundle_by_shard(sharded: DataFrame) -> DataFrame:
    """Pack each shard's rows into one array per column, map-side, to cut shuffle and sort cost."""
    array_fields = (
        f"{name} array<{dtype}>" for name, dtype in sharded.dtypes if name != "shard"
    )
    max_rows = ROWS_PER_BUNDLING

    def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_rows:
                yield _build_bundle_batch(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _build_bundle_batch(pa.Table.from_batches(buffer))

    return sharded.mapInArrow(bundle_partition, ", ".join(["shard int", *array_fields]))


def _build_bundle_batch(rows: pa.Table) -> pa.RecordBatch:
    """Build one row of arrays per shard, sorted by user id for better compression."""
    shard_ids = rows["shard"].to_numpy()
    order = np.lexsort((rows["user_id"].to_numpy(), shard_ids))
    unique_shard_ids, starts = np.unique(shard_ids[order], return_index=True)
    offsets = pa.array(np.append(starts, len(rows)), pa.int32())
    array_columns = {
        name: pa.ListArray.from_arrays(offsets, rows[name].combine_chunks().take(order))
        for name in rows.drop_columns("shard").column_names
    }
    return pa.record_batch({"shard": unique_shard_ids} | array_columns)


def _merge_bundles(rows: pa.Table) -> pa.Table:
    """Merge a shard's bundles into one row, sorted so the result is independent of input order."""
    user_ids, user_idx = np.unique(flatten_lists(rows["user_id"]), return_inverse=True)
    movie_ids, movie_idx = np.unique(
        flatten_lists(rows["movie_id"]), return_inverse=True
    )
    pair_key = user_idx * len(movie_ids) + movie_idx
    is_split = np.bincount(user_idx, flatten_lists(rows["is_split"])) > 0
    split_first = np.argsort(~is_split, kind="stable")
    user_ids = user_ids[split_first]
    user_idx = np.argsort(split_first)[user_idx]

    ratings = flatten_lists(rows["rating"])
    copies = flatten_lists(rows["copies"])
    is_held_out = flatten_lists(rows["is_held_out"])
    order = np.lexsort((ratings, pair_key, is_held_out))
    order = np.repeat(order, copies[order])
    n_train = copies[~is_held_out].sum()
    user_idx = user_idx[order].astype(np.int32)
    movie_idx = movie_idx[order].astype(np.int32)
    scalars = {
        "shard": rows["shard"][0].as_py(),
        "n_split": is_split.sum(),
        "n_train": n_train,
    }
    arrays = {
        "user_ids": user_ids,
        "user_rows": np.bincount(user_idx[:n_train], minlength=len(user_ids)).astype(
            np.int32
        ),
        "movie_ids": movie_ids,
        "movie_rows": np.bincount(movie_idx[:n_train], minlength=len(movie_ids)).astype(
            np.int32
        ),
        "users": user_idx,
        "movies": movie_idx,
        "ratings": ratings[order],
    }
    return pa.table(
        {name: pa.array([value], pa.int32()) for name, value in scalars.items()}
        | {name: to_single_list_array(array) for name, array in arrays.items()}
    )


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shared_vectors: SharedVectors
) -> Iterator[Shard]:
    return (
        Shard(batch.slice(i, 1), shared_vectors)
        for batch in batches
        for i in range(len(batch))
    )


def _group_vectors_by_side(vectors: pa.Table, width: int) -> SharedVectors:
    by_side = {
        side: vectors.filter(pc.equal(vectors["side"], side)).sort_by("id")
        for side in SIDES
    }
    return {
        side: (rows["id"].to_numpy(), to_matrix(rows["vector"], width))
        for side, rows in by_side.items()
    }


def _lookup_vectors(
    ids: np.ndarray, known_ids: np.ndarray, known_vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the vector for each id (zeros if missing) and a mask of the ids that were found."""
    positions = np.searchsorted(known_ids, ids)
    is_known = np.searchsorted(known_ids, ids, "right") > positions
    vectors = np.zeros((len(ids), known_vectors.shape[1]))
    vectors[is_known] = known_vectors[positions[is_known]]
    return vectors, is_known
