"""Mini-batch Adam training for the neural model and, optionally, the dot-product model.

In each epoch, every shard trains a model replica on its local rows, and the replicas are then
averaged, weighted by row count (Zinkevich et al., 2010). User vectors stay local to their shard.
Only the layer weights and the vectors of movies and split users are exchanged. Ratings are stored
once, so each epoch's checkpoint contains only the learned parameters.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, posexplode, when

from ratingspark.cluster import checkpoint, release_scratch_files, run_concurrently
from ratingspark.functions.arrow import to_single_list_array, flatten_lists
from ratingspark.functions.vectors import hashed_vector
from ratingspark.models import network
from ratingspark.models.history import ERRORS_SCHEMA, measure
from ratingspark.models.model import EPOCHS, RANK, SEED, RatingModel
from ratingspark.models.shards import (
    MEMBERS_SCHEMA,
    Shard,
    Shards,
    SuppliedShards,
    build_shard_members,
)

logger = logging.getLogger(__name__)

INIT_SCALE = 0.05

# A shard's learned parameters: its layer weights, and its user vectors followed by movie vectors.
_LEARNED_SCHEMA = f"{MEMBERS_SCHEMA}, weights array<float>, vectors array<float>"
_MEMBER_COLUMNS = [column.split()[0] for column in MEMBERS_SCHEMA.split(",")]


@dataclass(frozen=True)
class TrainingConfig:
    """Model architecture and training hyperparameters.

    Attributes:
        hidden: Widths of the hidden ReLU layers. None trains a plain dot-product model.
        layer_rate: Initial learning rate for the layers. It decays linearly over the epochs.
        vector_rate: Initial learning rate for the vectors, with the same decay. It is high because
            most vectors appear in only a few batches.
        vector_damping: Adam's epsilon for the vectors. It prevents a single small error from
            updating a vector as much as many large errors would.
        vector_penalty: L2 regularisation applied per rating to its user and movie vectors. If zero,
            training minimises the unregularised squared error.
    """

    rank: int = RANK
    hidden: tuple[int, ...] | None = (128, 32)
    n_epochs: int = EPOCHS
    batch_size: int = 500
    layer_rate: float = 0.003
    vector_rate: float = 0.15
    vector_damping: float = 0.3
    vector_penalty: float = 0.0
    seed: int = SEED

    @property
    def layer_sizes(self) -> tuple[int, ...]:
        return () if self.hidden is None else (2 * self.rank, *self.hidden, 1)


MLP_SETTINGS = TrainingConfig()
DOT_SETTINGS = TrainingConfig(
    hidden=None, vector_rate=0.3, vector_damping=3.0, vector_penalty=0.01
)


@dataclass(frozen=True)
class Epoch:
    """State after an epoch: per-shard parameters, shards with averaged vectors, and the layers."""

    learned: DataFrame
    supplied: SuppliedShards
    layers: tuple[network.Layer, ...]

    def model(self) -> RatingModel:
        rank = self.supplied.width
        local_vectors = _extract_vector_replicas(self.learned, rank).filter(
            "NOT is_shared"
        )
        vectors = local_vectors.select("side", "id", "vector").unionByName(
            self.supplied.shared
        )
        return RatingModel(
            vectors.filter("side = 'user'").selectExpr("id AS user_id", "vector"),
            self.supplied.shared.filter("side = 'movie'").selectExpr(
                "id AS movie_id", "vector"
            ),
            rank,
            self.layers,
        )

    def errors(self) -> DataFrame:
        layers = self.layers
        return self.supplied.map(
            lambda shard: measure(shard, _get_user_vectors(shard), layers),
            ERRORS_SCHEMA,
        )


def epochs(shards: Shards, settings: TrainingConfig = MLP_SETTINGS) -> Iterator[Epoch]:
    """Train for ``settings.n_epochs`` epochs. Only the latest two remain persisted and usable."""
    rank, sizes = settings.rank, settings.layer_sizes
    centre = 0.0 if sizes else math.sqrt(abs(shards.mean_rating) / rank)
    weights = network.initial_weights(sizes, shards.mean_rating, settings.seed)
    random_vector = hashed_vector("id", rank, settings.seed, centre, INIT_SCALE)
    initial_vector = when(col("side") == "user", lit([centre] * rank)).otherwise(
        random_vector
    )
    supplied = shards.given(
        shards.shared_ids.withColumn("vector", initial_vector), rank
    )
    recent_epochs = []
    for epoch in range(settings.n_epochs):
        train = partial(_train_shard, settings, epoch, centre, weights)
        learned = checkpoint(supplied.map(train, _LEARNED_SCHEMA))
        if not recent_epochs:
            supplied.release()
        supplied, weights = run_concurrently(
            learned.sparkSession,
            partial(
                shards.given,
                _average_vectors(learned, rank),
                rank,
                learned["shard", "vectors"],
            ),
            partial(_average_weights, learned, weights),
        )
        for stale_epoch in recent_epochs[:-1]:
            stale_epoch.supplied.release()
            release_scratch_files(stale_epoch.learned)
        recent_epochs = [
            *recent_epochs[-1:],
            Epoch(learned, supplied, network.unflatten_weights(weights, sizes)),
        ]
        if epoch + 1 == settings.n_epochs:
            shards.uncache()
        logger.info("Finished epoch %d of %d", epoch + 1, settings.n_epochs)
        yield recent_epochs[-1]


class Adam:
    """Adam (Kingma and Ba, 2015) with sparse row updates. Rows outside a batch are unchanged."""

    def __init__(self, values: np.ndarray, rate: float, epsilon: float = 1e-7):
        self.values = values
        self.rate = rate
        self.epsilon = epsilon
        # Store each row's two moments and step count contiguously so they are fetched together.
        self.state = np.zeros((len(values), 2 * values.shape[1] + 1), values.dtype)

    def step(self, gradient: np.ndarray, rows: np.ndarray | None = None) -> None:
        """Update ``rows``, which must be distinct, or all rows if omitted."""
        if rows is None:
            self.values -= self._moves(
                self.state.T, gradient.reshape(self.values.shape).T
            ).T
            return
        state = self.state.take(rows, axis=0).T.copy()
        values = self.values.take(rows, axis=0)
        np.subtract(
            values.T, self._moves(state, gradient.T.copy()), out=values.T, order="C"
        )
        _put_rows(self.values, rows, values)
        _put_rows(self.state, rows, state.T.copy())

    def _moves(self, state: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        """Update ``state`` in place and return the deltas to subtract. All arrays are transposed."""
        first_moment = state[: len(gradient)]
        second_moment = state[len(gradient) : -1]
        n_steps = state[-1]
        n_steps += 1
        first_moment *= 0.9
        first_moment += 0.1 * gradient
        second_moment *= 0.999
        second_moment += 0.001 * gradient * gradient
        scale = np.sqrt(second_moment / (1 - 0.999**n_steps)) + self.epsilon
        return self.rate / (1 - 0.9**n_steps) * first_moment / scale


def _put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    # View each row as a single void scalar to copy it as a block instead of element by element.
    row_dtype = f"V{matrix.itemsize * matrix.shape[1]}"
    matrix.view(row_dtype).put(rows, values.view(row_dtype))


def _sums_by_row(
    rows: np.ndarray, gradients: np.ndarray, scratch: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``rows`` and their summed ``gradients``, without sorting.

    ``scratch`` is a work buffer with one entry for every possible row.
    """
    positions = np.arange(len(rows))
    rank = gradients.size // len(rows)
    scratch[rows] = positions
    group_ids = scratch.take(rows)
    flat_indices = np.arange(gradients.size).reshape(-1, rank).take(group_ids, axis=0)
    sums = (
        np.bincount(flat_indices.ravel(), gradients.ravel())
        .astype(gradients.dtype)
        .reshape(-1, rank)
    )
    unique_indices = np.flatnonzero(group_ids == positions)
    return rows.take(unique_indices), sums.take(unique_indices, axis=0)


def _train_shard(
    settings: TrainingConfig,
    epoch: int,
    centre: float,
    weights: np.ndarray,
    shard: Shard,
) -> pa.RecordBatch:
    """Train on a shard for one epoch, in seeded random order so task retries are deterministic."""
    rank = settings.rank
    rng = np.random.default_rng([settings.seed, epoch, shard.number])
    vectors = np.vstack(
        [_get_user_vectors(shard, centre), shard.movie_vectors], dtype=np.float32
    )
    weights = weights.astype(np.float32)
    layers = network.unflatten_weights(weights, settings.layer_sizes)

    decay_factor = 1 - 0.9 * epoch / settings.n_epochs
    layer_optimiser = Adam(weights[None], decay_factor * settings.layer_rate)
    vector_optimiser = Adam(
        vectors, decay_factor * settings.vector_rate, settings.vector_damping
    )
    users, movies, ratings = shard.train
    order = rng.permutation(len(ratings))
    index_pairs = np.column_stack([len(shard.user_ids) + movies, users])[order]
    ratings = ratings[order].astype(np.float32)
    scratch = np.empty(len(vectors), np.intp)
    for start in range(0, len(order), settings.batch_size):
        batch = slice(start, start + settings.batch_size)
        inputs = vectors.take(index_pairs[batch].ravel(), axis=0).reshape(-1, 2 * rank)
        weight_grads, input_grads = network.gradients(layers, inputs, ratings[batch])
        input_grads += settings.vector_penalty * inputs
        active_rows, vector_grads = _sums_by_row(
            index_pairs[batch].ravel(), input_grads, scratch
        )
        layer_optimiser.step(weight_grads)
        vector_optimiser.step(vector_grads, active_rows)

    member_columns = {name: shard.row[name] for name in _MEMBER_COLUMNS}
    learned = {
        "weights": to_single_list_array(weights),
        "vectors": to_single_list_array(vectors),
    }
    return pa.record_batch(member_columns | learned)


def _get_user_vectors(shard: Shard, initial_value: float = 0.0) -> np.ndarray:
    """Return a shard's current user vectors. Unsplit users start at ``initial_value``."""
    vectors = np.full(
        (len(shard.user_ids), shard.movie_vectors.shape[1]), initial_value
    )
    if "vectors" in shard.row.schema.names:
        vectors.flat = flatten_lists(shard.row["vectors"])[: vectors.size]
    vectors[: shard.n_split] = shard.split_vectors
    return vectors


def _extract_vector_replicas(learned: DataFrame, rank: int) -> DataFrame:
    """Return each shard's replica of every ``vector`` for which it has training rows."""
    elements = ", ".join(f"double(vectors[place * {rank} + {i}])" for i in range(rank))
    return build_shard_members(learned, f"array({elements}) AS vector").filter(
        "n_rows > 0"
    )


def _average_vectors(learned: DataFrame, rank: int) -> DataFrame:
    """Average each shared vector across shards, weighted by its training row count in each."""
    means = ", ".join(f"sum(vector[{i}] * n_rows) / sum(n_rows)" for i in range(rank))
    shared = _extract_vector_replicas(learned, rank).filter("is_shared")
    return shared.groupBy("side", "id").agg(expr(f"array({means})").alias("vector"))


def _average_weights(learned: DataFrame, before: np.ndarray) -> np.ndarray:
    """Collect the row-count-weighted mean of the layer weights. The settings fix their size."""
    if not len(before):
        return before
    replicas = learned.filter("n_train > 0").select("n_train", posexplode("weights"))
    mean = F.sum(col("col").cast("double") * col("n_train")) / F.sum("n_train")
    means = replicas.groupBy("pos").agg(mean.alias("mean")).toArrow().sort_by("pos")
    return means["mean"].to_numpy() if len(means) else before
