"""Tests for training data sharding, network gradients and model persistence."""

from collections import Counter
from dataclasses import replace
from itertools import islice

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ratingspark.models import (
    fitting,
    gradient,
    network,
    shards,
    storage,
)
from ratingspark.models.history import run_epochs
from ratingspark.models.model import RatingModel
from ratingspark.models.recommend import recommend
from ratingspark.sources.store import Store
from ratingspark.sources.tables import read_table
from tests.support import brute_force
from tests.support.saved import as_plain_values, assert_same_vectors


@pytest.fixture
def many_shards(spark, awkward, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_SHARD", 200)
    monkeypatch.setattr(shards, "task_count", lambda _: 5)
    return shards.pack(read_table(spark, awkward.folder, "ratings"), col("rating") == 2)


def test_sharding_keeps_each_row_once_and_splits_hot_user(awkward, many_shards):
    packed = many_shards.rows.collect()
    unpacked = Counter()
    for shard in packed:
        for i, (user, movie, rating) in enumerate(
            zip(shard.users, shard.movies, shard.ratings)
        ):
            unpacked[
                shard.user_ids[user], shard.movie_ids[movie], rating, i >= shard.n_train
            ] += 1
    rows = awkward.rows("SELECT user_id, movie_id, rating, rating = 2 FROM ratings")
    assert unpacked == Counter(row for row in rows if None not in row)
    assert len(packed) > many_shards.n_partitions
    assert max(len(shard.ratings) for shard in packed) < 2 * shards.ROWS_PER_SHARD


def test_held_out_rows_do_not_affect_training(spark, awkward, monkeypatch):
    monkeypatch.setattr(shards, "ROWS_PER_SHARD", 700)
    train = (
        read_table(spark, awkward.folder, "ratings")
        .dropna()
        .withColumn("extra", lit(False))
    )
    # Add enough held-out rows to need more shards and make the least active user the most active.
    least_active_user = (
        train.groupBy("user_id").count().orderBy("count", "user_id").first().user_id
    )
    held_out = train.withColumns(
        {"user_id": lit(least_active_user), "extra": lit(True)}
    )
    models = [
        as_plain_values(
            run_epochs(gradient.epochs(shards.pack(df, col("extra"))), 2).model()
        )
        for df in (train, train.union(held_out))
    ]
    for actual, expected in list(zip(*models))[:2]:
        assert_same_vectors(actual, expected)


def test_epochs_do_not_rewrite_or_reshuffle_ratings(spark, many_shards):
    assert gradient.MLP_SETTINGS.vector_penalty == 0
    first_epoch, _, third_epoch = islice(gradient.epochs(many_shards), 3)
    assert not {"users", "movies", "ratings"} & set(third_epoch.learned.columns)
    with pytest.raises(Exception, match="FileNotFound|does not exist"):
        first_epoch.learned.count()
    errors = third_epoch.errors()
    errors.collect()
    join_plan = (
        errors._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("ShuffledHashJoin")[2]
    )
    assert "Exchange" not in join_plan[: join_plan.index("InMemoryTableScan")]


def test_vectors_too_large_to_broadcast_are_sent_once_per_partition(many_shards):
    routes = many_shards.routes(many_shards.n_partitions)
    assert routes.count() <= many_shards.n_partitions * (
        many_shards.shared_ids.count() + 1
    )
    assert (
        routes.count()
        < shards.build_shard_members(many_shards.rows).filter("is_shared").count() / 3
    )


def test_models_have_requested_dimensions(spark, awkward):
    ratings = read_table(spark, awkward.folder, "ratings")
    dot = fitting.fit_dot_model(ratings, rank=2, n_epochs=1, solver="adam")
    mlp = fitting.fit_mlp_model(ratings, rank=3, hidden=[4], n_epochs=1)
    assert [len(model.users.first().vector) for model in (dot, mlp)] == [2, 3]
    assert not dot.layers and [weights.shape for weights, _ in mlp.layers] == [
        (6, 4),
        (4, 1),
    ]
    with pytest.raises(ValueError, match="solver"):
        fitting.fit_dot_model(ratings, solver="newton")


@pytest.mark.parametrize("sizes", [(), (6, 7, 4, 1)])
def test_gradients_match_finite_differences(sizes):
    rng = np.random.default_rng(4)
    weights = network.initial_weights(sizes, mean_rating=3, seed=5)
    weights += rng.normal(0, 0.1, len(weights))
    layers = network.unflatten_weights(weights, sizes)
    inputs = rng.normal(size=(9, 6))
    ratings = np.ones(9)

    def estimate_gradient(params, index):
        losses = []
        for delta in (1e-6, -2e-6):
            params.flat[index] += delta
            predictions = brute_force.run_forward_pass(
                layers, inputs[:, 3:], inputs[:, :3]
            )
            losses.append(((predictions - ratings) ** 2).sum() / 2)
        params.flat[index] += 1e-6
        return (losses[0] - losses[1]) / 2e-6

    for params, analytic_grads in zip(
        (weights, inputs), network.gradients(layers, inputs, ratings)
    ):
        numerical_grads = [
            estimate_gradient(params, index) for index in range(params.size)
        ]
        np.testing.assert_allclose(analytic_grads.ravel(), numerical_grads, atol=1e-6)


def test_identical_vectors_tie_despite_floating_point_error(spark):
    rng = np.random.default_rng(6)
    users = spark.createDataFrame(enumerate(rng.normal(size=(13, 40)).tolist()))
    movies = spark.range(203).withColumn("vector", lit(rng.normal(size=40).tolist()))
    model = RatingModel(
        users.toDF("user_id", "vector"), movies.toDF("movie_id", "vector"), 40
    )
    assert recommend(model).filter("movie_id = rank - 1").count() == 130


class TestStoredModels:
    @pytest.fixture
    def model(self, spark, awkward):
        return storage.load_imported_model(spark, awkward.folder, "mlp")

    def test_round_trip_is_exact(self, spark, out_dir, model):
        storage.save_model(Store(spark, out_dir), model)
        loaded = storage.load_model(Store(spark, out_dir))
        np.testing.assert_equal(as_plain_values(loaded), as_plain_values(model))

    def test_large_network_round_trips(self, spark, out_dir, model):
        sizes = (10, 600, 600, *[2] * 16, 1)
        layers = network.unflatten_weights(
            network.initial_weights(sizes, 3, seed=1), sizes
        )
        storage.save_model(Store(spark, out_dir), replace(model, layers=layers))
        np.testing.assert_equal(
            storage.load_model(Store(spark, out_dir)).layers, layers
        )

    def test_uncommitted_model_is_treated_as_missing(
        self, spark, out_dir, model, crash_at_commit
    ):
        crash_at_commit(1)
        with pytest.raises(InterruptedError):
            storage.save_model(Store(spark, out_dir), model)
        origins = [
            storage.load_or_fit(Store(spark, out_dir), lambda: model)[1]
            for _ in range(2)
        ]
        assert origins == ["fitted", "loaded"]

    @pytest.mark.parametrize("vector", [[1.0] * 4, [float("nan")] * 5, None])
    def test_invalid_vector_is_rejected(self, spark, out_dir, model, vector):
        invalid_users = model.users.withColumn(
            "vector", lit(vector).cast("array<double>")
        )
        storage.save_model(Store(spark, out_dir), replace(model, users=invalid_users))
        with pytest.raises(storage.InvalidModel, match="user"):
            storage.load_model(Store(spark, out_dir))

    @pytest.mark.parametrize("kept", [slice(1, 3), slice(0, 2), slice(0, 3, 2)])
    def test_model_with_missing_layer_is_rejected(self, spark, out_dir, model, kept):
        storage.save_model(
            Store(spark, out_dir), replace(model, layers=model.layers[kept])
        )
        with pytest.raises(storage.InvalidModel):
            storage.load_model(Store(spark, out_dir))
