"""Jobs that train models and evaluate them on held-out ratings.

Models are fitted on ``train`` and monitored and selected on ``validation``. The ``test`` split is
reserved for final evaluation. Each job saves its model so that ``load_model`` can read it.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit

from ratingspark.cluster import materialise, run_concurrently
from ratingspark.models import gradient, history, least_squares
from ratingspark.models.model import EPOCHS, RANK, RatingModel
from ratingspark.models.shards import Shards, pack
from ratingspark.models.storage import save_model
from ratingspark.operators.metrics import compute_error_metrics
from ratingspark.operators.splits import holdout_split, filter_by_split
from ratingspark.sources.store import Store
from ratingspark.sources.tables import Source, read_table

CANDIDATE_RANKS = (1, 2, 5, 20)


class Splits(NamedTuple):
    """The train and validation ratings as ``shards``, and the ``test`` ratings.

    Jobs with the same source can share ``splits``, so the ratings are split and sharded only once.
    """

    shards: Shards
    test: DataFrame

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> "Splits":
        """Split the source's ratings into train, validation and test sets."""
        labelled = _load_labelled_ratings(spark, source)
        return cls(_build_shards(labelled), filter_by_split(labelled, "test"))


def dot_model_holdout(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    rank: int = RANK,
    n_epochs: int = EPOCHS,
    splits: Splits | None = None,
) -> DataFrame:
    """Train the dot model by least squares, write its metrics, and predict the test ratings."""
    splits = splits or Splits.of(spark, source)
    store = Store(spark, out_dir)
    last_epoch = history.run_epochs(least_squares.epochs(splits.shards, rank), n_epochs)
    loss = history.training_history(spark, iter([last_epoch]))[1].select(
        "n_val", "val_loss"
    )
    return _predict_test(
        store, save_model(store, last_epoch.model(), validation_loss=loss), splits.test
    )


def mlp_model_holdout(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    rank: int = RANK,
    n_epochs: int = EPOCHS,
    splits: Splits | None = None,
) -> DataFrame:
    """Train the MLP model, write its training history and metrics, and predict the test ratings."""
    config = replace(gradient.MLP_SETTINGS, rank=rank, n_epochs=n_epochs)
    return _train_and_evaluate_with_adam(
        Store(spark, out_dir), splits or Splits.of(spark, source), config
    )


def adam_dot_model_holdout(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    rank: int = RANK,
    n_epochs: int = EPOCHS,
) -> DataFrame:
    """Train the dot model with mini-batch Adam, as for the MLP, and predict the test ratings."""
    config = replace(gradient.DOT_SETTINGS, rank=rank, n_epochs=n_epochs)
    return _train_and_evaluate_with_adam(
        Store(spark, out_dir), Splits.of(spark, source), config
    )


def training_history(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    rank: int = RANK,
    n_epochs: int = EPOCHS,
) -> DataFrame:
    """Record both models' loss and accuracy after every epoch, to show under- or overfitting."""
    shards = _build_shards(_load_labelled_ratings(spark, source))
    store = Store(spark, out_dir)
    epoch_iterators = {
        "dot": islice(least_squares.epochs(shards, rank), n_epochs),
        "mlp": gradient.epochs(
            shards, gradient.TrainingConfig(rank, n_epochs=n_epochs)
        ),
    }

    def train(name: str) -> DataFrame:
        (last_epoch, metrics), model_store = history.training_history(
            spark, epoch_iterators[name]
        ), store.child(name)
        save_model(model_store, last_epoch.model(), history=metrics)
        return model_store.read("history").select(lit(name).alias("model"), "*")

    dot_history, mlp_history = run_concurrently(
        spark, *(partial(train, name) for name in epoch_iterators)
    )
    return dot_history.union(mlp_history)


def select_dot_rank(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    ranks: Sequence[int] = CANDIDATE_RANKS,
    n_epochs: int = EPOCHS,
) -> DataFrame:
    """Train a dot model per candidate rank, and save the one with the lowest validation RMSE."""
    shards = _build_shards(_load_labelled_ratings(spark, source))
    store = Store(spark, out_dir)

    def train(rank: int) -> tuple[int, history.Epoch]:
        return rank, history.run_epochs(least_squares.epochs(shards, rank), n_epochs)

    last_epoch_by_rank = dict(
        run_concurrently(spark, *(partial(train, rank) for rank in ranks))
    )
    metrics = history.compare_ranks(spark, last_epoch_by_rank, shards.mean_rating)
    best_rank = (
        metrics.orderBy(asc_nulls_last("val_rmse"), "n_factors").first().n_factors
    )
    comparison = metrics.withColumn("chosen", col("n_factors") == best_rank)
    save_model(store, last_epoch_by_rank[best_rank].model(), comparison=comparison)
    return store.read("comparison")


def _load_labelled_ratings(spark: SparkSession, source: Source) -> DataFrame:
    return materialise(holdout_split(read_table(spark, source, "ratings")))


def _build_shards(labelled: DataFrame) -> Shards:
    return pack(
        labelled.filter("split != 'test'"), held_out=col("split") == "validation"
    )


def _train_and_evaluate_with_adam(
    store: Store, splits: Splits, config: gradient.TrainingConfig
) -> DataFrame:
    epochs = gradient.epochs(splits.shards, config)
    last_epoch, metrics = history.training_history(store.spark, epochs)
    return _predict_test(
        store, save_model(store, last_epoch.model(), history=metrics), splits.test
    )


def _predict_test(store: Store, model: RatingModel, test: DataFrame) -> DataFrame:
    """Write the test predictions and their error metrics, including the unscored row count."""
    predictions = store.publish("test_predictions", model.predict(test))
    store.commit({"test_metrics": compute_error_metrics(predictions)})
    return predictions
