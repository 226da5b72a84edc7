"""Per-epoch training metrics, computed within the shards to avoid moving the vectors."""

from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import islice
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide

from ratingspark.cluster import run_concurrently
from ratingspark.models import network
from ratingspark.models.model import RatingModel
from ratingspark.models.shards import Rows, Shard

_TOTALS = ("n", "squared_error", "hits", "ratings", "squared_ratings")
_COLUMNS = [f"{split}_{total}" for split in ("train", "val") for total in _TOTALS]
ERRORS_SCHEMA = ", ".join(f"{column} double" for column in _COLUMNS)


class Epoch(Protocol):
    """The lazily evaluated result that either trainer yields after each epoch."""

    def model(self) -> RatingModel:
        """Return the model with this epoch's final weights."""

    def errors(self) -> DataFrame:
        """Return the model's per-shard metric totals, as computed by ``measure``."""


def run_epochs(epochs: Iterator[Epoch], n_epochs: int) -> Epoch:
    """Run a trainer for ``n_epochs`` epochs and return the last one."""
    if n_epochs < 1 or not (epoch := next(islice(epochs, n_epochs - 1, None), None)):
        raise ValueError("Training takes at least one epoch")
    return epoch


def measure(
    shard: Shard, users: np.ndarray, layers: Sequence[network.Layer] = ()
) -> pa.RecordBatch:
    """Return one row of metric totals for a shard's training rows and scorable held-out rows."""
    totals = []
    for rows in (
        shard.train,
        Rows(*(column[shard.is_scorable] for column in shard.held_out)),
    ):
        vectors = users.take(rows.users, axis=0), shard.movie_vectors.take(
            rows.movies, axis=0
        )
        predictions = network.forward(layers, *vectors)
        errors = predictions - rows.ratings
        is_correct = np.rint(predictions) == rows.ratings
        totals += [len(errors), errors @ errors, is_correct.sum()]
        totals += [rows.ratings.sum(), rows.ratings @ rows.ratings]
    return pa.record_batch(
        {column: [float(total)] for column, total in zip(_COLUMNS, totals)}
    )


def training_history(
    spark: SparkSession, epochs: Iterator[Epoch]
) -> tuple[Epoch, DataFrame]:
    """Train to completion. Each epoch is evaluated while the next one trains, then discarded.

    Returns the last epoch and a DataFrame of training and validation mean squared error and
    accuracy per ``epoch``.
    """
    totals_by_epoch = {}
    next_epoch = run_epochs(epochs, 1)
    while next_epoch:
        last_epoch = next_epoch
        totals, next_epoch = run_concurrently(
            spark, partial(_collect_totals, last_epoch), partial(next, epochs, None)
        )
        totals_by_epoch[len(totals_by_epoch) + 1] = totals
    return last_epoch, _build_errors_df(spark, "epoch", totals_by_epoch).select(
        "epoch",
        col("train_n").cast("bigint").alias("n_train"),
        col("val_n").cast("bigint").alias("n_val"),
        try_divide("train_squared_error", "train_n").alias("loss"),
        try_divide("val_squared_error", "val_n").alias("val_loss"),
        try_divide("train_hits", "train_n").alias("acc"),
        try_divide("val_hits", "val_n").alias("val_acc"),
    )


def compare_ranks(
    spark: SparkSession, epochs_by_rank: Mapping[int, Epoch], mean_rating: float
) -> DataFrame:
    """Compare validation RMSE per ``n_factors`` against a constant ``mean_rating`` baseline."""
    baseline_squared_error = (
        col("val_squared_ratings")
        - 2 * mean_rating * col("val_ratings")
        + mean_rating**2 * col("val_n")
    )
    totals = run_concurrently(
        spark, *(partial(_collect_totals, epoch) for epoch in epochs_by_rank.values())
    )
    return _build_errors_df(
        spark, "n_factors", dict(zip(epochs_by_rank, totals))
    ).select(
        "n_factors",
        col("val_n").cast("bigint").alias("n_val"),
        sqrt(try_divide(F.abs(baseline_squared_error), "val_n")).alias("baseline_rmse"),
        sqrt(try_divide("val_squared_error", "val_n")).alias("val_rmse"),
    )


def _collect_totals(epoch: Epoch) -> dict[str, float]:
    """Collect an epoch's metric totals across all shards. Totals are 0 if there are no ratings."""
    sums = (f"zeroifnull(sum({column})) AS {column}" for column in _COLUMNS)
    return epoch.errors().selectExpr(*sums).first().asDict()


def _build_errors_df(
    spark: SparkSession, key_column: str, totals_by_key: Mapping[int, dict]
) -> DataFrame:
    rows = pa.Table.from_pylist(
        [{key_column: key} | totals for key, totals in totals_by_key.items()]
    )
    return spark.createDataFrame(rows, f"{key_column} int, {ERRORS_SCHEMA}").coalesce(1)
