"""High-level API for training a model on a DataFrame of ratings.

To monitor individual epochs or reuse the same shards for several models, use ``shards.pack`` with
``least_squares`` or ``gradient`` directly.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import Literal

from pyspark.sql import DataFrame

from ratingspark.models import gradient, least_squares
from ratingspark.models.history import run_epochs
from ratingspark.models.model import EPOCHS, RANK, RatingModel
from ratingspark.models.shards import pack


def fit_dot_model(
    ratings: DataFrame,
    rank: int = RANK,
    n_epochs: int = EPOCHS,
    solver: Literal["als", "adam"] = "als",
) -> RatingModel:
    """Fit a dot-product (matrix factorisation) model using alternating least squares or Adam."""
    if solver == "als":
        epochs = least_squares.epochs(pack(ratings), rank)
    elif solver == "adam":
        settings = replace(gradient.DOT_SETTINGS, rank=rank, n_epochs=n_epochs)
        epochs = gradient.epochs(pack(ratings), settings)
    else:
        raise ValueError(f"solver must be 'als' or 'adam', not {solver!r}")
    return run_epochs(epochs, n_epochs).model()


def fit_mlp_model(
    ratings: DataFrame,
    rank: int = RANK,
    hidden: Sequence[int] = gradient.MLP_SETTINGS.hidden,
    n_epochs: int = EPOCHS,
    batch_size: int = gradient.MLP_SETTINGS.batch_size,
) -> RatingModel:
    """Fit embedding vectors and a multilayer perceptron with ReLU layers of the given widths."""
    settings = gradient.TrainingConfig(rank, tuple(hidden), n_epochs, batch_size)
    return run_epochs(gradient.epochs(pack(ratings), settings), n_epochs).model()
