"""Save and load models, always keyed by the original user and movie ids."""

from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit, size, when

from ratingspark.models.model import RANK, RatingModel
from ratingspark.models.network import Layer
from ratingspark.sources.store import Change, Store
from ratingspark.sources.tables import SCHEMAS, Overlay, Source, read_table, read_tables

# Output size of each layer in ``dense_layers``.
IMPORTED_WIDTHS = (128, 32, 1)

ModelKind = Literal["dot", "mlp"]


class InvalidModel(ValueError):
    """Raised when a stored model is missing, malformed or of the wrong kind."""


def load_imported_model(
    spark: SparkSession, source: Source, kind: ModelKind
) -> RatingModel:
    """Load a dot or MLP model from ``user_vectors``, ``movie_vectors`` and ``dense_layers``."""
    users, movies = read_tables(spark, source, "user_vectors", "movie_vectors")
    vector = col(f"{kind}_vec").alias("vector")
    layers = ()
    if kind == "mlp":
        layers = read_layers(
            read_table(spark, source, "dense_layers"), RANK, IMPORTED_WIDTHS
        )
    return RatingModel(
        users.select("user_id", vector), movies.select("movie_id", vector), RANK, layers
    )


def resolve_model(
    spark: SparkSession, source: Source, kind: ModelKind, model_dir: str | None
) -> RatingModel:
    """Load the trained ``kind`` model from ``model_dir`` if given, otherwise the imported one."""
    if not model_dir:
        return load_imported_model(spark, source, kind)
    model = load_model(Store(spark, model_dir))
    if get_model_kind(model) != kind:
        raise InvalidModel(
            f"{model_dir} holds a model of kind {get_model_kind(model)}, not {kind}"
        )
    return model


def get_model_kind(model: RatingModel) -> ModelKind:
    """Return ``mlp`` if the model has dense layers, otherwise ``dot``."""
    return "mlp" if model.layers else "dot"


def without_user_vectors(spark: SparkSession, source: Source) -> Source:
    """Overlay an empty ``user_vectors`` table, for jobs that need only the movie vectors."""
    empty_users = spark.createDataFrame([], SCHEMAS["user_vectors"])
    return Overlay(source, {"user_vectors": empty_users})


def read_layers(
    layers_df: DataFrame, rank: int, widths: Sequence[int]
) -> tuple[Layer, ...]:
    """Collect layers in the ``dense_layers`` schema and validate them against output ``widths``.

    The expected shapes bound how much data is collected to the driver.
    """
    shapes = list(pairwise([2 * rank, *widths]))
    max_size = max(n_in * n_out for n_in, n_out in shapes)
    bounded_columns = {
        c: when(size(c) <= max_size, col(c)) for c in ("weights", "bias")
    }
    rows = (
        layers_df.withColumns(bounded_columns).orderBy("layer_no").take(len(shapes) + 1)
    )
    actual_sizes = [
        (row.n_in, row.n_out, len(row.weights or ()), len(row.bias or ()))
        for row in rows
    ]
    if widths[-1] != 1 or actual_sizes != [
        (n_in, n_out, n_in * n_out, n_out) for n_in, n_out in shapes
    ]:
        raise InvalidModel(
            f"The layers do not have the shapes {shapes} and a single output"
        )
    return tuple(
        (np.reshape(row.weights, (-1, row.n_out)), np.array(row.bias)) for row in rows
    )


def layers_to_df(model: RatingModel) -> DataFrame:
    """Convert a model's layers to a DataFrame with the ``dense_layers`` schema."""
    weights, biases = zip(*model.layers)
    columns = {
        "layer_no": range(1, len(weights) + 1),
        "n_in": [matrix.shape[0] for matrix in weights],
        "n_out": [matrix.shape[1] for matrix in weights],
        "weights": [matrix.ravel() for matrix in weights],
        "bias": list(biases),
    }
    return model.users.sparkSession.createDataFrame(
        pa.table(columns), SCHEMAS["dense_layers"]
    )


def has_model(store: Store) -> bool:
    """Return whether a model was fully committed, ignoring files left by an interrupted save."""
    return "model" in store.notes


def build_model_metadata(model: RatingModel) -> dict:
    """Build the metadata that marks ``users``, ``movies`` and ``layers`` as a complete model."""
    return {
        "model": {"rank": model.rank, "widths": [len(bias) for _, bias in model.layers]}
    }


def save_model(store: Store, model: RatingModel, **extra_tables: Change) -> RatingModel:
    """Commit a model with extra tables, such as history, and return it backed by the saved files."""
    tables = {"users": model.users, "movies": model.movies, **extra_tables}
    if model.layers:
        tables["layers"] = layers_to_df(model)
    store.commit(tables, notes=build_model_metadata(model))
    return RatingModel(
        store.read("users"), store.read("movies"), model.rank, model.layers
    )


def load_model(store: Store) -> RatingModel:
    """Load and validate a store's model, following its ``in_service`` pointer if present.

    Raises:
        InvalidModel: If no model exists, a vector or layer has the wrong shape, or a vector
            contains null or non-finite values.
    """
    if "in_service" in store.notes:
        return load_model(store.child(store.notes["in_service"]))
    if not has_model(store):
        raise InvalidModel(f"No model has been saved in {store.path}")
    rank = store.notes["model"]["rank"]
    widths = store.notes["model"]["widths"]
    layers = read_layers(store.read("layers"), rank, widths) if widths else ()
    users, movies = (
        store.read(f"{side}s")[f"{side}_id", "vector"] for side in ("user", "movie")
    )
    model = RatingModel(users, movies, rank, layers)
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    is_valid = coalesce((size("vector") == rank) & is_finite, lit(False))
    if invalid_row := model.vectors().filter(~is_valid).first():
        raise InvalidModel(
            f"The {invalid_row.side} {invalid_row.entity_id} lacks {rank} finite numbers"
        )
    return model


def load_or_fit(
    store: Store, fit: Callable[[], RatingModel]
) -> tuple[RatingModel, Literal["loaded", "fitted"]]:
    """Load the stored model, or fit and save one if none exists. Return ``(model, status)``."""
    if has_model(store):
        return load_model(store), "loaded"
    return save_model(store, fit()), "fitted"
