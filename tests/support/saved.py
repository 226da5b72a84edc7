"""Helpers for loading and comparing the models that jobs save."""

import numpy as np
from pyspark.sql import SparkSession

from ratingspark.models.model import RatingModel
from ratingspark.models.storage import load_model
from ratingspark.sources.store import Store


def as_plain_values(model: RatingModel) -> tuple[dict, dict, tuple]:
    """Collect a model's user vectors, movie vectors and layers for ``brute_force.predict``."""
    return dict(model.users.collect()), dict(model.movies.collect()), model.layers


def load_saved_model(spark: SparkSession, model_dir: str) -> tuple[dict, dict, tuple]:
    """Load the model in ``model_dir`` and return its user vectors, movie vectors and layers."""
    return as_plain_values(load_model(Store(spark, model_dir)))


def assert_same_vectors(actual: dict, expected: dict, tolerance: float = 1e-8) -> None:
    """Assert that the ids match and their vectors are approximately equal."""
    assert actual.keys() == expected.keys()
    actual_vectors = [actual[key] for key in expected]
    np.testing.assert_allclose(actual_vectors, list(expected.values()), atol=tolerance)
