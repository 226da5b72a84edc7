"""Expressions over ``array<double>`` columns of a known length."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    expr,
    lit,
    sequence,
    transform,
    xxhash64,
    zip_with,
)

# Unroll dot products up to this length so they benefit from Spark's code generation.
MAX_UNROLLED_LENGTH = 32


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two named vector columns, or null if either is null."""
    if 0 < length <= MAX_UNROLLED_LENGTH:
        return expr(" + ".join(f"{left}[{i}] * {right}[{i}]" for i in range(length)))
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda a, b: a + b
    )


def hashed_vector(
    key: str, length: int, seed: int, centre: float = 0, reach: float = 1
) -> Column:
    """Hash the key and seed into a vector of uniform values within ``reach`` of ``centre``.

    Unlike ``rand()``, the values are deterministic across task retries and repartitioning.
    """
    return transform(
        sequence(lit(1), lit(length)),
        lambda dim: xxhash64(lit(seed), key, dim) * (reach / 2**63) + centre,
    )
