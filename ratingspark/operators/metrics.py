"""Evaluation metrics for rating predictions and top-N recommendations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnull,
    lit,
    sqrt,
    try_divide,
    zeroifnull,
)

from ratingspark.functions import errors
from ratingspark.operators.ratings import PAIR_COLUMNS

ERROR_TOTAL_COLUMNS = ("n_scored", "n_skipped", "absolute_error", "squared_error")


def compute_error_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = (), rounded: bool = True
) -> DataFrame:
    """Evaluate ``prediction`` against ``rating``, overall or per group.

    Returns ``mae``, ``mse``, ``rmse``, ``r2`` and ``accuracy`` over the ``n_scored`` rows that have
    a prediction, and counts null predictions as ``n_skipped``. By default, predictions are rounded
    to whole stars before the errors are computed.
    """
    return predictions.groupBy(*group_cols).agg(
        count("prediction").alias("n_scored"),
        count_if(isnull("prediction")).alias("n_skipped"),
        errors.mae(rounded).alias("mae"),
        errors.mse(rounded).alias("mse"),
        errors.rmse(rounded).alias("rmse"),
        errors.r2(rounded).alias("r2"),
        errors.accuracy().alias("accuracy"),
    )


def compute_error_totals(predictions: DataFrame, group_col: str) -> DataFrame:
    """Compute additive row counts and error sums per group, using rounded predictions."""
    error = errors.prediction_error(rounded=True)
    return predictions.groupBy(group_col).agg(
        count("prediction").alias("n_scored"),
        count_if(isnull("prediction")).alias("n_skipped"),
        F.sum(F.abs(error)).alias("absolute_error"),
        F.sum(error * error).alias("squared_error"),
    )


def aggregate_error_totals(totals: DataFrame, group_col: str) -> DataFrame:
    """Sum the output of ``compute_error_totals`` per group and add ``mae`` and ``rmse``."""
    aggregated = totals.groupBy(group_col).agg(
        *(F.sum(name).alias(name) for name in ERROR_TOTAL_COLUMNS)
    )
    return aggregated.withColumns(
        {
            "mae": try_divide("absolute_error", "n_scored"),
            "rmse": sqrt(try_divide("squared_error", "n_scored")),
        }
    )


def compute_masked_rmse(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the unrounded ``rmse`` over the ``n_cells`` matrix cells with a non-zero rating."""
    metrics = compute_error_metrics(
        predictions.filter("rating != 0"), group_cols, rounded=False
    )
    return metrics.select(*group_cols, col("n_scored").alias("n_cells"), "rmse")


def compute_precision_recall(
    recommendations: DataFrame, targets: DataFrame, n: int
) -> DataFrame:
    """Compute precision and recall at ``n``, averaged over the users in ``targets``."""
    recommended_pairs = recommendations.select(
        *PAIR_COLUMNS, lit(True).alias("is_listed")
    )
    hits_per_user = (
        targets.join(recommended_pairs.hint("merge"), PAIR_COLUMNS, "left")
        .groupBy("user_id")
        .agg(count("is_listed").alias("hits"), count("*").alias("targets"))
    )
    return hits_per_user.agg(
        count("*").alias("n_users"),
        zeroifnull(F.sum("hits")).alias("n_hits"),
        (avg("hits") / n).alias(f"precision_at_{n}"),
        avg(col("hits") / col("targets")).alias(f"recall_at_{n}"),
    )
