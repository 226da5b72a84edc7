"""Jobs that predict ratings with the saved models and compute error metrics.

Models are loaded from the input tables unless ``model_dir`` points to a training job's output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratingspark.cluster import materialise
from ratingspark.functions.scores import round_half_even
from ratingspark.models.model import RatingModel
from ratingspark.models.storage import (
    ModelKind,
    resolve_model,
    load_imported_model,
    get_model_kind,
    load_model,
)
from ratingspark.operators import baselines
from ratingspark.operators.genres import match_movie_genres
from ratingspark.operators.metrics import (
    aggregate_error_totals,
    compute_error_metrics,
    compute_error_totals,
)
from ratingspark.operators.ratings import (
    filter_complete_ratings,
    get_distinct_pairs,
    project_ratings,
)
from ratingspark.operators.splits import filter_by_split, train_test_split
from ratingspark.sources.store import Store
from ratingspark.sources.tables import Source, read_table


def predict_dot(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Score every distinct user-movie pair in the ratings with the saved dot model."""
    return _predict_pairs(spark, source, "dot", model_dir)


def predict_mlp(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Score every distinct user-movie pair in the ratings with the saved MLP model."""
    return _predict_pairs(spark, source, "mlp", model_dir)


def saved_model_metrics(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Evaluate the saved models on the test split, with predictions rounded to star ratings."""
    test = materialise(
        filter_by_split(train_test_split(_read_complete_ratings(spark, source)), "test")
    )

    def evaluate(model: RatingModel) -> DataFrame:
        return compute_error_metrics(model.predict(test)).select(
            lit(get_model_kind(model)).alias("model"), "*"
        )

    if model_dir:
        return evaluate(load_model(Store(spark, model_dir)))
    dot_metrics, mlp_metrics = (
        evaluate(load_imported_model(spark, source, kind)) for kind in ("dot", "mlp")
    )
    return dot_metrics.union(mlp_metrics)


def model_error_by_genre(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Compute the saved dot model's MAE, RMSE, and scored and skipped row counts per genre."""
    predictions = resolve_model(spark, source, "dot", model_dir).predict(
        _read_complete_ratings(spark, source)
    )
    genres = match_movie_genres(read_table(spark, source, "movies"))
    metrics = aggregate_error_totals(
        compute_error_totals(predictions, "movie_id").join(genres, "movie_id"), "genre"
    )
    return metrics.select("genre", "n_scored", "n_skipped", "mae", "rmse")


def baseline_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Evaluate three baseline predictors that need no training, as benchmarks for the models."""
    return baselines.baseline_errors(
        train_test_split(_read_complete_ratings(spark, source))
    )


def _read_complete_ratings(spark: SparkSession, source: Source) -> DataFrame:
    return project_ratings(
        filter_complete_ratings(read_table(spark, source, "ratings"))
    )


def _predict_pairs(
    spark: SparkSession, source: Source, kind: ModelKind, model_dir: str | None
) -> DataFrame:
    model = resolve_model(spark, source, kind, model_dir)
    ratings = read_table(spark, source, "ratings")
    predictions = model.predict(get_distinct_pairs(ratings), skewed_like=ratings)
    return predictions.withColumn(
        "rounded_prediction", round_half_even("prediction").try_cast("bigint")
    )
