"""Jobs that train rating models. Each saves its model so that ``load_model`` can read it."""

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, posexplode

from ratingspark.cluster import materialise
from ratingspark.models import fitting, least_squares
from ratingspark.models.model import EPOCHS, RANK
from ratingspark.models.recommend import add_movie_metadata, recommend
from ratingspark.models.resumable import ResumableTraining
from ratingspark.models.shards import pack
from ratingspark.models.storage import (
    resolve_model,
    has_model,
    load_imported_model,
    load_or_fit,
    save_model,
    without_user_vectors,
)
from ratingspark.operators.ratings import filter_complete_ratings, project_ratings
from ratingspark.sources.store import Append, Store
from ratingspark.sources.tables import Source, read_table, read_tables


def fit_penalised_factors(
    spark: SparkSession, source: Source, out_dir: str | None = None, rank: int = RANK
) -> DataFrame:
    """Fit the dot model on all ratings until convergence, and return its factor vectors."""
    shards = pack(read_table(spark, source, "ratings"))
    model = save_model(
        Store(spark, out_dir), least_squares.fit_until_settled(shards, rank)
    )
    return model.vectors().withColumnRenamed("vector", "factors")


def fit_mlp_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    rank: int = RANK,
    n_epochs: int = EPOCHS,
) -> DataFrame:
    """Fit the MLP model on all ratings, and return its embeddings, weights and biases."""
    ratings = read_table(spark, source, "ratings")
    store = Store(spark, out_dir)
    model = save_model(store, fitting.fit_mlp_model(ratings, rank, n_epochs=n_epochs))
    vectors = model.vectors().toDF("kind", "entity_id", "numbers")
    unpivot_expr = "stack(2, 'weights', layer_no, weights, 'bias', layer_no, bias)"
    return vectors.union(store.read("layers").selectExpr(unpivot_expr))


def load_or_fit_model(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Score the new ratings with both models, training a model only if it is not in the store.

    A new store is seeded with the imported MLP, so the first run fits only the dot model and later
    runs fit nothing. The ``runs`` table records whether each model was loaded or fitted per run.
    """
    ratings, new_ratings = read_tables(spark, source, "ratings", "new_ratings")
    store = Store(spark, out_dir)
    mlp_store = store.child("mlp")
    dot_store = store.child("dot")
    if not has_model(mlp_store):
        save_model(mlp_store, load_imported_model(spark, source, "mlp"))
    mlp, mlp_origin = load_or_fit(mlp_store, lambda: fitting.fit_mlp_model(ratings))
    dot, dot_origin = load_or_fit(dot_store, lambda: fitting.fit_dot_model(ratings))
    origins = pa.table({"model": ["mlp", "dot"], "origin": [mlp_origin, dot_origin]})
    run_log = spark.createDataFrame(origins).withColumn("run_at", current_timestamp())
    store.commit({"runs": Append(run_log)})
    inputs = project_ratings(filter_complete_ratings(new_ratings))
    return dot.predict(
        mlp.predict(inputs, "mlp_prediction"), "dot_prediction", skewed_like=inputs
    )


def resume_training(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    stops: Sequence[int] = (4, EPOCHS),
    model_dir: str | None = None,
) -> DataFrame:
    """Continue training the saved dot model on existing and new ratings, in resumable runs.

    Each run resumes from the checkpoint in the output directory and ends after the next epoch in
    ``stops``. The result is saved there as a new model; the input model is not modified.
    """
    base_model = resolve_model(
        spark, without_user_vectors(spark, source), "dot", model_dir
    )
    shards = pack(_read_all_ratings(spark, source))
    store = Store(spark, out_dir)

    def create_trainer() -> ResumableTraining:
        return ResumableTraining(store.child("epochs"), shards, base_model)

    for last_epoch in stops:
        create_trainer().run_until(last_epoch)
    vectors = save_model(store, create_trainer().model()).vectors()
    return vectors.select(
        "side", "entity_id", posexplode("vector").alias("dim", "weight")
    )


def fold_in_new_users(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute vectors for users missing from the saved dot model, and save the extended model."""
    model = resolve_model(spark, source, "dot", model_dir)
    new_user_vectors = materialise(
        least_squares.fold_in(model, _read_all_ratings(spark, source))
    )
    save_model(
        Store(spark, out_dir), replace(model, users=model.users.union(new_user_vectors))
    )
    return new_user_vectors.select(
        "user_id", posexplode("vector").alias("dim", "weight")
    )


def retrain_and_recommend(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    rank: int = RANK,
    n_epochs: int = EPOCHS,
) -> DataFrame:
    """Retrain the dot model on existing and new ratings, and publish ten unseen movies per user.

    Users whose rows all lack a rating or a movie fall back to the average user's recommendations.
    """
    ratings = _read_all_ratings(spark, source)
    movies = read_table(spark, source, "movies")
    store = Store(spark, out_dir)
    model = save_model(store, fitting.fit_dot_model(ratings, rank, n_epochs))
    recs = recommend(model.covering_users(ratings).for_movies(movies), seen=ratings)
    return store.publish("recommendations", add_movie_metadata(recs, movies, "title"))


def _read_all_ratings(spark: SparkSession, source: Source) -> DataFrame:
    existing_ratings, new_ratings = read_tables(spark, source, "ratings", "new_ratings")
    return project_ratings(existing_ratings).union(project_ratings(new_ratings))
