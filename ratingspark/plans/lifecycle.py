"""Model lifecycle jobs: training, serving and promotion."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc_nulls_last,
    isnotnull,
    lit,
    sqrt,
    when,
)

from ratingspark.cluster import run_concurrently
from ratingspark.models import fitting
from ratingspark.models.model import EPOCHS, RatingModel
from ratingspark.models.recommend import recommend
from ratingspark.models.storage import load_imported_model, load_model, save_model
from ratingspark.operators.metrics import compute_error_metrics
from ratingspark.operators.ranking import rank_per_group
from ratingspark.operators.ratings import (
    PAIR_COLUMNS,
    filter_complete_ratings,
    get_distinct_pairs,
    project_ratings,
)
from ratingspark.sources.store import Store
from ratingspark.sources.tables import Source, read_tables

_COMPARISON_SCHEMA = (
    "n_saved bigint, n_retrained bigint, n_compared bigint, "
    "baseline_rmse double, saved_rmse double, retrained_rmse double, promoted boolean"
)


def train_then_serve(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    n_epochs: int = EPOCHS,
) -> DataFrame:
    """Train and save the MLP model, then load it to score new ratings and serve recommendations.

    The three steps write to the subdirectories ``model``, ``scores`` and ``lists``.
    """
    table_names = "ratings", "new_ratings", "movies", "requests"
    ratings, new_ratings, movies, requests = read_tables(spark, source, *table_names)
    store = Store(spark, out_dir)
    save_model(store.child("model"), fitting.fit_mlp_model(ratings, n_epochs=n_epochs))
    predictions, recommendations = run_concurrently(
        spark,
        lambda: publish_scores(
            store.child("model"), new_ratings, store.child("scores")
        ),
        lambda: publish_lists(
            store.child("model"), requests, movies, store.child("lists")
        ),
    )
    columns = "user_id", "rank", "movie_id", "prediction"
    tagged_predictions = predictions.select(lit("score").alias("kind"), *columns)
    return tagged_predictions.union(recommendations.select(lit("list"), *columns))


def publish_scores(
    model_store: Store, ratings: DataFrame, output_store: Store
) -> DataFrame:
    """Write a saved model's ``predictions`` for rated pairs, ranked per user, and ``metrics``."""
    model = load_model(model_store)
    complete_ratings = project_ratings(filter_complete_ratings(ratings))
    predictions = model.predict(
        get_distinct_pairs(complete_ratings), skewed_like=complete_ratings
    )
    ranked = rank_per_group(
        predictions, "user_id", [desc_nulls_last("prediction"), "movie_id"]
    )
    output_store.commit(
        {
            "predictions": ranked,
            "metrics": compute_error_metrics(model.predict(complete_ratings)),
        }
    )
    return output_store.read("predictions")


def publish_lists(
    model_store: Store, users: DataFrame, movies: DataFrame, output_store: Store
) -> DataFrame:
    """Write the top ten catalogued movies for each given user present in the saved model."""
    model = load_model(model_store).for_users(users).for_movies(movies)
    return output_store.publish("recommendations", recommend(model))


def promote_better_model(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    n_epochs: int = EPOCHS,
) -> DataFrame:
    """Retrain the dot model, and promote it only if it has a lower RMSE on the new ratings.

    Each model has its own subdirectory, and the imported model is the initial champion. One commit
    records both the ``comparison`` and the champion, so any job that uses the output directory as
    its ``model_dir`` loads that model. The champion scores the new ratings into ``predictions``.
    """
    rating_dfs = read_tables(spark, source, "ratings", "new_ratings")
    train, new_ratings = (
        project_ratings(filter_complete_ratings(df)) for df in rating_dfs
    )
    store = Store(spark, out_dir)
    if "in_service" not in store.notes:
        save_model(store.child("saved"), load_imported_model(spark, source, "dot"))
        store.commit({}, notes={"in_service": "saved", "n_retrainings": 0})

    version = store.notes["n_retrainings"] + 1
    challenger_name = f"retrained-{version}"
    challenger = save_model(
        store.child(challenger_name), fitting.fit_dot_model(train, n_epochs=n_epochs)
    )
    metrics = _compare_models(
        load_model(store), challenger, train.agg(avg("rating")).first()[0], new_ratings
    )
    champion_name = (
        challenger_name if metrics["promoted"] else store.notes["in_service"]
    )
    comparison = spark.createDataFrame(
        pa.Table.from_pylist([metrics]), _COMPARISON_SCHEMA
    )
    store.commit(
        {"comparison": comparison},
        notes={"in_service": champion_name, "n_retrainings": version},
    )
    store.commit({"predictions": load_model(store).predict(new_ratings)})
    return store.read("comparison")


def _compare_models(
    champion: RatingModel,
    challenger: RatingModel,
    train_mean: float | None,
    ratings: DataFrame,
) -> dict:
    """Return each model's coverage, RMSE on the rows both can score, and the promotion decision."""
    scored = champion.predict(
        ratings.select(*PAIR_COLUMNS, "rating"), "saved", skewed_like=ratings
    )
    scored = challenger.predict(scored, "retrained", skewed_like=ratings)
    scored = scored.withColumn("baseline", lit(train_mean).cast("double"))
    scored_by_both = isnotnull("saved") & isnotnull("retrained")
    rmse_exprs = {
        f"{name}_rmse": sqrt(
            avg(when(scored_by_both, (col(name) - col("rating")) ** 2))
        )
        for name in ("baseline", "saved", "retrained")
    }
    metrics = scored.agg(
        count("saved").alias("n_saved"),
        count("retrained").alias("n_retrained"),
        count_if(scored_by_both).alias("n_compared"),
        *(expr.alias(name) for name, expr in rmse_exprs.items()),
    )
    promoted = F.expr("coalesce(retrained_rmse < saved_rmse, false)")
    return metrics.withColumn("promoted", promoted).first().asDict()
