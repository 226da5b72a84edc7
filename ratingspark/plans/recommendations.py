"""Jobs that generate movie recommendations from the saved models and the leaderboards.

Models are loaded from the input tables unless ``model_dir`` points to a training job's output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratingspark.cluster import materialise
from ratingspark.functions.scores import TIE_DIGITS
from ratingspark.models import recommend
from ratingspark.models.model import RatingModel
from ratingspark.models.storage import ModelKind, resolve_model, without_user_vectors
from ratingspark.operators import picks
from ratingspark.operators.leaderboards import movie_scores
from ratingspark.operators.metrics import compute_precision_recall
from ratingspark.operators.ratings import (
    PAIR_COLUMNS,
    get_distinct_pairs,
    filter_by_catalogue,
    filter_by_users,
)
from ratingspark.sources.store import Store
from ratingspark.sources.tables import Source, read_table, read_tables


def recommend_all_users(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Publish the top ten unseen movies for every user in the saved dot model."""
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    recommendations = recommend.recommend(
        _load_model_for_catalogue(spark, source, "dot", model_dir), seen=ratings
    )
    with_titles = recommend.add_movie_metadata(recommendations, movies, "title")
    return Store(spark, out_dir).publish("recommendations", with_titles)


def approx_recommend_all_users(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Find the top ten movies for every user, pruning candidates that cannot rank that high."""
    return recommend.approx_recommend(
        _load_model_for_catalogue(spark, source, "dot", model_dir)
    )


def recommend_mlp(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Recommend the top ten movies for each requested user with the saved MLP model."""
    requests, movies = read_tables(spark, source, "requests", "movies")
    model = _load_model_for_catalogue(spark, source, "mlp", model_dir)
    recommendations = recommend.recommend(model.for_users(requests))
    return recommend.add_movie_metadata(recommendations, movies, "title", "genres")


def retrieve_and_rerank(
    spark: SparkSession,
    source: Source,
    model_dir: str | None = None,
    reranker_dir: str | None = None,
) -> DataFrame:
    """Retrieve 100 unseen movies per user with the dot model, rerank with the MLP and keep ten."""
    return recommend.retrieve_and_rerank(
        _load_model_for_catalogue(spark, source, "dot", model_dir),
        resolve_model(spark, source, "mlp", reranker_dir),
        read_table(spark, source, "ratings"),
    )


def recommend_with_fallback(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Serve requests with the dot model, falling back to the leaderboard for cold-start users."""
    requests, ratings, movies = read_tables(
        spark, source, "requests", "ratings", "movies"
    )
    model = _load_model_for_catalogue(spark, source, "dot", model_dir)
    scores = movie_scores(ratings, movies)
    return recommend.recommend_with_fallback(model, scores, requests, ratings)


def similar_movies(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Find each movie's ten nearest neighbours in the saved dot model."""
    model = _load_model_for_catalogue(
        spark, without_user_vectors(spark, source), "dot", model_dir
    )
    return recommend.similar_movies(model)


def favourite_genre_picks(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend the top unseen movies from each user's most watched genre."""
    ratings, movies = read_tables(spark, source, "ratings", "movies")
    return picks.recommend_from_favourite_genre(
        ratings, movies, movie_scores(ratings, movies)
    )


def top_ten_hit_rates(
    spark: SparkSession, source: Source, model_dir: str | None = None
) -> DataFrame:
    """Compute precision@10 and recall@10 on new ratings for the dot model and the leaderboard."""
    ratings, new_ratings, movies = read_tables(
        spark, source, "ratings", "new_ratings", "movies"
    )
    model = _load_model_for_catalogue(spark, source, "dot", model_dir)
    k = 10
    new_pairs = get_distinct_pairs(
        filter_by_catalogue(new_ratings.select(*PAIR_COLUMNS), movies)
    )
    new_pairs = materialise(new_pairs.join(model.users, "user_id", "left_semi"))
    seen_pairs = materialise(
        get_distinct_pairs(filter_by_users(ratings.select(*PAIR_COLUMNS), new_pairs))
    )
    targets = materialise(
        new_pairs.join(seen_pairs.hint("merge"), PAIR_COLUMNS, "left_anti")
    )
    model_recs = recommend.recommend(
        model.for_users(targets), k, seen_pairs, TIE_DIGITS
    )
    leaderboard_recs = picks.recommend_from_leaderboard(
        targets, movie_scores(ratings, movies), seen_pairs, k
    )
    return (
        compute_precision_recall(model_recs, targets, k)
        .select(lit("dot").alias("method"), "*")
        .union(
            compute_precision_recall(leaderboard_recs, targets, k).select(
                lit("leaderboard"), "*"
            )
        )
    )


def _load_model_for_catalogue(
    spark: SparkSession, source: Source, kind: ModelKind, model_dir: str | None
) -> RatingModel:
    model = resolve_model(spark, source, kind, model_dir)
    return model.for_movies(read_table(spark, source, "movies"))
