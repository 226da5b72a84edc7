"""Generate per-user movie recommendations from models and leaderboards."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, desc, expr, sqrt, transform

from ratingspark.cluster import materialise
from ratingspark.functions.arrow import to_matrix
from ratingspark.functions.scores import TIE_DIGITS
from ratingspark.functions.selection import top_n_per_row
from ratingspark.functions.vectors import dot
from ratingspark.models import network
from ratingspark.models.model import RatingModel
from ratingspark.operators.picks import recommend_from_leaderboard
from ratingspark.operators.ranking import get_top_n_per_group
from ratingspark.operators.ratings import (
    PAIR_COLUMNS,
    get_distinct_pairs,
    get_distinct_values,
    filter_by_users,
)
from ratingspark.operators.retrieval import (
    PrunedTopNSearch,
    TopNSearch,
    find_top_matches,
    broadcast_block,
    with_seen,
)
from ratingspark.operators.skew import enrich_lists

# Candidate pairs reranked at a time. Bounds task memory regardless of the Arrow batch size.
PAIRS_PER_BATCH = 1 << 16

_RERANKED_SCHEMA = "user_id bigint, rank int, movie_id bigint, dot_prediction double, mlp_prediction double"


def recommend(
    model: RatingModel,
    n: int = 10,
    seen: DataFrame | None = None,
    tie_digits: int | None = None,
) -> DataFrame:
    """Return the top ``n`` movies for each user in the model, excluding the pairs in ``seen``."""
    score_grid = model.score_grid
    if model.layers and seen is None:
        margin = 0 if tie_digits is None else 10.0**-tie_digits
        score_grid = partial(network.leading_scores, model.layers, n, margin)
    search = TopNSearch(n, model.rank, score_grid, tie_digits)
    matches = find_top_matches(model.users, model.movies, search, seen)
    return matches.withColumnRenamed("score", "prediction")


def add_movie_metadata(
    recommendations: DataFrame, movies: DataFrame, *columns: str
) -> DataFrame:
    """Join movie columns, such as the title, onto recommendations, placed before ``prediction``."""
    enriched = enrich_lists(
        recommendations, movies.select("movie_id", *columns), "movie_id"
    )
    return enriched.select("user_id", "rank", "movie_id", *columns, "prediction")


def recommend_with_fallback(
    model: RatingModel,
    leaderboard: DataFrame,
    users: DataFrame,
    seen: DataFrame,
    n: int = 10,
) -> DataFrame:
    """Recommend ``n`` unseen movies per user, using the leaderboard for cold-start users."""
    users = get_distinct_values(users, "user_id")
    seen = materialise(
        get_distinct_pairs(filter_by_users(seen.select(*PAIR_COLUMNS), users))
    )
    model_recs = recommend(model.for_users(users), n, seen, TIE_DIGITS)
    fallback_recs = recommend_from_leaderboard(
        users.join(model.users, "user_id", "left_anti"), leaderboard, seen, n
    )
    return model_recs.selectExpr(
        "user_id", "rank", "movie_id", "'model' AS source", "prediction AS score"
    ).union(
        fallback_recs.selectExpr(
            "user_id", "rank", "movie_id", "'leaderboard'", "weighted_score"
        )
    )


def approx_recommend(model: RatingModel, n: int = 10) -> DataFrame:
    """Return each user's top ``n`` movies from a dot-product model, pruning by vector norm.

    Ties for the last position are broken arbitrarily.
    """
    if model.layers:
        raise ValueError(
            "Only the scores of a dot model are bounded by the lengths of its vectors"
        )
    matches = find_top_matches(
        model.users, model.movies, PrunedTopNSearch(n, model.rank)
    )
    return matches.withColumnRenamed("score", "prediction")


def similar_movies(model: RatingModel, n: int = 10) -> DataFrame:
    """Return each movie's ``n`` nearest neighbours by cosine similarity, excluding itself.

    Zero vectors are dropped because their cosine similarity is undefined.
    """
    unit_vectors = (
        model.movies.withColumn("peak", array_max(transform("vector", F.abs)))
        .filter("peak > 0")
        .withColumn("vector", expr("transform(vector, number -> number / peak)"))
        .withColumn("length", sqrt(dot("vector", "vector", model.rank)))
        .selectExpr(
            "movie_id", "transform(vector, number -> number / length) AS vector"
        )
    )
    queries = unit_vectors.withColumnRenamed("movie_id", "user_id")
    self_pairs = unit_vectors.selectExpr("movie_id AS user_id", "movie_id")
    neighbours = find_top_matches(
        queries,
        unit_vectors,
        TopNSearch(n, model.rank, tie_digits=TIE_DIGITS),
        self_pairs,
    )
    return neighbours.toDF("movie_id", "rank", "similar_movie_id", "cosine")


def retrieve_and_rerank(
    dot_model: RatingModel,
    mlp_model: RatingModel,
    seen: DataFrame,
    n: int = 10,
    n_candidates: int = 100,
) -> DataFrame:
    """Retrieve unseen movies by dot product, rerank them with the MLP and keep the top ``n``.

    Only users and movies present in both models are included. If the catalogue fits in one
    broadcast block, both steps run in the same task, which avoids shuffling the candidates.
    """
    column_mapping = {"vector": "mlp_vector"}
    users = dot_model.users.join(
        mlp_model.users.withColumnsRenamed(column_mapping), "user_id"
    )
    movies = dot_model.movies.join(
        mlp_model.movies.withColumnsRenamed(column_mapping), "movie_id"
    )
    movies = materialise(movies)
    search = TopNSearch(n_candidates, dot_model.rank)
    layers = mlp_model.layers
    catalogue = broadcast_block(movies, dot_model.rank + mlp_model.rank)
    if catalogue is None:
        candidates = materialise(find_top_matches(users, movies, search, seen))
        scored = mlp_model.predict(candidates, "mlp_prediction")
        top_n = get_top_n_per_group(
            scored, "user_id", [desc("mlp_prediction"), "movie_id"], n
        )
        return top_n.withColumnRenamed("score", "dot_prediction")

    def rerank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _rerank_in_batches(batch, catalogue.value, search, layers, n)

    return with_seen(users, seen, movies).mapInArrow(rerank_partition, _RERANKED_SCHEMA)


def _rerank_in_batches(
    users: pa.RecordBatch,
    movies: pa.Table,
    search: TopNSearch,
    layers: Sequence[network.Layer],
    n: int,
) -> Iterator[pa.RecordBatch]:
    batch_size = max(1, PAIRS_PER_BATCH // max(1, search.n))
    for start in range(0, len(users), batch_size):
        yield _retrieve_and_rerank_batch(
            users.slice(start, batch_size), movies, search, layers, n
        )


def _retrieve_and_rerank_batch(
    users: pa.RecordBatch,
    movies: pa.Table,
    search: TopNSearch,
    layers: Sequence[network.Layer],
    n: int,
) -> pa.RecordBatch:
    """Retrieve and rerank candidates from the full catalogue for one batch of users."""
    user_idx, movie_idx, dot_ranks, dot_scores = search.winners(users, movies)
    # Sort each user's candidates by movie id so that the lower id wins ties in MLP score.
    id_order = np.argsort(user_idx * len(movies) + movie_idx)
    movie_idx = movie_idx[id_order]
    dot_scores = dot_scores[id_order]

    user_vectors = to_matrix(users["mlp_vector"])
    movie_vectors = to_matrix(movies["mlp_vector"], user_vectors.shape[1])
    mlp_scores = np.full((len(users), search.n), -np.inf)
    mlp_scores[user_idx, dot_ranks - 1] = network.forward(
        layers, user_vectors[user_idx], movie_vectors[movie_idx]
    )

    top_rows, top_columns, ranks = top_n_per_row(mlp_scores, n)
    candidate_idx = np.searchsorted(user_idx, top_rows) + top_columns
    return pa.record_batch(
        {
            "user_id": users["user_id"].to_numpy()[top_rows],
            "rank": ranks,
            "movie_id": movies["movie_id"].to_numpy()[movie_idx[candidate_idx]],
            "dot_prediction": dot_scores[candidate_idx],
            "mlp_prediction": mlp_scores[top_rows, top_columns],
        }
    )
