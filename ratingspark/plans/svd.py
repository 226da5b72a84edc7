"""Jobs built on the truncated singular value decomposition (SVD) of the training matrix.

The matrix has one row per user and one column per movie in the ratings table. Each cell holds the
highest training rating for that user-movie pair, or 0 if there is none.
"""

from collections.abc import Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ratingspark.cluster import materialise, run_concurrently
from ratingspark.models import svd
from ratingspark.models.model import RatingModel
from ratingspark.models.recommend import add_movie_metadata, recommend
from ratingspark.models.storage import has_model, build_model_metadata
from ratingspark.operators.metrics import compute_masked_rmse
from ratingspark.operators.ratings import PAIR_COLUMNS, SIDES, get_distinct_values
from ratingspark.operators.splits import build_matrix_cells, filter_by_split
from ratingspark.sources.store import Replace, Store
from ratingspark.sources.tables import (
    Source,
    compute_fingerprint,
    read_table,
    read_tables,
)

RANK = 200
# Default ranks to compare by holdout error.
SWEEP_RANKS = (1, 2, 5, 20, 40, 60, 100, 200)
# The factors are many times larger than the ratings, which justifies stronger compression.
FACTORS_CODEC = "zstd"


def truncated_svd(
    spark: SparkSession, source: Source, out_dir: str | None = None, rank: int = RANK
) -> DataFrame:
    """Write the top singular values and orthonormal singular vectors, and return the values."""
    ratings = read_table(spark, source, "ratings")
    store = Store(spark, out_dir)
    train_cells = _materialise_train_cells(ratings)
    decomposition = svd.truncated_svd(train_cells, _clamp_rank(ratings, rank))
    tables = {"singular_values": _build_singular_values_df(spark, decomposition)}
    for side in SIDES:
        untrained_ids = _without_cells(ratings, train_cells, f"{side}_id")
        vectors = decomposition.singular_vectors(side, untrained_ids)
        tables[f"{side}_vectors"] = Replace(vectors, compression=FACTORS_CODEC)
    store.commit(tables)
    return store.read("singular_values")


def svd_predict(spark: SparkSession, source: Source, rank: int = RANK) -> DataFrame:
    """Score every held-out pair using the low-rank reconstruction of the training matrix."""
    return _predict_test_cells(read_table(spark, source, "ratings"), [rank]).drop("k")


def svd_rank_sweep(
    spark: SparkSession, source: Source, ranks: Sequence[int] = SWEEP_RANKS
) -> DataFrame:
    """Compare holdout RMSE across several ranks by truncating a single decomposition."""
    ratings = read_table(spark, source, "ratings")
    rmse_by_rank = compute_masked_rmse(_predict_test_cells(ratings, ranks), ["k"])
    requested_ranks = spark.createDataFrame(pa.table({"k": ranks}), "k int")
    valid_ranks = requested_ranks.filter(col("k") <= _clamp_rank(ratings, max(ranks)))
    return valid_ranks.join(rmse_by_rank, "k", "left").fillna(0, ["n_cells"])


def svd_recommendations(
    spark: SparkSession, source: Source, out_dir: str | None = None, rank: int = RANK
) -> DataFrame:
    """Recommend each requested user's top ten movies by SVD score, including seen movies.

    The factors are saved with the recommendations. Later runs in the same directory reuse them,
    unless the ratings have changed or a higher rank is requested. Requested users with no training
    ratings cannot be served and are written to ``unserved_users``.
    """
    ratings, movies, requests = read_tables(
        spark, source, "ratings", "movies", "requests"
    )
    store = Store(spark, out_dir)
    fingerprint = compute_fingerprint(ratings)
    if store.notes.get("ratings") != fingerprint or store.notes["model"]["rank"] < rank:
        save_factors(store, ratings, rank, fingerprint)
    recs, unserved_users = serve_factors(store, requests, movies, rank)
    store.commit({"recommendations": recs, "unserved_users": unserved_users})
    return store.read("recommendations")


def serve_saved_svd(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    model_dir: str | None = None,
    ranks: Sequence[int] = (20, RANK),
) -> DataFrame:
    """Recommend ten movies per requested user from saved factors, once for each rank.

    Factors are read from ``model_dir`` if given, otherwise from the output directory, where the
    first run computes them. Each rank reloads them and writes to the subdirectory ``k<rank>``.
    """
    movies, requests = read_tables(spark, source, "movies", "requests")
    store = Store(spark, out_dir)
    if not model_dir and not has_model(store):
        save_factors(store, read_table(spark, source, "ratings"), max(RANK, *ranks))

    def serve_rank(k: int) -> DataFrame:
        factor_store = Store(spark, model_dir or store.path)
        rank_store = store.child(f"k{k}")
        recs, unserved = serve_factors(factor_store, requests, movies, k)
        rank_store.commit(
            {"recommendations": recs.drop("genres"), "unserved_users": unserved}
        )
        return rank_store.read("recommendations").select(lit(k).alias("k"), "*")

    recs_by_rank = run_concurrently(
        spark, *(partial(serve_rank, k) for k in sorted(set(ranks)))
    )
    return reduce(DataFrame.union, recs_by_rank)


def save_factors(
    store: Store, ratings: DataFrame, rank: int, fingerprint: str | None = None
) -> None:
    """Factorise the training matrix and save the singular values and dot model (U * Sigma, V).

    The model covers every ID in ``ratings``; IDs with no training ratings get zero vectors.
    ``fingerprint`` identifies the input ratings and is recorded in the commit metadata.
    """
    train_cells = _materialise_train_cells(ratings)
    decomposition = svd.truncated_svd(train_cells, rank)
    model = decomposition.model()
    tables = {"singular_values": _build_singular_values_df(store.spark, decomposition)}
    trained_ids = train_cells, decomposition.sweep.shards.movie_ids.toDF("movie_id")
    for side, vectors, ids in zip(SIDES, (model.users, model.movies), trained_ids):
        trained = vectors.withColumn("is_trained", lit(True))
        untrained = _without_cells(ratings, ids, f"{side}_id").withColumn(
            "is_trained", lit(False)
        )
        factors = svd.with_zero_vectors(trained, untrained, rank)
        tables[f"{side}s"] = Replace(factors, compression=FACTORS_CODEC)
    store.commit(tables, notes=build_model_metadata(model) | {"ratings": fingerprint})
    decomposition.sweep.release()


def serve_factors(
    store: Store, users: DataFrame, movies: DataFrame, k: int
) -> tuple[DataFrame, DataFrame]:
    """Return recommendations from ``k`` saved components, and the users with no training data."""
    trained_users = store.read("users").filter("is_trained")
    movie_vectors = store.read("movies")
    rank = store.notes["model"]["rank"]
    model = RatingModel(
        trained_users["user_id", "vector"], movie_vectors["movie_id", "vector"], rank
    )
    recs = recommend(model.for_users(users).for_movies(movies).truncated(k))
    enriched_recs = add_movie_metadata(recs, movies, "title", "genres")
    return enriched_recs, _without_cells(users, trained_users, "user_id")


def _build_singular_values_df(
    spark: SparkSession, found: svd.Decomposition
) -> DataFrame:
    values = pa.table(
        [range(1, len(found.sigma) + 1), found.sigma], ["component", "sigma"]
    )
    return spark.createDataFrame(values, "component int, sigma double").coalesce(1)


def _materialise_train_cells(ratings: DataFrame) -> DataFrame:
    return materialise(filter_by_split(build_matrix_cells(ratings), "train"))


def _predict_test_cells(ratings: DataFrame, ranks: Sequence[int]) -> DataFrame:
    cells = materialise(build_matrix_cells(ratings))
    decomposition = svd.truncated_svd(
        cells, max(ranks), held_out=col("split") == "test"
    )
    return decomposition.predict_held_out(ranks)


def _clamp_rank(ratings: DataFrame, rank: int) -> int:
    """Clamp ``rank`` so that it is less than both dimensions of the matrix.

    The number of distinct hash buckets is a lower bound on the number of distinct IDs, so the exact
    count is only needed when that bound does not exceed ``rank``.
    """
    for key in PAIR_COLUMNS:
        ids = ratings.select(key).dropna()
        if ids.select(pmod(xxhash64(key), 4 * (rank + 1))).distinct().count() <= rank:
            rank = max(min(rank, ids.distinct().count() - 1), 0)
    return rank


def _without_cells(rows: DataFrame, cells: DataFrame, key: str) -> DataFrame:
    return get_distinct_values(rows, key).join(
        get_distinct_values(cells, key), key, "left_anti"
    )
