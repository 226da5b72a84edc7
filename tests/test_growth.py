"""Per-task memory and shuffle volume stay bounded as the tables grow."""

import tracemalloc
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from ratingspark import cluster
from ratingspark.cluster import materialise
from ratingspark.functions.arrow import from_matrix
from ratingspark.functions.tiles import Tiling
from ratingspark.models import gradient, network, recommend, shards, svd
from ratingspark.models.alternation import Sweep
from ratingspark.operators import cooccurrence, cowatch, skew, splits
from ratingspark.operators.retrieval import TopNSearch
from ratingspark.plans import svd as svd_jobs
from ratingspark.sources.store import Store
from ratingspark.sources.tables import Overlay
from tests.support.compare import assert_rows, assert_same_table


@pytest.fixture(scope="module")
def ratings(spark):
    """Synthetic ratings for 3,000 users, with the first 300 users' rows duplicated."""
    numbers = spark.range(33_000).selectExpr("id % 30000 AS n")
    columns = (
        "n DIV 10 AS user_id",
        "pmod(xxhash64(n), 40) AS movie_id",
        "n % 5 + 1D AS rating",
    )
    return materialise(numbers.selectExpr(*columns).coalesce(1))


@pytest.fixture(scope="module")
def movies(spark):
    columns = "id AS movie_id", "'Title ' || id % 35 AS title", "'Drama' AS genres"
    return materialise(spark.range(40).selectExpr(*columns).coalesce(1))


@pytest.fixture
def as_if_large(monkeypatch):
    """Return a function that lowers BYTES_PER_TASK so that small tables are treated as large."""
    return lambda: monkeypatch.setattr(cluster, "BYTES_PER_TASK", 1024, raising=False)


def measure_largest_task_share(df):
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_large_log_view_counts_are_spread_across_tasks(
    ratings, movies, as_if_large, configure
):
    seeds = movies.where("movie_id < 3")
    expected = cowatch.also_watched(ratings, movies, seeds).collect()
    as_if_large()
    assert (
        measure_largest_task_share(
            cowatch.viewings(ratings, movies, cowatch.title_codes(movies))
        )
        < 0.05
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    assert_rows(cowatch.also_watched(ratings, movies, seeds), expected)


def test_hot_keys_are_aggregated_before_shuffle(ratings, as_if_large):
    as_if_large()
    skewed_df = ratings.selectExpr(
        "IF(rating < 4, NULL, user_id) AS user_id", "7 AS movie_id"
    )
    counts = skew.count_copies(skewed_df, "count")
    assert "Union" in counts._jdf.queryExecution().simpleString()
    assert_same_table(counts, skewed_df.groupBy(*skewed_df.columns).count())


@pytest.fixture
def small_shards(spark, ratings, monkeypatch, configure):
    """Ten shards per core, in a session with far more shuffle partitions than cores."""
    n_cores = spark.sparkContext.defaultParallelism
    configure({"spark.sql.shuffle.partitions": str(25 * n_cores)})
    monkeypatch.setattr(shards, "ROWS_PER_SHARD", 3300 // n_cores)
    return shards.pack(ratings)


def test_partial_sum_count_is_independent_of_shuffle_partitions(spark, small_shards):
    n_cores = spark.sparkContext.defaultParallelism
    assert small_shards.rows.count() >= 9 * n_cores
    assert (
        small_shards.rows.rdd.getNumPartitions() == small_shards.n_partitions == n_cores
    )


def test_identical_user_vectors_are_written_contiguously(spark, ratings):
    entries = ratings.selectExpr(
        "user_id", "user_id % 7 AS movie_id", "10D AS rating"
    ).distinct()
    packed = shards.pack(entries)
    vectors = spark.range(7).selectExpr("id", "array(id + 0.5D, 1D) AS vector")
    users = Sweep(packed, svd.MatrixProduct(), vectors, 2).model().users.collect()
    assert sorted(users) == [(user, [10 * (user % 7) + 5, 10]) for user in range(3000)]
    assert len(list(groupby(row.vector for row in users))) <= 7 * packed.rows.count()


def test_large_log_audience_counts_are_spread_across_tasks(
    ratings, movies, as_if_large
):
    as_if_large()
    actual = cowatch.title_audiences(ratings, movies, movies)
    expected = ratings.join(movies, "movie_id").groupBy("title", "user_id").count()
    assert_rows(actual, expected.collect())
    assert measure_largest_task_share(actual) < 0.05


def test_exact_split_is_unchanged_when_spread_across_tasks(ratings, as_if_large):
    expected = splits.exact_size_split(ratings).collect()
    as_if_large()
    labelled = splits.exact_size_split(ratings)
    assert_rows(labelled, expected)
    assert measure_largest_task_share(labelled) < 0.05


def test_factors_are_saved_with_zstd_compression(spark, ratings, out_dir):
    subset = ratings.where("movie_id < 5")
    svd_jobs.truncated_svd(
        spark, Overlay("/nowhere", {"ratings": subset}), out_dir, rank=2
    )
    svd_jobs.save_factors(store := Store(spark, out_dir), subset, rank=2)
    for table in ("user_vectors", "users"):
        assert {path.split(".")[-2] for path in store.read(table).inputFiles()} == {
            "zstd"
        }


def test_unsorted_batch_updates_match_reference_adam():
    rng = np.random.default_rng(0)
    slots = np.empty(30, np.intp)
    params = rng.normal(size=(30, 3))
    expected = params.copy()
    optimiser = gradient.Adam(params, rate=0.1, epsilon=0.3)
    m, v, t = np.zeros((3, 30, 3))
    for _ in range(4):
        indices = rng.integers(30, size=40)
        grads = rng.normal(size=(40, 3))
        unique_indices, grad_sums = gradient._sums_by_row(indices, grads, slots)
        optimiser.step(grad_sums, unique_indices)
        for i in set(indices):
            grad, t[i] = grads[indices == i].sum(axis=0), t[i] + 1
            m[i], v[i] = 0.9 * m[i] + 0.1 * grad, 0.999 * v[i] + 0.001 * grad**2
            scale = np.sqrt(v[i] / (1 - 0.999 ** t[i])) + 0.3
            expected[i] -= 0.1 * m[i] / (1 - 0.9 ** t[i]) / scale
    np.testing.assert_allclose(params, expected, rtol=0, atol=1e-12)


@pytest.fixture
def baskets_sent(spark, monkeypatch, configure):
    """Return a function capturing the baskets of one user with `n_views` views on each of 200 items."""
    configure({"spark.sql.shuffle.partitions": "200"})
    captured = []
    count_tiles = cooccurrence._count_tiles

    def count_tiles_spy(baskets, *args):
        captured.append(baskets)
        return count_tiles(baskets, *args)

    def capture_baskets(n_views):
        entries = spark.range(200).selectExpr(
            "1L AS user_id", "id AS code", f"{n_views}L AS n"
        )
        counts = cooccurrence.cooccurrences(entries, [("n", "n")], "ascending")
        assert_rows(counts.groupBy("n").count(), [(n_views**2, 200 * 201 // 2)])
        return captured[-1]

    monkeypatch.setattr(cooccurrence, "_count_tiles", count_tiles_spy)
    return capture_baskets


def test_basket_replication_does_not_grow_with_shuffle_partitions(spark, baskets_sent):
    n_copies = baskets_sent(1).first().tiles.bit_count()
    assert n_copies <= max(
        spark.sparkContext.defaultParallelism, cooccurrence.MIN_TILES
    )


@pytest.mark.parametrize(
    ("times", "kind"), [(127, "tinyint"), (128, "smallint"), (2**15, "int")]
)
def test_weights_are_downcast_to_smallest_safe_integer_type(baskets_sent, times, kind):
    assert dict(baskets_sent(times).dtypes)["n"] == f"array<{kind}>"


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_tile_memory_per_item_is_bounded():
    codes = np.tile(np.arange(100, dtype=np.int32)[::-1], (10_000, 1))
    columns = {
        "code": from_matrix(codes),
        "n": from_matrix(np.full(codes.shape, 100, np.int8)),
    }
    baskets = pa.table({"user_id": range(len(codes)), **columns})
    tiling = Tiling([("n", "n")], "all", None, n_tiles=20)
    actual, peak = measure_peak_memory(
        lambda: pa.Table.from_batches(tiling.count(3, baskets))
    )
    assert actual["seed"].to_pylist() == [3, 23, 43, 63, 83]
    assert actual["counts"].to_pylist() == [[10**8] * 100] * 5
    assert peak < 32 * codes.size


def test_batched_reranking_reduces_peak_memory():
    def make_vectors(key, n):
        dot, mlp = map(from_matrix, np.random.default_rng(n).normal(size=(2, n, 5)))
        return pa.record_batch({key: np.arange(n), "vector": dot, "mlp_vector": mlp})

    layers = network.unflatten_weights(
        network.initial_weights((10, 16, 1), 3.0, 0), (10, 16, 1)
    )
    args = (
        make_vectors("user_id", 5000),
        pa.table(make_vectors("movie_id", 150)),
        TopNSearch(100, 5),
        layers,
        10,
    )
    unbatched, unbatched_peak = measure_peak_memory(
        lambda: recommend._retrieve_and_rerank_batch(*args)
    )
    batched, batched_peak = measure_peak_memory(
        lambda: pa.Table.from_batches(recommend._rerank_in_batches(*args))
    )
    np.testing.assert_allclose(
        batched.to_pandas(), unbatched.to_pandas(), rtol=0, atol=1e-12
    )
    assert batched_peak < unbatched_peak / 4
