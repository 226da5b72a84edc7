"""Tests comparing tiled co-occurrence counts with a dense matrix product."""

from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from ratingspark.functions import tiles
from ratingspark.operators import cooccurrence
from ratingspark.operators.cooccurrence import cooccurrences
from tests.support.compare import assert_rows
from tests.support.shuffles import count_shuffled_rows

LAYOUTS = {
    "one basket per user": {},
    "many baskets": {"CODES_PER_BASKET": 16, "MIN_TILES": 63},
    "hot tile salted": {"MIN_LOAD_PER_SALT": 1},
    "all tiles salted": {"CODES_PER_BASKET": 24, "MAX_LOAD_PER_SALT": 100},
}


@pytest.fixture(params=LAYOUTS)
def layout(request, monkeypatch, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    monkeypatch.setattr(tiles, "PRODUCTS_PER_STEP", 50)
    for name, value in LAYOUTS[request.param].items():
        monkeypatch.setattr(cooccurrence, name, value)


def weights(seed):
    """Generate a sparse user-item matrix, skewed by one dense user row and item column."""
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, 4, (70, 43)) * (rng.random((70, 43)) < 0.03)
    matrix[0], matrix[:, 17] = 100_000, 1
    return matrix


def make_entries_df(spark, **matrices):
    users, codes = np.nonzero(sum(matrices.values()))
    columns = {name: matrix[users, codes] for name, matrix in matrices.items()}
    return spark.createDataFrame(pa.table({"user_id": users, "code": codes, **columns}))


@pytest.mark.parametrize("pairs", ["all", "ascending"])
def test_counts_match_sum_of_two_matrix_products(spark, layout, pairs):
    a, b = weights(1), weights(2)
    product = a.T @ b + b.T @ b if pairs == "all" else np.triu(a.T @ b + b.T @ b)
    counts = cooccurrences(
        make_entries_df(spark, a=a, b=b), [("a", "b"), ("b", "b")], pairs
    )
    assert_rows(
        counts, [(*cell, product[tuple(cell)]) for cell in np.argwhere(product)]
    )


def test_top_n_breaks_ties_by_lowest_code(spark, layout):
    a = np.sign(weights(3))
    product = a.T @ a * (1 - np.eye(a.shape[1], dtype=int))
    expected = [
        (seed, partner, row[partner], rank)
        for seed, row in enumerate(product)
        for rank, partner in enumerate(np.argsort(-row, kind="stable")[:4], start=1)
    ]
    assert_rows(
        cooccurrences(make_entries_df(spark, a=a), [("a", "a")], "different", top=4),
        expected,
    )


def test_raises_when_count_overflows_int64(spark):
    with pytest.raises(OverflowError):
        cooccurrences(make_entries_df(spark, a=np.array([[2**32]])), [("a", "a")])


def test_hot_user_is_split_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "CODES_PER_BASKET", 64)
    counts = cooccurrences(
        make_entries_df(spark, a=np.ones((1, 400), int)), [("a", "a")]
    )
    partition_sizes = [
        n for _, n in counts.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400**2 and max(partition_sizes) <= 400**2 / 8


@pytest.fixture
def salted_counts(monkeypatch):
    """Return a getter for the partial counts most recently passed to ``_merge_salts``."""
    monkeypatch.setattr(cooccurrence, "core_count", lambda spark: 8)
    monkeypatch.setattr(
        cooccurrence, "_merge_salts", spy := Mock(wraps=cooccurrence._merge_salts)
    )
    return lambda: spy.call_args.args[0]


@pytest.mark.parametrize(("load_per_salt", "n_copies"), [(2500, 2), (1000, 1)])
def test_more_salts_reduce_basket_replication(
    spark, monkeypatch, salted_counts, load_per_salt, n_copies
):
    monkeypatch.setattr(cooccurrence, "MAX_LOAD_PER_SALT", load_per_salt)
    a, b = np.random.default_rng(0).integers(0, 3, (2, 200, 43))
    product = np.triu(a.T @ b + b.T @ b)
    counts = cooccurrences(
        make_entries_df(spark, a=a, b=b), [("a", "b"), ("b", "b")], "ascending"
    )
    assert_rows(
        counts, [(*cell, product[tuple(cell)]) for cell in np.argwhere(product)]
    )
    assert count_shuffled_rows(salted_counts()) == [n_copies * len(a)]


def test_hot_user_is_split_across_partitions_within_a_band(
    spark, monkeypatch, salted_counts
):
    monkeypatch.setattr(cooccurrence, "MAX_LOAD_PER_SALT", 500)
    monkeypatch.setattr(cooccurrence, "CODES_PER_BASKET", 64)
    a = np.zeros((201, 320), int)
    a[0], a[1:, :16] = 1, 2
    product = a.T @ a
    expected = [
        (seed, partner, product[seed, partner], partner + 1)
        for seed, partner in np.ndindex(320, 3)
    ]
    assert_rows(
        cooccurrences(make_entries_df(spark, a=a), [("a", "a")], top=3), expected
    )
    assert count_shuffled_rows(salted_counts()) == [200 + 8 * 320 // 64]
    partition_sizes = (
        salted_counts().filter("seed >= 16").groupBy(spark_partition_id()).count()
    )
    assert [n for _, n in partition_sizes.collect()] == [(320 - 16) // 8] * 8


@pytest.mark.parametrize(
    ("code", "kind"), [(127, "tinyint"), (128, "smallint"), (2**15, "int")]
)
def test_codes_are_downcast_for_shuffle(spark, monkeypatch, salted_counts, code, kind):
    monkeypatch.setattr(cooccurrence, "MAX_LOAD_PER_SALT", 6)
    entries = spark.range(2).selectExpr(
        "1L AS user_id", f"id * {code} AS code", "id + 2 AS n"
    )
    counts = cooccurrences(entries, [("n", "n")], "ascending")
    assert_rows(counts, [(0, 0, 4), (0, code, 6), (code, code, 9)])
    assert dict(salted_counts().dtypes)["partners"] == f"array<{kind}>"
    assert dict(counts.dtypes)["partner"] == "bigint"


def test_empty_input_returns_no_counts(spark):
    assert_rows(
        cooccurrences(make_entries_df(spark, a=np.zeros((1, 1), int)), [("a", "a")]), []
    )


@pytest.mark.parametrize("cells_per_product", [0, 10**9])
@given(
    st.integers(0, 999),
    st.sampled_from(["all", "different", "ascending"]),
    st.integers(0, 50),
)
def test_sort_based_and_dense_aggregation_match(cells_per_product, seed, pairs, top_n):
    a, b = weights(seed), weights(seed + 1)
    codes_by_user = [np.flatnonzero(row) for row in a + b]
    columns = {
        name: list(map(np.take, matrix, codes_by_user))
        for name, matrix in {"a": a, "b": b}.items()
    }
    baskets = pa.table({"user_id": range(len(a)), "code": codes_by_user, **columns})
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tiles, "MAX_CELLS_PER_PRODUCT", cells_per_product)
        patch.setattr(tiles, "PRODUCTS_PER_STEP", 120)
        batches = list(
            tiles.Tiling([("a", "b")], pairs, top_n or None, n_tiles=2).count(
                1, baskets
            )
        )
    actual = {row["seed"]: row for batch in batches for row in batch.to_pylist()}
    pair_masks = {
        "all": 1,
        "different": np.eye(43) == 0,
        "ascending": np.tri(43).T == 1,
    }
    for code, row in list(enumerate(a.T @ b * pair_masks[pairs]))[1::2]:
        order = np.argsort(-row, kind="stable")[:top_n] if top_n else range(43)
        assert actual[code]["partners"] == [
            partner for partner in order if row[partner]
        ]
        assert actual[code]["counts"] == list(row[actual[code]["partners"]])
