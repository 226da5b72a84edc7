"""Tests for exact-size splits and the auxiliary output tables that jobs write."""

import math

import pytest

from ratingspark.operators import genres as genre_operators
from ratingspark.operators import splits
from ratingspark.plans import genres, ingest, leaderboards, matrices
from ratingspark.sources.store import Store
from ratingspark.sources.tables import Overlay, read_table
from tests.support.compare import assert_rows, assert_same_table
from tests.support.dataset import Dataset, read_reference_sql

TABLES = ["awkward", "sf0.01"]


def test_exact_split_has_exact_sizes_and_is_unbiased(spark, dataset):
    labelled_df = matrices.exact_size_split(spark, dataset.folder)
    complete_ratings = dataset.query(
        "FROM ratings WHERE COLUMNS(* EXCLUDE rated_at) IS NOT NULL"
    )
    assert_same_table(labelled_df.drop("split"), complete_ratings)
    pdf = labelled_df.toArrow().to_pandas()
    n_test = math.ceil(len(complete_ratings) / 5)
    assert (pdf.split == "test").sum() == n_test
    assert (pdf.split == "validation").sum() == math.ceil((len(pdf) - n_test) / 5)
    for group_key in (pdf.rating, pdf.movie_id, pdf.rated_at.dt.year):
        for split, expected_fraction in (("test", 0.2), ("validation", 0.16)):
            group_stats = (pdf.split == split).groupby(group_key).agg(["size", "mean"])
            assert (
                abs(group_stats["mean"] - expected_fraction)[
                    group_stats["size"] >= 1000
                ]
                < 0.05
            ).all()


def test_exact_split_is_independent_of_partitioning(spark, awkward):
    repartitioned_df = read_table(spark, awkward.folder, "ratings").repartition(
        7, "rating"
    )
    assert_same_table(
        matrices.exact_size_split(
            spark, Overlay(awkward.folder, {"ratings": repartitioned_df})
        ),
        matrices.exact_size_split(spark, awkward.folder),
    )


@pytest.mark.parametrize(
    ("n", "sizes"),
    [(1, [1]), (2, [1, 1]), (15, [3, 3, 9]), (100_001, [20_001, 16_000, 64_000])],
)
def test_exact_split_distributes_duplicate_rows_across_splits(spark, n, sizes):
    duplicates_df = spark.range(n).selectExpr(
        "1L AS user_id", "2L AS movie_id", "3D AS rating"
    )
    counts_df = splits.exact_size_split(duplicates_df).groupBy("split").count()
    assert_rows(counts_df, zip(["test", "validation", "train"], sizes))


def test_encoded_ratings_round_trip_through_written_mappings(spark, awkward, out_dir):
    result_df = matrices.encode_ratings(spark, awkward.folder, out_dir)
    store = Store(spark, out_dir)
    decoded_df = store.read("encoded_ratings")
    assert decoded_df.columns == ["user_index", "movie_index", "rating"]
    for index_name in ("user_index", "movie_index"):
        decoded_df = decoded_df.join(store.read(index_name), index_name)
    assert_same_table(decoded_df.select(*result_df.columns), result_df)


def test_matrix_shape_matches_full_ratings_table(spark, awkward, out_dir):
    matrices.rating_matrix(spark, awkward.folder, out_dir)
    shape = awkward.rows(
        "SELECT count(DISTINCT user_id), count(DISTINCT movie_id) FROM ratings"
    )
    assert_rows(Store(spark, out_dir).read("shape"), shape)


def test_leaderboard_writes_scores_for_all_qualifying_movies(spark, awkward, out_dir):
    leaderboards.top_movies(spark, awkward.folder, out_dir)
    expected = awkward.query(read_reference_sql(leaderboards.movie_scores))
    assert_same_table(Store(spark, out_dir).read("movie_scores"), expected)


def test_high_cardinality_genre_flags_are_written_to_one_table(
    spark, tmp_path, out_dir
):
    movie_rows = [
        (movie_id, None, "|".join(f"Genre {i}" for i in range(movie_id, 1200, 8)))
        for movie_id in range(8)
    ]
    input_dataset = Dataset.write(tmp_path / "in", {"movies": movie_rows})
    flags_df = genres.genre_flags(spark, input_dataset.folder, out_dir)
    assert_same_table(
        flags_df, input_dataset.query(read_reference_sql(genres.genre_flags))
    )
    written_columns = (
        Store(spark, out_dir)
        .read("flagged_movies")
        .toArrow()
        .sort_by("movie_id")
        .to_pydict()
    )
    assert len(written_columns) == 3 + 1200
    for movie_id, genre, flag in flags_df.collect():
        assert (
            written_columns[genre_operators.get_flag_column_name(genre)][movie_id]
            == flag
        )


def test_quality_report_writes_invalid_rows(spark, awkward, out_dir):
    ingest.input_quality_report(spark, awkward.folder, out_dir)
    invalid_df = (
        Store(spark, out_dir).read("faulty_ratings").where("check_name = 'off_scale'")
    )
    off_scale_sql = (
        "SELECT *, count(*) FROM ratings WHERE rating IN (-1, 0, 3.75, 10) GROUP BY ALL"
    )
    assert_rows(invalid_df.drop("check_name"), awkward.rows(off_scale_sql))
