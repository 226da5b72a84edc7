"""Tests that incremental updates are idempotent, rely only on stored state and recover from crashes."""

from unittest.mock import Mock

import pytest

from ratingspark.cluster import materialise
from ratingspark.operators import cooccurrence, cowatch
from ratingspark.operators.pair_counts import PairCounts
from ratingspark.plans import updates
from ratingspark.sources.store import Store
from ratingspark.sources.tables import Overlay, read_table, read_tables
from tests.support.compare import assert_same_table
from tests.support.dataset import read_reference_sql
from tests.support.shuffles import count_shuffled_rows

PAIR_COUNTS_SQL = """
    WITH viewings AS (
        SELECT user_id, title, count(*) AS n
        FROM (FROM ratings UNION ALL FROM new_ratings) JOIN movies USING (movie_id)
        GROUP BY ALL
    )
    SELECT a.title AS title_a, b.title AS title_b, CAST(sum(a.n * b.n) AS BIGINT) AS n
    FROM viewings AS a JOIN viewings AS b USING (user_id)
    WHERE a.title <= b.title
    GROUP BY ALL
"""


def deliver_in_halves(job, spark, dataset, out_dir):
    """Run the job twice on each half of the batch. Only the first run can read historical ratings."""
    batch_df, movies_df = read_tables(spark, dataset.folder, "new_ratings", "movies")
    for run_index, bucket in enumerate([0, 1, 0, 1]):
        tables = {
            "new_ratings": batch_df.filter(f"pmod(hash(*), 2) = {bucket}"),
            "movies": movies_df,
        }
        result_df = job(
            spark, Overlay("nowhere" if run_index else dataset.folder, tables), out_dir
        )
    return result_df


def read_stored_pair_counts(spark, dataset, out_dir):
    movies_df = read_table(spark, dataset.folder, "movies")
    return PairCounts(Store(spark, out_dir), movies_df).by_titles()


def test_ratings_upsert_is_idempotent(spark, awkward, out_dir):
    merged_df = deliver_in_halves(updates.upsert_ratings, spark, awkward, out_dir)
    expected = awkward.query(read_reference_sql(updates.upsert_ratings)).drop_columns(
        "outcome"
    )
    assert_same_table(
        merged_df.filter("outcome = 'unchanged'").drop("outcome"), expected
    )
    assert merged_df.count() == len(expected)
    assert_same_table(
        Store(spark, out_dir).read("quarantine").drop("reason"),
        awkward.query("FROM new_ratings WHERE user_id IS NULL OR movie_id IS NULL"),
    )


def test_movie_scores_refresh_is_idempotent(spark, awkward, out_dir):
    scores_df = deliver_in_halves(updates.refresh_movie_scores, spark, awkward, out_dir)
    expected = awkward.query(read_reference_sql(updates.refresh_movie_scores))
    assert_same_table(
        scores_df.drop("previous_score"), expected.drop_columns("previous_score")
    )


def test_pair_counts_refresh_is_idempotent(spark, awkward, out_dir):
    deliver_in_halves(updates.refresh_cowatch_counts, spark, awkward, out_dir)
    assert_same_table(
        read_stored_pair_counts(spark, awkward, out_dir), awkward.query(PAIR_COUNTS_SQL)
    )


def test_banded_pair_counts_handle_null_ids_and_duplicates(
    spark, awkward, out_dir, monkeypatch
):
    monkeypatch.setattr(cooccurrence, "core_count", lambda spark: 8)
    monkeypatch.setattr(cooccurrence, "MAX_LOAD_PER_SALT", 200)
    monkeypatch.setattr(
        cooccurrence, "_count_bands", spy := Mock(wraps=cooccurrence._count_bands)
    )
    updated_counts_df = updates.refresh_cowatch_counts(spark, awkward.folder, out_dir)
    assert_same_table(
        updated_counts_df,
        awkward.query(read_reference_sql(updates.refresh_cowatch_counts)),
    )
    assert_same_table(
        read_stored_pair_counts(spark, awkward, out_dir), awkward.query(PAIR_COUNTS_SQL)
    )
    assert spy.called


def test_batch_shuffles_stored_viewings_once(spark, out_dir, monkeypatch):
    columns = "id AS movie_id", "'Title ' || nullif(id, 40) AS title"
    movies_df = materialise(spark.range(41).selectExpr(*columns))
    all_pairs = [
        (user_id, movie_id)
        for user_id in (None, *range(10))
        for movie_id in (None, *range(42))
    ]
    # Users 0 to 3 appear in both later batches, user 4 in one, and user 10 is new in the last batch.
    batches = [
        all_pairs,
        all_pairs[: 6 * 43] * 2,
        [*all_pairs[: 5 * 43 : 3], (10, 0), (10, 1)],
    ]
    batches = [
        spark.createDataFrame(rows, "user_id bigint, movie_id bigint")
        for rows in batches
    ]
    pair_counts = PairCounts(Store(spark, out_dir), movies_df)
    seeds_df = movies_df.filter("movie_id < 2")
    pair_counts.follow(seeds_df)
    monkeypatch.setattr(
        "ratingspark.sources.store.fits_broadcast", lambda _: False, raising=False
    )
    monkeypatch.setattr(
        cooccurrence, "checkpoint", spy := Mock(wraps=cooccurrence.checkpoint)
    )
    for batch_df in batches:
        pair_counts.store.commit(pair_counts.changes_for(batch_df))

    baskets_df = spy.call_args.args[0]
    assert sum(n_rows > 100 for n_rows in count_shuffled_rows(baskets_df)) == 1
    ratings_df = batches[0].union(batches[1]).union(batches[2])
    assert_same_table(
        pair_counts.also_watched(40),
        cowatch.also_watched(ratings_df, movies_df, seeds_df, 40),
    )


def test_pair_counts_include_title_added_to_catalogue(spark, awkward, out_dir):
    batch_df, movies_df = read_tables(spark, awkward.folder, "new_ratings", "movies")
    initial_tables = {
        "new_ratings": batch_df.limit(0),
        "movies": movies_df.filter("movie_id != 4500"),
    }
    for source in (Overlay(awkward.folder, initial_tables), awkward.folder):
        updates.refresh_cowatch_counts(spark, source, out_dir)
    assert_same_table(
        read_stored_pair_counts(spark, awkward, out_dir), awkward.query(PAIR_COUNTS_SQL)
    )


def test_replayed_batch_adds_no_id_indices(spark, awkward, out_dir):
    first_df, second_df = (
        updates.extend_id_indices(spark, awkward.folder, out_dir) for _ in range(2)
    )
    assert_same_table(second_df, first_df)


def test_late_arriving_catalogue_file_does_not_overwrite_newer_data(
    spark, awkward, out_dir
):
    files_df = read_table(spark, awkward.folder, "csv_files")
    on_time_df = files_df.filter("csv_text NOT LIKE '%Overtaken%'")
    updates.upsert_movies(
        spark, Overlay(awkward.folder, {"csv_files": on_time_df}), out_dir
    )
    updates.upsert_movies(spark, awkward.folder, out_dir)
    rerun_df = updates.upsert_movies(spark, awkward.folder, out_dir)
    assert rerun_df.filter("outcome != 'unchanged'").isEmpty()
    full_load_df = updates.upsert_movies(spark, awkward.folder)
    assert_same_table(rerun_df.drop("outcome"), full_load_df.drop("outcome"))


@pytest.mark.parametrize(
    "job",
    [updates.upsert_ratings, updates.refresh_movie_scores, updates.extend_id_indices],
)
def test_rerun_recovers_from_crash_during_merge(
    spark, awkward, out_dir, crash_at_commit, job
):
    crash_at_commit(2)
    with pytest.raises(InterruptedError):
        job(spark, awkward.folder, out_dir)
    assert_same_table(
        job(spark, awkward.folder, out_dir), awkward.query(read_reference_sql(job))
    )
