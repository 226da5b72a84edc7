"""Jobs that apply an incremental batch to stored tables.

The first run in an output directory builds the stored table from the full input. Later runs read
only the stored table and the new batch. The jobs are idempotent: reapplying a batch is a no-op.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ratingspark.cluster import materialise
from ratingspark.operators import indexing, leaderboards, merges
from ratingspark.operators.pair_counts import PairCounts
from ratingspark.operators.ratings import PAIR_COLUMNS, dedup_ratings
from ratingspark.plans.ingest import load_feed
from ratingspark.sources.store import Append, Store, Upsert
from ratingspark.sources.tables import (
    Source,
    compute_fingerprint,
    read_table,
    read_tables,
)

_KEEP_HIGHEST = {"rating": "max(rating)"}


def upsert_ratings(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch, keeping the highest rating per user-movie pair, and report each outcome."""
    batch = read_table(spark, source, "new_ratings")
    store = Store(spark, out_dir)
    if "highest_ratings" not in store:
        highest_ratings = dedup_ratings(read_table(spark, source, "ratings"))
        store.commit(
            {"highest_ratings": Upsert(highest_ratings, PAIR_COLUMNS, _KEEP_HIGHEST)}
        )
    incoming = dedup_ratings(batch)
    existing = store.read("highest_ratings", matching=incoming.select(*PAIR_COLUMNS))
    changes = materialise(merges.detect_rating_changes(existing, incoming))
    if not store.has_applied(fingerprint := compute_fingerprint(batch)):
        null_id_rows = batch.filter("user_id IS NULL OR movie_id IS NULL")
        tables = {
            "highest_ratings": Upsert(
                changes.drop("outcome"), PAIR_COLUMNS, _KEEP_HIGHEST
            ),
            "quarantine": Append(null_id_rows.withColumn("reason", lit("null_id"))),
        }
        store.commit(tables, fingerprint)
    merged = store.read("highest_ratings").join(
        changes.drop("rating"), PAIR_COLUMNS, "left"
    )
    return merged.fillna("unchanged", ["outcome"])


def upsert_movies(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert the delivered catalogue files, inserting new movies and updating existing ones.

    The latest record for each movie is chosen across all files loaded so far, so a late-arriving
    file cannot overwrite a newer update.
    """
    store = Store(spark, out_dir)
    if "catalogue" not in store:
        store.commit({"catalogue": read_table(spark, source, "movies")})
    records = load_feed(store, read_table(spark, source, "csv_files"), "movies")
    changes = merges.get_latest_catalogue_records(records)
    return store.publish(
        "catalogue", merges.merge_catalogue(store.read("catalogue"), changes)
    )


def refresh_movie_scores(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the weighted scores from the stored totals and a new batch."""
    batch, movies = read_tables(spark, source, "new_ratings", "movies")
    store = Store(spark, out_dir)
    if "movie_totals" not in store:
        ratings = read_table(spark, source, "ratings")
        store.commit({"movie_totals": leaderboards.movie_totals(ratings)})
    if not store.has_applied(fingerprint := compute_fingerprint(batch)):
        old_totals = store.read("movie_totals")
        combined_totals = old_totals.union(leaderboards.movie_totals(batch))
        new_totals = materialise(
            leaderboards.aggregate_totals(combined_totals, "movie_id")
        )
        old_scores = leaderboards.compute_scores_from_totals(
            old_totals, movies
        ).selectExpr("movie_id", "weighted_score AS previous_score")
        new_scores = leaderboards.compute_scores_from_totals(new_totals, movies).drop(
            "title", "genres"
        )
        scores = new_scores.join(old_scores, "movie_id", "left")
        store.commit({"movie_totals": new_totals, "movie_scores": scores}, fingerprint)
    return store.read("movie_scores")


def refresh_cowatch_counts(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Add a batch to the stored title-pair counts, and return the pairs whose count increased."""
    batch, movies = read_tables(spark, source, "new_ratings", "movies")
    store = Store(spark, out_dir)
    fingerprint = compute_fingerprint(batch)
    counts = PairCounts(store, movies)
    increments_table = f"raised_pairs/{fingerprint}"
    if "pair_counts" not in store:
        store.commit(counts.changes_for(read_table(spark, source, "ratings")))
    if not store.has_applied(fingerprint):
        store.commit(counts.changes_for(batch, report_as=increments_table), fingerprint)
    increments = counts.by_titles(increments_table)
    return increments.selectExpr(
        "title_a", "title_b", "n_before", "n_before + n AS n_after"
    )


def extend_id_indices(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Assign the next available indices to new users and movies, keeping existing ones stable."""
    store = Store(spark, out_dir)

    def append_indices(indices: indexing.Indices, is_new: bool) -> None:
        appends = [Append(index.withColumn("is_new", lit(is_new))) for index in indices]
        store.commit(dict(zip(indices._fields, appends)))

    def read_indices() -> indexing.Indices:
        return indexing.Indices(store.read("user_index"), store.read("movie_index"))

    if "user_index" not in store:
        append_indices(
            indexing.build_id_indices(read_table(spark, source, "ratings")),
            is_new=False,
        )
    append_indices(
        indexing.build_id_indices(
            read_table(spark, source, "new_ratings"), read_indices()
        ),
        is_new=True,
    )
    return read_indices().as_one_table()
