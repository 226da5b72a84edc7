"""Jobs that ingest delivered CSV files and report on input data quality."""

from pyspark.sql import DataFrame, SparkSession

from ratingspark.cluster import materialise
from ratingspark.operators import quality
from ratingspark.sources.deliveries import delivery_report, read_records
from ratingspark.sources.store import Append, Store
from ratingspark.sources.tables import Source, read_table, read_tables

_ARRIVAL_ORDER_COLUMNS = ("delivered_at", "record_no")


def load_feed(store: Store, files: DataFrame, feed: str) -> DataFrame:
    """Ingest a feed's unprocessed files and return all records accepted so far.

    One commit appends to three tables: ``accepted``, ``quarantine`` (rejected records and files,
    with the reason) and ``handled_files``, which tracks each ``file_id`` to make reruns idempotent.
    """
    if "handled_files" in store:
        files = files.join(store.read("handled_files"), "file_id", "left_anti")
    records = materialise(read_records(files, feed))
    accepted = records.filter("record_no > 0 AND reason IS NULL").drop(
        "reason", "record"
    )
    rejected = records.filter("reason IS NOT NULL")
    store.commit(
        {
            "accepted": Append(accepted),
            "quarantine": Append(
                rejected.select("file_id", "record_no", "reason", "record")
            ),
            "handled_files": Append(records.filter("record_no = 0").select("file_id")),
        }
    )
    return store.read("accepted")


def ingest_ratings_csv(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Ingest the delivered ratings files into a typed table and quarantine invalid records."""
    files = read_table(spark, source, "csv_files")
    return load_feed(Store(spark, out_dir), files, "ratings").drop(
        *_ARRIVAL_ORDER_COLUMNS
    )


def ingest_movies_csv(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Ingest the catalogue files, preserving quoted titles, and quarantine invalid records."""
    files = read_table(spark, source, "csv_files")
    return load_feed(Store(spark, out_dir), files, "movies").drop(
        *_ARRIVAL_ORDER_COLUMNS
    )


def ingest_tags_csv(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Ingest the tag files, which may have multiline fields, and quarantine invalid records."""
    files = read_table(spark, source, "csv_files")
    return load_feed(Store(spark, out_dir), files, "tags").drop(*_ARRIVAL_ORDER_COLUMNS)


def csv_delivery_report(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Report each file's load status, its rejected records and which file, if any, it duplicates."""
    report = delivery_report(read_table(spark, source, "csv_files"))
    return Store(spark, out_dir).publish("delivery_report", report)


def input_quality_report(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Count quality violations in ratings, tags and movies, and write failing rows for repair."""
    ratings, tags, movies = read_tables(
        spark, source, "ratings", "movie_tags", "movies"
    )
    store = Store(spark, out_dir)
    store.commit(
        {
            "faulty_ratings": quality.find_rating_violations(ratings, movies),
            "faulty_movie_tags": quality.find_tag_violations(tags, movies),
            "faulty_movies": quality.find_movie_violations(movies, ratings),
        }
    )
    rating_violations, tag_violations, movie_violations = (
        quality.count_violations(store.read(f"faulty_{table}"), table)
        for table in quality.CHECKS
    )
    return rating_violations.union(tag_violations).union(movie_violations)
