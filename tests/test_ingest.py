"""Tests for ingesting CSV deliveries and plain CSV exports."""

import csv
import io
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from ratingspark.plans import ingest, updates
from ratingspark.sources import csv_files, deliveries
from ratingspark.sources.store import Store
from ratingspark.sources.tables import SCHEMAS, Overlay, read_table
from tests.support import brute_force
from tests.support.compare import assert_rows

TABLES = ["awkward", "sf0.01"]

JOBS = {
    "ratings": ingest.ingest_ratings_csv,
    "movies": ingest.ingest_movies_csv,
    "tags": ingest.ingest_tags_csv,
}
NOON = datetime(2025, 2, 1, 12)


def make_csv_files_df(spark, feed, *texts):
    rows = [(file_id, feed, NOON, text) for file_id, text in enumerate(texts, start=1)]
    return spark.createDataFrame(rows, SCHEMAS["csv_files"])


@pytest.mark.parametrize("feed", JOBS)
def test_ingested_records_match_reference_parser(spark, dataset, feed):
    assert_rows(
        JOBS[feed](spark, dataset.folder),
        brute_force.get_accepted_records(dataset, feed),
    )


def test_delivery_report_matches_reference_parser(spark, dataset):
    files = dataset.rows("SELECT file_id, feed, csv_text FROM csv_files")
    expected, first_ids = [], {}
    for file_id, feed, text in sorted(files):
        status, accepted, n_rejected = brute_force.load_csv(feed, text)
        duplicate_of = None if text is None else first_ids.get((feed, text))
        first_ids.setdefault((feed, text), file_id)
        expected.append(
            (file_id, feed, status, len(accepted), n_rejected, duplicate_of)
        )
    assert_rows(ingest.csv_delivery_report(spark, dataset.folder), expected)


def test_upsert_keeps_latest_record_per_movie(spark, dataset):
    before = {key: fields for key, *fields in dataset.rows("SELECT * FROM movies")}
    records = brute_force.get_accepted_records(dataset, "movies")
    after = before | {key: fields for _, key, *fields in records if key is not None}

    def get_change_type(key):
        if key not in before:
            return "inserted"
        return "unchanged" if before[key] == after[key] else "updated"

    expected = [(key, *fields, get_change_type(key)) for key, fields in after.items()]
    assert_rows(updates.upsert_movies(spark, dataset.folder), expected)


def test_quarantine_includes_file_id_record_number_and_reason(spark, out_dir):
    # These synthetic files are deliberately malformed.
    files = make_csv_files_df(
        spark,
        "ratings",
        "userId,movieId,rating,timestamp\n1,2,3,4\n1,2\n\nx,2,3,4\n1,2,good,4\n",
        "user,movie\n1,2\n",
        None,
    )
    store = Store(spark, out_dir)
    assert ingest.load_feed(store, files, "ratings").count() == 1
    assert_rows(
        store.read("quarantine"),
        [
            (1, 2, "field_count", "1,2"),
            (1, 3, "malformed_user_id", "x,2,3,4"),
            (1, 4, "malformed_rating", "1,2,good,4"),
            (2, 0, "bad_header", None),
            (3, 0, "empty", None),
        ],
    )


def test_rerun_loads_only_new_files(spark, awkward, out_dir):
    first_batch = read_table(spark, awkward.folder, "csv_files").filter("file_id < 45")
    ingest.ingest_ratings_csv(
        spark, Overlay(awkward.folder, {"csv_files": first_batch}), out_dir
    )
    for _ in range(2):
        loaded = ingest.ingest_ratings_csv(spark, awkward.folder, out_dir)
        assert_rows(loaded, brute_force.get_accepted_records(awkward, "ratings"))
    rejection_counts = Counter(Store(spark, out_dir).read("quarantine").collect())
    assert set(rejection_counts.values()) == {1}


def test_record_numbers_are_preserved_across_chunks(spark):
    n_records = 2 * deliveries.RECORDS_PER_CHUNK + 5
    lines = [
        f'{record_no},"line\n{record_no}",' for record_no in range(1, n_records + 1)
    ]
    files = make_csv_files_df(
        spark, "movies", "\n\n".join(["movieId,title,genres", *lines])
    )
    records = deliveries.read_records(files, "movies")
    assert (
        records.filter("record_no = movie_id AND reason IS NULL").count() == n_records
    )


@settings(max_examples=5)
@given(st.lists(st.tuples(*[st.text(',"\r\n\\ a\ufeffé🎬')] * 2), min_size=40))
def test_csv_round_trip_preserves_special_characters(spark, entries):
    texts = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(buffer := io.StringIO(), quoting=quoting).writerows(
            [("title", "genres", "movieId"), *((*entry, 1) for entry in entries)]
        )
        texts.append(buffer.getvalue())
    records = deliveries.read_records(
        make_csv_files_df(spark, "movies", *texts), "movies"
    )
    assert_rows(
        records.filter("record_no > 0").select("title", "genres", "reason"),
        [(title or None, genres or None, None) for title, genres in entries] * 2,
    )


def test_exports_are_read_by_header_name(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "movieId,userId,rating\n10,5000000000,4.5\n11,,\n"
    )
    (tmp_path / "movies.csv").write_text(
        'movieId,title,genres\n10,"The ""B"", Too",A|B\n'
    )
    (tmp_path / "tags.csv").write_text(
        'userId,movieId,tag,timestamp\n1,10,"two\nlines",60\n'
    )
    assert_rows(
        read_table(spark, str(tmp_path), "ratings"),
        [(5_000_000_000, 10, 4.5, None), (None, 11, None, None)],
    )
    assert_rows(
        read_table(spark, str(tmp_path), "movies"), [(10, 'The "B", Too', "A|B")]
    )
    assert_rows(
        read_table(spark, str(tmp_path), "movie_tags"),
        [(1, 10, "two\nlines", datetime(1970, 1, 1, 0, 1))],
    )


def test_export_reader_accepts_common_numeric_formats(spark, tmp_path):
    lines = [
        "userId,movieId,rating",
        "1,1,.5",
        "-2,2,4.",
        " 3,3, 4.0",
        "4,4,5e0",
        "5,5, ",
    ]
    (tmp_path / "ratings.csv").write_text("\n".join(lines))
    ratings = read_table(spark, str(tmp_path), "ratings").select("user_id", "rating")
    assert_rows(ratings, [(1, 0.5), (-2, 4.0), (3, 4.0), (4, 5.0), (5, None)])


@pytest.mark.parametrize(
    ("record", "complaint"),
    [
        ("1,1,good,5", "rating .*good"),
        ("1,1,NaN,5", "rating .*NaN"),
        ("1,1,3,noon", "timestamp"),
    ],
)
def test_malformed_export_value_raises(spark, tmp_path, record, complaint):
    (tmp_path / "ratings.csv").write_text(f"userId,movieId,rating,timestamp\n{record}")
    with pytest.raises(PySparkException, match=f"Malformed {complaint}"):
        read_table(spark, str(tmp_path), "ratings").collect()


def test_landing_directory_files_are_loaded_exactly_once(spark, tmp_path, out_dir):
    (landing_dir := tmp_path / "csv_files" / "movies").mkdir(parents=True)
    texts = [
        "movieId,title,genres\n1,Été,\n",
        "\ufefftitle,genres,movieId\r\nTwo,War,2",
    ]
    for i, text in enumerate(texts):
        (landing_dir / f"{i}.csv").write_bytes(text.encode())
        loaded = ingest.ingest_movies_csv(spark, str(tmp_path), out_dir)
    assert_rows(loaded.drop("file_id"), [(1, "Été", None), (2, "Two", "War")])


def test_export_missing_required_column_is_rejected(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text("userId,film,rating\n1,2,3\n")
    with pytest.raises(ValueError, match="movieId"):
        csv_files.read_ratings(spark, str(tmp_path / "ratings.csv"))
