"""Schemas and readers for the input tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, xxhash64

from ratingspark.sources.csv_files import (
    read_deliveries,
    read_movies,
    read_ratings,
    read_tags,
)
from ratingspark.sources.folders import Location

RATINGS_SCHEMA = (
    "user_id bigint, movie_id bigint, rating double, rated_at timestamp_ntz"
)

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "new_ratings": RATINGS_SCHEMA,
    "movies": "movie_id bigint, title string, genres string",
    "movie_tags": "user_id bigint, movie_id bigint, tag string, tagged_at timestamp_ntz",
    "csv_files": "file_id bigint, feed string, delivered_at timestamp_ntz, csv_text string",
    "requests": (
        "request_id bigint, asked_at timestamp_ntz, user_id bigint, "
        "title string, genre string, top_n int"
    ),
    "user_vectors": "user_id bigint, dot_vec array<double>, mlp_vec array<double>",
    "movie_vectors": "movie_id bigint, dot_vec array<double>, mlp_vec array<double>",
    "dense_layers": (
        "layer_no bigint, n_in int, n_out int, weights array<double>, bias array<double>"
    ),
}

# Tables that also accept CSV input, mapped to their file or directory name and reader.
CSV_INPUTS = {
    "ratings": ("ratings.csv", read_ratings),
    "new_ratings": ("new_ratings.csv", read_ratings),
    "movies": ("movies.csv", read_movies),
    "movie_tags": ("tags.csv", read_tags),
    "csv_files": ("csv_files", read_deliveries),
}


@dataclass(frozen=True)
class Overlay:
    """A source in which some ``tables`` are overridden by DataFrames."""

    source: "Source"
    tables: Mapping[str, DataFrame]


# A job's input source. A plain path is a directory with one ``<name>.parquet`` per table.
Source = str | Overlay


def get_table_location(
    spark: SparkSession, source: Source, name: str
) -> Location | None:
    """Return a table's expected Parquet location, or None if a DataFrame overrides it."""
    if isinstance(source, Overlay):
        return (
            None
            if name in source.tables
            else get_table_location(spark, source.source, name)
        )
    return Location(spark, str(source)) / f"{name}.parquet"


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table from Parquet, falling back to CSV."""
    if isinstance(source, Overlay):
        override = source.tables.get(name)
        return read_table(spark, source.source, name) if override is None else override
    parquet_location = get_table_location(spark, source, name)
    if name in CSV_INPUTS and not parquet_location.exists():
        csv_name, reader = CSV_INPUTS[name]
        if (csv_location := Location(spark, str(source)) / csv_name).exists():
            return reader(spark, csv_location.path)
    return spark.read.schema(SCHEMAS[name]).parquet(parquet_location.path)


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_table(spark, source, name) for name in names]


def compute_fingerprint(df: DataFrame) -> str:
    """Compute a content fingerprint that is independent of row order.

    Used to detect a resubmitted batch, regardless of its path.
    """
    row_hash = xxhash64(*df.columns, *(isnull(column) for column in df.columns))
    n_rows, checksum = df.agg(
        count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    return f"{n_rows}-{int(checksum or 0) % 2**64:016x}"
