"""CSV readers that load trusted exports as typed tables and deliveries as raw text to validate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, substring_index, xxhash64

from ratingspark.sources.feeds import FEEDS


def read_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, using the feed's schema.

    Columns are resolved by name, because a positional schema could silently swap two ID columns.
    Only ``timestamp`` is optional. Reading a malformed value fails the job and reports the value;
    load the file as a delivery to quarantine such records instead. Feeds without free text are
    splittable, so a large ratings file is read by many tasks in parallel.
    """
    fields = FEEDS[feed]
    has_free_text = any(field.data_type == "string" for field in fields)
    raw_df = spark.read.csv(
        path, header=True, escape='"', multiLine=has_free_text, enforceSchema=False
    )
    if "timestamp" not in raw_df.columns:
        raw_df = raw_df.withColumn("timestamp", lit(None).cast("string"))
    if missing := [
        field.header for field in fields if field.header not in raw_df.columns
    ]:
        raise ValueError(f"{path} lacks the columns {missing}")
    return raw_df.select(*(field.cast_or_fail(col(field.header)) for field in fields))


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """``userId,movieId,rating,timestamp`` as the ``ratings`` table."""
    return read_csv(spark, path, "ratings")


def read_movies(spark: SparkSession, path: str) -> DataFrame:
    """``movieId,title,genres`` as the ``movies`` table."""
    return read_csv(spark, path, "movies")


def read_tags(spark: SparkSession, path: str) -> DataFrame:
    """Read a ``userId,movieId,tag,timestamp`` CSV as the ``movie_tags`` table."""
    return read_csv(spark, path, "tags")


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read the UTF-8 files in ``<folder>/<feed>/`` as the ``csv_files`` table, one row per file.

    A file is identified by its feed and name, so a corrected file must use a new name.
    """
    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    feed_and_name = substring_index("path", "/", -2)
    modified_at = col("modificationTime").cast("timestamp_ntz")
    return files.select(
        xxhash64(feed_and_name).alias("file_id"),
        substring_index(feed_and_name, "/", 1).alias("feed"),
        convert_timezone(None, lit("UTC"), modified_at).alias("delivered_at"),
        col("content").cast("string").alias("csv_text"),
    )
