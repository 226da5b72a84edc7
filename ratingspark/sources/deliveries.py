"""Parsing and validation of delivered CSV files, stored as one row per file.

``spark.read.csv`` applies one header to all files and cannot distinguish a missing field from an
empty one. Each delivered file has its own column order and needs record-level validation, so files
are parsed with Spark string functions and then cast to the feed's declared schema.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sha2,
    size,
    split,
    transform,
    when,
    zeroifnull,
)

from ratingspark.cluster import materialise
from ratingspark.operators.skew import lookup_join, repartition_evenly
from ratingspark.sources.feeds import FEEDS

# Large files are split into chunks of this many records so tasks can validate them in parallel.
RECORDS_PER_CHUNK = 2000

# All quantifiers are possessive to avoid backtracking and stack growth on long fields.
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"?|\r(?!\n))++'
_RECORD_CHUNK_PATTERN = rf"(?:{_RECORD_PATTERN}(?:\r?\n)*+){{1,{RECORDS_PER_CHUNK}}}+"
_FIELD_AND_COMMA_PATTERN = r'((?:[^",]++|"[^"]*+")*+),'
_ENCLOSING_QUOTES_PATTERN = r'\A"|"\z'
_BOM_PATTERN = r"\A\x{FEFF}"
_FIRST_RECORD_PATTERN = rf"{_BOM_PATTERN}?+(?:\r?\n)*+({_RECORD_PATTERN})"


def read_records(files: DataFrame, feed: str) -> DataFrame:
    """Parse, validate and cast every record in one feed's files in a single scan.

    Returns ``file_id``, ``delivered_at``, ``record_no``, the rejection ``reason`` and raw
    ``record`` (both null for accepted records), and the feed's typed columns. Each file has a
    header row with ``record_no`` 0. A reason on that row means the whole file is rejected.
    """
    records = _parse_and_validate_records(files.filter(col("feed") == feed), [feed])
    return records.select(
        "file_id",
        "delivered_at",
        "record_no",
        "reason",
        when(isnotnull("reason"), col("record")).alias("record"),
        *(field.typed(col("texts")[i]) for i, field in enumerate(FEEDS[feed])),
    )


def delivery_report(files: DataFrame) -> DataFrame:
    """Report each file's status, accepted and rejected counts, and the first file it duplicates."""
    is_header = col("record_no") == 0
    file_stats = (
        _parse_and_validate_records(files, FEEDS)
        .groupBy("file_id", "feed", "status")
        .agg(
            count_if(~is_header & isnull("reason")).alias("n_accepted"),
            count_if(~is_header & isnotnull("reason")).alias("n_rejected"),
        )
    )
    content_hash = sha2(concat(sha2("feed", 256), "csv_text"), 256).alias("content")
    hashes = materialise(
        files.filter("csv_text IS NOT NULL").select("file_id", content_hash)
    )
    originals = hashes.groupBy("content").agg(F.min("file_id").alias("same_as"))
    duplicates = (
        lookup_join(hashes, originals, "content")
        .filter("same_as < file_id")
        .drop("content")
    )
    return file_stats.join(duplicates, "file_id", "left")


def _parse_and_validate_records(files: DataFrame, feeds: Collection[str]) -> DataFrame:
    """Return one row per record, with its field values in ``texts`` and any rejection ``reason``.

    In order of precedence, the reason is the file's ``status`` (unless ``ok``), ``field_count`` or
    ``malformed_<column>``.
    """
    text = when(col("status") == "ok", regexp_replace("csv_text", _BOM_PATTERN, ""))
    chunk_expr = posexplode_outer(
        regexp_extract_all(text, lit(_RECORD_CHUNK_PATTERN), 0)
    )
    chunks = (
        _with_headers(files, feeds)
        .select("*", chunk_expr.alias("run", "text"))
        .drop("csv_text")
    )
    record_expr = posexplode_outer(regexp_extract_all("text", lit(_RECORD_PATTERN), 0))
    record_no = zeroifnull(col("run") * RECORDS_PER_CHUNK + col("place_in_run"))

    max_fields = max(len(FEEDS[feed]) for feed in feeds)
    raw_fields = [get("fields", get("places", i)) for i in range(max_fields)]
    reason = when(col("record_no") == 0, nullif("status", lit("ok")))
    reason = reason.when(size("fields") != col("n_columns"), "field_count")
    for feed in feeds:
        for i, field in enumerate(FEEDS[feed]):
            is_malformed = (col("feed") == feed) & field.is_malformed(col("texts")[i])
            reason = reason.when(is_malformed, f"malformed_{field.name}")
    return (
        repartition_evenly(chunks, "file_id", "run")
        .select("*", record_expr.alias("place_in_run", "record"))
        .withColumns({"record_no": record_no, "fields": _fields(col("record"))})
        .withColumn("texts", array(*map(_unquote_field, raw_fields)))
        .withColumn("reason", reason)
    )


def _with_headers(files: DataFrame, feeds: Collection[str]) -> DataFrame:
    """Parse each header and add ``n_columns``, ``places`` (required column indices) and ``status``.

    The status is ``unknown_feed``, ``empty``, ``bad_header`` (missing required column) or ``ok``.
    """
    required_columns = coalesce(
        *(
            when(col("feed") == feed, lit([field.header for field in FEEDS[feed]]))
            for feed in feeds
        )
    )
    indices = transform(
        required_columns, lambda name: array_position("header", name).cast("int") - 1
    )
    status = (
        when(isnull(required_columns), "unknown_feed")
        .when(coalesce("first_record", lit("")) == "", "empty")
        .when(array_min("places") < 0, "bad_header")
        .otherwise("ok")
    )
    return (
        files.withColumn(
            "first_record", regexp_extract("csv_text", _FIRST_RECORD_PATTERN, 1)
        )
        .withColumn("header", transform(_fields(col("first_record")), _unquote_field))
        .withColumns({"n_columns": size("header"), "places": indices})
        .withColumn("status", status)
        .drop("first_record", "header")
    )


def _fields(record: Column) -> Column:
    """Split a record into fields, keeping quotes. Most records have none and use a plain split."""
    quote_aware_split = regexp_extract_all(
        concat(record, lit(",")), lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return when(record.contains('"'), quote_aware_split).otherwise(split(record, ","))


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a CSV field, returning null if it is empty."""
    unquoted = replace(
        regexp_replace(field, _ENCLOSING_QUOTES_PATTERN, ""), lit('""'), lit('"')
    )
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
