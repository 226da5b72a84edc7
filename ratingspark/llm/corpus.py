"""Corpus table schemas, and helpers to read, join, group and sample large text tables."""

import math
import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from ratingspark.cluster import materialise
from ratingspark.llm.expressions import valid_text
from ratingspark.operators.ranking import get_top_n_per_group
from ratingspark.operators.skew import lookup_join, repeat_rows

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
    "preferences": "conv_id bigint, side string, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# With a few numeric columns, this many rows take about 100 MB as a hash table.
MAX_BROADCAST_DECISIONS = 1_000_000
# Per-row overhead added to the text size, so groups of empty texts are also bounded.
ROW_BYTES = 64


def read_corpus(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``. Embeddings keep their stored precision."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(folder) / name


def join_document_metadata(
    documents: DataFrame, metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents on ``doc_id`` to a materialised table with a few numeric columns.

    ``metadata`` is counted and, if within the row limit, broadcast to avoid shuffling the text.
    Otherwise a shuffle hash join is used, which holds only the narrow side in memory.
    """
    is_small = metadata.count() <= MAX_BROADCAST_DECISIONS
    return documents.join(
        metadata.hint("broadcast" if is_small else "shuffle_hash"), "doc_id", how
    )


def assign_hash_groups(
    documents: DataFrame,
    name: str,
    group_bytes: int,
    multiple_of: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Hash documents into groups of about ``group_bytes`` each.

    Return the group id in column ``name``, ``doc_id`` and valid UTF-8 ``text``. Groups depend on
    row content, not on storage order or retries. Duplicates of a row that would overflow a group
    are spread across all groups. The number of groups is a multiple of ``multiple_of``.
    """
    rows = documents.select(col("doc_id").cast("bigint"), valid_text().alias("text"))
    rows = rows.withColumn("draw", xxhash64("doc_id", "text", lit(seed)))
    row_size = octet_length("text").cast("bigint") + ROW_BYTES
    is_skewed = (F.sum(row_size) - F.max(row_size) > group_bytes).alias("crowded")
    hash_stats = rows.groupBy("draw").agg(F.sum(row_size).alias("n_bytes"), is_skewed)
    n_bytes, has_skew = hash_stats.agg(F.sum("n_bytes"), bool_or("crowded")).first()
    if has_skew:
        rows = _rehash_duplicates(
            rows, materialise(hash_stats.filter("crowded").select("draw"))
        )
    n_groups = multiple_of * math.ceil((n_bytes or 1) / (multiple_of * group_bytes))
    return rows.select(pmod("draw", n_groups).cast("int").alias(name), "doc_id", "text")


def _rehash_duplicates(rows: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Salt the hash of each row matching ``skewed_keys`` by counting and numbering duplicates."""
    counts = (
        lookup_join(rows, skewed_keys, "draw", "left_semi")
        .groupBy(*rows.columns)
        .count()
    )
    duplicates = repeat_rows(materialise(counts), "count")
    salted = duplicates.withColumn("draw", xxhash64("draw", "copy_no")).select(
        *rows.columns
    )
    return lookup_join(rows, skewed_keys, "draw", "left_anti").unionByName(salted)


def hash_sample(
    rows: DataFrame, n: int, group_col: str | None = None, max_per_group: int = 1000
) -> DataFrame:
    """Sample up to ``n`` distinct rows by content hash, which is added as the ``draw`` column.

    With ``group_col``, sample round-robin across its non-null values, taking up to
    ``max_per_group`` rows from each. Only hashes are ranked, so only sampled text is shuffled.
    """
    hashed = rows.withColumn("draw", xxhash64(*rows.columns))
    if group_col is None:
        ranked = hashed.select("draw").distinct().orderBy("draw")
    else:
        hashes = materialise(hashed.select(group_col, "draw").distinct())
        with_counts = lookup_join(
            hashes, materialise(hashes.groupBy(group_col).count()), group_col
        )
        # Hashes are uniform, so only those with a low expected rank need to be sorted.
        expected_rank = (col("draw") / 2.0**64 + 0.5) * col("count")
        candidates = with_counts.filter(expected_rank <= 2 * max_per_group + 100)
        ranked = get_top_n_per_group(
            candidates, group_col, ["draw"], max_per_group
        ).orderBy("rank", "draw")
    sampled_hashes = broadcast(ranked.limit(n).select("draw"))
    return hashed.join(sampled_hashes, "draw", "left_semi").dropDuplicates(["draw"])
