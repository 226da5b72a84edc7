"""Joins and row replication that stay parallel under data skew."""

import math
from itertools import chain
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    desc,
    explode,
    grouping,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from ratingspark.cluster import (
    core_count,
    fits_broadcast,
    is_large,
    materialise,
    estimate_partition_count,
    task_count,
)

# Hot keys are detected by sampling. The sample only affects partitioning, never the join result.
SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 5000
MAX_HOT_KEYS = 1000
# A hot key gets this many salts per average task's worth of rows, to balance load across tasks.
SALTS_PER_SHARE = 4

# A row is replicated in place up to this many times. Above that, it is chunked and repartitioned.
MAX_LOCAL_COPIES = 64
COPIES_PER_CHUNK = 10_000

# Cache hot keys so that a DataFrame used in many joins is sampled once per join key.
_hot_keys_cache: WeakKeyDictionary[DataFrame, dict[str, dict]] = WeakKeyDictionary()


def repartition_evenly(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition evenly before a step that is compute-heavy relative to its input size."""
    return rows.repartition(task_count(rows.sparkSession), *keys)


def repartition_by_size(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition before a memory-heavy step, scaling the partition count with the input size."""
    return rows.repartition(
        max(estimate_partition_count(rows), core_count(rows.sparkSession)), *keys
    )


def count_copies(rows: DataFrame, name: str) -> DataFrame:
    """Count the occurrences of each distinct row, assuming most rows have few duplicates.

    Map-side aggregation would hold a whole input partition in memory and save little, so for a
    large table it is only used for hot rows.
    """
    keys = rows.columns
    n_copies = count("*").alias(name)
    if not is_large(rows):
        return rows.groupBy(*keys).agg(n_copies)
    row_hash = xxhash64(*keys)
    hot_keys = find_hot_keys(rows.select(row_hash.alias("content")), "content")
    is_hot = row_hash.isin(*hot_keys) if hot_keys else lit(False)
    counts = (
        repartition_by_size(rows.filter(~is_hot), *keys).groupBy(*keys).agg(n_copies)
    )
    return (
        counts.union(rows.filter(is_hot).groupBy(*keys).agg(n_copies))
        if hot_keys
        else counts
    )


def repartition_by_user(rows: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Repartition by user to avoid shuffles in later per-user steps, unless that risks skew.

    ``rows`` must hold only a few rows per user and ``catalogue`` entry. A small catalogue then
    bounds each user's row count. With a large one, each step shuffles by its own, finer key.
    """
    return repartition_evenly(rows, "user_id") if fits_broadcast(catalogue) else rows


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join possibly skewed ``rows`` to a lookup table with a few rows per key.

    A small lookup table is broadcast. Otherwise each hot key is salted in proportion to its row
    count, and its rows in ``lookup_df`` are replicated for each salt. Spark's size estimate ignores
    ``explode``, so a lookup table built with it must be materialised first.

    Args:
        rows: The large, skewed side.
        lookup_df: The lookup table.
        key: The join key column.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        skewed_like: A DataFrame to sample for hot keys, if ``rows`` is too costly to compute twice.
    """
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), key, how)
    rows, lookup_df, join_keys = _salt_join_inputs(rows, lookup_df, key, skewed_like)
    return rows.join(lookup_df, join_keys, how).drop("_salt")


def shuffle_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join like ``lookup_join`` without broadcasting, for a lookup table that grows with the log.

    The partition count for the sort-merge join scales with the size of ``rows``.
    """
    rows, lookup_df, join_keys = _salt_join_inputs(rows, lookup_df, key, skewed_like)
    if is_large(rows):
        rows = repartition_by_size(rows, *join_keys)
    return rows.join(lookup_df.hint("merge"), join_keys, how).drop("_salt")


def _salt_join_inputs(
    rows: DataFrame, lookup_df: DataFrame, key: str, skewed_like: DataFrame | None
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both join inputs and the join keys, adding ``_salt`` if there are hot keys."""
    hot_keys = find_hot_keys(rows if skewed_like is None else skewed_like, key)
    if not hot_keys:
        return rows, lookup_df, [key]
    n_salts = when(isnull(key), hot_keys.get(None, 1))
    if non_null_hot_keys := {
        value: n for value, n in hot_keys.items() if value is not None
    }:
        salt_counts = create_map(
            *map(lit, chain.from_iterable(non_null_hot_keys.items()))
        )
        typed_salt_counts = salt_counts.cast(f"map<{dict(rows.dtypes)[key]}, int>")
        n_salts = n_salts.when(
            col(key).isin(*non_null_hot_keys), typed_salt_counts[col(key)]
        )
    n_salts = n_salts.otherwise(1)
    # Salts must be deterministic across task retries, which rules out rand() and computed doubles.
    # Hashing the partition id spreads identical rows across salts.
    integer_columns = [
        name for name, dtype in rows.dtypes if dtype in ("int", "bigint")
    ]
    salt = pmod(F.hash(spark_partition_id(), *integer_columns), n_salts)
    salted = rows.withColumn("_salt", salt)
    exploded_salts = explode(sequence(lit(0), n_salts - 1))
    return salted, lookup_df.withColumn("_salt", exploded_salts), [key, "_salt"]


def enrich_lists(lists: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Apply a left ``lookup_join`` to computed lists, in which a popular movie is a hot key.

    If hot key detection is needed, the lists are materialised first to avoid recomputing them.
    """
    return lookup_join(
        lists if fits_broadcast(lookup_df) else materialise(lists),
        lookup_df,
        key,
        "left",
    )


def find_hot_keys(rows: DataFrame, key: str) -> dict:
    """Return salt counts for ``key`` values, including null, with more rows than an average task.

    A value never gets more salts than it has rows, and the total is a few salts per task.
    """
    cache = _hot_keys_cache.setdefault(rows, {})
    if key not in cache:
        counts = rows.select(key).sample(SAMPLE_FRACTION, seed=0).rollup(key)
        counts = counts.agg(
            count("*").alias("n_sampled"), grouping(key).alias("is_total")
        )
        top_counts = counts.orderBy(desc("is_total"), desc("n_sampled")).take(
            MAX_HOT_KEYS + 1
        )
        total = top_counts[0].n_sampled if top_counts else 0
        threshold = max(
            total / task_count(rows.sparkSession), MIN_HOT_ROWS * SAMPLE_FRACTION
        )
        cache[key] = {
            value: min(n_sampled, math.ceil(SALTS_PER_SHARE * n_sampled / threshold))
            for value, n_sampled, _ in top_counts[1:]
            if n_sampled > threshold
        }
    return cache[key]


def repeat_rows(
    rows: DataFrame, count_col: str, index_col: str = "copy_no"
) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 0 in ``index_col``.

    A row with many copies is first split into chunks that are repartitioned across tasks.
    """
    last_index = col(count_col).cast("bigint") - 1
    low_fanout = rows.filter(col(count_col).between(1, MAX_LOCAL_COPIES)).withColumn(
        "_first", lit(0)
    )
    chunk_start = explode(sequence(lit(0), last_index, lit(COPIES_PER_CHUNK)))
    high_fanout = rows.filter(col(count_col) > MAX_LOCAL_COPIES).withColumn(
        "_first", chunk_start
    )
    copy_indices = sequence(
        "_first", least(col("_first") + (COPIES_PER_CHUNK - 1), last_index)
    )
    return (
        low_fanout.union(repartition_evenly(high_fanout))
        .withColumn(index_col, explode(copy_indices))
        .drop("_first")
    )
