"""Ranking without sorting a whole table, or a whole group, in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from ratingspark.cluster import materialise
from ratingspark.operators.skew import lookup_join

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def get_top_n(
    df: DataFrame, order_by: SortOrder, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task emits only its local top ``n``."""
    top_rows = df.orderBy(*order_by).limit(n)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def get_top_n_per_group(
    df: DataFrame, group_col: str, order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank``.

    Spark applies the limit before the shuffle too, so a skewed group shuffles ``n`` rows per task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def rank_per_group(df: DataFrame, group_col: str, order_by: SortOrder) -> DataFrame:
    """Add a 1-based ``rank`` within each non-null group. A group may span many partitions."""
    indexed = number_rows(df, [group_col, *order_by], "rank")
    group_offsets = indexed.groupBy(group_col).agg(F.min("rank").alias("_start"))
    rank = (col("rank") - col("_start") + 1).cast("int")
    return (
        lookup_join(indexed, group_offsets, group_col)
        .withColumn("rank", rank)
        .drop("_start")
    )


def number_rows(df: DataFrame, order_by: SortOrder, index_col: str) -> DataFrame:
    """Add a 0-based row index under a total order, using a distributed sort."""
    return add_row_index(df.orderBy(*order_by), index_col)


def add_row_index(df: DataFrame, index_col: str) -> DataFrame:
    """Add a 0-based index in the current row order. The result is materialised for cheap reuse.

    A row's index is its offset within its partition plus the sizes of all preceding partitions, so
    only one count per partition is collected.
    """
    with_ids = materialise(df.withColumn(index_col, monotonically_increasing_id()))
    partition_id = shiftright(index_col, _ROW_OFFSET_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return with_ids.withColumn(
        index_col, partition_offset + col(index_col) % 2**_ROW_OFFSET_BITS
    )
