"""Global running totals that avoid a single-partition window."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from ratingspark.cluster import materialise, task_count


def running_total(
    df: DataFrame, order_cols: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add the exclusive prefix sum of the integer column ``value``, ordered by ``order_cols``.

    The rows are range-partitioned and materialised, so task retries cannot change the partition
    boundaries. Each partition computes its own running total, offset by the totals of the preceding
    partitions. Only the partition totals are collected to the driver.
    """
    partitioned = df.repartitionByRange(task_count(df.sparkSession), *order_cols)
    materialised = materialise(
        partitioned.withColumns({"_range": spark_partition_id(), output_col: value})
    )
    totals = dict(materialised.groupBy("_range").sum(output_col).collect())
    offsets = accumulate(
        (totals.get(i, 0) for i in range(max(totals, default=0))), initial=0
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        col("_range")
    ]
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return materialised.withColumn(
        output_col, partition_offset + F.sum(output_col).over(window) - col(output_col)
    ).drop("_range")
