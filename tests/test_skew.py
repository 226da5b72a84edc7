"""Tests that hot keys are spread across tasks and results do not depend on the join strategy."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    spark_partition_id,
    when,
)

from ratingspark.operators import ranking, skew
from ratingspark.plans import (
    cowatch,
    leaderboards,
    matrices,
    profiles,
    recommendations,
    scoring,
)
from tests.support.compare import assert_rows, assert_same_table
from tests.support.dataset import read_reference_sql


@pytest.fixture(autouse=True)
def as_on_large_tables(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows are identical and another third have a null key."""
    bucket = col("id") % 3
    key = when(bucket == 0, 7).when(bucket == 1, col("id"))
    return spark.range(0, 90_000, numPartitions=60).select(
        key.alias("key"), bucket.alias("value")
    )


def measure_largest_task_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(2000).selectExpr("id DIV 2 AS key", "id AS found")
    assert_same_table(
        skew.lookup_join(skewed, lookup_df, "key", how),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_lookup_distributes_duplicate_rows_and_null_keys(spark, skewed):
    lookup_df = spark.range(2000).toDF("key")
    assert set(skew.find_hot_keys(skewed, "key")) == {7, None}
    assert measure_largest_task_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert (
        measure_largest_task_share(skew.lookup_join(skewed, lookup_df, "key", "left"))
        < 1 / 4
    )


def test_evenly_distributed_keys_are_not_salted(spark):
    uniform_df = spark.range(1_000_000).select((col("id") % 20).alias("key"))
    assert skew.find_hot_keys(uniform_df, "key") == {}


def test_salt_count_scales_with_key_frequency_not_partition_count(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "true"})
    configure({"spark.sql.shuffle.partitions": "20000"})
    key = when(col("id") < 500_000, -1).otherwise(col("id") % 50)
    salt_counts = skew.find_hot_keys(
        spark.range(1_000_000).select(key.alias("key")), "key"
    )
    assert 300 < salt_counts.pop(-1) < 500
    assert max(salt_counts.values()) < 15


def test_salt_count_is_capped_at_key_row_count(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    df = spark.createDataFrame(zip("aaabbc"), "key string")
    assert skew.find_hot_keys(df, "key") == {"a": 3, "b": 2}


def test_lookup_is_broadcast_only_within_size_threshold(spark, skewed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1k"})
    small_join, large_join = (
        skew.lookup_join(skewed, spark.range(n).toDF("key"), "key") for n in (10, 1000)
    )
    assert "Broadcast" in small_join._jdf.queryExecution().simpleString()
    assert "Broadcast" not in large_join._jdf.queryExecution().simpleString()


def test_repeat_rows_distributes_large_expansions_across_tasks(spark):
    repeat_counts = [
        None,
        -1,
        0,
        1,
        skew.MAX_LOCAL_COPIES,
        skew.MAX_LOCAL_COPIES + 1,
        300_001,
    ]
    repeated_df = skew.repeat_rows(
        spark.createDataFrame(zip(repeat_counts), "times int"), "times"
    )
    aggs = count("*"), count_distinct("copy_no"), F.min("copy_no"), F.max("copy_no")
    assert_rows(
        repeated_df.groupBy("times").agg(*aggs),
        [(n, n, n, 0, n - 1) for n in repeat_counts[3:]],
    )
    assert measure_largest_task_share(repeated_df) < 1 / 5


def test_rows_are_numbered_across_partitions(spark):
    numbered_df = ranking.number_rows(
        spark.range(50_000).repartition(5), [desc("id")], "place"
    )
    assert numbered_df.filter("place = 49999 - id").count() == 50_000
    assert len(numbered_df.inputFiles()) > 1


@pytest.mark.parametrize(
    "job",
    [
        cowatch.also_watched,
        cowatch.audience_ratings,
        cowatch.cowatch_recommendations,
        leaderboards.top_movies_by_genre,
        matrices.rating_matrix,
        matrices.split_profile,
        profiles.user_history,
        recommendations.recommend_with_fallback,
        scoring.model_error_by_genre,
    ],
)
def test_job_matches_reference_with_salted_joins(spark, awkward, monkeypatch, job):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 1)
    monkeypatch.setattr(skew, "SAMPLE_FRACTION", 1.0)
    assert_same_table(
        job(spark, awkward.folder), awkward.query(read_reference_sql(job))
    )
