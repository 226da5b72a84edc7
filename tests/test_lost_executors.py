"""Results can be recomputed from shared storage after executors lose all shuffle and cached data."""

import pytest

from ratingspark.plans import cowatch, matrices, recommendations
from tests.support.compare import assert_same_table
from tests.support.dataset import read_reference_sql


def simulate_executor_loss(spark):
    """Unregister all shuffle outputs and drop cached blocks, as Spark does for a lost executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "job",
    [
        cowatch.also_watched,
        matrices.encode_ratings,
        recommendations.favourite_genre_picks,
    ],
)
def test_result_is_unchanged_after_executor_loss(spark, awkward, configure, job):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = job(spark, awkward.folder)
    result.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(result, awkward.query(read_reference_sql(job)))
