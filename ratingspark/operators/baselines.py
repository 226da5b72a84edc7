"""Baseline predictors that need no training, used as benchmarks for the models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    sqrt,
    struct,
    zeroifnull,
)

from ratingspark.cluster import materialise
from ratingspark.functions.scores import weighted_score
from ratingspark.operators.leaderboards import MIN_RATINGS, global_mean
from ratingspark.operators.skew import lookup_join
from ratingspark.operators.splits import filter_by_split


def baseline_errors(
    labelled_ratings: DataFrame, prior_weight: float = MIN_RATINGS
) -> DataFrame:
    """Compute test MAE and RMSE for the global mean, movie mean and weighted score baselines.

    No baseline depends on the user, so one scan aggregates to counts per split, movie and rating.
    """
    rating_counts = materialise(
        labelled_ratings.groupBy("split", "movie_id", "rating").count()
    )
    count, rating = col("count"), col("rating")
    train_totals = (
        filter_by_split(rating_counts, "train")
        .groupBy("movie_id")
        .agg(F.sum(count).alias("n_ratings"), F.sum(count * rating).alias("rating_sum"))
    )
    overall_mean = col("overall")
    movie_mean = col("rating_sum") / col("n_ratings")
    predictors = {
        "global_mean": overall_mean,
        "movie_mean": movie_mean,
        "weighted_score": weighted_score(
            col("n_ratings"), movie_mean, prior_weight, overall_mean
        ),
    }

    def build_metrics_struct(predictor: str) -> Column:
        error = coalesce(predictors[predictor], overall_mean) - rating
        return struct(
            lit(predictor).alias("predictor"),
            zeroifnull(F.sum(count)).alias("n_scored"),
            (F.sum(count * F.abs(error)) / F.sum(count)).alias("mae"),
            sqrt(F.sum(count * error * error) / F.sum(count)).alias("rmse"),
        )

    return (
        lookup_join(
            filter_by_split(rating_counts, "test"), train_totals, "movie_id", "left"
        )
        .withColumn("overall", global_mean(train_totals))
        .filter("overall IS NOT NULL")
        .agg(array(*map(build_metrics_struct, predictors)).alias("results"))
        .select(inline("results"))
    )
