"""Jobs that prepare ratings for modelling: dense indices, splits and matrices."""

from pyspark.sql import DataFrame, SparkSession

from ratingspark.cluster import materialise
from ratingspark.operators import indexing, splits
from ratingspark.operators.ratings import filter_complete_ratings, project_ratings
from ratingspark.sources.store import Replace, Store
from ratingspark.sources.tables import Source, read_table, read_tables


def id_indices(spark: SparkSession, source: Source) -> DataFrame:
    """Assign zero-based indices to all users and all rated movies, ordered by id."""
    return indexing.build_id_indices(
        read_table(spark, source, "ratings")
    ).as_one_table()


def encode_ratings(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Add dense indices to every rating, and write the index-encoded ratings and both mappings."""
    ratings = project_ratings(read_table(spark, source, "ratings"))
    indices = indexing.build_id_indices(ratings)
    indexed = materialise(indexing.attach_indices(ratings, indices))
    encoded = indexed.select("user_index", "movie_index", "rating")
    Store(spark, out_dir).commit({"encoded_ratings": encoded, **indices._asdict()})
    return indexed


def requested_user_indices(spark: SparkSession, source: Source) -> DataFrame:
    """Look up the matrix row index of each requested user present in the training set."""
    ratings, requests = read_tables(spark, source, "ratings", "requests")
    train = splits.filter_by_split(
        splits.train_test_split(filter_complete_ratings(ratings)), "train"
    )
    return indexing.lookup_user_index(
        indexing.dense_index(ratings, "user"), train, requests
    )


def holdout_split(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Split the ratings by a hash of the user-movie pair, and write them partitioned by split."""
    labelled = splits.holdout_split(read_table(spark, source, "ratings"))
    return Store(spark, out_dir).publish(
        "splits", Replace(labelled, partition_by="split")
    )


def exact_size_split(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Shuffle the ratings into splits of exact sizes, and write them partitioned by split."""
    labelled = splits.exact_size_split(read_table(spark, source, "ratings"))
    return Store(spark, out_dir).publish(
        "splits", Replace(labelled, partition_by="split")
    )


def split_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile the three splits, including cold-start rows that a trained model could not score."""
    return splits.profile_splits(
        splits.holdout_split(read_table(spark, source, "ratings"))
    )


def rating_matrix(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the train and test matrices in sparse coordinate format, with their shared shape."""
    ratings = read_table(spark, source, "ratings")
    store = Store(spark, out_dir)
    indices = indexing.build_id_indices(ratings)
    cells = splits.build_matrix_cells(ratings).filter("rating != 0")
    indexed = indexing.attach_indices(cells, indices, skewed_like=ratings)
    matrices = Replace(
        indexed.select("user_index", "movie_index", "split", "rating"), "split"
    )
    store.commit({"matrices": matrices, "shape": indices.shape(), **indices._asdict()})
    return store.read("matrices")
