"""Daily incremental load: ingest files, update the ratings log and catalogue, publish scores."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    greatest,
    lit,
    struct,
    to_date,
    try_divide,
)

from ratingspark.cluster import materialise, short_lived_scratch, run_concurrently
from ratingspark.operators import leaderboards
from ratingspark.operators.leaderboards import MIN_RATINGS, SCORE_COLUMNS
from ratingspark.sources.deliveries import read_records
from ratingspark.sources.store import Append, Replace, Store
from ratingspark.sources.tables import Source, read_table, read_tables

FEEDS = ("ratings", "movies")

_SCORES_SCHEMA = (
    "as_of date, movie_id bigint, title string, genres string, "
    "n_ratings bigint, mean_rating double, weighted_score double"
)
# Sort key for selecting a movie's latest catalogue record. All null for the initial catalogue.
_VERSION_COLUMN_TYPES = {
    "delivered_at": "timestamp_ntz",
    "file_id": "bigint",
    "record_no": "int",
}


def daily_delivery_run(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    until: date = date.max,
    min_ratings: float = MIN_RATINGS,
) -> DataFrame:
    """Process pending delivery days through ``until`` and return scores for all completed days.

    The first run stores the ratings log and catalogue. Later runs read only stored tables and
    unprocessed files. Missed days are backfilled in one batch, then the latest day is processed
    separately. A file that arrives after its day was published takes effect from the next day.
    """
    files = read_table(spark, source, "csv_files")
    store = Store(spark, out_dir)
    if "days" not in store.notes:
        _start(store, *read_tables(spark, source, "ratings", "movies"), files)
    files = files.filter(col("feed").isin(*FEEDS))
    last_completed_day = max(
        map(date.fromisoformat, store.notes["days"]), default=date.min
    )
    delivery_days = files.select(to_date("delivered_at")).distinct().collect()
    pending_days = sorted(
        day for (day,) in delivery_days if last_completed_day < day <= until
    )
    for batch_days in filter(None, (pending_days[:-1], pending_days[-1:])):
        with short_lived_scratch():
            _apply_days(Store(spark, store.path), files, batch_days, min_ratings)
    return read_published_scores(Store(spark, store.path))


def read_published_scores(store: Store, day: date | None = None) -> DataFrame:
    """Read the scores for all completed days, or only the partition for ``day`` if given."""
    tables_by_day = store.notes["days"]
    scores = store.spark.createDataFrame([], _SCORES_SCHEMA)
    if day is not None:
        return store.read(tables_by_day[day.isoformat()]).filter(col("as_of") == day)
    for table in sorted(set(tables_by_day.values())):
        scores = scores.unionByName(store.read(table))
    return scores


def _start(
    store: Store, ratings: DataFrame, movies: DataFrame, files: DataFrame
) -> None:
    null_versions = {
        name: lit(None).cast(dtype) for name, dtype in _VERSION_COLUMN_TYPES.items()
    }
    tables = {
        "log": Append(ratings),
        "movie_totals": leaderboards.movie_totals(ratings),
        "catalogue": movies.withColumns(null_versions),
        "handled_files": Append(files.select("file_id").limit(0)),
    }
    store.commit(tables, notes={"days": {}})


def _apply_days(
    store: Store, files: DataFrame, days: Sequence[date], min_ratings: float
) -> None:
    """Process consecutive days in one atomic commit, so no day is left partially written."""
    files = files.filter(to_date("delivered_at") <= days[-1])
    files = files.join(store.read("handled_files"), "file_id", "left_anti")
    read_tasks = (partial(materialise, read_records(files, feed)) for feed in FEEDS)
    feed_dfs = run_concurrently(store.spark, *read_tasks)
    status_columns = "file_id", "record_no", "reason", "record"
    statuses = (
        feed_dfs[0].select(*status_columns).union(feed_dfs[1].select(*status_columns))
    )
    ratings, movies = (df.filter("record_no > 0 AND reason IS NULL") for df in feed_dfs)

    snapshots = materialise(_build_daily_snapshots(store, ratings, movies, days))
    latest = snapshots.filter(col("as_of") == days[-1])
    scores_table = f"scores/{days[-1]}"
    tables = {
        "log": Append(ratings.select(*store.read("log").columns)),
        "movie_totals": latest.filter("n_ratings > 0").select(
            "movie_id", "n_ratings", "rating_sum"
        ),
        "catalogue": latest.filter("entry IS NOT NULL").select("movie_id", "entry.*"),
        "quarantine": Append(statuses.filter("reason IS NOT NULL")),
        "handled_files": Append(statuses.filter("record_no = 0").select("file_id")),
        scores_table: Replace(
            _compute_daily_scores(snapshots, min_ratings), partition_by="as_of"
        ),
    }
    tables_by_day = store.notes["days"] | {
        day.isoformat(): scores_table for day in days
    }
    store.commit(tables, notes={"days": tables_by_day})


def _build_daily_snapshots(
    store: Store, ratings: DataFrame, movies: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Return each movie's cumulative totals and latest catalogue ``entry`` as of each day.

    Pre-aggregating by movie and day limits each window partition to one row per day.
    """
    first_day = lit(days[0])
    as_of = greatest(to_date("delivered_at"), first_day).alias("as_of")
    entry = struct(*_VERSION_COLUMN_TYPES, "title", "genres").alias("entry")
    entries = store.read("catalogue").unionByName(movies, allowMissingColumns=True)
    changes = (
        leaderboards.movie_totals(ratings, as_of)
        .unionByName(store.read("movie_totals").withColumn("as_of", first_day))
        .unionByName(
            entries.filter("movie_id IS NOT NULL").select("movie_id", as_of, entry),
            allowMissingColumns=True,
        )
    )
    date_spine = (
        changes.select("movie_id").distinct().withColumn("as_of", explode(lit(days)))
    )
    daily = changes.unionByName(date_spine, allowMissingColumns=True).groupBy(
        "movie_id", "as_of"
    )
    aggregations = {"n_ratings": F.sum, "rating_sum": F.sum, "entry": F.max}
    daily = daily.agg(*(agg(name).alias(name) for name, agg in aggregations.items()))
    window = Window.partitionBy("movie_id").orderBy("as_of")
    return daily.withColumns(
        {name: agg(name).over(window) for name, agg in aggregations.items()}
    )


def _compute_daily_scores(snapshots: DataFrame, min_ratings: float) -> DataFrame:
    mean = try_divide("rating_sum", "n_ratings").alias("prior_mean")
    # The priors have one row per day, so they are small enough to broadcast.
    priors = broadcast(
        leaderboards.aggregate_totals(snapshots, "as_of").select("as_of", mean)
    )
    catalogued = snapshots.filter("entry IS NOT NULL").join(priors, "as_of")
    scored = leaderboards.with_scores(catalogued, min_ratings, col("prior_mean"))
    return scored.select(
        "as_of", "movie_id", "entry.title", "entry.genres", *SCORE_COLUMNS
    )
