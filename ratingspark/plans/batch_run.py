"""Everything in one run: from the three CSV feeds to profiles, lists and models."""

import inspect
import logging
from collections.abc import Callable, Sequence
from functools import cache, partial
from threading import Lock

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratingspark.cluster import materialise, run_concurrently
from ratingspark.operators.merges import get_latest_catalogue_records
from ratingspark.plans import (
    cowatch,
    genres,
    holdout,
    ingest,
    leaderboards,
    profiles,
    svd,
)
from ratingspark.sources.store import Store
from ratingspark.sources.tables import Overlay, Source

logger = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

LOADING_STAGES = (
    ingest.ingest_ratings_csv,
    ingest.ingest_movies_csv,
    ingest.ingest_tags_csv,
)
ANALYSIS_STAGES = (
    profiles.rating_distribution,
    genres.genre_flags,
    leaderboards.top_movies,
    leaderboards.top_movies_by_genre,
    cowatch.also_watched,
    profiles.user_history,
    svd.svd_recommendations,
    holdout.dot_model_holdout,
    holdout.mlp_model_holdout,
)


def run_job(
    job: Job, spark: SparkSession, source: Source, out_dir: str, **settings
) -> DataFrame:
    """Run any job so that its result ends up in ``out_dir``, and return the written rows.

    Unless the job has written the result itself, it is published under the job's name.
    """
    if "out_dir" in inspect.signature(job).parameters:
        settings["out_dir"] = out_dir
    result = job(spark, source, **settings)
    store = Store(spark, out_dir)
    return result if store.holds(result) else store.publish(job.__name__, result)


def full_batch_run(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Load the CSV feeds, run nine analyses on them, and report each stage's number of rows.

    Each stage has a subfolder of ``out_dir``, and is marked as finished only after its result is
    written. Running again with the same folder skips finished stages, so new input needs a new one.
    """
    store = Store(spark, out_dir)
    sizes = _run_stages(store, LOADING_STAGES, source)
    ratings, catalogue = (
        store.child(job.__name__).read("accepted") for job in LOADING_STAGES[:2]
    )
    loaded = {
        "ratings": ratings.select("user_id", "movie_id", "rating", "rated_at"),
        "movies": materialise(get_latest_catalogue_records(catalogue)),
    }
    sizes |= _run_stages(store, ANALYSIS_STAGES, Overlay(source, loaded))
    report = pa.table({"stage": list(sizes), "n_rows": list(sizes.values())})
    return store.publish("stages", spark.createDataFrame(report))


def _run_stages(store: Store, jobs: Sequence[Job], source: Source) -> dict[str, int]:
    """Run stages that do not depend on each other, and return the size of each result.

    What several stages take as an argument is computed once, by the first that needs it.
    """
    shared = {
        "scores": _memoise(partial(leaderboards.movie_scores, store.spark, source)),
        "splits": _memoise(partial(_stored_splits, store.spark, source)),
    }

    def run(job: Job) -> tuple[str, int]:
        name = job.__name__
        stage = store.child(name)
        if "n_rows" in stage.notes:
            logger.info("Skipping the finished stage %s", name)
            return name, stage.notes["n_rows"]
        logger.info("Running the stage %s", name)
        given = {
            key: shared[key]()
            for key in inspect.signature(job).parameters
            if key in shared
        }
        n_rows = run_job(job, store.spark, source, stage.path, **given).count()
        store.child(name).commit({}, notes={"n_rows": n_rows})
        return name, n_rows

    return dict(run_concurrently(store.spark, *(partial(run, job) for job in jobs)))


def _stored_splits(spark: SparkSession, source: Source) -> holdout.Splits:
    """Splits for several models, none of which has to search the whole log for the test rows."""
    splits = holdout.Splits.of(spark, source)
    return splits._replace(test=materialise(splits.test))


def _memoise[Result](compute: Callable[[], Result]) -> Callable[[], Result]:
    """Let the first caller compute a result. Others wait for it, and get the same one."""
    lock, cached = Lock(), cache(compute)

    def result() -> Result:
        with lock:
            return cached()

    return result
