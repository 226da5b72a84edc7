"""Cluster utilities for session setup, shared scratch storage and parallelism."""

import math
import os
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from urllib.parse import urlparse
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ratingspark.sources.folders import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
LOCAL_SCRATCH_VARIABLE = "RATINGSPARK_LOCAL_SCRATCH"
MAX_CONCURRENT_ACTIONS = 12
# Target on-disk bytes per sort or aggregation task. The data expands about 20x in memory.
BYTES_PER_TASK = 4 << 20

# These only affect performance and housekeeping. Job results do not depend on them.
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Ratings compress well, so even a file of a few megabytes is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Keep a sketch per genre and year in memory without falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Scratch directories created inside the innermost ``short_lived_scratch`` block.
_scoped_scratch_dirs: ContextVar[list[Location]] = ContextVar("made_in_block")
# The scratch directory backing each DataFrame returned by ``checkpoint`` or ``materialise``.
_scratch_dir_by_df: WeakKeyDictionary[DataFrame, Location] = WeakKeyDictionary()


def session_builder(app_name: str = "ratingspark") -> SparkSession.Builder:
    """Return a session builder with recommended settings. Resource sizing is left to the caller."""
    return SparkSession.builder.appName(app_name).config(map=SESSION_SETTINGS)


def get_scratch_root(spark: SparkSession) -> str:
    """Return a scratch directory that all executors can access and that survives executor loss.

    Prefer ``spark.checkpoint.dir`` or the context's checkpoint directory, then (in local mode only)
    ``RATINGSPARK_LOCAL_SCRATCH``. Otherwise fall back to a subdirectory of the warehouse, raising
    ``ValueError`` if the session runs on a cluster and the warehouse is on a local filesystem.
    """
    sc = spark.sparkContext
    if (
        scratch_root := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return scratch_root
    is_local = sc.master.partition("[")[0] == "local"
    if is_local and (scratch_root := os.environ.get(LOCAL_SCRATCH_VARIABLE)):
        return scratch_root
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "")
    if not is_local and urlparse(warehouse).scheme in ("", "file"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"{warehouse.rstrip('/')}/_ratingspark"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/ratingspark-{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss.

    Partitioning is preserved, which suits the state of an iterative job.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_scratch_root(spark))
    checkpointed_df = rows.checkpoint()
    path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    return _register_scratch_dir(checkpointed_df, Location(spark, path))


def materialise(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table, deleted on application exit, and read it back.

    Prefer this to ``checkpoint`` before a join. Spark only estimates the size of a checkpoint but
    knows the size of a table, so it can broadcast a small one before shuffling the other side.
    """
    spark = rows.sparkSession
    folder = Location(spark, new_scratch_path(spark, "scratch"))
    rows.write.parquet(folder.path, mode="errorifexists")
    return _register_scratch_dir(
        spark.read.schema(rows.schema).parquet(folder.path), folder
    )


def _register_scratch_dir(df: DataFrame, folder: Location) -> DataFrame:
    """Register the newly created scratch directory backing ``df`` for cleanup."""
    folder.discard_on_exit()
    _scoped_scratch_dirs.get([]).append(folder)
    _scratch_dir_by_df[df] = folder
    return df


def release_scratch_files(*dfs: DataFrame) -> None:
    """Delete the files of ``checkpoint`` or ``materialise`` results that are no longer needed.

    Other DataFrames are ignored.
    """
    for df in dfs:
        if folder := _scratch_dir_by_df.pop(df, None):
            folder.discard_now()


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete this block's checkpoints and scratch tables on exit. Required for each batch."""
    token = _scoped_scratch_dirs.set(scratch_dirs := [])
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for folder in scratch_dirs:
            folder.discard_now()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark puts the size of ``rows`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def task_count(spark: SparkSession) -> int:
    """Return the number of tasks to use for a CPU-bound stage."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate how many partitions ``rows`` needs from the size of its input files."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    sizes = (
        scan.stats().sizeInBytes()
        for scan in scans
        if scan.nodeName() == "LogicalRelation"
    )
    return math.ceil(sum(sizes) / BYTES_PER_TASK)


def is_large(rows: DataFrame) -> bool:
    """Return whether ``rows`` needs more partitions than Spark's usual one per core."""
    return estimate_partition_count(rows) > core_count(rows.sparkSession)


def run_concurrently[Result](
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
