"""Tests for atomic store commits and resolving the scratch directory from the cluster config."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit, when

from ratingspark import cluster
from ratingspark.sources import store as store_module
from ratingspark.sources.folders import Location
from ratingspark.sources.store import Append, Replace, Store, Upsert
from ratingspark.sources.tables import compute_fingerprint
from tests.support.compare import assert_rows
from tests.support.shuffles import count_shuffled_rows


def test_failed_commit_leaves_all_tables_unchanged(spark, out_dir):
    Store(spark, out_dir).commit(
        {"a": spark.range(1), "b": spark.range(2)}, notes={"step": 1}
    )
    failing_df = spark.range(5).filter(assert_true(col("id") < 4).isNull())
    with pytest.raises(PySparkException):
        Store(spark, out_dir).commit(
            {"a": spark.range(9), "b": failing_df}, "second", {"step": 2}
        )
    reopened = Store(spark, out_dir)
    assert (reopened.read("a").count(), reopened.read("b").count()) == (1, 2)
    assert reopened.notes == {"step": 1} and not reopened.has_applied("second")


def test_reader_keeps_snapshot_when_table_is_replaced(spark, out_dir):
    store = Store(spark, out_dir)
    old_df, new_df = (store.publish("numbers", spark.range(n)) for n in (2, 3))
    assert (old_df.count(), new_df.count()) == (2, 3)


def test_conflicting_commit_raises(spark, out_dir):
    first_writer = Store(spark, out_dir)
    second_writer = Store(spark, out_dir)
    first_writer.commit({}, notes={"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.commit({}, notes={"by": "second"})


def test_missing_table_error_includes_table_name(spark, out_dir):
    with pytest.raises(KeyError, match="absent"):
        Store(spark, out_dir).read("absent")


def test_partition_can_be_read_directly(spark, out_dir):
    df = spark.range(4).withColumn(
        "split", when(col("id") < 1, "test").otherwise("train")
    )
    Store(spark, out_dir).commit({"rows": Replace(df, partition_by="split")})
    (partition_dir,) = Path(out_dir).glob("rows/*/split=test")
    assert_rows(spark.read.parquet(str(partition_dir)), [(0,)])


def test_small_commits_are_compacted_without_data_loss(spark, out_dir, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    store = Store(spark, out_dir)
    for size in range(1, 9):
        df = spark.range(0, size, numPartitions=1).withColumn(
            "n", lit(1).cast("bigint")
        )
        store.commit({"log": Append(df), "counts": Upsert(df, ["id"], {"n": "sum(n)"})})
    expected = [(key, 8 - key) for key in range(8)]
    assert_rows(store.read("counts"), expected)
    assert_rows(store.read("counts", matching=spark.range(2)), expected[:2])
    assert_rows(store.read("log").groupBy("id").count(), expected)
    assert all(len(store.read(table).inputFiles()) <= 3 for table in ("log", "counts"))


@pytest.mark.parametrize(("broadcast_limit", "keys"), [("10m", [0]), ("-1", [0, 1, 2])])
def test_parts_can_be_read_without_a_shuffle(
    spark, out_dir, configure, broadcast_limit, keys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    store = Store(spark, out_dir)
    for n in (1, 2):
        df = spark.range(3).withColumn("n", lit(n))
        store.commit({"counts": Upsert(df, ["id"], {"n": "sum(n)"})})
    parts_df = store.read("counts", matching=spark.range(1), shuffle=False)
    assert_rows(parts_df, [(key, n) for key in keys for n in (1, 2)])
    assert count_shuffled_rows(parts_df) == []


def test_fingerprint_ignores_row_order_but_not_duplicates_or_null_positions(spark):
    def fingerprint_rows(*rows):
        return compute_fingerprint(spark.createDataFrame(rows, "a int, b int"))

    assert fingerprint_rows((1, 2), (3, 4)) == fingerprint_rows((3, 4), (1, 2))
    assert (
        len(
            {
                fingerprint_rows(),
                fingerprint_rows((1, None)),
                fingerprint_rows((None, 1)),
                fingerprint_rows((1, None), (1, None)),
            }
        )
        == 4
    )


def test_scratch_tables_and_default_outputs_use_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(cluster.CHECKPOINT_SETTING)
    assert all(
        checkpoint_dir in file
        for file in cluster.materialise(spark.range(3)).inputFiles()
    )
    assert Store(spark).path.startswith(checkpoint_dir)


def test_scratch_context_deletes_only_tables_created_in_scope(spark):
    create_table = partial(cluster.materialise, spark.range(3))
    existing_df = create_table()
    with cluster.short_lived_scratch():
        scoped_dfs = cluster.run_concurrently(spark, create_table, create_table)
    files = [df.inputFiles()[0] for df in (existing_df, *scoped_dfs)]
    assert [Location(spark, file).exists() for file in files] == [True, False, False]


def test_non_scratch_dir_is_never_deleted(spark, tmp_path):
    Location(spark, str(tmp_path)).discard_now()
    assert tmp_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_dir_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        cluster.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(
    ("master", "folder"), [("yarn", "hdfs:/w/_ratingspark"), ("local", "/s")]
)
def test_only_local_session_falls_back_to_local_scratch(monkeypatch, master, folder):
    monkeypatch.setenv(cluster.LOCAL_SCRATCH_VARIABLE, "/s")
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "hdfs:/w/"}, sparkContext=context
    )
    assert cluster.get_scratch_root(session) == folder
