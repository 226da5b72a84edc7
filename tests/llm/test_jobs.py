"""Tests for the CLI and for recovery from executor loss."""

import pytest

from ratingspark.llm import jobs
from ratingspark.llm.__main__ import JOBS, main
from ratingspark.llm.corpus import SCHEMAS
from tests.support.compare import assert_rows, assert_same_table
from tests.test_lost_executors import simulate_executor_loss


def test_cli_writes_job_output(spark, tmp_path, out_dir):
    # Synthetic chat turns.
    rows = [(1, "chosen", 0, "assistant", "Yes"), (1, "rejected", 0, "assistant", "No")]
    turns = spark.createDataFrame(rows, SCHEMAS["preferences"])
    turns.write.parquet(f"{tmp_path}/preferences.parquet")
    main(["preference_pairs", "--input", str(tmp_path), "--output", out_dir])
    assert_rows(spark.read.parquet(out_dir).select("conv_id", "trainable"), [(1, True)])


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in JOBS)


@pytest.mark.parametrize("job", [jobs.piece_digests, jobs.mixed_words])
def test_result_is_recomputed_identically_after_executor_loss(
    spark, sample_folder, job
):
    result = job(spark, sample_folder)
    expected = result.toArrow()
    simulate_executor_loss(spark)
    assert_same_table(result, expected)
