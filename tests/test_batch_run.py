"""The whole run, from CSV deliveries to models, and the command line."""

from unittest.mock import Mock

import pytest

from ratingspark import cli
from ratingspark.operators.genres import get_flag_column_name
from ratingspark.plans import batch_run, holdout, leaderboards, svd
from ratingspark.sources.folders import Location
from ratingspark.sources.store import Store
from ratingspark.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import assert_rows, assert_same_table
from tests.support.dataset import Dataset, read_reference_sql


def compute_expected_row_counts(awkward, loaded):
    sizes = {
        f"ingest_{feed}_csv": len(brute_force.get_accepted_records(awkward, feed))
        for feed in ("ratings", "movies", "tags")
    }
    for job in batch_run.ANALYSIS_STAGES[:6]:
        sizes[job.__name__] = len(loaded.query(read_reference_sql(job)))
    rows = brute_force.get_labelled_ratings(loaded)
    requested = {user for (user,) in loaded.rows("SELECT user_id FROM requests")}
    sizes["svd_recommendations"] = 10 * len(
        requested & set(rows.user_id[rows.split != "test"])
    )
    sizes["dot_model_holdout"] = sizes["mlp_model_holdout"] = (
        rows.split == "test"
    ).sum()
    return sizes


def test_restart_runs_only_the_unfinished_stage(
    spark, awkward, tmp_path, out_dir, monkeypatch
):
    publish, committed = Location.publish_text, []

    def crash_once_in_leaderboard(folder, name, text):
        committed.append(stage := folder.path.split("/")[-2])
        if stage == "top_movies" and committed.count(stage) == 1:
            raise InterruptedError("a crash arranged by the test")
        publish(folder, name, text)

    monkeypatch.setattr(Location, "publish_text", crash_once_in_leaderboard)
    with pytest.raises(InterruptedError):
        batch_run.full_batch_run(spark, awkward.folder, out_dir)
    n_before_restart = len(committed)
    report = batch_run.full_batch_run(spark, awkward.folder, out_dir)
    assert set(committed[n_before_restart:]) == {"top_movies", "out"}

    latest = {
        key: entry
        for _, key, *entry in brute_force.get_accepted_records(awkward, "movies")
    }
    tables = {
        "ratings": [
            record[1:]
            for record in brute_force.get_accepted_records(awkward, "ratings")
        ],
        "movies": [(key, *entry) for key, entry in latest.items() if key is not None],
        "requests": awkward.rows("SELECT * FROM requests"),
    }
    loaded = Dataset.write(tmp_path / "loaded", tables)
    assert_rows(report, compute_expected_row_counts(awkward, loaded).items())
    for job in batch_run.ANALYSIS_STAGES[:6]:
        written = Store(spark, out_dir).child(job.__name__).read(job.__name__)
        assert_same_table(written, loaded.query(read_reference_sql(job)))
    for stage in ("ingest_ratings_csv", "svd_recommendations", "dot_model_holdout"):
        assert stage not in Store(spark, out_dir).child(
            stage
        ), "a stored result was written twice"
    for stage in ("dot_model_holdout", "mlp_model_holdout"):
        assert (
            Store(spark, out_dir).child(stage).read("test_metrics").first().n_scored > 0
        )


@pytest.mark.parametrize(
    ("module", "steps", "jobs"),
    [
        (leaderboards, ["movie_scores"], ["top_movies", "top_movies_by_genre"]),
        (
            holdout,
            ["holdout_split", "pack"],
            ["dot_model_holdout", "mlp_model_holdout"],
        ),
    ],
)
def test_stages_share_their_common_steps(
    spark, awkward, out_dir, monkeypatch, module, steps, jobs
):
    """The tables have null ids and repeated rows, and each result is that of the job run alone."""
    jobs, store = [getattr(module, name) for name in jobs], Store(spark, out_dir)
    alone = {job.__name__: job(spark, awkward.folder) for job in jobs}
    for step in steps:
        monkeypatch.setattr(module, step, Mock(wraps=getattr(module, step)))
    # The second run finds both stages finished, and so has no use for the steps.
    for _ in range(2):
        batch_run._run_stages(store, jobs, awkward.folder)
    assert [getattr(module, step).call_count for step in steps] == [1] * len(steps)
    for name, expected in alone.items():
        table = "test_predictions" if module is holdout else name
        assert_same_table(store.child(name).read(table), expected)


def test_trained_movies_are_known_without_reading_the_matrix(
    spark, awkward, out_dir, monkeypatch
):
    store = Store(spark, out_dir)
    monkeypatch.setattr(svd, "_without_cells", spy := Mock(wraps=svd._without_cells))
    svd.save_factors(store, read_table(spark, awkward.folder, "ratings"), rank=2)
    files_read = {key: cells.inputFiles() for (_, cells, key), _ in spy.call_args_list}
    assert files_read["movie_id"] == []
    rows = brute_force.get_labelled_ratings(awkward)
    for table, key in (("users", "user_id"), ("movies", "movie_id")):
        trained = set(rows[key][rows.split != "test"])
        ids = awkward.rows(
            f"SELECT DISTINCT {key} FROM ratings WHERE {key} IS NOT NULL"
        )
        assert_rows(
            store.read(table)[key, "is_trained"], [(i, i in trained) for (i,) in ids]
        )


@pytest.fixture
def exports(tmp_path):
    ratings = [f"{user},{movie},{movie},0" for user in range(31) for movie in (1, 2, 3)]
    (tmp_path / "ratings.csv").write_text(
        "\n".join(["userId,movieId,rating,timestamp", *ratings])
    )
    (tmp_path / "movies.csv").write_text(
        "movieId,title,genres\n1,One (2001),Musical\n2,Two (2002),Musical\n3,Three (2003),War\n"
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    ("job", "request_flags", "titles"),
    [
        ("top_movies_by_genre", ["--genre", "Musical", "--top-n", "1"], ["Two (2002)"]),
        (
            "also_watched",
            ["--title", "Two (2002)"],
            ["One (2001)", "Two (2002)", "Three (2003)"],
        ),
        ("user_history", ["--user", "0"], ["One (2001)", "Two (2002)", "Three (2003)"]),
    ],
)
def test_command_answers_a_request_from_csv_exports(
    spark, exports, out_dir, capsys, job, request_flags, titles
):
    cli.main([job, "--input", exports, "--output", out_dir, *request_flags])
    assert_rows(Store(spark, out_dir).read(job).select("title"), zip(titles))
    assert titles[0] in capsys.readouterr().out


def test_command_takes_threshold_rank_epochs_and_a_trained_model(
    spark, exports, tmp_path
):
    def run(job, *flags):
        cli.main([job, "--input", exports, "--output", f"{tmp_path}/{job}", *flags])
        return Store(spark, f"{tmp_path}/{job}")

    assert run("top_movies", "--min-ratings", "31").read("top_movies").count() == 0
    scores = run("movie_scores", "--min-ratings", "0", "--with-flags").read(
        "movie_scores"
    )
    assert_rows(
        scores.select("weighted_score", get_flag_column_name("War")),
        [(1, 0), (2, 0), (3, 1)],
    )
    trained = run("mlp_model_holdout", "--rank", "2", "--epochs", "3")
    assert trained.notes["model"]["rank"] == 2 and trained.read("history").count() == 3
    assert (
        run("predict_mlp", "--model", trained.path).read("predict_mlp").dropna().count()
        > 60
    )


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    printed = capsys.readouterr().out
    assert all(
        name in printed and job.__doc__ for name, job in cli.discover_jobs().items()
    )
