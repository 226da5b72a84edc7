"""Tests for model serving and promotion, and for incremental processing of daily deliveries."""

from collections import defaultdict
from datetime import date, datetime
from statistics import fmean

import numpy as np
import pytest

from ratingspark.models.storage import InvalidModel
from ratingspark.plans import daily, lifecycle, recommendations, scoring, training
from ratingspark.sources.store import Store
from ratingspark.sources.tables import Overlay, read_table
from tests.support import awkward as awkward_rows
from tests.support import brute_force
from tests.support.brute_force import rmse
from tests.support.dataset import Dataset
from tests.support.saved import load_saved_model

TABLES = ["awkward", "sf0.01"]


def only(spark, dataset, *names):
    """Return a source containing only the named tables."""
    return Overlay(
        "/nowhere", {name: read_table(spark, dataset.folder, name) for name in names}
    )


def get_old_and_new_ratings(dataset):
    return (
        brute_force.get_labelled_ratings(dataset, [table])
        for table in ("ratings", "new_ratings")
    )


def test_scoring_job_uses_newly_trained_model(spark, awkward, out_dir):
    source = only(spark, awkward, "ratings")
    training.fit_mlp_model(spark, source, out_dir, rank=3, n_epochs=1)
    scored = scoring.predict_mlp(spark, source, model_dir=out_dir).toPandas().dropna()
    expected = brute_force.predict(scored, *load_saved_model(spark, out_dir))
    assert len(scored) > 1000
    np.testing.assert_allclose(scored.prediction, expected)
    with pytest.raises(InvalidModel, match="not dot"):
        scoring.predict_dot(spark, source, model_dir=out_dir)


def test_movie_vector_jobs_do_not_require_user_vectors(spark, awkward):
    source = only(spark, awkward, "ratings", "new_ratings", "movies", "movie_vectors")
    assert recommendations.similar_movies(spark, source).count() > 0
    assert training.resume_training(spark, source, stops=[1]).count() > 0


def test_reloaded_mlp_serves_predictions_and_recommendations(spark, dataset, out_dir):
    train, new = get_old_and_new_ratings(dataset)
    result = lifecycle.train_then_serve(spark, dataset.folder, out_dir).toPandas()
    model = load_saved_model(spark, f"{out_dir}/model")
    np.testing.assert_allclose(
        result.prediction.astype(float), brute_force.predict(result, *model)
    )
    result = result.sort_values(["prediction", "movie_id"], ascending=[False, True])
    assert (result.groupby(["kind", "user_id"]).cumcount() + 1 == result["rank"]).all()

    scores = result[result.kind == "score"]
    recs = result[result.kind == "list"]
    assert sorted(zip(scores.user_id, scores.movie_id)) == sorted(
        {*zip(new.user_id, new.movie_id)}
    )
    requested_users = {user for (user,) in dataset.rows("SELECT user_id FROM requests")}
    assert set(recs.user_id) == requested_users & set(train.user_id)
    catalogue = dataset.frame("SELECT movie_id FROM movies")
    for user, user_recs in recs.groupby("user_id"):
        all_scores = brute_force.predict(catalogue.assign(user_id=user), *model)
        np.testing.assert_allclose(user_recs.prediction, -np.sort(-all_scores)[:10])

    new = new.merge(scores).dropna()
    metrics = Store(spark, out_dir).child("scores").read("metrics").first()
    assert metrics.n_scored == len(new)
    is_warm = [
        new[key].map(train[key].value_counts()) >= 10 for key in ("user_id", "movie_id")
    ]
    if len(warm := new[is_warm[0] & is_warm[1]]) >= 1000:
        assert metrics.rmse == pytest.approx(rmse(np.rint(new.prediction) - new.rating))
        assert rmse(warm.prediction - warm.rating) <= 0.85 * rmse(
            train.rating.mean() - warm.rating
        )


def test_promotion_metrics_match_saved_models(spark, dataset, out_dir):
    train, new = get_old_and_new_ratings(dataset)
    (report,) = lifecycle.promote_better_model(spark, dataset.folder, out_dir).collect()
    models = [
        load_saved_model(spark, f"{out_dir}/{name}")
        for name in ("saved", "retrained-1")
    ]
    errors = [brute_force.predict(new, *model) - new.rating for model in models]
    scored_by_both = errors[0].notna() & errors[1].notna()
    assert report[:3] == (errors[0].count(), errors[1].count(), scored_by_both.sum())
    if scored_by_both.any():
        expected = [
            rmse(error[scored_by_both])
            for error in (train.rating.mean() - new.rating, *errors)
        ]
        assert report[3:6] == pytest.approx(expected)
        assert report.promoted == (report.retrained_rmse < report.saved_rmse)
        assert (
            report.n_compared < 1000
            or report.retrained_rmse <= 0.8 * report.baseline_rmse
        )
    else:
        assert report[3:] == (None, None, None, False)
    assert load_saved_model(spark, out_dir) == models[report.promoted]


def test_serving_model_is_unchanged_after_crash_or_worse_candidate(
    spark, tmp_path, out_dir, crash_at_commit
):
    rows = {
        "ratings": [(1, 1, 1.0)],
        "new_ratings": [(1, 1, 5.0)],
        "user_vectors": [(1, [1.0] * 5)],
        "movie_vectors": [(1, [1.0] * 5)],
    }
    dataset = Dataset.write(tmp_path / "in", rows)
    imported_model = ({1: [1.0] * 5}, {1: [1.0] * 5}, ())
    crash_at_commit(4)
    with pytest.raises(InterruptedError):
        lifecycle.promote_better_model(spark, dataset.folder, out_dir, n_epochs=1)
    assert load_saved_model(spark, out_dir) == imported_model
    assert (
        not lifecycle.promote_better_model(spark, dataset.folder, out_dir, 1)
        .first()
        .promoted
    )
    assert load_saved_model(spark, out_dir) == imported_model


def compute_expected_daily_scores(dataset):
    """Replay the deliveries in plain Python and return the daily scores and final log row count."""
    log = dataset.rows("SELECT movie_id, rating FROM ratings")
    catalogue = {key: fields for key, *fields in dataset.rows("SELECT * FROM movies")}
    files_by_day, expected = defaultdict(list), []
    for day, *file in dataset.rows("""
        SELECT delivered_at::DATE, feed, csv_text FROM csv_files
        WHERE feed IN ('ratings', 'movies') ORDER BY delivered_at, file_id
    """):
        files_by_day[day].append(file)
    for day, files in files_by_day.items():
        for feed, text in files:
            records = brute_force.load_csv(feed, text)[1]
            if feed == "ratings":
                log += [record[1:3] for record in records]
            else:
                catalogue |= {
                    key: fields for key, *fields in records if key is not None
                }
        ratings_by_movie = defaultdict(list)
        for movie, rating in log:
            ratings_by_movie[movie] += [] if rating is None else [rating]
        global_mean = fmean(
            rating for ratings in ratings_by_movie.values() for rating in ratings
        )
        for movie, fields in catalogue.items():
            if (n := len(ratings_by_movie[movie])) > 30:
                score = (sum(ratings_by_movie[movie]) + 30 * global_mean) / (n + 30)
                expected.append(
                    (day, movie, *fields, n, fmean(ratings_by_movie[movie]), score)
                )
    return sorted(expected), len(log)


def assert_daily_scores(scores, expected):
    actual = sorted(scores.collect())
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    np.testing.assert_allclose(
        [row[5:] for row in actual], [row[5:] for row in expected]
    )


def test_daily_scores_match_reference(spark, dataset):
    scores = daily.daily_delivery_run(spark, dataset.folder)
    assert_daily_scores(scores, compute_expected_daily_scores(dataset)[0])


def test_incremental_run_needs_only_csv_files_and_recovers_from_crash(
    spark, tmp_path, out_dir, crash_at_commit
):
    rows = awkward_rows.tables()
    rows["csv_files"] = [
        (file_id, feed, datetime(2025, 2, 1 + 2 * (i % 4)), text)
        for i, (file_id, feed, _, text) in enumerate(rows["csv_files"])
    ]
    dataset = Dataset.write(tmp_path / "in", rows)
    expected, n_log_rows = compute_expected_daily_scores(dataset)
    initial_scores = daily.daily_delivery_run(
        spark, dataset.folder, out_dir, until=date(2025, 2, 2)
    )
    assert_daily_scores(initial_scores, [row for row in expected if row[0].day == 1])

    source = only(spark, dataset, "csv_files")
    crash_at_commit(2)
    with pytest.raises(InterruptedError):
        daily.daily_delivery_run(spark, source, out_dir)
    assert max(Store(spark, out_dir).notes["days"]) == "2025-02-05"
    for _ in range(2):
        assert_daily_scores(daily.daily_delivery_run(spark, source, out_dir), expected)
    store = Store(spark, out_dir)
    day_scores = daily.read_published_scores(store, date(2025, 2, 3))
    assert_daily_scores(day_scores, [row for row in expected if row[0].day == 3])
    assert (
        store.read("log").count() == n_log_rows and store.read("quarantine").count() > 0
    )
