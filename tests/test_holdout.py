"""Models generalise to the held-out splits and report correct evaluation metrics."""

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from ratingspark.operators.splits import HOLDOUT_FRACTION, TEST_SEED, is_held_out
from ratingspark.plans import holdout
from ratingspark.sources.store import Store
from ratingspark.sources.tables import Overlay, read_table
from tests.support import brute_force
from tests.support.brute_force import rmse
from tests.support.compare import assert_same_table
from tests.support.saved import load_saved_model

TABLES = ["awkward", "sf0.01"]


def get_splits(dataset):
    ratings = brute_force.get_labelled_ratings(dataset)
    return (
        ratings[ratings.split == split] for split in ("train", "validation", "test")
    )


def compute_metrics(ratings, model):
    """Return the number of rows the model can score, and its MSE and accuracy on those rows."""
    scored = ratings.assign(prediction=brute_force.predict(ratings, *model)).dropna()
    if scored.empty:
        return 0, None, None
    is_correct = np.rint(scored.prediction) == scored.rating
    loss = rmse(scored.prediction - scored.rating) ** 2
    return len(scored), pytest.approx(loss), pytest.approx(is_correct.mean())


@pytest.mark.parametrize(
    "job",
    [
        holdout.dot_model_holdout,
        holdout.mlp_model_holdout,
        holdout.adam_dot_model_holdout,
    ],
)
def test_held_out_ratings_are_predicted(spark, dataset, out_dir, job):
    train, _, test = get_splits(dataset)
    scored = job(spark, dataset.folder, out_dir)
    users, movies, layers = load_saved_model(spark, out_dir)
    assert (users.keys(), movies.keys()) == (set(train.user_id), set(train.movie_id))
    test = test.drop(columns="split").assign(
        prediction=brute_force.predict(test, users, movies, layers)
    )
    assert_same_table(scored, dataset.query("SELECT * FROM test", test=test))

    metrics = Store(spark, out_dir).read("test_metrics").first()
    errors = (np.rint(test.prediction) - test.rating).dropna()
    assert (metrics.n_scored, metrics.n_skipped) == (
        len(errors),
        len(test) - len(errors),
    )
    assert metrics.rmse == (pytest.approx(rmse(errors)) if len(errors) else None)

    is_warm = [
        test[key].map(train[key].value_counts()) >= 10
        for key in ("user_id", "movie_id")
    ]
    if len(warm := test[is_warm[0] & is_warm[1]]) >= 5000:
        ratio = rmse(warm.prediction - warm.rating) / rmse(
            train.rating.mean() - warm.rating
        )
        assert ratio <= 0.85


def test_final_epoch_metrics_match_saved_model(spark, dataset, out_dir):
    train, validation, _ = get_splits(dataset)
    history = (
        holdout.training_history(spark, dataset.folder, out_dir)
        .orderBy("epoch")
        .collect()
    )
    for name in ("dot", "mlp"):
        rows = [row for row in history if row.model == name]
        first = rows[0]
        last = rows[-1]
        model = load_saved_model(spark, f"{out_dir}/{name}")
        assert [row.epoch for row in rows] == list(range(1, 11))
        assert len(
            {(row.n_train, row.n_val) for row in rows}
        ) == 1 and last.n_train == len(train)
        assert (last.n_train, last.loss, last.acc) == compute_metrics(train, model)
        assert (last.n_val, last.val_loss, last.val_acc) == compute_metrics(
            validation, model
        )
        if len(train) >= 20_000:
            assert last.loss < min(first.loss, 0.75 * train.rating.var(ddof=0))


def test_rank_with_lowest_validation_rmse_is_saved(spark, dataset, out_dir):
    train, validation, _ = get_splits(dataset)
    rows = sorted(holdout.select_dot_rank(spark, dataset.folder, out_dir).collect())
    best = min(rows, key=lambda row: row.val_rmse or 0)
    assert [(row.n_factors, row.chosen) for row in rows] == [
        (rank, rank == best.n_factors) for rank in (1, 2, 5, 20)
    ]
    warm = validation[validation.user_id.isin(train.user_id)]
    warm = warm[warm.movie_id.isin(train.movie_id)]
    assert {row.n_val for row in rows} == {len(warm)}
    if warm.empty:
        assert {(row.val_rmse, row.baseline_rmse) for row in rows} == {(None, None)}
        return
    assert (
        best.val_rmse**2 == compute_metrics(warm, load_saved_model(spark, out_dir))[1]
    )
    assert best.baseline_rmse == pytest.approx(rmse(warm.rating - train.rating.mean()))
    assert len(warm) < 5000 or best.val_rmse <= 0.92 * best.baseline_rmse


@pytest.mark.parametrize("job", [holdout.dot_model_holdout, holdout.mlp_model_holdout])
def test_predictions_are_independent_of_test_labels_and_row_order(spark, awkward, job):
    ratings = read_table(spark, awkward.folder, "ratings")
    offset = when(is_held_out(HOLDOUT_FRACTION, TEST_SEED), 100).otherwise(0)
    perturbed = ratings.withColumn("rating", col("rating") + offset).repartition(
        5, "rated_at"
    )
    assert_same_table(
        job(spark, Overlay(awkward.folder, {"ratings": perturbed})).drop("rating"),
        job(spark, awkward.folder).drop("rating"),
    )
