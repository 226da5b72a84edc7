"""Tests for model fitting, user fold-in, resumed training and model persistence."""

import numpy as np
import pandas as pd
import pytest
from ratingspark.plans import training
from tests.support import brute_force
from tests.support.brute_force import solve_ridge_vectors, rmse, stack_vectors
from tests.support.compare import assert_same_table
from tests.support.saved import assert_same_vectors, load_saved_model

TABLES = ["awkward", "sf0.01"]

RATING_TABLES = ("ratings", "new_ratings")


def as_vectors(weights_pdf: pd.DataFrame, id_col: str) -> dict:
    return weights_pdf.sort_values("dim").groupby(id_col).weight.agg(list).to_dict()


def test_penalised_factors_converge(spark, dataset, out_dir):
    ratings_pdf = brute_force.get_labelled_ratings(dataset)
    factor_rows = training.fit_penalised_factors(
        spark, dataset.folder, out_dir
    ).collect()
    user_vectors, movie_vectors, _ = load_saved_model(spark, out_dir)
    assert (user_vectors.keys(), movie_vectors.keys()) == (
        set(ratings_pdf.user_id),
        set(ratings_pdf.movie_id),
    )
    assert sorted(factor_rows) == sorted(
        [("user", *entry) for entry in user_vectors.items()]
        + [("movie", *e) for e in movie_vectors.items()]
    )

    def compute_loss(user_vectors, movie_vectors):
        user_matrix = stack_vectors(user_vectors, ratings_pdf.user_id)
        movie_matrix = stack_vectors(movie_vectors, ratings_pdf.movie_id)
        errors = (user_matrix * movie_matrix).sum(axis=1) - ratings_pdf.rating
        return (errors**2).sum() + 0.1 * (user_matrix**2 + movie_matrix**2).sum()

    assert compute_loss(
        solve_ridge_vectors(ratings_pdf, "user", movie_vectors), movie_vectors
    ) >= 0.998 * compute_loss(user_vectors, movie_vectors)
    assert compute_loss(
        user_vectors, solve_ridge_vectors(ratings_pdf, "movie", user_vectors)
    ) >= 0.998 * compute_loss(user_vectors, movie_vectors)
    if len(ratings_pdf) >= 20_000:
        relative_rmse = (
            rmse(
                brute_force.predict(ratings_pdf, user_vectors, movie_vectors)
                - ratings_pdf.rating
            )
            / ratings_pdf.rating.std()
        )
        assert relative_rmse <= 0.65


def test_returned_mlp_fits_ratings(spark, dataset):
    ratings_pdf = brute_force.get_labelled_ratings(dataset)
    params = {"user": {}, "movie": {}}
    for kind, key, values in training.fit_mlp_model(spark, dataset.folder).collect():
        assert np.isfinite(values).all() and key not in params.setdefault(kind, {})
        params[kind][key] = values
    assert (params["user"].keys(), params["movie"].keys()) == (
        set(ratings_pdf.user_id),
        set(ratings_pdf.movie_id),
    )
    layers = [
        (params["weights"][layer_no], params["bias"][layer_no])
        for layer_no in (1, 2, 3)
    ]
    assert [tuple(map(len, layer)) for layer in layers] == [
        (1280, 128),
        (4096, 32),
        (32, 1),
    ]
    if len(ratings_pdf) >= 20_000:
        predictions = brute_force.predict(
            ratings_pdf, params["user"], params["movie"], layers
        )
        assert rmse(predictions - ratings_pdf.rating) / ratings_pdf.rating.std() <= 0.8


def test_loads_mlp_and_fits_dot_model(spark, dataset, out_dir):
    train_pdf, new_pdf = (
        brute_force.get_labelled_ratings(dataset, [table]) for table in RATING_TABLES
    )
    scored_df = training.load_or_fit_model(spark, dataset.folder, out_dir)
    mlp_embeddings = [
        brute_force.get_saved_vectors(dataset, side, "mlp")
        for side in ("user", "movie")
    ]
    user_vectors, movie_vectors, _ = load_saved_model(spark, f"{out_dir}/dot")
    assert (user_vectors.keys(), movie_vectors.keys()) == (
        set(train_pdf.user_id),
        set(train_pdf.movie_id),
    )
    new_pdf = new_pdf.drop(columns="split").assign(
        mlp_prediction=brute_force.predict(
            new_pdf, *mlp_embeddings, brute_force.get_saved_layers(dataset)
        ),
        dot_prediction=brute_force.predict(new_pdf, user_vectors, movie_vectors),
    )
    assert_same_table(
        scored_df, dataset.query("SELECT * FROM expected", expected=new_pdf)
    )
    is_warm = [
        new_pdf[id_col].map(train_pdf[id_col].value_counts()) >= 10
        for id_col in ("user_id", "movie_id")
    ]
    if len(warm_pdf := new_pdf[is_warm[0] & is_warm[1]]) >= 1000:
        relative_rmse = rmse(warm_pdf.dot_prediction - warm_pdf.rating) / rmse(
            train_pdf.rating.mean() - warm_pdf.rating
        )
        assert relative_rmse <= 0.85


def test_resumed_training_matches_ten_reference_als_epochs(spark, dataset):
    ratings_pdf = brute_force.get_labelled_ratings(dataset, RATING_TABLES)
    saved_vectors = brute_force.get_saved_vectors(dataset, "movie", "dot")
    movie_vectors = {
        movie_id: saved_vectors.get(movie_id, [1.0] * 5)
        for movie_id in set(ratings_pdf.movie_id)
    }
    for _ in range(10):
        user_vectors = solve_ridge_vectors(ratings_pdf, "user", movie_vectors)
        movie_vectors = solve_ridge_vectors(ratings_pdf, "movie", user_vectors)
    weights_pdf = training.resume_training(spark, dataset.folder).toPandas()
    assert_same_vectors(
        as_vectors(weights_pdf[weights_pdf.side == "user"], "entity_id"), user_vectors
    )
    assert_same_vectors(
        as_vectors(weights_pdf[weights_pdf.side == "movie"], "entity_id"), movie_vectors
    )


def test_resume_after_crash_reruns_only_failed_epoch(
    spark, awkward, out_dir, crash_at_commit
):
    commits = crash_at_commit(3)
    with pytest.raises(InterruptedError):
        training.resume_training(spark, awkward.folder, out_dir, stops=[4])
    resumed_df = training.resume_training(spark, awkward.folder, out_dir, stops=[4])
    assert [commit["notes"].get("epoch") for commit in commits] == [1, 2, 3, 3, 4, None]
    assert_same_table(
        resumed_df, training.resume_training(spark, awkward.folder, stops=[4])
    )


def test_fold_in_adds_new_users_and_preserves_existing_vectors(spark, dataset, out_dir):
    user_vectors, movie_vectors = (
        brute_force.get_saved_vectors(dataset, side, "dot")
        for side in ("user", "movie")
    )
    ratings_pdf = brute_force.get_labelled_ratings(dataset, RATING_TABLES)
    fold_in_pdf = ratings_pdf[
        ~ratings_pdf.user_id.isin(user_vectors)
        & ratings_pdf.movie_id.isin(movie_vectors)
    ]
    new_user_vectors = solve_ridge_vectors(fold_in_pdf, "user", movie_vectors)
    weights_pdf = training.fold_in_new_users(spark, dataset.folder, out_dir).toPandas()
    assert_same_vectors(as_vectors(weights_pdf, "user_id"), new_user_vectors)
    assert_same_vectors(
        load_saved_model(spark, out_dir)[0], user_vectors | new_user_vectors
    )


def test_retrained_model_recommends_top_unseen_movies_per_user(spark, dataset, out_dir):
    recs_pdf = training.retrain_and_recommend(spark, dataset.folder, out_dir).toPandas()
    user_vectors, movie_vectors, _ = load_saved_model(spark, out_dir)
    catalogue_pdf = dataset.frame("SELECT movie_id, title FROM movies")
    assert len(recs_pdf.merge(catalogue_pdf)) == len(recs_pdf)
    movie_ids = pd.Index(
        catalogue_pdf.movie_id[catalogue_pdf.movie_id.isin(movie_vectors)]
    )
    movie_matrix = stack_vectors(movie_vectors, movie_ids)
    mean_user_vector = stack_vectors(user_vectors, user_vectors).sum(axis=0) / max(
        len(user_vectors), 1
    )
    recs_pdf = recs_pdf.sort_values("rank")
    movie_indices = movie_ids.get_indexer(recs_pdf.movie_id)
    rec_indices_by_user = recs_pdf.groupby("user_id").indices
    for user_id, seen_ids in dataset.rows("""
        SELECT user_id, list(movie_id) FILTER (movie_id NOTNULL)
        FROM (FROM ratings UNION ALL FROM new_ratings) WHERE user_id NOTNULL GROUP BY user_id
    """):
        scores = np.where(
            movie_ids.isin(seen_ids or []),
            -np.inf,
            movie_matrix @ user_vectors.get(user_id, mean_user_vector),
        )
        top_scores = np.sort(scores[np.isfinite(scores)])[::-1][:10]
        rec_indices = rec_indices_by_user.get(user_id, [])
        assert len(rec_indices) == len(top_scores)
        assert np.allclose(recs_pdf.prediction.values[rec_indices], top_scores)
        assert np.allclose(scores[movie_indices[rec_indices]], top_scores)
