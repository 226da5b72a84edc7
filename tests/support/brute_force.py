"""Brute-force reference implementations of logic SQL cannot express, independent of the library."""

import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from tests.support.dataset import Dataset

Vectors = Mapping[int, Sequence[float]]

_HEADERS = {
    "ratings": ("userId", "movieId", "rating", "timestamp"),
    "movies": ("movieId", "title", "genres"),
    "tags": ("userId", "movieId", "tag", "timestamp"),
}


def split_csv(text: str) -> list[list[str]]:
    """Parse CSV text into records, one character at a time."""
    records = []
    fields = [""]
    in_quotes = False
    is_blank = True
    text = text.removeprefix("\ufeff")
    for i, char in enumerate(text):
        if char == '"':
            if not in_quotes and i > 0 and text[i - 1] == '"':
                fields[-1] += '"'
            in_quotes, is_blank = not in_quotes, False
        elif in_quotes:
            fields[-1] += char
        elif char == "\n":
            records += [] if is_blank else [fields]
            fields, is_blank = [""], True
        elif char == ",":
            fields, is_blank = [*fields, ""], False
        elif text[i : i + 2] != "\r\n":
            fields[-1], is_blank = fields[-1] + char, False
    return records if is_blank else [*records, fields]


def load_csv(feed: str, text: str | None) -> tuple[str, list[tuple], int]:
    """Return a CSV file's status, accepted records and rejected record count."""
    if feed not in _HEADERS:
        return "unknown_feed", [], 0
    if not (records := split_csv(text or "")):
        return "empty", [], 0
    header, accepted = records.pop(0), []
    if not set(_HEADERS[feed]) <= set(header):
        return "bad_header", [], 0
    for record in records:
        try:
            fields = dict(zip(header, record, strict=True))
            accepted.append(
                tuple(_parse_field(name, fields[name]) for name in _HEADERS[feed])
            )
        except ValueError:
            continue
    return "ok", accepted, len(records) - len(accepted)


def _parse_field(name: str, text: str):
    if text == "" or name in ("title", "genres", "tag"):
        return text or None
    if name == "rating" and re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        return float(text)
    if name == "timestamp" and re.fullmatch(r"\d{1,10}", text, re.ASCII):
        return datetime(1970, 1, 1) + timedelta(seconds=int(text))
    if name.endswith("Id") and re.fullmatch(r"\d{1,18}", text, re.ASCII):
        return int(text)
    raise ValueError(text)


def get_accepted_records(dataset: Dataset, feed: str) -> list[tuple]:
    """Return a feed's accepted records in delivery order, each prefixed with its ``file_id``."""
    files = dataset.rows(
        f"SELECT file_id, csv_text FROM csv_files WHERE feed = '{feed}' "
        "ORDER BY delivered_at, file_id"
    )
    return [
        (file_id, *record)
        for file_id, text in files
        for record in load_csv(feed, text)[1]
    ]


def get_labelled_ratings(
    dataset: Dataset, tables: Sequence[str] = ("ratings",)
) -> pd.DataFrame:
    """Union the rating tables, drop rows with nulls and add a train/validation/test ``split``."""
    union_sql = " UNION ALL ".join(
        f"SELECT user_id, movie_id, rating FROM {table}" for table in tables
    )
    return dataset.frame(f"""
        SELECT *, CASE WHEN md5('42:' || user_id || ':' || movie_id) < '33333333' THEN 'test'
                       WHEN md5('43:' || user_id || ':' || movie_id) < '33333333' THEN 'validation'
                       ELSE 'train' END AS split
        FROM ({union_sql})
        WHERE COLUMNS(*) IS NOT NULL
    """)


def get_saved_vectors(
    dataset: Dataset, side: str, model_type: str
) -> dict[int, list[float]]:
    """Return a saved model's user or movie vectors, keyed by id."""
    return dict(dataset.rows(f"SELECT {side}_id, {model_type}_vec FROM {side}_vectors"))


def get_saved_layers(dataset: Dataset) -> list[tuple[list[float], list[float]]]:
    """Return the weights and bias of each layer of the saved network."""
    return dataset.rows("SELECT weights, bias FROM dense_layers ORDER BY layer_no")


def stack_vectors(vectors: Vectors, ids: Sequence[int]) -> np.ndarray:
    """Stack the vectors for ``ids`` into a matrix, filling missing vectors with NaN."""
    nan_row = np.full(len(next(iter(vectors.values()), range(5))), np.nan)
    return np.array([vectors.get(key, nan_row) for key in ids]).reshape(
        len(ids), len(nan_row)
    )


def run_forward_pass(
    layers: Sequence[tuple], users: np.ndarray, movies: np.ndarray
) -> np.ndarray:
    """Return the network's output for each row, or the dot product if there are no layers."""
    if not layers:
        return (users * movies).sum(axis=1)
    activations = np.hstack(np.broadcast_arrays(movies, users))
    for layer_no, (weights, bias) in enumerate(layers, start=1):
        activations = activations @ np.reshape(weights, (-1, len(bias))) + bias
        activations = (
            activations if layer_no == len(layers) else np.maximum(activations, 0)
        )
    return activations[:, 0]


def predict(
    pairs: pd.DataFrame, users: Vectors, movies: Vectors, layers=()
) -> np.ndarray:
    """Return the prediction for each user-movie pair, or NaN if either vector is missing."""
    return run_forward_pass(
        layers,
        stack_vectors(users, pairs.user_id),
        stack_vectors(movies, pairs.movie_id),
    )


def solve_ridge_vectors(
    pdf: pd.DataFrame, side: str, fixed_vectors: Vectors
) -> dict[int, np.ndarray]:
    """Solve a ridge regression per user or movie, with the other side fixed (L2 of 0.1 per row)."""
    features = stack_vectors(
        fixed_vectors, pdf.movie_id if side == "user" else pdf.user_id
    )
    ratings = pdf.rating.to_numpy()
    ridge = 0.1 * np.eye(features.shape[1])
    vectors = {}
    for key, indices in pdf.groupby(f"{side}_id").indices.items():
        gram = features[indices].T @ features[indices] + len(indices) * ridge
        vectors[int(key)] = np.linalg.solve(
            gram, features[indices].T @ ratings[indices]
        )
    return vectors


def rmse(errors) -> float:
    """Return the root mean squared error."""
    return float(np.sqrt(np.mean(np.square(errors))))
