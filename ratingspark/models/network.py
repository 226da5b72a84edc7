"""The arithmetic of a small dense network, for use inside tasks.

Its input is the movie's vector followed by the user's, and its single output is the rating.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np

# A layer's weights (inputs by outputs) and its bias. All but the last layer are rectified.
Layer = tuple[np.ndarray, np.ndarray]

# Rows are pushed through the layers this many at a time, so that they stay in the CPU cache.
ROWS_PER_BATCH = 512
# The same for pairs, which have a first layer of their own to hold.
PAIRS_PER_BATCH = 192
# NumPy pays for each row that it adds a bias to, so up to this many are joined into one line.
ROWS_PER_LINE = 100
# A matrix product rounds the rows beyond a multiple of this differently from all the others.
ROWS_PER_TILE = 8
# Numbers below this are far from overflowing in single precision.
MAX_SAFE_FLOAT32 = 1e20


def initial_weights(sizes: Sequence[int], mean_rating: float, seed: int) -> np.ndarray:
    """Glorot-uniform layers as one flat array. The output bias starts at the mean rating."""
    random = np.random.default_rng(seed)
    parts = [np.empty(0)]
    for n_in, n_out in pairwise(sizes):
        reach = np.sqrt(6 / (n_in + n_out))
        parts += [random.uniform(-reach, reach, n_in * n_out), np.zeros(n_out)]
    weights = np.concatenate(parts)
    weights[-1:] = mean_rating
    return weights


def unflatten_weights(weights: np.ndarray, sizes: Sequence[int]) -> tuple[Layer, ...]:
    """A flat array of weights seen as layers. Changing the array changes the layers."""
    layers, start = [], 0
    for n_in, n_out in pairwise(sizes):
        with_bias = weights[start : start + (n_in + 1) * n_out].reshape(n_in + 1, n_out)
        layers.append((with_bias[:-1], with_bias[-1]))
        start += with_bias.size
    return tuple(layers)


def forward(
    layers: Sequence[Layer], users: np.ndarray, movies: np.ndarray
) -> np.ndarray:
    """The predicted rating for each row of vectors: their dot product if there are no layers."""
    if not layers:
        return np.einsum("ij,ij->i", users, movies)
    # As in ``_output``, the biases are passed on. Here they are the same for every step.
    (first_weights, bias), later = layers[0], []
    for weights, next_bias in layers[1:]:
        later.append((np.tile(-bias, (PAIRS_PER_BATCH, 1)), weights))
        bias = bias @ weights + next_bias
    predictions = np.empty(len(users))
    for start in range(0, len(users), PAIRS_PER_BATCH):
        step = slice(start, start + PAIRS_PER_BATCH)
        sums = np.concatenate([movies[step], users[step]], axis=1) @ first_weights
        for floors, weights in later:
            sums = np.maximum(sums, floors[: len(sums)], out=sums) @ weights
        predictions[step] = sums[:, 0]
    predictions += bias
    return predictions


def score_grid(
    layers: Sequence[Layer], users: np.ndarray, movies: np.ndarray
) -> np.ndarray:
    """The predicted rating of every user for every movie.

    The first layer is a movie's part plus a user's part, so each of those is computed only once.
    """
    weights, bias = layers[0]
    movie_weights, user_weights = np.vsplit(weights, 2)
    scores = np.empty((len(users), len(movies)))
    for start in range(0, len(movies), ROWS_PER_BATCH):
        step = slice(start, start + ROWS_PER_BATCH)
        from_movies = movies[step] @ movie_weights
        for row, user in enumerate(users):
            scores[row, step] = _forward_remaining_layers(
                layers[1:], from_movies, user @ user_weights + bias
            )
    return scores


def leading_scores(
    layers: Sequence[Layer],
    n: int,
    margin: float,
    users: np.ndarray,
    movies: np.ndarray,
) -> np.ndarray:
    """``score_grid``, except that scores over ``margin`` below a user's n-th best may be -inf.

    All pairs are scored in single precision. Those that its rounding errors could have kept from
    the top, and those at the top, are scored again in double precision.
    """
    errors = _float32_error_bounds(layers, users, movies)
    if not 0 < n < len(movies) or errors is None:
        return score_grid(layers, users, movies)
    single = [
        (weights.astype(np.float32), bias.astype(np.float32))
        for weights, bias in layers
    ]
    rough = score_grid(single, users.astype(np.float32), movies.astype(np.float32))
    floors = np.partition(rough, -n, axis=1)[:, -n] - 2 * errors - margin
    scores = np.full(rough.shape, -np.inf)
    for row, floor in enumerate(floors):
        columns = np.flatnonzero(rough[row] >= floor)
        columns = np.resize(columns, len(columns) + -len(columns) % ROWS_PER_TILE)
        scores[row, columns] = score_grid(layers, users[row, None], movies[columns])[0]
    return scores


def _float32_error_bounds(
    layers: Sequence[Layer], users: np.ndarray, movies: np.ndarray
) -> np.ndarray | None:
    """Per user, the most that a score is off in single precision, or None if that may overflow.

    A sum errs by at most one rounding per term, each relative to the sum of the terms' sizes.
    """
    longest = np.broadcast_to(np.abs(movies).max(axis=0, initial=0), users.shape)
    sizes = [np.hstack([longest, np.abs(users)]) + 1]
    n_roundings = 0
    for weights, bias in layers:
        # Both the sums and the bias that is passed on go through the weights.
        sizes.append(2 * sizes[-1] @ np.abs(weights) + np.abs(bias) + 1)
        n_roundings += len(weights) + 4
    if not all((size < MAX_SAFE_FLOAT32).all() for size in sizes):
        return None
    return n_roundings * 2.0**-24 * sizes[-1][:, 0]


def _forward_remaining_layers(
    later_layers: Sequence[Layer], sums: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    """The network's output, given a layer's weighted ``sums`` and the ``bias`` still to be added.

    As max(x + b, 0) = max(x, -b) + b, a bias can be passed on instead of added to every row.
    """
    for weights, next_bias in later_layers:
        sums = np.maximum(sums, -bias) @ weights
        bias = bias @ weights + next_bias
    return (sums + bias)[:, 0]


def gradients(
    layers: Sequence[Layer], inputs: np.ndarray, ratings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The gradients of half the summed squared error, by the flat weights and by the inputs.

    Without layers, the prediction is the dot product of the two halves of the input.
    """
    if not layers:
        movies, users = np.hsplit(inputs, 2)
        errors = (movies * users).sum(axis=1) - ratings
        return np.empty(0, inputs.dtype), errors[:, None] * np.hstack([users, movies])
    layer_inputs = [inputs]
    n_joined = math.gcd(len(inputs), ROWS_PER_LINE)
    for weights, bias in layers[:-1]:
        layer_inputs.append(layer_inputs[-1] @ weights)
        lines = layer_inputs[-1].reshape(-1, n_joined * len(bias))
        lines += bias[None].repeat(n_joined, axis=0).ravel()
        np.maximum(lines, np.zeros(lines.shape[1], lines.dtype), out=lines)
    weights, bias = layers[-1]
    slope = layer_inputs[-1] @ weights + bias - ratings[:, None]
    parts = []
    for (weights, _), values in zip(reversed(layers), reversed(layer_inputs)):
        # NumPy's fastest sum and product are not the same for a single column as for many.
        is_single = slope.shape[1] == 1
        parts.append(slope.sum(axis=0) if is_single else np.einsum("ij->j", slope))
        parts.append((values.T @ slope).ravel())
        product = np.dot if is_single else np.matmul
        if values is inputs:
            slope = product(slope, weights.T)
        else:
            # The slope takes the place of the values, so that a batch stays in the CPU cache.
            is_active = values > 0
            slope = product(slope, weights.T, out=values)
            slope *= is_active
    return np.concatenate(parts[::-1]), slope
