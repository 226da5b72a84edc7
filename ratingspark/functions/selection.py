"""Row-wise top-N selection on a score matrix, for use inside tasks."""

import numpy as np

# Each row is split into this many column groups per requested entry.
_GROUPS_PER_ENTRY = 8
_LOWEST_FINITE = np.finfo(float).min


def top_n_per_row(
    scores: np.ndarray,
    n: int,
    tie_digits: int | None = None,
    at_least: float = _LOWEST_FINITE,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and 1-based ranks of each row's top ``n`` scores.

    Ties go to the lower column index, after rounding to ``tie_digits`` if given. Scores below
    ``at_least``, such as negative infinity, are excluded.
    """
    mask = _candidate_mask(
        scores, n, 0 if tie_digits is None else 10.0**-tie_digits, at_least
    )
    rows, columns = np.divmod(np.flatnonzero(mask), max(scores.shape[1], 1))
    values = scores[rows, columns]
    order = np.lexsort(
        (-(values if tie_digits is None else values.round(tie_digits)), rows)
    )
    row_counts = np.bincount(rows, minlength=len(scores))
    ranks = np.arange(1, len(rows) + 1) - (np.cumsum(row_counts) - row_counts)[rows]
    in_top_n = ranks <= n
    return rows[in_top_n], columns[order][in_top_n], ranks[in_top_n].astype(np.int32)


def _candidate_mask(
    scores: np.ndarray, n: int, tolerance: float, at_least: float
) -> np.ndarray:
    """Return a mask of a small superset of each row's top ``n`` entries, without sorting the row.

    The n-th largest column group maximum is a lower bound on the n-th largest score.
    """
    n_rows, n_cols = scores.shape
    if n_cols <= n:
        return scores >= at_least
    n_groups = min(n_cols, _GROUPS_PER_ENTRY * n)
    grouped = scores[:, : n_cols - n_cols % n_groups].reshape(n_rows, -1, n_groups)
    lower_bound = np.partition(grouped.max(axis=1), -n, axis=1)[:, -n, None]
    mask = scores >= np.maximum(lower_bound - tolerance, at_least)
    if np.count_nonzero(mask) > n_rows * n_groups:
        # Only the first n entries tied at the lower bound can be in the top n.
        tied = scores == lower_bound
        mask &= ~tied | (np.cumsum(tied, axis=1, dtype=np.int32) <= n)
    return mask
