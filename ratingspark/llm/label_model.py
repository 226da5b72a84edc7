"""Weak supervision: estimate the accuracy of noisy labelling functions (LFs) without ground truth.

Every document is good or bad. Each LF abstains (0) or votes for a class (+1 or -1) with its own
accuracy, independently of the others given the true class (Ratner et al., 2016, "Data Programming").
Expectation-maximisation (EM) finds the accuracies that best explain the agreement between LFs.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp

# Documents are aggregated by vote pattern, which leaves at most 3 ** 12 rows to fit on.
MAX_LABELLING_FUNCTIONS = 12

# Prior accuracy of each LF, and the strength of that prior as a pseudo-count of votes.
PRIOR_ACCURACY = 0.8
PRIOR_VOTES = 10
# Clip accuracies so that no LF is rated worse than chance or can override all the others.
ACCURACY_RANGE = (0.5, 0.99)
# Clip the class prior so that it cannot outweigh clear votes.
CLASS_PRIOR_RANGE = (0.1, 0.9)

MAX_ITERATIONS = 200
TOLERANCE = 1e-7

Votes = Sequence[int]


@dataclass(frozen=True)
class LabelModel:
    """The class prior (the share of good documents) and the accuracy of each labelling function."""

    good_share: float
    accuracies: tuple[float, ...]

    def probability(self, votes: Votes) -> float:
        """Return the posterior probability that a document with these votes is good."""
        evidence = math.sumprod(votes, map(_log_odds, self.accuracies))
        return 1 / (1 + math.exp(-_log_odds(self.good_share) - evidence))

    def probability_column(self, votes: Column) -> Column:
        """Return ``probability`` as a column expression over an array column of votes."""
        evidence = sum(votes[i] * _log_odds(a) for i, a in enumerate(self.accuracies))
        return 1 / (1 + exp(-_log_odds(self.good_share) - evidence))


def fit_label_model(votes_df: DataFrame, n_labelling_functions: int) -> LabelModel:
    """Fit a label model on the ``votes`` array column. Return the prior if the input is empty."""
    if not 1 <= n_labelling_functions <= MAX_LABELLING_FUNCTIONS:
        raise ValueError(
            f"There must be 1 to {MAX_LABELLING_FUNCTIONS} voters, not {n_labelling_functions}"
        )
    rows = votes_df.groupBy("votes").count().collect()
    pattern_counts = dict(sorted((tuple(votes), count) for votes, count in rows))
    model = LabelModel(0.5, (PRIOR_ACCURACY,) * n_labelling_functions)
    for _ in range(MAX_ITERATIONS):
        previous = model
        model = _em_step(model, pattern_counts)
        accuracy_delta = math.dist(previous.accuracies, model.accuracies)
        if accuracy_delta + abs(previous.good_share - model.good_share) < TOLERANCE:
            break
    return model


def _em_step(model: LabelModel, pattern_counts: Mapping[Votes, int]) -> LabelModel:
    """Run one EM step: soft-label the vote patterns, then update the class prior and accuracies."""
    n_good = 0.0
    correct_counts = [PRIOR_ACCURACY * PRIOR_VOTES] * len(model.accuracies)
    vote_counts = [PRIOR_VOTES] * len(model.accuracies)
    for votes, count in pattern_counts.items():
        p_good = model.probability(votes)
        n_good += p_good * count
        for lf_index, vote in enumerate(votes):
            if vote:
                vote_counts[lf_index] += count
                correct_counts[lf_index] += count * (p_good if vote > 0 else 1 - p_good)
    return LabelModel(
        _clip((n_good + 1) / (sum(pattern_counts.values()) + 2), *CLASS_PRIOR_RANGE),
        tuple(
            _clip(correct / total, *ACCURACY_RANGE)
            for correct, total in zip(correct_counts, vote_counts)
        ),
    )


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))


def _clip(value: float, low: float, high: float) -> float:
    return min(max(value, low), high)
