"""Weak supervision: estimate the accuracy of rules that vote or abstain, without labels (Dawid and Skene, 1979).

Votes are assumed to be conditionally independent given a row's class, good or bad. Each rule has a separate accuracy
per class, because a rule that detects one kind of defect still passes rows that have another.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors for the fraction of good rows and a rule's accuracy on good and bad rows, and their weight as a pseudo-count.
# They break the symmetry between the two classes and dominate the estimates when there are few rows.
_ASSUMED_SHARE = 0.8
_ASSUMED_ON_GOOD = 0.98
_ASSUMED_ON_BAD = 0.4
_ASSUMED_ROWS = 20
_TOLERANCE, _MAX_STEPS = 1e-8, 2000


@dataclass(frozen=True)
class LabelModel:
    """Fitted parameters: the fraction of good rows and each rule's accuracy on good and bad rows."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]
    converged: bool

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the posterior probability that a row is good, given its votes."""
        log_odds = lit(math.log(self.good_share / (1 - self.good_share)))
        for vote, sensitivity, specificity in zip(
            votes, self.accuracy_on_good, self.accuracy_on_bad, strict=True
        ):
            good_weight = math.log(sensitivity / (1 - specificity))
            bad_weight = math.log((1 - sensitivity) / specificity)
            log_odds += (
                when(vote == GOOD, good_weight)
                .when(vote == BAD, bad_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-log_odds))


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], n_rules: int
) -> LabelModel:
    """Fit the model by expectation-maximisation, using the row count of each vote pattern.

    Rules are constrained to be no worse than chance, so a ``GOOD`` vote never lowers a row's posterior.
    """
    patterns = sorted(pattern_counts)
    votes = np.array(patterns).reshape(len(patterns), n_rules)
    counts = np.array([pattern_counts[pattern] for pattern in patterns], float)
    good_votes = (votes == GOOD).astype(float)
    bad_votes = (votes == BAD).astype(float)

    def estimate_rate(
        successes: np.ndarray, trials: np.ndarray, prior: float
    ) -> np.ndarray:
        return (successes + prior * _ASSUMED_ROWS) / (trials + _ASSUMED_ROWS)

    good_share = _ASSUMED_SHARE
    sensitivity = np.full(n_rules, _ASSUMED_ON_GOOD)
    specificity = np.full(n_rules, _ASSUMED_ON_BAD)
    for _ in range(_MAX_STEPS):
        prev_params = np.hstack([good_share, sensitivity, specificity])
        log_likelihood_ratio = good_votes @ np.log(
            sensitivity / (1 - specificity)
        ) + bad_votes @ np.log((1 - sensitivity) / specificity)
        good_counts = counts * np.exp(
            -np.logaddexp(
                0, -log_likelihood_ratio - math.log(good_share / (1 - good_share))
            )
        )
        bad_counts = counts - good_counts
        good_share = estimate_rate(good_counts.sum(), counts.sum(), _ASSUMED_SHARE)
        sensitivity = estimate_rate(
            good_counts @ good_votes,
            good_counts @ (good_votes + bad_votes),
            _ASSUMED_ON_GOOD,
        )
        specificity = np.maximum(
            estimate_rate(
                bad_counts @ bad_votes,
                bad_counts @ (good_votes + bad_votes),
                _ASSUMED_ON_BAD,
            ),
            1 - sensitivity,
        )
        if converged := bool(
            np.abs(
                np.hstack([good_share, sensitivity, specificity]) - prev_params
            ).max()
            < _TOLERANCE
        ):
            break
    return LabelModel(
        float(good_share),
        tuple(sensitivity.tolist()),
        tuple(specificity.tolist()),
        converged,
    )
