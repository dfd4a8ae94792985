"""Estimate labeller accuracies without ground-truth labels (Dawid and Skene, 1979)."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.llm.quality.labellers import BAD, GOOD

# Fitting collects one count per vote pattern to the driver: at most 3 ** MAX_LABELLERS rows.
MAX_LABELLERS = 12

# Pseudo-counts of correct and incorrect votes per labeller. They keep the estimates finite and
# prevent label switching when a corpus contains only one of the two classes.
_RIGHT, _WRONG = 4.0, 1.0

_TOLERANCE = 1e-7
_MAX_STEPS = 100_000


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good text, and each labeller's accuracy on good and bad texts."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(cls, votes_df: DataFrame, n_labellers: int) -> "LabelModel":
        """Fit on the ``votes`` of all rows, aggregated in Spark to a count per vote pattern."""
        if n_labellers > MAX_LABELLERS:
            raise ValueError(f"A label model takes at most {MAX_LABELLERS} labellers.")
        patterns = sorted(votes_df.groupBy("votes").count().collect())
        votes = np.array([votes for votes, _ in patterns], np.int64).reshape(
            -1, n_labellers
        )
        return cls.from_counts(
            votes, np.array([count for _, count in patterns], np.float64)
        )

    @classmethod
    def from_counts(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation. Each bad vote halves a text's initial P(good)."""
        p_good = 0.5 ** (votes == BAD).sum(axis=1)
        for _ in range(_MAX_STEPS):
            good_counts = counts * p_good
            bad_counts = counts * (1 - p_good)
            model = cls(
                (good_counts.sum() + _RIGHT) / (counts.sum() + _RIGHT + _WRONG),
                _accuracy(good_counts, votes, GOOD),
                _accuracy(bad_counts, votes, BAD),
            )
            evidence = model._evidence()[np.arange(votes.shape[1]), votes - BAD].sum(
                axis=1
            )
            prev_p_good = p_good
            p_good = 1 / (1 + np.exp(-model._prior_odds() - evidence))
            if counts @ np.abs(p_good - prev_p_good) <= _TOLERANCE * counts.sum():
                return model
        raise ArithmeticError(
            f"The label model has not settled after {_MAX_STEPS} steps."
        )

    def _prior_odds(self) -> float:
        return float(np.log(self.good_share / (1 - self.good_share)))

    def _evidence(self) -> np.ndarray:
        """Return each labeller's good-to-bad log-likelihood ratios for BAD, ABSTAIN and GOOD."""
        good = self.accuracy_on_good
        bad = self.accuracy_on_bad
        return np.log([(1 - good) / bad, np.ones_like(good), good / (1 - bad)]).T

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a text is good, given its votes."""
        tables = enumerate(self._evidence().tolist())
        log_odds = sum(
            (F.lit(table)[votes[i] - BAD] for i, table in tables), self._prior_odds()
        )
        return 1 / (1 + F.exp(-log_odds))


def _accuracy(counts: np.ndarray, votes: np.ndarray, label: int) -> np.ndarray:
    correct = counts @ (votes == label) + _RIGHT
    incorrect = counts @ (votes == -label) + _WRONG
    return correct / (correct + incorrect)
