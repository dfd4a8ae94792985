"""Regularized linear regression, with the penalty tuned by cross-validation.

A least-squares fit and its error depend on the data only through its means and cross products.
One aggregation computes these per fold, and they are reused for every fold and penalty, so the 252
fits of the elastic net grid need only a single pass over the data.

Penalties apply to features that are centered and scaled to unit Euclidean norm within each fit.
"""

import math
import operator
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from itertools import combinations_with_replacement
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions.values import column

# Hyperparameter grid: regularization strengths and elastic net L1 ratios.
ALPHAS = (0.0001, 0.001, 0.01, 0.1, 1.0, 10.0, 100.0)
L1_RATIOS = (0.1, 0.5, 0.9, 0.95, 0.99, 1.0)
FOLDS = 5

_TIE_TOLERANCE = 1e-9
_MAX_SWEEPS = 100_000


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model with an intercept and one weight per unscaled feature."""

    features: tuple[str, ...]
    intercept: float
    weights: tuple[float, ...]

    def transform(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column."""
        terms = (
            column(name) * weight for name, weight in zip(self.features, self.weights)
        )
        return rows.withColumn(output_col, sum(terms, F.lit(self.intercept)))

    def describe(self) -> dict:
        """Return the model as a JSON-serializable dict."""
        return asdict(self)

    @classmethod
    def restore(cls, state: dict) -> "LinearModel":
        """Rebuild the model from the output of ``describe``."""
        return cls(
            tuple(state["features"]), state["intercept"], tuple(state["weights"])
        )


@dataclass(frozen=True)
class Moments:
    """A dataset's row count, means, scatter matrix, minima and maxima. The label comes last."""

    features: tuple[str, ...]
    rows: int
    mean: np.ndarray
    scatter: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two datasets (Chan, Golub and LeVeque, 1979)."""
        row_count = self.rows + other.rows
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.rows * other.rows / row_count)
        return Moments(
            self.features,
            row_count,
            self.mean + delta * (other.rows / row_count),
            self.scatter + other.scatter + between_scatter,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def mse(self, model: LinearModel) -> float:
        """Return the model's mean squared error on this dataset."""
        residual_coef = np.append(np.negative(model.weights), 1.0)
        bias = residual_coef @ self.mean - model.intercept
        return float(
            max(residual_coef @ self.scatter @ residual_coef, 0.0) / self.rows + bias**2
        )

    def r2(self, model: LinearModel) -> float:
        """Return the model's R squared on this dataset, or 0 if the label is constant."""
        if self.low[-1] == self.high[-1]:
            return 0.0
        return float(1 - self.mse(model) * self.rows / self.scatter[-1, -1])

    def constant(self) -> LinearModel:
        """Return an intercept-only model that predicts the mean label."""
        return LinearModel(
            self.features, float(self.mean[-1]), (0.0,) * len(self.features)
        )

    def ridge(self, alpha: float) -> LinearModel:
        """Minimize the sum of squared errors plus ``alpha`` times the sum of squared weights."""
        return self._fit(l1=0.0, l2=alpha)

    def elastic_net(self, alpha: float, l1_ratio: float) -> LinearModel:
        """Minimize ``MSE / 2 + alpha * (l1_ratio * ||w||_1 + (1 - l1_ratio) * ||w||_2^2 / 2)``."""
        return self._fit(
            l1=self.rows * alpha * l1_ratio, l2=self.rows * alpha * (1 - l1_ratio)
        )

    def _fit(self, l1: float, l2: float) -> LinearModel:
        has_variance = self.low < self.high
        idx = np.flatnonzero(has_variance[:-1])
        if not (has_variance[-1] and idx.size):
            return self.constant()
        norms = np.sqrt(self.scatter[idx, idx])
        gram = self.scatter[np.ix_(idx, idx)] / np.outer(norms, norms) + l2 * np.eye(
            idx.size
        )
        xty = self.scatter[idx, -1] / norms
        scaled_weights = (
            _coordinate_descent(gram, xty, l1) if l1 else np.linalg.lstsq(gram, xty)[0]
        )
        weights = np.zeros(len(self.features))
        weights[idx] = scaled_weights / norms
        intercept = self.mean[-1] - weights @ self.mean[:-1]
        return LinearModel(self.features, float(intercept), tuple(weights.tolist()))


def _coordinate_descent(gram: np.ndarray, xty: np.ndarray, l1: float) -> np.ndarray:
    """Run coordinate descent on a Gram matrix (Friedman, Hastie and Tibshirani, 2010).

    Convergence is slow for nearly collinear features, so each sweep is followed by a direct solve
    on the active set. The weights move as far towards that solution as they can without any of
    them changing sign.
    """
    weights = np.zeros_like(xty)
    for _ in range(_MAX_SWEEPS):
        prev_weights = weights.copy()
        for j, row in enumerate(gram):
            rho = xty[j] - row @ weights + row[j] * weights[j]
            weights[j] = (rho - min(max(rho, -l1), l1)) / row[j]
        if np.abs(weights - prev_weights).max() <= 1e-13 * np.abs(xty).max():
            return weights
        active = np.flatnonzero(weights)
        gram_active = gram[np.ix_(active, active)]
        w_active = weights[active]
        step = np.linalg.lstsq(
            gram_active, xty[active] - l1 * np.sign(w_active) - gram_active @ w_active
        )[0]
        weights[active] += step / (-step / w_active).max(initial=1.0)
    raise ArithmeticError(
        f"Coordinate descent has not settled after {_MAX_SWEEPS} sweeps"
    )


def moments_by(
    rows: DataFrame, group_col: str, features: Sequence[str], label: str
) -> dict[int, Moments]:
    """Compute moments per group (e.g. fold or month), sorted by key. Values must not be null."""
    cols = [column(name).cast("double") for name in (*features, label)]
    pairs = combinations_with_replacement(cols, 2)
    stats_df = rows.groupBy(group_col).agg(
        F.count("*").alias("rows"),
        F.array(*map(F.avg, cols)).alias("mean"),
        F.array(*(F.covar_pop(a, b) for a, b in pairs)).alias("covariances"),
        F.array(*map(F.min, cols)).alias("low"),
        F.array(*map(F.max, cols)).alias("high"),
    )
    moments = {}
    for group, count, mean, covariances, min_values, max_values in sorted(
        stats_df.collect()
    ):
        upper = np.zeros((len(cols), len(cols)))
        upper[np.triu_indices(len(cols))] = covariances
        scatter = count * (upper + np.triu(upper, 1).T)
        arrays = np.array(mean), scatter, np.array(min_values), np.array(max_values)
        moments[group] = Moments(tuple(features), count, *arrays)
    return moments


def merge_moments(moments: Iterable[Moments]) -> Moments:
    """Merge the moments of several datasets."""
    return reduce(operator.add, moments)


@dataclass(frozen=True)
class Candidate:
    """A hyperparameter setting, its mean validation score, and the model refit on all rows."""

    alpha: float
    l1_ratio: float
    score: float
    model: LinearModel


@dataclass(frozen=True)
class Selection:
    """Grid search results: all evaluated candidates and the best one."""

    candidates: list[Candidate]
    best: Candidate


class CrossValidation:
    """Tunes regularization by k-fold cross-validation on a DataFrame with a ``fold`` column."""

    def __init__(
        self,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        num_folds: int = FOLDS,
    ):
        moments = list(moments_by(rows, "fold", features, label).values())
        if len(moments) < num_folds:
            raise ValueError(
                f"{num_folds} folds need at least {num_folds} training rows"
            )
        self.whole = merge_moments(moments)
        self._splits = [
            (merge_moments(moments[:i] + moments[i + 1 :]), moments[i])
            for i in range(num_folds)
        ]

    def ridge(self, alphas: Sequence[float] = ALPHAS) -> Selection:
        """Select the ridge model with the highest R squared, breaking ties by smallest alpha."""
        candidates = [
            Candidate(
                alpha,
                0.0,
                fmean(val.r2(train.ridge(alpha)) for train, val in self._splits),
                self.whole.ridge(alpha),
            )
            for alpha in sorted(alphas)
        ]
        return Selection(
            candidates, max(candidates, key=lambda candidate: candidate.score)
        )

    def elastic_net(
        self, alphas: Sequence[float] = ALPHAS, l1_ratios: Sequence[float] = L1_RATIOS
    ) -> Selection:
        """Select the lowest-MSE model, breaking ties by smallest L1 ratio, then largest alpha."""
        candidates = [
            Candidate(
                alpha,
                l1_ratio,
                fmean(
                    val.mse(train.elastic_net(alpha, l1_ratio))
                    for train, val in self._splits
                ),
                self.whole.elastic_net(alpha, l1_ratio),
            )
            for alpha in alphas
            for l1_ratio in l1_ratios
        ]
        min_mse = min(candidate.score for candidate in candidates)
        tied = (
            c
            for c in candidates
            if math.isclose(c.score, min_mse, rel_tol=_TIE_TOLERANCE)
        )
        return Selection(candidates, min(tied, key=lambda c: (c.l1_ratio, -c.alpha)))

    def lasso(self, alphas: Sequence[float] = ALPHAS) -> Selection:
        """Select the best lasso model, i.e. an elastic net with an L1 ratio of 1."""
        return self.elastic_net(alphas, [1.0])
