"""Random search over boosting hyperparameters, scored by cross-validation.

Every candidate is fully trained on every fold. Two optimizations reduce the cost: candidates that
differ only in tree count share one model, and similar models are trained together in batches.
"""

import math
import random
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from salescast.models.boosting.settings import Boosting
from salescast.models.boosting.training import held_out_errors
from salescast.models.examples import aggregate_examples, squared_error
from salescast.sources.schemas import to_ddl
from salescast.sources.workspace import create_local_df

SearchSpace = Mapping[str, Sequence[float]]

TRIALS = 500

# Search spaces for models with row sampling, models without it, and small ensembles.
BAGGED_SPACE = {
    "max_depth": (2, 3, 4),
    "learning_rate": np.linspace(0.001, 1, 20).tolist(),
    "feature_fraction": np.linspace(0.5, 0.99, 20).tolist(),
    "row_fraction": np.linspace(0.1, 0.99, 20).tolist(),
    "min_leaf_rows": range(50, 200, 10),
    "trees": range(100, 5000, 100),
}
DEPTHWISE_SPACE = {
    "max_depth": (2, 3, 4),
    "learning_rate": np.linspace(0.001, 1, 20).tolist(),
    "feature_fraction": np.linspace(0.1, 0.99, 20).tolist(),
    "trees": range(100, 5000, 100),
}
SHORT_SPACE = {
    "max_depth": (2, 3, 4),
    "learning_rate": (0.01, 0.02, 0.03, 0.05, 0.1, 0.2, 0.3, 0.5),
    "feature_fraction": (0.25, 0.5, 0.75, 1.0),
    "trees": range(50, 350, 50),
}

_FITS_PER_BATCH = 30


def sample_hyperparameters(
    space: SearchSpace, trials: int, seed: int = 0
) -> list[dict]:
    """Sample up to ``trials`` hyperparameter combinations without replacement."""
    shape = [len(values) for values in space.values()]
    size = math.prod(shape)
    flat_indices = random.Random(seed).sample(range(size), min(trials, size))
    return [
        {
            name: space[name][i]
            for name, i in zip(space, np.unravel_index(flat_idx, shape))
        }
        for flat_idx in flat_indices
    ]


def random_search(
    examples: DataFrame,
    features: Sequence[str],
    num_folds: int,
    base_settings: Boosting,
    space: SearchSpace,
    trials: int = TRIALS,
) -> DataFrame:
    """Return each trial's hyperparameters and mean held-out RMSE. Requires a ``fold`` column."""
    baseline = _baseline_rmse(examples, num_folds)
    trial_params = sample_hyperparameters(space, trials, base_settings.seed)
    configs = [replace(base_settings, **params) for params in trial_params]
    parallelism = examples.sparkSession.sparkContext.defaultParallelism
    batches, positions = _plan_fits(
        configs, len(features), math.ceil(parallelism / num_folds)
    )
    eval_interval = math.gcd(*(cfg.trees for cfg in configs))

    errors = held_out_errors(examples, features, num_folds, batches, eval_interval)
    scores = [
        errors[(*position, cfg.trees)] for position, cfg in zip(positions, configs)
    ]
    best_idx = int(np.nanargmin(scores))

    rows = (
        (i + 1, *params.values(), scores[i], baseline, i == best_idx)
        for i, params in enumerate(trial_params)
    )
    param_types = {
        p: "double" if isinstance(space[p][0], float) else "bigint" for p in space
    }
    result_types = {
        "cv_rmse": "double",
        "baseline_rmse": "double",
        "is_best": "boolean",
    }
    return create_local_df(
        examples.sparkSession,
        rows,
        to_ddl({"trial_no": "bigint", **param_types, **result_types}),
    )


def _plan_fits(
    configs: Sequence[Boosting], num_features: int, min_batches: int
) -> tuple[list[list[Boosting]], list[tuple[int, int]]]:
    """Return batches of deduplicated models, costliest first, and each config's position there."""

    def normalize(cfg: Boosting) -> Boosting:
        return replace(
            cfg,
            trees=1,
            feature_fraction=cfg.features_per_tree(num_features) / num_features,
        )

    max_trees = defaultdict(int)
    for cfg in configs:
        max_trees[normalize(cfg)] = max(max_trees[normalize(cfg)], cfg.trees)
    groups = defaultdict(list)
    for normalized, num_trees in sorted(max_trees.items(), key=lambda item: -item[1]):
        group_key = replace(
            normalized, learning_rate=1.0, min_leaf_rows=1, row_fraction=1.0
        )
        groups[group_key].append(replace(normalized, trees=num_trees))

    batch_size = min(_FITS_PER_BATCH, math.ceil(len(max_trees) / min_batches))
    batches = [
        group[start : start + batch_size]
        for group in groups.values()
        for start in range(0, len(group), batch_size)
    ]
    batches.sort(key=lambda batch: -sum(_estimate_fit_cost(cfg) for cfg in batch))
    positions = {
        normalize(cfg): (i, j)
        for i, batch in enumerate(batches)
        for j, cfg in enumerate(batch)
    }
    return batches, [positions[normalize(cfg)] for cfg in configs]


def _estimate_fit_cost(settings: Boosting) -> float:
    return settings.trees * (settings.max_depth or 8) * settings.feature_fraction**2


def _baseline_rmse(examples: DataFrame, num_folds: int) -> float:
    """Return the cross-validated RMSE of predicting the mean label of the training folds."""
    fold_sums = np.array(
        aggregate_examples(examples, ["fold"]).drop("fold").collect(), dtype=float
    )
    if len(fold_sums) < num_folds:
        raise ValueError(f"{num_folds} folds need at least {num_folds} training rows")
    counts, sums, sum_squares = fold_sums.T
    mean = (sums.sum() - sums) / (counts.sum() - counts)
    return float(
        np.sqrt(np.abs(squared_error(mean, counts, sums, sum_squares)) / counts).mean()
    )
