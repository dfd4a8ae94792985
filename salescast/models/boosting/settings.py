"""Hyperparameters and presets for gradient-boosted trees."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters. Trees grow level-wise, best splits first under ``max_leaves``."""

    trees: int = 100
    learning_rate: float = 0.1
    max_depth: int | None = 3
    max_leaves: int | None = None
    min_leaf_rows: int = 1
    max_bins: int = 255
    l1: float = 0.0
    l2: float = 0.0
    feature_fraction: float = 1.0
    row_fraction: float = 1.0
    resample_every: int = 5
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.feature_fraction <= 1 and 0 < self.row_fraction <= 1):
            raise ValueError(
                "Fractions of features and rows must be above 0 and at most 1"
            )
        if min(self.trees, self.min_leaf_rows, self.resample_every) < 1:
            raise ValueError(
                "Boosting needs at least one tree per sample and one row per leaf"
            )
        if not 0 < self.learning_rate <= 1:
            raise ValueError("The learning rate must be above 0 and at most 1")
        if not 2 <= self.max_bins < 2**16:
            raise ValueError("A feature needs between 2 and 65535 bins")
        if self.max_depth is not None and self.max_depth < 1:
            raise ValueError("A tree needs a depth of at least 1")

    def features_per_tree(self, num_features: int) -> int:
        """Return the number of features to sample per tree, rounded half up and at least 1."""
        return max(1, int(num_features * self.feature_fraction + 0.5))


# Presets for the five boosted models used in the forecasts.
DEFAULT = Boosting(trees=100, learning_rate=0.1, max_depth=3)
BAGGED = Boosting(
    trees=1000,
    learning_rate=0.05,
    max_depth=3,
    max_leaves=5,
    min_leaf_rows=20,
    max_bins=55,
    l1=0.5,
    l2=1.0,
    feature_fraction=0.2,
    row_fraction=0.8,
    resample_every=5,
)
DEPTHWISE = Boosting(
    trees=1000, learning_rate=0.01, max_depth=3, l1=1.0, l2=1.0, feature_fraction=0.7
)
STACKED = Boosting(trees=100, learning_rate=0.05, max_leaves=3)
EARLY_STOPPED = Boosting(
    trees=10_000,
    learning_rate=0.01,
    max_depth=8,
    max_leaves=200,
    min_leaf_rows=20,
    feature_fraction=0.3,
)

# Stop training after this many trees with no improvement in validation error.
EARLY_STOPPING_ROUNDS = 100

# Number of trees that share each table scan when training with early stopping.
TREES_PER_PASS = 50
