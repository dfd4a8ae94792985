"""Histogram-based split finding. Trees are grown from histograms only, never from raw rows.

A histogram has one row per frontier node and one column per bin of the tree's features. Each entry
is a complex number with the row count as its real part and the residual sum as its imaginary part,
so a single NumPy operation aggregates both.

Several models can grow their next tree together, in which case node ``n`` is model ``n``'s root.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from salescast.models.boosting.settings import Boosting

TREE_COLUMNS = {
    "depth": "bigint",
    **dict.fromkeys(["feature", "threshold", "left"], "array<bigint>"),
    **dict.fromkeys(["gain", "value"], "array<double>"),
}

_NO_SPLIT = np.iinfo(np.int32).max

# A split must beat the parent node's score by more than floating-point error.
_MIN_IMPROVEMENT_RATIO = 1 + 1e-10


class Tree(NamedTuple):
    """A decision tree stored as arrays indexed by node ID.

    A row moves to node ``left``, or ``left + 1`` if its bin exceeds ``threshold``. Leaves point to
    themselves.
    """

    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    @classmethod
    def of_leaves(cls, first_id: int, count: int) -> "Tree":
        """Create unconnected leaves with consecutive node IDs."""
        node_ids = np.arange(first_id, first_id + count)
        zeros = np.zeros(count)
        return cls(0, node_ids * 0, np.full(count, _NO_SPLIT), node_ids, zeros, zeros)

    @classmethod
    def from_record(cls, record: Mapping) -> "Tree":
        """Build a tree from a record matching the ``TREE_COLUMNS`` schema."""
        return cls(
            record["depth"], *(np.array(record[name]) for name in cls._fields[1:])
        )

    def to_record(self) -> dict:
        """Return the tree as a JSON-serializable dict."""
        return {
            name: np.asarray(values).tolist() for name, values in self._asdict().items()
        }

    def split(self, nodes, feature, threshold, gain) -> "Tree":
        """Return a tree one level deeper, with two children added to each of ``nodes``."""
        leaves = Tree.of_leaves(len(self.left), 2 * len(nodes))
        new_tree = Tree(self.depth + 1, *map(np.concatenate, zip(self[1:], leaves[1:])))
        new_tree.feature[nodes], new_tree.threshold[nodes] = feature, threshold
        new_tree.left[nodes], new_tree.gain[nodes] = leaves.left[::2], gain
        return new_tree

    def descend(self, nodes: np.ndarray, bins: np.ndarray, levels: int) -> np.ndarray:
        """Move each row down ``levels`` levels from its node. ``bins`` has one column per row."""
        feature_offsets = self.feature * bins.shape[1]
        row_indices = np.arange(bins.shape[1])
        for _ in range(levels):
            row_bins = bins.take(feature_offsets.take(nodes) + row_indices)
            nodes = self.left.take(nodes) + (row_bins > self.threshold.take(nodes))
        return nodes

    def predict(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf value for each row."""
        return self.value.take(
            self.descend(np.zeros(bins.shape[1], int), bins, self.depth)
        )

    def on_features(self, feature_indices: Sequence[int]) -> "Tree":
        """Remap feature indices from the tree's training subset to the full feature set."""
        return self._replace(feature=np.take(feature_indices, self.feature))


class Splits(NamedTuple):
    """The best split per frontier node: node sums, left child sums, bin index and score."""

    whole: np.ndarray
    left: np.ndarray
    at: np.ndarray
    score: np.ndarray


class Frontier(NamedTuple):
    """A partially grown tree. Nodes from ``first_open`` onward can still be split."""

    tree: Tree
    first_open: int


class TreeGrower:
    """Grows each model's next tree, one level per histogram, until ``frontier`` is None."""

    def __init__(self, bins_per_feature: np.ndarray, configs: Sequence[Boosting]):
        self._fits = configs
        self._shared = configs[0]
        self._widths = bins_per_feature
        self._feature_at = np.repeat(np.arange(len(bins_per_feature)), bins_per_feature)
        self._least_rows = np.array([cfg.min_leaf_rows for cfg in configs])
        self._splits_left = np.full(
            len(configs), (self._shared.max_leaves or _NO_SPLIT) - 1
        )
        self._tree = Tree.of_leaves(0, len(configs))
        # Per level: each node's model index, and its row count and residual sum.
        self._owners = [np.arange(len(configs))]
        self._sums = []
        self.frontier = Frontier(self._tree, 0)

    def counted_nodes(self, level: int) -> np.ndarray:
        """Return the within-level indices of the nodes whose histograms are built from data.

        These are the roots, or the smaller of each sibling pair. The rest follow by subtraction.
        """
        if not level:
            return np.arange(len(self._fits))
        row_counts = self._sums[level].real
        return np.arange(0, len(row_counts), 2) + (row_counts[1::2] < row_counts[::2])

    def empty_histogram(self, level: int) -> np.ndarray:
        """Return a zero-filled histogram for a level's ``counted_nodes``."""
        return np.zeros((len(self.counted_nodes(level)), self._widths.sum()), complex)

    def whole_histogram(self, level_histograms: Mapping[int, np.ndarray]) -> np.ndarray:
        """Derive the full frontier histogram by subtraction from each level's ``counted_nodes``."""
        histogram, offset = level_histograms[0], 0
        for level in range(1, self._tree.depth + 1):
            nodes = offset + np.arange(len(histogram))
            siblings = (
                histogram[self._tree.left[nodes] != nodes] - level_histograms[level]
            )
            # Clear floating-point error in empty bins so it cannot break ties between equal splits.
            siblings.imag *= siblings.real > 0
            indices = self.counted_nodes(level)
            offset = offset + len(histogram)
            histogram = np.empty((2 * len(indices), siblings.shape[1]), complex)
            histogram[indices], histogram[indices ^ 1] = (
                level_histograms[level],
                siblings,
            )
        return histogram

    def best_splits(self, histogram: np.ndarray) -> Splits:
        """Find the best split bin for each frontier node."""
        # Each feature's bins sum to the node total, so one cumulative sum covers all features.
        cumulative = histogram.cumsum(axis=1)
        totals = cumulative[:, self._widths[0] - 1, None]
        left = cumulative - totals * self._feature_at
        right = totals - left
        is_valid = (
            np.minimum(left.real, right.real)
            >= self._least_rows[self._owners[-1], None]
        )
        scores = (
            _leaf_score(left, self._shared) + _leaf_score(right, self._shared)
        ) * is_valid
        best_idx = np.arange(len(scores)), scores.argmax(axis=1)
        return Splits(totals[:, 0], left[best_idx], best_idx[1], scores[best_idx])

    def split(self, splits: Splits) -> None:
        """Apply each frontier node's best split if it improves the score, up to ``max_leaves``."""
        totals, left, split_bins, best_score = splits
        self._sums = self._sums or [totals]
        config, model_ids = self._shared, self._owners[-1]
        parent_score = _leaf_score(totals, config)
        gain = best_score - parent_score
        selected = np.flatnonzero(best_score > parent_score * _MIN_IMPROVEMENT_RATIO)
        if config.max_leaves:
            selected = _best_within_budget(selected, gain, model_ids, self._splits_left)
            self._splits_left -= np.bincount(
                model_ids[selected], minlength=len(self._fits)
            )

        nodes, self.frontier = self.frontier.first_open + selected, None
        if selected.size:
            self._sums.append(np.array([left, totals - left]).T[selected].ravel())
            self._owners.append(model_ids[selected].repeat(2))
            self._add_level(nodes, split_bins[selected], gain[selected])

    def finish(self) -> Tree:
        """Return the tree with node values computed and scaled by each model's learning rate."""
        rates = np.array([cfg.learning_rate for cfg in self._fits])[
            np.concatenate(self._owners)
        ]
        sums = np.concatenate(self._sums)
        values = (
            rates
            * _soft_threshold_residuals(sums, self._shared)
            / _regularized_hessian(sums, self._shared)
        )
        return self._tree._replace(value=values)

    def _add_level(
        self, nodes: np.ndarray, split_bins: np.ndarray, gain: np.ndarray
    ) -> None:
        feature = self._feature_at[split_bins]
        first_child = len(self._tree.left)
        threshold = split_bins - (self._widths.cumsum() - self._widths)[feature]
        self._tree = self._tree.split(nodes, feature, threshold, gain)
        if self._tree.depth != self._shared.max_depth and self._splits_left.any():
            self.frontier = Frontier(self._tree, first_child)


def _soft_threshold_residuals(sums: np.ndarray, config: Boosting) -> np.ndarray:
    """Return the residual sums, shrunk towards zero by the L1 penalty."""
    residuals = sums.imag
    return residuals - residuals.clip(-config.l1, config.l1) if config.l1 else residuals


def _regularized_hessian(sums: np.ndarray, config: Boosting) -> np.ndarray:
    return np.maximum(sums.real + config.l2, 1.0)


def _leaf_score(sums: np.ndarray, config: Boosting) -> np.ndarray:
    """Return the regularized loss reduction at the optimal leaf value (Chen and Guestrin, 2016)."""
    return np.square(_soft_threshold_residuals(sums, config)) / _regularized_hessian(
        sums, config
    )


def _best_within_budget(
    candidates: np.ndarray,
    gain: np.ndarray,
    model_ids: np.ndarray,
    remaining_splits: np.ndarray,
) -> np.ndarray:
    sorted_candidates = candidates[
        np.lexsort((-gain[candidates], model_ids[candidates]))
    ]
    sorted_model_ids = model_ids[sorted_candidates]
    rank = np.arange(len(sorted_candidates)) - sorted_model_ids.searchsorted(
        sorted_model_ids
    )
    return np.sort(sorted_candidates[rank < remaining_splits[sorted_model_ids]])
