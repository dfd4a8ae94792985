"""Vectorized assignment of rows to tree nodes, without traversing the tree row by row.

Row sets are stored as bitmasks, so a split processes hundreds of rows per instruction. Each row's
branch decisions in the top levels are packed into a one-byte path, which a lookup table maps to a
node. The root decision is the least significant bit, and rows already at a leaf always go left.
"""

from collections.abc import Sequence

import numpy as np

from salescast.models.boosting.trees import Tree

_PATH_LEVELS = 8
_HIGHEST_BIN = np.iinfo(np.uint16).max

# Split masks are precomputed for every threshold of features with at most this many bins.
_TABLED_BINS = 256


class BinnedRows:
    """Binned rows in columnar layout, with one array of ``bins`` per feature.

    All trees share one table of split masks (the rows above each threshold) and one scratch buffer.
    """

    def __init__(self, bins: Sequence[np.ndarray]):
        self.bins, self.count = bins, len(bins[0])
        self._members = np.empty((2**_PATH_LEVELS, (self.count + 7) // 8), np.uint8)
        self._tops = np.array([values.max(initial=0) for values in bins], int)
        self._is_fine = self._tops >= _TABLED_BINS
        # Reserve the start of the table for one tree's split masks on high-cardinality features.
        sizes = np.where(self._is_fine, 0, self._tops + 1)
        ends = len(self._members) + sizes.cumsum()
        self._above = np.empty((ends[-1], self._members.shape[1]), np.uint8)
        self._starts = ends - sizes
        for feature in np.flatnonzero(sizes):
            _fill_split_masks(
                bins[feature], self._above[self._starts[feature] : ends[feature]]
            )

    def turns(
        self, splits: np.ndarray, invert_masks: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the branch decision for each level and row: 1 for right, 0 for left.

        ``splits`` holds the features and thresholds of all paths in level order. At the last
        level, decisions are inverted for paths that have all bits set in ``invert_masks``.
        """
        indices = self._places_of(*splits)
        node_masks = self._members
        decisions = np.empty((len(indices).bit_length(), node_masks.shape[1]), np.uint8)
        node_masks[0] = 255
        for level, decision in enumerate(decisions):
            n_paths = 2**level
            is_last = level == len(decisions) - 1
            left = node_masks[:n_paths]
            right = node_masks[n_paths : 2 * n_paths]
            self._above.take(
                indices[n_paths - 1 : 2 * n_paths - 1], axis=0, out=right, mode="clip"
            )
            if is_last and invert_masks is not None:
                right ^= invert_masks[:, None]
            right &= left
            if not is_last:
                left ^= right
            np.bitwise_or.reduce(right, out=decision)
        return np.unpackbits(decisions, axis=1)[:, : self.count]

    def _places_of(self, features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Return each split's index in the mask table, filling in any masks not precomputed."""
        indices = self._starts.take(features) + np.minimum(
            thresholds, self._tops.take(features)
        )
        for i in np.flatnonzero(self._is_fine.take(features)):
            indices[i], self._above[i] = i, np.packbits(
                self.bins[features[i]] > thresholds[i]
            )
        return indices


def _fill_split_masks(bins: np.ndarray, masks: np.ndarray) -> None:
    """Fill ``masks`` with the rows above each threshold, using one scan per bit, not per threshold.

    If the threshold's current bit is 0, a row exceeds it when the row has that bit set or is
    greater in the lower bits. If the threshold's bit is 1, both conditions must hold.
    """
    masks[0] = 0
    for bit in (2**i for i in range((len(masks) - 1).bit_length())):
        has_bit = np.packbits(bins & bit)
        upper_masks = masks[bit : 2 * bit]
        np.bitwise_and(masks[: len(upper_masks)], has_bit, out=upper_masks)
        masks[:bit] |= has_bit


def _enumerate_paths(tree: Tree) -> tuple[np.ndarray, np.ndarray]:
    """Return the splits on all paths through a tree's top levels, and each path's end node."""
    levels = min(tree.depth, _PATH_LEVELS)
    right = tree.left + (tree.left != np.arange(len(tree.left)))
    nodes = [np.zeros(1, int)]
    for _ in range(levels):
        nodes.append(np.concatenate([tree.left[nodes[-1]], right[nodes[-1]]]))
    visited = np.concatenate(nodes)[: 2**levels - 1]
    splits = tree.feature[visited], np.minimum(tree.threshold[visited], _HIGHEST_BIN)
    return np.array(splits, np.uint16), nodes[-1]


def _paths(decisions: np.ndarray) -> np.ndarray:
    paths = np.zeros(decisions.shape[1], np.uint8)
    for decision in decisions[::-1]:
        paths += paths
        paths += decision
    return paths


class _TreeTraversal:
    """Maps each row to its node's entry in ``values``. Only deep trees are stored in full."""

    def __init__(self, tree: Tree, values: np.ndarray):
        self._cuts, end_nodes = _enumerate_paths(tree)
        self._deep = tree._replace(value=values) if tree.depth > _PATH_LEVELS else None
        self._by_path = end_nodes if self._deep else values[end_nodes]

    def _look_up(self, rows: BinnedRows) -> np.ndarray:
        result = self._by_path.take(_paths(rows.turns(self._cuts)), mode="wrap")
        tree = self._deep
        if tree is None:
            return result
        remaining_levels = tree.depth - _PATH_LEVELS
        return tree.value.take(
            tree.descend(result, np.asarray(rows.bins), remaining_levels)
        )


class NodeFinder(_TreeTraversal):
    """Finds the rows in one node of each deepest sibling pair. ``labels`` must be non-negative."""

    def __init__(self, tree: Tree, nodes: np.ndarray, labels: np.ndarray):
        node_labels = np.full(len(tree.left), -1)
        node_labels[nodes] = labels
        super().__init__(tree, node_labels)
        left, right = self._by_path.reshape(2, -1)
        self._flips = (left >= 0) * np.uint8(255)
        self._by_parent = np.maximum(left, right).astype(labels.dtype)

    def find(self, rows: BinnedRows) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the rows in the selected nodes, and each row's node label."""
        if self._deep:
            labels = self._look_up(rows)
            row_indices = np.flatnonzero(labels >= 0)
            return row_indices, labels[row_indices]
        decisions = rows.turns(self._cuts, self._flips)
        (row_indices,) = decisions[-1].view(bool).nonzero()
        parent_paths = _paths(decisions[:-1]).take(row_indices, mode="wrap")
        return row_indices, self._by_parent.take(parent_paths, mode="wrap")


class LeafFinder(_TreeTraversal):
    """Fast batch prediction for a single tree. ``widths`` is the number of bins per feature."""

    def __init__(self, tree: Tree, widths: Sequence[int]):
        super().__init__(tree, tree.value)
        self._bin_type = np.min_scalar_type(max(widths) - 1)

    def predict(self, rows: BinnedRows | np.ndarray) -> np.ndarray:
        """Return each row's leaf value. A raw bin matrix must have shape (features, rows)."""
        if not isinstance(rows, BinnedRows):
            rows = BinnedRows(rows.astype(self._bin_type))
        return self._look_up(rows)
