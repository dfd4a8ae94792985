"""Dense matrix representation for summaries that form a grid, such as shop codes by item codes.

The features are divided into two sides, one per grid axis. Each node covers the Cartesian product
of a subset of bin combinations from each side. Histograms and updates then become matrix products,
whose cost depends on the grid size rather than on the number of non-empty cells.

Each model stores only a residual matrix. Predictions can be recovered from it wherever there are
training rows, so they are stored explicitly only for cells that contain just held-out rows.
"""

import math
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from salescast.models.boosting.cells import (
    FEW_FEATURES,
    HELD_OUT_SUMS,
    TreeSample,
    cell_columns,
)
from salescast.models.boosting.trees import Frontier, Tree
from salescast.models.examples import squared_error

# Approximate cost of processing one cell and one bin combination, measured in grid entries.
_PLACES_PER_CELL, _PLACES_PER_COMBINATION = 5, 30


class _Side(NamedTuple):
    """A grid axis: its features, their distinct bin combinations, and each cell's index on it."""

    features: tuple[int, ...]
    bins: np.ndarray
    of_cell: np.ndarray

    @classmethod
    def of(cls, bins: np.ndarray, features: tuple[int, ...]) -> "_Side":
        group_ids = np.zeros(bins.shape[1], int)
        for feature in features:
            keys = group_ids * 2**16 + bins[feature]
            _, first_idx, group_ids = np.unique(
                keys, return_index=True, return_inverse=True
            )
        return cls(features, bins[:, first_idx].copy(), group_ids)

    @property
    def size(self) -> int:
        return self.bins.shape[1]


class GridCells:
    """A matrix-based alternative to ``TaskCells`` for models trained without row sampling."""

    def __init__(self, cells: pa.Table, sides: list[_Side], num_models: int):
        def to_grid(name: str) -> np.ndarray:
            grid = np.zeros([side.size for side in sides])
            grid[sides[0].of_cell, sides[1].of_cell] = cells[name].to_numpy()
            return grid

        self._sides = sides
        self._rows = to_grid("rows")
        sums = to_grid("total")
        held_out = np.array(list(map(to_grid, HELD_OUT_SUMS)))
        mean = sums.sum() / self._rows.sum()
        self._residuals = np.tile(sums - self._rows * mean, (num_models, 1, 1))
        self._seen = np.flatnonzero((held_out[0] > 0) & (self._rows > 0))
        self._unseen = np.flatnonzero((held_out[0] > 0) & (self._rows == 0))
        self._seen_sums = self._rows.take(self._seen), sums.take(self._seen)
        self._unseen_predictions = np.full((num_models, len(self._unseen)), mean)
        self._held_out = held_out.reshape(3, -1).take(
            np.append(self._seen, self._unseen), axis=1
        )
        self._root_rows = self._rows.sum(axis=1), self._rows.sum(axis=0)
        self._draw = None
        self._used = []
        self._owners = None
        self._members = []
        self._sums = {}

    @classmethod
    def of_summary(cls, cells: pa.Table, num_models: int) -> "GridCells | None":
        """Load a summary table, or return None if rows are sampled or a grid would be no faster."""
        features = range(len(cells["bins"][0]))
        if "ring_rows" in cells.column_names or not 2 <= len(features) <= FEW_FEATURES:
            return None
        columns = cell_columns(cells, 0, 0.0)
        bins = np.array([columns[f"bin_{i}"] for i in features])
        candidates = (
            [
                _Side.of(bins, subset),
                _Side.of(bins, tuple(i for i in features if i not in subset)),
            ]
            for subset_size in features[1:]
            for subset in combinations(features[1:], subset_size)
        )
        sides = sorted(min(candidates, key=_estimate_cost), key=lambda side: side.size)
        return (
            cls(cells, sides, num_models)
            if _estimate_cost(sides) < _PLACES_PER_CELL * len(cells)
            else None
        )

    def begin(self, sample: TreeSample) -> None:
        """Start a boosting round, assigning all bin combinations to each model's root node."""
        self._draw, self._owners = sample, np.arange(sample.fits)
        self._members = [
            np.ones((sample.fits, side.size), bool) for side in self._sides
        ]
        self._used = [
            i for i in (0, 1) if set(self._sides[i].features) & set(sample.features)
        ]

    def histogram(self, frontier: Frontier) -> np.ndarray:
        """Return row counts (real) and residual sums (imaginary) per frontier node and bin."""
        tree, frontier_start = frontier
        parents, sample = self._follow(tree), self._draw
        histogram = np.zeros(
            (len(tree.left) - frontier_start, sample.widths.sum()), complex
        )
        node_offsets = np.arange(len(histogram))[:, None] * histogram.shape[1]
        for axis in self._used:
            if frontier_start:
                self._sums[axis] = self._of_children(
                    axis, tree, parents, frontier_start
                )
            else:
                self._sums[axis] = self._across(
                    axis, self._owners, self._root_rows[axis]
                )
            side = self._sides[axis]
            sums = self._sums[axis] * self._members[axis][frontier_start:]
            for feature, offset in zip(
                sample.features, sample.widths.cumsum() - sample.widths
            ):
                if feature in side.features:
                    flat_indices = node_offsets + offset + side.bins[feature]
                    np.add.at(histogram.ravel(), flat_indices.ravel(), sums.ravel())
        # Zero out empty bins so floating-point error cannot break ties between equal splits.
        histogram.imag *= histogram.real > 0
        return histogram

    def add(self, tree: Tree) -> None:
        """Add the fitted tree's leaf values to the predictions."""
        self._follow(tree)
        is_leaf = tree.left == np.arange(len(tree.left))
        updates = np.empty_like(self._rows)
        for model_idx in range(self._draw.fits):
            leaves = np.flatnonzero(is_leaf & (self._owners == model_idx))
            row_masks, col_masks = (masks[leaves] for masks in self._members)
            if row_masks.all():
                updates[:] = tree.value[leaves] @ col_masks.astype(float)
            elif col_masks.all():
                updates.T[:] = tree.value[leaves] @ row_masks.astype(float)
            else:
                np.matmul(
                    row_masks.T * tree.value[leaves],
                    col_masks.astype(float),
                    out=updates,
                )
            self._unseen_predictions[model_idx] += updates.take(self._unseen)
            updates *= self._rows
            self._residuals[model_idx] -= updates

    def held_out_rmse(self) -> np.ndarray:
        """Return each model's RMSE on the held-out rows."""
        (counts, label_sums), errors = self._seen_sums, []
        for residuals, unseen in zip(
            self._residuals[: self._draw.fits], self._unseen_predictions
        ):
            predictions = np.append(
                (label_sums - residuals.take(self._seen)) / counts, unseen
            )
            errors.append(squared_error(predictions, *self._held_out).sum())
        return np.sqrt(np.abs(errors) / self._held_out[0].sum())

    def _follow(self, tree: Tree) -> np.ndarray:
        """Record membership masks for the tree's newly added nodes and return their parents."""
        parents = np.flatnonzero(tree.left[: len(self._owners)] >= len(self._owners))
        features = np.take(self._draw.features, tree.feature[parents])
        for axis, side in enumerate(self._sides):
            axis_splits = np.flatnonzero(self._splits_side(axis, tree, parents))
            is_right = (
                side.bins[features[axis_splits]]
                > tree.threshold[parents[axis_splits], None]
            )
            child_masks = self._members[axis][parents.repeat(2)]
            child_masks[2 * axis_splits] &= ~is_right
            child_masks[2 * axis_splits + 1] &= is_right
            self._members[axis] = np.concatenate([self._members[axis], child_masks])
        self._owners = np.concatenate([self._owners, self._owners[parents].repeat(2)])
        return parents

    def _splits_side(self, axis: int, tree: Tree, nodes: np.ndarray) -> np.ndarray:
        is_on_axis = [
            feature in self._sides[axis].features for feature in self._draw.features
        ]
        return np.take(is_on_axis, tree.feature[nodes])

    def _of_children(
        self, axis: int, tree: Tree, parents: np.ndarray, frontier_start: int
    ) -> np.ndarray:
        """Return ``_across`` for frontier nodes, recomputing only for splits on the other axis."""
        sums = self._sums[axis][(parents - frontier_start).repeat(2)]
        other_splits = np.flatnonzero(~self._splits_side(axis, tree, parents))
        sums[2 * other_splits] = left_sums = self._across(
            axis, tree.left[parents[other_splits]]
        )
        sums[2 * other_splits + 1] -= left_sums
        return sums

    def _across(
        self, axis: int, nodes: np.ndarray, counts: np.ndarray | None = None
    ) -> np.ndarray:
        """Return marginal sums for ``axis``, taken over each node's subset of the other axis."""
        masks = self._members[1 - axis][nodes].astype(float)
        sums = np.empty((len(nodes), self._sides[axis].size), complex)
        sums.real = (
            masks @ (self._rows if axis else self._rows.T) if counts is None else counts
        )
        residuals = self._residuals if axis else self._residuals.mT
        offsets = (
            self._owners[nodes].searchsorted(np.arange(self._draw.fits + 1)).tolist()
        )
        for model_idx, (start, end) in enumerate(pairwise(offsets)):
            if start < end:
                sums.imag[start:end] = masks[start:end] @ residuals[model_idx]
        return sums


def _estimate_cost(sides: list[_Side]) -> int:
    sizes = [side.size for side in sides]
    return math.prod(sizes) + _PLACES_PER_COMBINATION * sum(sizes)
