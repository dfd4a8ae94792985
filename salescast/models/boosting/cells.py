"""The arithmetic that one task does on its cells: residuals, histograms and errors."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from salescast.models.boosting.trees import Frontier, Tree
from salescast.models.examples import LOTS, squared_error

# Named arrays whose first axis runs over the cells.
Columns = dict[str, np.ndarray]

TRAINING_SUMS = ("rows", "total", "squares")
HELD_OUT_SUMS = ("held_rows", "held_total", "held_squares")

# Cell keys and the random numbers that mix them stay below this prime, so no product overflows.
KEY_RANGE = 2**31 - 1

# With this few features, trees reuse the same subsets, and merging the cells per subset pays off.
FEW_FEATURES = 5


class RowSample(NamedTuple):
    """A random sample of the training rows: in each cell, a stretch of its ring of lots."""

    multiplier: int
    shift: int
    fractions: Sequence[float]

    def stretch(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each cell's stretch starts, and where it ends for each fit."""
        start = (keys * self.multiplier + self.shift) % KEY_RANGE / KEY_RANGE * LOTS
        return start.astype(int), (
            start + LOTS * np.array(self.fractions)[:, None]
        ).astype(int)


class TreeSample(NamedTuple):
    """What one tree sees, and for how many fits."""

    fits: int
    features: tuple[int, ...]
    widths: np.ndarray
    sample: RowSample | None


def cell_columns(cells: pa.Table, fits: int, mean: float) -> Columns:
    """Turn rows of a cell table into arrays, with each fit's prediction starting at the mean."""

    def matrix(name: str) -> np.ndarray:
        return cells[name].combine_chunks().flatten().to_numpy().reshape(len(cells), -1)

    columns = {
        f"bin_{no}": bins.astype(np.uint16) for no, bins in enumerate(matrix("bins").T)
    }
    columns |= {
        name: cells[name].to_numpy() for name in (*TRAINING_SUMS, *HELD_OUT_SUMS)
    }
    if "ring_rows" in cells.column_names:
        columns["key"] = cells["hash"].to_numpy() % KEY_RANGE
        columns["ring"] = matrix("ring_rows") + 1j * matrix("ring_total")
    return columns | {"prediction": np.full((len(cells), fits), mean)}


def compute_sample_sums(columns: Columns, sample: RowSample | None) -> np.ndarray:
    """The training rows and their summed labels that each cell gives to a sample, a row per fit."""
    if sample is None:
        return (columns["rows"] + 1j * columns["total"])[None]
    rings, keys = columns["ring"], columns["key"]
    ring_starts = np.arange(len(keys)) * (rings.size // len(keys))
    start, end = (rings.take(ring_starts + at) for at in sample.stretch(keys))
    return end - start


class _Residuals:
    """The sums that one tree is grown on, a row per fit, and the node that each has reached."""

    def __init__(self, sums: np.ndarray, bins: np.ndarray, widths: np.ndarray):
        self._sums = sums.ravel()
        self._bins = bins
        self._width = widths.sum()
        self._slots = bins + (widths.cumsum() - widths)[:, None]
        self._nodes = np.arange(len(sums))[:, None].repeat(bins.shape[1], axis=1)
        self._depth = 0

    def nodes(self, tree: Tree) -> np.ndarray:
        self._nodes = tree.descend(self._nodes, self._bins, tree.depth - self._depth)
        self._depth = tree.depth
        return self._nodes

    def histogram(self, tree: Tree, first_open: int) -> np.ndarray:
        # Finished leaves all add to one spare row in front, which is cut off.
        row_starts = (
            np.maximum(np.arange(len(tree.left)) + 1 - first_open, 0) * self._width
        )
        histogram = np.zeros(row_starts[-1] + self._width, complex)
        own_starts = row_starts.take(self.nodes(tree))
        for slots in self._slots:
            np.add.at(histogram, (own_starts + slots).ravel(), self._sums)
        return histogram.reshape(-1, self._width)[1:]


class TaskCells:
    """Some cells with their running predictions, a row for each fit."""

    def __init__(self, columns: Columns, merge: bool = False):
        self.predictions = columns["prediction"].T.copy()
        self._columns, self._merge = columns, merge
        self._draw, self._residuals = None, None
        self._sample = None
        self._drawn = None
        self._groupings = {}

    @classmethod
    def of_summary(cls, cells: pa.Table, fits: int) -> "TaskCells":
        """Take on all cells of a summary, for all of its trees."""
        # Any fixed order makes runs add up, and so break ties, alike. A mixed one is also faster.
        cells = cells.sort_by("hash")
        mean = cells["total"].to_numpy().sum() / cells["rows"].to_numpy().sum()
        few_features = len(cells["bins"][0]) <= FEW_FEATURES
        return cls(cell_columns(cells, fits, mean), merge=few_features)

    def begin(self, draw: TreeSample) -> None:
        """Work out the residuals that the next tree is grown on."""
        self.predictions = self.predictions[: draw.fits]
        self._draw, self._residuals = draw, self._residuals_of(draw)

    def histogram(self, frontier: Frontier) -> np.ndarray:
        """Rows and residuals per open node and bin."""
        return self._residuals.histogram(*frontier)

    def add(self, tree: Tree) -> None:
        """Add the finished tree to the predictions."""
        steps = tree.value.take(self._residuals.nodes(tree))
        if self._merge:
            steps = steps.take(self._grouping(self._draw.features)[1], axis=1)
        self.predictions += steps

    def held_out_rmse(self) -> np.ndarray:
        """Each fit's root mean squared error on the held-out rows."""
        rows, total, squares = (self._columns[name] for name in HELD_OUT_SUMS)
        errors = squared_error(self.predictions, rows, total, squares).sum(axis=1)
        return np.sqrt(np.abs(errors) / rows.sum())

    def _residuals_of(self, draw: TreeSample) -> _Residuals:
        predictions = self.predictions[: draw.fits]
        drawn = self._sums_of(draw.sample)[: draw.fits]
        sums = np.broadcast_to(drawn, predictions.shape).copy()
        sums.imag -= sums.real * predictions
        bins, group_of = self._grouping(draw.features)
        if not self._merge:
            return _Residuals(sums, bins, draw.widths)
        merged = np.zeros((draw.fits, bins.shape[1]), complex)
        places = np.arange(draw.fits)[:, None] * bins.shape[1] + group_of
        np.add.at(merged.ravel(), places.ravel(), sums.ravel())
        return _Residuals(merged, bins, draw.widths)

    def _sums_of(self, sample: RowSample | None) -> np.ndarray:
        if self._drawn is None or sample is not self._sample:
            self._sample, self._drawn = sample, compute_sample_sums(
                self._columns, sample
            )
        return self._drawn

    def _grouping(
        self, features: tuple[int, ...]
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """The bins of the groups that these features cannot split, and each cell's group."""
        if features in self._groupings:
            return self._groupings[features]
        bins = np.array([self._columns[f"bin_{no}"] for no in features])
        if not self._merge:
            return bins, None
        _, first, group_of = np.unique(
            bins, axis=1, return_index=True, return_inverse=True
        )
        in_cell_order = (
            bins.take(np.sort(first), axis=1),
            first.argsort().argsort()[group_of],
        )
        return self._groupings.setdefault(features, in_cell_order)
