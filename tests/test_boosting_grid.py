"""Compare dense-grid boosting with per-cell boosting on the same summary table."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from salescast.models.boosting import training
from salescast.models.boosting.cells import TaskCells
from salescast.models.boosting.grid import GridCells
from salescast.models.boosting.settings import Boosting


def summary(bins):
    rng = np.random.default_rng(0)
    columns = {"bins": bins.tolist(), "hash": range(len(bins))}
    for prefix in ("", "held_"):
        row_counts = rng.integers(0, 30, len(bins)).astype(float)
        mean = (
            np.sin(bins[:, 0]) * bins[:, 3] / 9
            + bins[:, 1]
            + rng.normal(size=len(bins))
        )
        sums = {
            "rows": row_counts,
            "total": row_counts * mean,
            "squares": row_counts * (mean**2 + 1),
        }
        columns |= {prefix + name: values for name, values in sums.items()}
    return pa.table(columns)


@pytest.mark.parametrize("fraction", [0.25, 0.5, 0.75, 1.0])
def test_grid_rmse_matches_per_cell_rmse(fraction):
    city, mall, subtype = np.nonzero(np.random.default_rng(1).random((20, 3, 60)) < 0.8)
    cells = summary(np.column_stack([city, mall, subtype % 7, subtype]))
    bin_counts = [20, 3, 7, 60]
    shared_params = {
        "max_depth": 4,
        "max_leaves": 11,
        "l1": 1.0,
        "l2": 1.0,
        "feature_fraction": fraction,
    }
    fit_settings = [
        Boosting(
            trees=num_trees, learning_rate=rate, min_leaf_rows=min_rows, **shared_params
        )
        for num_trees, rate, min_rows in [
            (20, 0.1, 200),
            (15, 0.9, 200),
            (5, 0.5, 9000),
        ]
    ]
    actual, expected = (
        [
            record["rmse"]
            for record in training._iter_held_out_errors(
                fit_settings, bin_counts, 5, 0, cells_cls.of_summary(cells, 3)
            )
        ]
        for cells_cls in (GridCells, TaskCells)
    )
    assert len(actual) == 8 and actual == pytest.approx(expected, rel=1e-9)


def test_sparse_summary_is_not_converted_to_grid():
    bins = np.unique(np.random.default_rng(0).integers(0, 200, (3000, 4)), axis=0)
    assert GridCells.of_summary(summary(bins), 1) is None


def test_memory_grows_by_one_grid_per_fit():
    city, mall, subtype = np.nonzero(np.ones((50, 4, 60)))
    cells = summary(np.column_stack([city, mall, subtype % 7, subtype]))

    def measure_retained_bytes(num_fits):
        tracemalloc.start()
        try:
            grid = GridCells.of_summary(cells, num_fits)
            return grid and tracemalloc.get_traced_memory()[0]
        finally:
            tracemalloc.stop()

    measure_retained_bytes(1)
    assert (
        measure_retained_bytes(21) - measure_retained_bytes(1)
    ) / 20 == pytest.approx(8 * len(cells), rel=0.1)
