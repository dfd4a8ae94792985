"""Training and batched cross-validation of boosted trees on a few low-cardinality features.

Spark aggregates the rows into a summary table with one cell per combination of bins. Like the
linear models' cross products, its size is bounded regardless of row count, so each model trains in
a single task. Tables with too many features or bins for such a summary are rejected; use
``early_stopping`` for those, which keeps its cells distributed.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.models.boosting.binning import Binning, build_cell_table
from salescast.models.boosting.cells import (
    HELD_OUT_SUMS,
    KEY_RANGE,
    TRAINING_SUMS,
    TreeSample,
    RowSample,
    TaskCells,
)
from salescast.models.boosting.grid import GridCells
from salescast.models.boosting.model import BoostedTrees
from salescast.models.boosting.settings import Boosting
from salescast.models.boosting.trees import TREE_COLUMNS, TreeGrower, Tree
from salescast.models.examples import LOT, aggregate_examples
from salescast.sources.schemas import to_ddl
from salescast.sources.workspace import arrow_schema, materialize

# Maximum summary size. The four encoded features yield at most 255 city bins x 7 shop types per
# category, so up to 560 categories fit regardless of the number of shops, items and rows.
MAX_SUMMARY_CELLS = 1_000_000

_Cells = TaskCells | GridCells


def fit_boosted(
    examples: DataFrame, features: Sequence[str], settings: Boosting
) -> BoostedTrees:
    """Train ``settings.trees`` trees on all examples, without early stopping."""
    dataset = TrainingSet(examples, features, settings, held_out=F.lit(False))
    _check_summary_size(dataset.cell_count, features)
    job = _BoostingJob(
        0, 1, partial(_iter_tree_records, settings, dataset.binning.widths)
    )
    records = _run(
        dataset.cells.withColumn("part", F.lit(0)), [job], to_ddl(TREE_COLUMNS)
    )
    return dataset.model([Tree.from_record(record) for record in records])


def held_out_errors(
    examples: DataFrame,
    features: Sequence[str],
    num_folds: int,
    batches: Sequence[Sequence[Boosting]],
    every: int,
) -> dict[tuple[int, int, int], float]:
    """Return mean RMSE across folds by (batch, model, tree count), at intervals of ``every`` trees.

    Models in a batch are trained together. They must be sorted by ``trees`` in descending order
    and may otherwise differ only in ``learning_rate``, ``min_leaf_rows`` and ``row_fraction``.
    """
    sample_rows = any(cfg.row_fraction < 1 for batch in batches for cfg in batch)
    binning = Binning.fit(examples, features, batches[0][0].max_bins)
    agg_df = aggregate_examples(
        binning.with_bins(examples), ["_bins", "fold", *([LOT] if sample_rows else [])]
    )
    folds_df = agg_df.withColumn("part", F.explode(F.lit(list(range(num_folds)))))
    cells = materialize(
        build_cell_table(
            folds_df, F.col("fold") == F.col("part"), sample_rows, by=["part"]
        )
    )
    _check_summary_size(cells.count() // num_folds, features)
    jobs = [
        _BoostingJob(
            fold,
            len(fits),
            partial(_iter_held_out_errors, fits, binning.widths, every, batch),
        )
        for batch, fits in enumerate(batches)
        for fold in range(num_folds)
    ]
    errors = {}
    for record in _run(cells, jobs, "batch int, fit int, trees int, rmse double"):
        key = record["batch"], record["fit"], record["trees"]
        errors[key] = errors.get(key, 0.0) + record["rmse"] / num_folds
    return errors


def _check_summary_size(cells: int, features: Sequence[str]) -> None:
    if cells > MAX_SUMMARY_CELLS:
        raise ValueError(
            f"The bins of {', '.join(features)} form {cells} cells, but a summary holds at most "
            f"{MAX_SUMMARY_CELLS}. Lower max_bins, or use fit_early_stopped, which takes any table."
        )


class TrainingSet:
    """The binning, cell table and global aggregates used to train one model."""

    def __init__(
        self,
        examples: DataFrame,
        features: Sequence[str],
        settings: Boosting,
        held_out: Column,
    ):
        self.binning = Binning.fit(
            examples.where(~held_out), features, settings.max_bins
        )
        sample_rows = settings.row_fraction < 1
        sum_cols = TRAINING_SUMS + HELD_OUT_SUMS
        self.cells = materialize(
            build_cell_table(self.binning.with_bins(examples), held_out, sample_rows)
        )
        row_hash = F.xxhash64("hash", *(F.col(name).cast("float") for name in sum_cols))
        self.cell_count, self.checksum, self.training_sums, self.held_out_sums = (
            self.cells.agg(
                F.count("*"),
                F.bit_xor(row_hash),
                *(
                    F.array(*map(F.sum, cols))
                    for cols in (TRAINING_SUMS, HELD_OUT_SUMS)
                ),
            ).first()
        )
        row_count, label_sum, _ = self.training_sums
        if not row_count:
            raise ValueError("Boosting needs training rows with a label")
        self.mean = label_sum / row_count

    def model(self, trees: Sequence[Tree]) -> BoostedTrees:
        """Build a model from the fitted trees."""
        return BoostedTrees(
            self.binning.features, self.binning.edges, self.mean, tuple(trees)
        )


class _BoostingJob(NamedTuple):
    """A batch of models to train together on one ``part`` of a cell table."""

    part: int
    fits: int
    work: Callable[[_Cells], Iterator[dict]]


def _run(cells: DataFrame, jobs: Sequence[_BoostingJob], schema: str) -> list[dict]:
    """Run each job as one Spark task and collect the output records in job order."""
    record_schema = arrow_schema(schema)

    def run_job(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        job = jobs[table["job"][0].as_py()]
        job_cells = GridCells.of_summary(table, job.fits) or TaskCells.of_summary(
            table, job.fits
        )
        records = list(job.work(job_cells))
        yield pa.RecordBatch.from_pylist(records, record_schema)

    parts = range(max(job.part for job in jobs) + 1)
    job_ids_by_part = [
        [i for i, job in enumerate(jobs) if job.part == part] for part in parts
    ]
    replicated_df = cells.withColumn(
        "job", F.explode(F.get(F.lit(job_ids_by_part), "part"))
    )
    results_df = replicated_df.repartitionById(len(jobs), "job").mapInArrow(
        run_job, schema
    )
    return results_df.toArrow().to_pandas().to_dict("records")


def iter_tree_samples(
    fits: Sequence[Boosting], widths: Sequence[int]
) -> Iterator[TreeSample]:
    """Yield the feature subset and row sample for each boosting round."""
    shared_cfg, row_sample = fits[0], None
    sample_rows = any(cfg.row_fraction < 1 for cfg in fits)
    feature_rng, row_rng = np.random.default_rng(shared_cfg.seed).spawn(2)
    for tree_idx in range(shared_cfg.trees):
        fits = [cfg for cfg in fits if cfg.trees > tree_idx]
        if sample_rows and tree_idx % shared_cfg.resample_every == 0:
            hash_coeffs = row_rng.integers(1, KEY_RANGE, size=2).tolist()
            row_sample = RowSample(*hash_coeffs, [cfg.row_fraction for cfg in fits])
        shuffled = feature_rng.permutation(len(widths))
        features = np.sort(shuffled[: shared_cfg.features_per_tree(len(widths))])
        yield TreeSample(
            len(fits), tuple(features), np.take(widths, features), row_sample
        )


def _boost(
    cells: _Cells, fits: Sequence[Boosting], widths: Sequence[int]
) -> Iterator[Tree]:
    """Run the boosting loop, yielding each tree after adding it to the cells' predictions."""
    for sample in iter_tree_samples(fits, widths):
        cells.begin(sample)
        grower = TreeGrower(sample.widths, fits[: sample.fits])
        while grower.frontier:
            grower.split(grower.best_splits(cells.histogram(grower.frontier)))
        cells.add(tree := grower.finish())
        yield tree.on_features(sample.features)


def _iter_tree_records(
    settings: Boosting, widths: Sequence[int], cells: _Cells
) -> Iterator[dict]:
    return (tree._asdict() for tree in _boost(cells, [settings], widths))


def _iter_held_out_errors(
    fits: Sequence[Boosting],
    widths: Sequence[int],
    every: int,
    batch: int,
    cells: _Cells,
) -> Iterator[dict]:
    for num_trees, _ in enumerate(_boost(cells, fits, widths), start=1):
        if num_trees % every == 0:
            for model_idx, rmse in enumerate(cells.held_out_rmse()):
                yield {
                    "batch": batch,
                    "fit": model_idx,
                    "trees": num_trees,
                    "rmse": rmse,
                }
