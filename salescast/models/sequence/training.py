"""Distributed network training using parameter averaging (Zinkevich et al., 2010).

Rows are hash-partitioned into shards of a fixed target size. In each round, a subset of the shards
runs Adam (Kingma and Ba, 2015) from the same initial state, each with its own RNG stream, and Spark
averages the resulting weights and optimiser states. An epoch runs as many rounds as needed to cover
every shard, so more data means more updates. Results do not depend on the number of cores.

A single batch is too small to use NumPy efficiently, so each task vectorises across several shards.
"""

from __future__ import annotations

import hashlib
import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.functions.values import column
from salescast.models.examples import (
    SUMS,
    TOTAL,
    as_examples,
    aggregate_examples,
    training_error,
)
from salescast.models.sequence.network import (
    ForwardBackward,
    SequenceModel,
    aligned_zeros,
    initial_weights,
    warm_up_blas,
)
from salescast.session import run_concurrently
from salescast.sources.schemas import to_ddl
from salescast.sources.tables import AppendTable
from salescast.sources.workspace import Scratch, materialize, create_local_df

log = logging.getLogger(__name__)

_EPOCHS = {
    "epoch": "bigint",
    "rows_seen": "bigint",
    "train_mse": "double",
    "label_variance": "double",
    "weight_count": "bigint",
    "state": "array<double>",
}

_MOMENTUM_DECAY = 0.9
_SCALE_DECAY = 0.999
_EPSILON = 1e-7

# Shards per vectorised step, enough to amortise NumPy call overhead. Affects only rounding.
_SHARDS_IN_STEP = 31


@dataclass(frozen=True)
class SequenceTrainingConfig:
    """Hyperparameters for the network and its training schedule.

    Shards with many more than 512 batches diverge too much for parameter averaging.
    """

    units: int = 16
    dropout: float = 0.2
    epochs: int = 10
    batch_rows: int = 32
    shard_rows: int = 16_384
    shards_per_round: int = 1024
    learning_rate: float = 0.005
    seed: int = 0


TRAINING = SequenceTrainingConfig()


def fit_sequence(
    rows: DataFrame,
    features: Sequence[str],
    label_col: str,
    state_dir: str,
    settings: SequenceTrainingConfig = TRAINING,
) -> tuple[SequenceModel, DataFrame]:
    """Train the network and return the model and its training error per epoch, from epoch 0.

    A checkpoint is written to ``state_dir`` after every epoch. A later call with the same data and
    settings resumes from the latest checkpoint; different data or settings start a new run.
    """
    examples = as_examples(rows, label_col)
    checkpoints = _CheckpointStore(examples, tuple(features), state_dir, settings)
    progress = checkpoints.latest()
    num_shards = math.ceil(checkpoints.rows / settings.shard_rows)
    if progress.epoch < settings.epochs:
        shards = _build_shards(examples, features, num_shards, settings)
    while progress.epoch < settings.epochs:
        train = partial(_next_epoch, progress, shards, num_shards, settings)
        _, progress = run_concurrently(
            rows.sparkSession, partial(checkpoints.save, progress), train
        )
    checkpoints.save(progress)
    return checkpoints.model(progress), checkpoints.curve()


class _TrainingState(NamedTuple):
    """Training progress. ``state`` holds the weights, Adam's two moments and its step count."""

    epoch: int
    rows_seen: int
    state: np.ndarray


class _CheckpointStore:
    """Per-epoch checkpoints for one training run, keyed by a checksum of its data and settings."""

    def __init__(
        self,
        examples: DataFrame,
        features: tuple[str, ...],
        state_dir: str,
        settings: SequenceTrainingConfig,
    ):
        self._features = features
        self._settings = settings
        self._pooled = materialize(aggregate_examples(examples, features))
        row_hash = F.xxhash64(
            *map(column, features), *(F.col(name).cast("float") for name in SUMS)
        )
        stats = self._pooled.agg(*map(F.sum, SUMS), F.bit_xor(row_hash)).first()
        self.rows, label_sum, label_sum_squares, checksum = stats
        if not self.rows:
            raise ValueError("The network needs training rows with a label")
        self._variance = max(
            label_sum_squares / self.rows - (label_sum / self.rows) ** 2, 0.0
        )
        run_id = hashlib.sha256(
            repr((checksum, replace(settings, epochs=0))).encode()
        ).hexdigest()
        self._epochs = AppendTable(
            examples.sparkSession, f"{state_dir}/run-{run_id[:16]}", _EPOCHS
        )

    def latest(self) -> _TrainingState:
        versions = [
            epoch for epoch in self._epochs.versions() if epoch <= self._settings.epochs
        ]
        if versions:
            record = self._epochs.read_versions(versions[-1:]).first()
            return _TrainingState(
                record.epoch, record.rows_seen, np.array(record.state)
            )
        weights = initial_weights(
            self._settings.units, np.random.default_rng(self._settings.seed)
        )
        return _TrainingState(
            0, 0, np.concatenate([weights, np.zeros(2 * len(weights) + 1)])
        )

    def save(self, progress: _TrainingState) -> None:
        epoch, rows_seen, state = progress
        if epoch in self._epochs.versions():
            return
        model = self.model(progress)
        mse = training_error(model, self._pooled)[1] ** 2
        record = (epoch, rows_seen, mse, self._variance, len(model.weights), state)
        self._epochs.append(
            create_local_df(self._epochs.spark, [record], to_ddl(_EPOCHS)),
            version=epoch,
        )
        log.info(
            "Epoch %d: training MSE %.5f, label variance %.5f",
            epoch,
            mse,
            self._variance,
        )

    def model(self, progress: _TrainingState) -> SequenceModel:
        weights = progress.state[: len(progress.state) // 3]
        return SequenceModel(self._features, self._settings.units, weights)

    def curve(self) -> DataFrame:
        epochs = self._epochs.read().filter(F.col("epoch") <= self._settings.epochs)
        return epochs.drop("state").orderBy("epoch")


def _count_rounds(count: int, settings: SequenceTrainingConfig) -> int:
    return math.ceil(count / settings.shards_per_round)


def _build_shards(
    examples: DataFrame,
    features: Sequence[str],
    count: int,
    settings: SequenceTrainingConfig,
) -> DataFrame:
    """Serialise each shard into a single row so that it never spans file splits."""
    row_hash = F.xxhash64(*map(column, examples.columns), F.lit(settings.seed))
    # Single precision is sufficient for gradients and halves the work.
    value_cols = {f"value_{i}": name for i, name in enumerate((*features, TOTAL))}
    hashed_df = examples.select(
        row_hash.alias("order"),
        *(
            column(name).cast("float").alias(alias)
            for alias, name in value_cols.items()
        ),
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        sorted_shard = shard.sort_by(
            [(name, "ascending") for name in ("order", *value_cols)]
        )
        matrix = np.column_stack([sorted_shard[name].to_numpy() for name in value_cols])
        return pa.table(
            {"shard": [key[0]], "rows": [len(shard)], "values": [matrix.tobytes()]}
        )

    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    num_rounds = _count_rounds(count, settings)
    round_id = F.expr(f"((shard + 1) * {num_rounds} - 1) div {count}")
    # Partitioning by round lets Spark scan only that round's files, one per core.
    file_id = (round_id * num_cores + F.col("shard") % num_cores).cast("int")
    sharded_df = hashed_df.withColumn(
        "shard", F.pmod("order", F.lit(count))
    ).withColumn("file", file_id)
    shards = (
        sharded_df.repartitionById(num_rounds * num_cores, "file")
        .groupBy("shard", "file")
        .applyInArrow(pack_shard, "shard bigint, rows bigint, values binary")
        .withColumn("round", round_id)
    )
    return Scratch(examples.sparkSession).hold(shards, partition_by="round")


def _next_epoch(
    progress: _TrainingState,
    shards: DataFrame,
    count: int,
    settings: SequenceTrainingConfig,
) -> _TrainingState:
    progress = progress._replace(epoch=progress.epoch + 1)
    for round_id in range(_count_rounds(count, settings)):
        progress = _train_round(
            progress, shards.filter(F.col("round") == round_id), settings
        )
    return progress


class _Shard(NamedTuple):
    """Rows shuffled for one epoch, with the label in the last column, and their dropout masks."""

    rows: np.ndarray
    kept: np.ndarray

    @classmethod
    def shuffled(
        cls, record: dict, epoch: int, settings: SequenceTrainingConfig
    ) -> _Shard:
        rng = np.random.default_rng([settings.seed, epoch, record["shard"]])
        rows = np.frombuffer(record["values"], np.float32).reshape(record["rows"], -1)
        rows = rows.take(rng.permutation(len(rows)), axis=0)
        return cls(
            rows,
            rng.random((len(rows), settings.units), np.float32) >= settings.dropout,
        )


def _train_round(
    progress: _TrainingState, shards: DataFrame, settings: SequenceTrainingConfig
) -> _TrainingState:
    epoch, rows_seen, state = progress

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (row for batch in batches for row in batch.to_pylist())
        shard_iter = (_Shard.shuffled(row, epoch, settings) for row in records)
        while shard_group := sorted(
            islice(shard_iter, _SHARDS_IN_STEP), key=lambda shard: -len(shard.rows)
        ):
            sizes = np.array([len(shard.rows) for shard in shard_group])
            weighted_delta = (
                (_run_adam(state, shard_group, settings) - state) * sizes[:, None]
            ).sum(axis=0)
            columns = [
                np.arange(len(state)),
                weighted_delta,
                np.full(len(state), sizes.sum()),
            ]
            yield pa.record_batch(columns, names=["position", "change", "rows"])

    deltas = shards.mapInArrow(
        train_partition, "position bigint, change double, rows bigint"
    )
    sums = (
        deltas.groupBy("position").sum("change", "rows").toArrow().sort_by("position")
    )
    _, total_delta, row_counts = map(np.asarray, sums.columns)
    return _TrainingState(
        epoch, rows_seen + int(row_counts[0]), state + total_delta / row_counts
    )


def _run_adam(
    state: np.ndarray, shards: Sequence[_Shard], settings: SequenceTrainingConfig
) -> np.ndarray:
    """Return each shard's state after an independent Adam run. Shards must be sorted largest first."""
    shard_sizes = np.array([len(shard.rows) for shard in shards])
    batch_size = settings.batch_rows
    state_vectors = [
        aligned_zeros((len(shards), len(state) // 3), float) for _ in range(3)
    ]
    for vector, initial_values in zip(state_vectors, state[:-1].reshape(3, -1)):
        vector[:] = initial_values
    warm_up_blas(shards[0].rows.dtype)

    def train_batches(shard_slice: slice, start: int, end: int) -> None:
        """Train the selected shards on a range of full batches or on one partial batch."""
        rows = np.array([shard.rows[start:end] for shard in shards[shard_slice]])
        keep_mask = np.array([shard.kept[start:end] for shard in shards[shard_slice]])
        adam = _Adam(
            [vector[shard_slice] for vector in state_vectors],
            rows[:, :batch_size],
            settings,
        )
        for offset in range(0, end - start, batch_size):
            step = state[-1] + (start + offset) // batch_size + 1
            adam.update(
                step,
                rows[:, offset : offset + batch_size],
                keep_mask[:, offset : offset + batch_size],
            )

    full_batch_rows = shard_sizes - shard_sizes % batch_size
    for start, end in pairwise(sorted({0, *full_batch_rows.tolist()})):
        train_batches(slice(np.count_nonzero(shard_sizes >= end)), start, end)
    for i in np.flatnonzero(shard_sizes % batch_size):
        train_batches(slice(i, i + 1), full_batch_rows[i], shard_sizes[i])
    return np.column_stack(
        [*state_vectors, state[-1] + np.ceil(shard_sizes / batch_size)]
    )


class _Adam:
    """In-place Adam optimiser for stacked networks, each with its own batches shaped as in ``rows``."""

    def __init__(
        self,
        state_vectors: Sequence[np.ndarray],
        rows: np.ndarray,
        settings: SequenceTrainingConfig,
    ):
        self._vectors = state_vectors
        self._settings = settings
        self._passes = ForwardBackward(settings.units, rows[..., :-1].shape, rows.dtype)
        self._spare = [aligned_zeros(state_vectors[0].shape, float) for _ in range(2)]

    def update(self, count: float, rows: np.ndarray, kept: np.ndarray) -> None:
        """Apply one Adam update. ``count`` is the step number used for bias correction."""
        (weights, first_moment, second_moment), (grad, delta) = (
            self._vectors,
            self._spare,
        )
        settings = self._settings
        mask = kept.reshape(len(rows), settings.units, -1).astype(rows.dtype)
        mask *= 1 / rows.dtype.type(1 - settings.dropout)
        cast_weights = weights.astype(rows.dtype)
        grad[:] = self._passes.gradient(
            cast_weights, rows[..., :-1], rows[..., -1], mask
        )

        np.subtract(grad, first_moment, out=delta)
        delta *= 1 - _MOMENTUM_DECAY
        first_moment += delta
        grad *= grad
        grad -= second_moment
        grad *= 1 - _SCALE_DECAY
        second_moment += grad

        bias_correction = math.sqrt(1 - _SCALE_DECAY**count) / (
            1 - _MOMENTUM_DECAY**count
        )
        np.multiply(first_moment, settings.learning_rate * bias_correction, out=delta)
        delta /= np.add(np.sqrt(second_moment, out=grad), _EPSILON, out=grad)
        weights -= delta
