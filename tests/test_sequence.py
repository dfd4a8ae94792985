"""Tests for the recurrent network and its resumable training."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest

from salescast.models.examples import as_examples
from salescast.models.sequence import network, training
from salescast.models.sequence.training import SequenceTrainingConfig, fit_sequence
from tests.support import to_pandas, settings, to_sorted_tuples

SHORT_TRAINING = SequenceTrainingConfig(epochs=3)


@pytest.fixture(scope="module")
def rows(spark):
    features = spark.range(40_000).selectExpr("id", "id % 7 - 1 AS a", "id % 5 AS b")
    return features.selectExpr("*", "if(a > 2, b, -b) + sin(id) / 4 AS y")


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = network.initial_weights(3, rng) + rng.normal(0, 0.3, 64)
    sequences = rng.normal(size=(9, 4))
    labels = rng.normal(size=9)
    mask = np.array([1.25, 0, 1.25])

    def loss(params):
        with_dropout = params * np.concatenate([np.ones(60), mask, [1]])
        return np.mean((network.predict(with_dropout, 3, sequences) - labels) ** 2)

    expected = [
        (loss(weights + eps) - loss(weights - eps)) / 2e-6 for eps in np.eye(64) * 1e-6
    ]
    actual = network.gradient(weights, 3, sequences, labels, mask[:, None])
    np.testing.assert_allclose(actual, expected, atol=1e-7)


def test_sharded_training_generalizes_to_holdout(rows, tmp_path):
    config = SequenceTrainingConfig(
        epochs=5, batch_rows=4, shard_rows=2048, shards_per_round=9
    )
    train_df = rows.where("id < 36000")
    model, curve = fit_sequence(train_df, ["a", "b"], "y", str(tmp_path), config)
    holdout = to_pandas(model.transform(rows.where("id >= 36000")))
    assert np.mean((holdout.y - holdout.prediction) ** 2) < 0.1 * holdout.y.var()
    assert [row[:2] for row in to_sorted_tuples(curve)] == [
        (i, i * 36_000) for i in range(6)
    ]


def test_weights_are_independent_of_parallelism(spark, rows, tmp_path, monkeypatch):
    config = SequenceTrainingConfig(epochs=1, shard_rows=4000, shards_per_round=5)
    weights = []
    for cores in (1, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        sql_conf = {
            "spark.sql.shuffle.partitions": cores,
            "spark.sql.files.maxPartitionNum": cores,
        }
        with settings(spark, sql_conf):
            folder = str(tmp_path / str(cores))
            model, _ = fit_sequence(
                rows.repartition(cores), ["a", "b"], "y", folder, config
            )
        weights.append(model.weights)
    np.testing.assert_allclose(*weights, atol=1e-6)


def test_interrupted_training_resumes_after_last_completed_epoch(
    rows, tmp_path, monkeypatch
):
    original_next_epoch = training._next_epoch
    started_epochs = []

    def interrupt_once_at_epoch_two(progress, *args):
        started_epochs.append(progress.epoch + 1)
        if started_epochs == [1, 2]:
            raise InterruptedError
        return original_next_epoch(progress, *args)

    baseline, _ = fit_sequence(
        rows, ["a", "b"], "y", str(tmp_path / "unbroken"), SHORT_TRAINING
    )
    monkeypatch.setattr(training, "_next_epoch", interrupt_once_at_epoch_two)
    with pytest.raises(InterruptedError):
        fit_sequence(rows, ["a", "b"], "y", str(tmp_path), SHORT_TRAINING)
    resumed, curve = fit_sequence(rows, ["a", "b"], "y", str(tmp_path), SHORT_TRAINING)

    assert started_epochs == [1, 2, 2, 3]
    assert [row[:2] for row in to_sorted_tuples(curve)] == [
        (i, i * 40_000) for i in range(4)
    ]
    np.testing.assert_allclose(resumed.weights, baseline.weights, atol=1e-6)
    scored = to_pandas(resumed.transform(rows))
    expected_metrics = (
        np.mean((scored.y - scored.prediction) ** 2),
        scored.y.var(ddof=0),
        1169,
    )
    assert to_sorted_tuples(curve)[-1][2:] == pytest.approx(expected_metrics)


def test_checkpoint_is_not_reused_for_different_data(rows, tmp_path):
    for count in (100, 3):
        subset = rows.where(f"id < {count}")
        _, curve = fit_sequence(
            subset, ["a", "b"], "y", str(tmp_path), replace(SHORT_TRAINING, epochs=1)
        )
        assert [row[:2] for row in to_sorted_tuples(curve)] == [(0, 0), (1, count)]


def test_vectorized_adam_matches_per_shard_runs():
    rng = np.random.default_rng(0)
    config = SequenceTrainingConfig()
    state = np.concatenate([network.initial_weights(16, rng), np.zeros(2 * 1169 + 1)])
    shards = [
        training._Shard(
            rng.random((size, 5), np.float32), rng.random((size, 16)) >= 0.2
        )
        for size in (200, 128, 97, 5)
    ]
    vectorized = training._run_adam(state, shards, config)
    per_shard = [training._run_adam(state, [shard], config)[0] for shard in shards]
    np.testing.assert_allclose(vectorized, per_shard, atol=1e-7)
    assert list(vectorized[:, -1]) == [7, 4, 4, 1]


def test_each_round_has_one_partition_per_core(spark, rows):
    cores = spark.sparkContext.defaultParallelism
    config = SequenceTrainingConfig(shards_per_round=2 * cores)
    shards = training._build_shards(
        as_examples(rows, "y"), ["a", "b"], 8 * cores, config
    )
    assert sum(size for (size,) in shards.select("rows").collect()) == 40_000
    for i in range(4):
        actual = (
            shards.where(f"round = {i}")
            .selectExpr("shard", "spark_partition_id()")
            .collect()
        )
        assert sorted(shard - 2 * cores * i for shard, _ in actual) == list(
            range(2 * cores)
        )
        assert len({partition_id for _, partition_id in actual}) == cores


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_gate_buffers_are_reused_without_leaking_state_between_batches():
    rng = np.random.default_rng(0)
    backprop = network.ForwardBackward(16, (9, 32, 4), float)
    weights = np.array([network.initial_weights(16, rng) for _ in range(9)])
    for _ in range(2):
        batch = [rng.normal(size=shape) for shape in [(9, 32, 4), (9, 32), (9, 16, 32)]]
        per_shard = [
            network.gradient(w, 16, *inputs) for w, *inputs in zip(weights, *batch)
        ]
        np.testing.assert_allclose(
            backprop.gradient(weights, *batch), per_shard, atol=1e-12
        )
    gate_buffer_bytes = np.empty((4, 4 * 16, 9, 32)).nbytes
    assert (
        measure_peak_memory(lambda: backprop.gradient(weights, *batch))
        < gate_buffer_bytes / 2
    )


def test_predict_does_not_allocate_gate_buffers_for_all_rows():
    rng = np.random.default_rng(0)
    weights = network.initial_weights(16, rng)
    distinct_inputs = rng.normal(size=(7, 4))
    inputs = np.tile(distinct_inputs, (5000, 1))
    assert (
        measure_peak_memory(lambda: network.predict(weights, 16, inputs))
        < 4 * inputs.nbytes
    )
    expected = np.tile(network.predict(weights, 16, distinct_inputs), 5000)
    np.testing.assert_allclose(
        network.predict(weights, 16, inputs), expected, rtol=1e-12
    )


def test_larger_warmup_matmul_precedes_batch_matmuls(monkeypatch):
    rng = np.random.default_rng(0)
    original_matmul = np.matmul
    operand_sizes = []
    state = np.concatenate([network.initial_weights(16, rng), np.zeros(2 * 1169 + 1)])
    shard = training._Shard(
        rng.random((64, 5), np.float32), rng.random((64, 16)) >= 0.2
    )

    def matmul_spy(left, right, **kwargs):
        operand_sizes.append((left.nbytes, right.nbytes))
        return original_matmul(left, right, **kwargs)

    monkeypatch.setattr(np, "matmul", matmul_spy)
    training._run_adam(state, [shard], SequenceTrainingConfig())
    assert min(operand_sizes[0]) >= 2 * np.max(operand_sizes[1:])


def test_shards_are_evenly_partitioned_in_one_shuffle(spark, rows, monkeypatch):
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        training.Scratch, "hold", lambda scratch, shards, **kwargs: shards
    )
    config = SequenceTrainingConfig(shards_per_round=3 * cores)
    shards = training._build_shards(
        as_examples(rows, "y"), ["a", "b"], 6 * cores, config
    )
    assert shards._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    partition_ids = [
        pid for (pid,) in shards.selectExpr("spark_partition_id()").collect()
    ]
    assert list(np.bincount(partition_ids)) == [3] * (2 * cores)
