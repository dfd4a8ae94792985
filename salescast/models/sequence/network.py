"""One LSTM layer (Hochreiter and Schmidhuber, 1997; Gers et al., 2000) and one linear output.

All weights are stored in one flat vector: first a matrix mapping [input, hidden state, 1] to the
input, forget and output gates and the candidate state, then the output layer with its bias last.

For training, multiple networks are stacked along a leading axis, each with its own batch.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescast.operators.encoding import as_sequence

_CACHE_LINE = 64

# Score rows in batches small enough for the gate activations to fit in the CPU cache.
_SCORING_BATCH_ROWS = 256


def initial_weights(units: int, rng: np.random.Generator) -> np.ndarray:
    """Return Glorot input/output weights, orthogonal recurrent weights and a forget bias of 1."""

    def glorot_uniform(size: int) -> np.ndarray:
        return rng.uniform(-1, 1, size) * np.sqrt(6 / (size + 1))

    recurrent = np.linalg.qr(rng.standard_normal((4 * units, units))).Q.T
    bias = np.repeat([0.0, 1.0, 0.0, 0.0], units)
    return np.concatenate(
        [
            glorot_uniform(4 * units),
            recurrent.ravel(),
            bias,
            glorot_uniform(units),
            [0.0],
        ]
    )


def _unpack_weights(weights: np.ndarray, units: int) -> tuple[np.ndarray, np.ndarray]:
    cell_weights = weights[..., : -units - 1].reshape(
        *weights.shape[:-1], units + 2, 4 * units
    )
    return cell_weights, weights[..., -units - 1 :]


def aligned_zeros(shape: tuple[int, ...], kind: np.dtype) -> np.ndarray:
    """Allocate a cache-line-aligned zero array so that SIMD accesses do not span two lines."""
    nbytes = math.prod(shape) * np.dtype(kind).itemsize
    buffer = np.zeros(nbytes + _CACHE_LINE, np.uint8)
    return (
        buffer[-buffer.ctypes.data % _CACHE_LINE :][:nbytes].view(kind).reshape(shape)
    )


def warm_up_blas(kind: np.dtype) -> None:
    """Run one matmul larger than the per-batch ones so that those run at full speed.

    BLAS prefetches past the end of its operands. If that part of its buffer has never been touched,
    each prefetch is a failed page lookup, which can more than double the time of a small matmul.
    """
    np.matmul(*np.ones((2, 128, 128), kind))


class ForwardBackward:
    """Forward and backward passes for stacked networks, reusing buffers across fixed-shape batches.

    ``shape`` is (number of networks, batch size, sequence length). Buffers are laid out as (unit,
    network, row), so each gate is one contiguous array across all networks.
    """

    def __init__(self, units: int, shape: tuple[int, int, int], kind: np.dtype):
        num_networks, batch_size, seq_len = shape

        def allocate(*dims: int) -> np.ndarray:
            return aligned_zeros((*dims, num_networks, batch_size), kind)

        self._units = units
        self._inputs = allocate(seq_len + 1, units + 2)
        self._inputs[:, -1] = 1
        # sigmoid(x) = (1 + tanh(x / 2)) / 2, so one tanh call covers the gates and the candidate.
        self._halves = np.tile(
            np.repeat([0.5, 0.5, 0.5, 1], units), (units + 2, 1)
        ).astype(kind)
        self._halved, self._d_cell, self._d_step = (
            aligned_zeros((num_networks, units + 2, 4 * units), kind) for _ in range(3)
        )
        cells = allocate(seq_len + 1, units)
        activations = allocate(seq_len, 4, units)
        self._steps = [
            (
                _by_network(self._inputs[t]),
                _Gates.of(gates),
                cells[t],
                cells[t + 1],
                cell_tanh,
            )
            for t, (gates, cell_tanh) in enumerate(
                zip(activations, allocate(seq_len, units))
            )
        ]
        self._d_raw = _Gates.of(allocate(4, units))
        self._spare = allocate(units)
        self._d_hidden, self._d_memory = allocate(2, units)

    def forward(self, cell_weights: np.ndarray, sequences: np.ndarray) -> np.ndarray:
        """Return each network's final hidden state, with one column per input row."""
        scaled_weights = np.multiply(cell_weights, self._halves, out=self._halved).mT
        self._inputs[:-1, 0] = sequences.transpose(2, 0, 1)
        for t, (inputs, gate_views, prev_cell, cell, cell_tanh) in enumerate(
            self._steps
        ):
            (
                by_network,
                activations,
                gates,
                in_gate,
                forget_gate,
                out_gate,
                candidate,
            ) = gate_views
            np.matmul(scaled_weights, inputs, out=by_network)
            np.tanh(activations, out=activations)
            gates *= 0.5
            gates += 0.5
            np.multiply(in_gate, candidate, out=cell)
            if t:
                cell += np.multiply(forget_gate, prev_cell, out=cell_tanh)
            np.tanh(cell, out=cell_tanh)
            np.multiply(out_gate, cell_tanh, out=self._inputs[t + 1, 1:-1])
        return _by_network(self._inputs[-1, 1:-1])

    def gradient(
        self,
        weights: np.ndarray,
        sequences: np.ndarray,
        labels: np.ndarray,
        dropout: np.ndarray,
    ) -> np.ndarray:
        """Return the MSE gradient of each network on its own batch."""
        cell_weights, out_weights = _unpack_weights(weights, self._units)
        masked_hidden = np.multiply(
            self.forward(cell_weights, sequences), dropout, order="C"
        )
        predictions = (
            out_weights[:, None, :-1] @ masked_hidden + out_weights[:, None, -1:]
        )
        d_prediction = 2 * (predictions - labels[:, None, :]) / labels.shape[-1]
        _by_network(self._d_hidden)[:] = (
            out_weights[:, :-1, None] * d_prediction * dropout
        )
        grads = (
            self._backward(cell_weights),
            masked_hidden @ d_prediction.mT,
            d_prediction.sum(axis=-1),
        )
        return np.concatenate(
            [grad.reshape(len(labels), -1) for grad in grads], axis=-1
        )

    def _backward(self, cell_weights: np.ndarray) -> np.ndarray:
        """Return the gradient of the cell weights. Overwrites the cached forward activations."""
        d_hidden = self._d_hidden
        d_cell_state = self._d_memory
        d_preact = self._d_raw
        scratch = self._spare
        recurrent = cell_weights[:, 1:-1]
        d_prev_hidden = _by_network(d_hidden)
        d_cell_state.fill(0)
        self._d_cell.fill(0)
        for t, (inputs, gate_views, prev_cell, _, cell_tanh) in reversed(
            list(enumerate(self._steps))
        ):
            _, _, gates, in_gate, forget_gate, out_gate, candidate = gate_views
            np.multiply(d_hidden, cell_tanh, out=d_preact.expose)
            d_hidden *= out_gate
            d_hidden *= _tanh_derivative(cell_tanh)
            d_cell_state += d_hidden
            np.multiply(d_cell_state, candidate, out=d_preact.admit)
            np.multiply(d_cell_state, prev_cell, out=d_preact.retain)
            np.multiply(d_cell_state, in_gate, out=scratch)
            np.multiply(scratch, _tanh_derivative(candidate), out=d_preact.candidate)
            d_cell_state *= forget_gate
            np.multiply(d_preact.gates, gates, out=d_preact.gates)
            np.multiply(
                d_preact.gates, np.subtract(1, gates, out=gates), out=d_preact.gates
            )
            self._d_cell += np.matmul(inputs, d_preact.by_network.mT, out=self._d_step)
            if t:
                np.matmul(recurrent, d_preact.by_network, out=d_prev_hidden)
        return self._d_cell


class _Gates(NamedTuple):
    """Views into the array holding one time step's three gates and candidate state.

    ``admit``, ``retain`` and ``expose`` are the input, forget and output gates, respectively.
    """

    by_network: np.ndarray
    whole: np.ndarray
    gates: np.ndarray
    admit: np.ndarray
    retain: np.ndarray
    expose: np.ndarray
    candidate: np.ndarray

    @classmethod
    def of(cls, buffer: np.ndarray) -> "_Gates":
        return cls(_by_network(buffer), buffer, buffer[:3], *buffer)


def _by_network(values: np.ndarray) -> np.ndarray:
    """Return a view with shape (networks, units, rows)."""
    return values.reshape(-1, *values.shape[-2:]).swapaxes(0, 1)


def _tanh_derivative(values: np.ndarray) -> np.ndarray:
    """Compute the derivative of tanh from its outputs, in place."""
    return np.subtract(1, np.multiply(values, values, out=values), out=values)


def predict(weights: np.ndarray, units: int, sequences: np.ndarray) -> np.ndarray:
    """Return a prediction for each row of ``sequences``, which has one column per time step."""
    cell_weights, out_weights = _unpack_weights(weights, units)
    padded = np.pad(sequences, [(0, -len(sequences) % _SCORING_BATCH_ROWS), (0, 0)])
    batches = padded.reshape(-1, 1, _SCORING_BATCH_ROWS, sequences.shape[1])
    lstm = ForwardBackward(units, batches.shape[1:], np.result_type(weights, sequences))
    scores = [
        out_weights[:-1] @ lstm.forward(cell_weights[None], batch)[0]
        for batch in batches
    ]
    return np.ravel(scores)[: len(sequences)] + out_weights[-1]


def gradient(
    weights: np.ndarray,
    units: int,
    sequences: np.ndarray,
    labels: np.ndarray,
    dropout: np.ndarray,
) -> np.ndarray:
    """Return the MSE gradient for one batch. ``dropout`` is a scaling mask per unit and row."""
    lstm = ForwardBackward(
        units, (1, *sequences.shape), np.result_type(weights, sequences)
    )
    return lstm.gradient(weights[None], sequences[None], labels[None], dropout)[0]


@dataclass(frozen=True)
class SequenceModel:
    """A trained LSTM model. Feature values must not be null."""

    features: tuple[str, ...]
    units: int
    weights: np.ndarray

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add a prediction column."""
        weights, units = self.weights, self.units

        @F.arrow_udf("double")
        def score(sequences: pa.Array) -> pa.Array:
            flat_values = sequences.flatten().flatten().to_numpy(zero_copy_only=False)
            return pa.array(
                predict(weights, units, flat_values.reshape(len(sequences), -1))
            )

        return df.withColumn(output_col, score(as_sequence(self.features)))

    def describe(self) -> dict:
        """Return the model as a JSON-serializable dict."""
        return {
            "features": self.features,
            "units": self.units,
            "weights": self.weights.tolist(),
        }

    @classmethod
    def restore(cls, state: dict) -> "SequenceModel":
        """Rebuild the model from the output of ``describe``."""
        return cls(tuple(state["features"]), state["units"], np.array(state["weights"]))
