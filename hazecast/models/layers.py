"""Forward and backward passes for the layers of the perceptron and the recurrent network.

Calling a layer returns its output and a backward function. That function takes the output gradient
and returns the input gradient, followed by the gradients of the layer's parameters.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

BackwardFn = Callable[[np.ndarray], tuple[np.ndarray, ...]]
OptionalRng = np.random.Generator | None


def _glorot_uniform(rng: np.random.Generator, fan_in: int, fan_out: int) -> np.ndarray:
    return rng.uniform(-1, 1, (fan_in, fan_out)) * np.sqrt(6 / (fan_in + fan_out))


@dataclass(frozen=True)
class Dense:
    inputs: int
    units: int
    relu: bool = True

    def initial(self, rng: np.random.Generator) -> list[np.ndarray]:
        return [_glorot_uniform(rng, self.inputs, self.units), np.zeros(self.units)]

    def __call__(
        self, x: np.ndarray, parameters: Sequence[np.ndarray], rng: OptionalRng
    ) -> tuple[np.ndarray, BackwardFn]:
        weights, bias = parameters
        y = np.maximum(x @ weights + bias, 0) if self.relu else x @ weights + bias

        def backward(dy: np.ndarray) -> tuple[np.ndarray, ...]:
            dy = dy * (y > 0) if self.relu else dy
            return dy @ weights.T, x.T @ dy, dy.sum(axis=0)

        return y, backward


@dataclass(frozen=True)
class Dropout:
    """Inverted dropout with rate ``share``. Active only in training, when ``rng`` is provided."""

    share: float

    def initial(self, rng: np.random.Generator) -> list[np.ndarray]:
        return []

    def __call__(
        self, x: np.ndarray, parameters: Sequence[np.ndarray], rng: OptionalRng
    ) -> tuple[np.ndarray, BackwardFn]:
        mask = 1
        if rng is not None:
            mask = (rng.random(x.shape, np.float32) >= self.share) / np.float32(
                1 - self.share
            )
        return x * mask, lambda dy: (dy * mask,)


@dataclass(frozen=True)
class Lstm:
    """Long short-term memory layer (Hochreiter and Schmidhuber 1997), one sequence per row.

    Returns the hidden state at every time step if ``every_step`` is set, otherwise only the last.
    """

    inputs: int
    units: int
    every_step: bool

    def initial(self, rng: np.random.Generator) -> list[np.ndarray]:
        recurrent = np.linalg.qr(rng.normal(size=(4 * self.units, self.units)))[0].T
        unit_forget_bias = np.repeat([0.0, 1.0, 0.0, 0.0], self.units)
        return [
            _glorot_uniform(rng, self.inputs, 4 * self.units),
            recurrent,
            unit_forget_bias,
        ]

    def __call__(
        self, x: np.ndarray, parameters: Sequence[np.ndarray], rng: OptionalRng
    ) -> tuple[np.ndarray, BackwardFn]:
        weights, recurrent, _ = parameters
        batch_size, units = len(x), self.units
        # With the batch as the last axis, every gate of every step is one contiguous block.
        steps = np.ascontiguousarray(x.T).reshape(-1, self.inputs, batch_size)
        states, hidden = _lstm_forward(steps, *parameters)

        def backward(dy: np.ndarray) -> tuple[np.ndarray, ...]:
            d_outputs = np.ascontiguousarray(dy.T).reshape(-1, units, batch_size)
            d_gates = _lstm_backward(states, hidden, recurrent, d_outputs)
            d_gates_flat = d_gates.swapaxes(0, 1).reshape(4 * units, -1).T
            return (
                (weights @ d_gates).reshape(-1, batch_size).T,
                steps.swapaxes(0, 1).reshape(self.inputs, -1) @ d_gates_flat,
                hidden[:-1].swapaxes(0, 1).reshape(units, -1) @ d_gates_flat,
                d_gates_flat.sum(axis=0),
            )

        return (hidden[1:] if self.every_step else hidden[-1]).reshape(
            -1, batch_size
        ).T, backward


def _lstm_forward(
    steps: np.ndarray, weights: np.ndarray, recurrent: np.ndarray, bias: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-step LSTM states and the hidden states, including the initial hidden state.

    Each step's state has six blocks: the input, forget and output gates, the cell candidate, the
    previous cell state, and the tanh of the new cell state. On blocks this small, allocating a
    temporary array costs as much as the arithmetic, so both passes work in place.
    """
    units, batch_size = len(recurrent), steps.shape[2]
    # sigmoid(x) = tanh(x / 2) / 2 + 0.5, so halved weights let gates and candidate share one tanh.
    scales = np.repeat(np.array([0.5, 0.5, 0.5, 1], steps.dtype), units)
    weights = (weights * scales).T
    recurrent = (recurrent * scales).T
    half = np.array(scales[0])
    bias = (bias * scales)[:, None].repeat(batch_size, axis=1)
    states = np.empty((len(steps) + 1, 6, units, batch_size), steps.dtype)
    hidden = np.empty((len(steps) + 1, units, batch_size), steps.dtype)
    states[0, 4] = hidden[0] = 0
    recurrent_term = np.empty_like(bias)
    cell_terms = np.empty_like(states[0, :2])
    input_term, forget_term = cell_terms
    gates = states[:, :4].reshape(-1, 4 * units, batch_size)
    for step, state, gate, cell, prev_hidden, next_hidden in zip(
        steps, states, gates, states[1:, 4], hidden, hidden[1:]
    ):
        np.dot(weights, step, gate)
        gate += bias
        gate += np.dot(recurrent, prev_hidden, recurrent_term)
        sigmoids = np.tanh(gate, gate)[: 3 * units]
        sigmoids *= half
        sigmoids += half
        np.multiply(state[:2], state[3:5], cell_terms)
        np.multiply(
            state[2],
            np.tanh(np.add(forget_term, input_term, cell), state[5]),
            next_hidden,
        )
    return states[:-1], hidden


def _lstm_backward(
    states: np.ndarray, hidden: np.ndarray, recurrent: np.ndarray, d_outputs: np.ndarray
) -> np.ndarray:
    """Backpropagate ``d_outputs``, the gradient of the trailing outputs, to every step's gates."""
    num_steps, _, units, batch_size = states.shape
    d_gates = np.empty((num_steps, 4, units, batch_size), states.dtype)
    d_hidden, d_cell, scratch = np.zeros((3, units, batch_size), states.dtype)
    derivs = np.empty_like(d_gates[0])
    one = np.ones((), states.dtype)
    sigmoid_deriv, tanh_deriv = derivs[:3], derivs[3]
    for t in range(-1, -num_steps - 1, -1):
        state, d_gate = states[t], d_gates[t]
        sigmoids, tanh_cell = state[:3], state[5]
        if -t <= len(d_outputs):
            d_hidden += d_outputs[t]
        np.subtract(state[2], np.multiply(hidden[t], tanh_cell, scratch), scratch)
        d_cell += np.multiply(d_hidden, scratch, scratch)
        np.multiply(d_cell, state[3], d_gate[0])
        np.multiply(d_cell, state[4], d_gate[1])
        np.multiply(d_hidden, tanh_cell, d_gate[2])
        np.multiply(d_cell, state[0], d_gate[3])
        np.multiply(sigmoids, np.subtract(one, sigmoids, sigmoid_deriv), sigmoid_deriv)
        np.subtract(one, np.square(state[3], tanh_deriv), tanh_deriv)
        d_gate *= derivs
        np.dot(recurrent, d_gate.reshape(-1, batch_size), d_hidden)
        d_cell *= state[1]
    return d_gates.reshape(num_steps, -1, batch_size)


class Stack:
    """A stack of layers with a single output and all parameters stored in one flat vector."""

    def __init__(self, layers: Sequence[Dense | Dropout | Lstm]):
        self.layers = tuple(layers)
        rng = np.random.default_rng(0)
        self.shapes = [
            [param.shape for param in layer.initial(rng)] for layer in layers
        ]

    def initial(self, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        parameters = [param for layer in self.layers for param in layer.initial(rng)]
        return np.concatenate(parameters, axis=None, dtype=np.float32)

    def unpack(self, weights: np.ndarray) -> list[list[np.ndarray]]:
        """Return each layer's parameters as views that reflect in-place updates to ``weights``."""
        ends = np.cumsum([np.prod(shape) for shapes in self.shapes for shape in shapes])
        parts = iter(np.split(weights, ends))
        return [
            [next(parts).reshape(shape) for shape in shapes] for shapes in self.shapes
        ]

    def predict(
        self, weights: np.ndarray, inputs: np.ndarray, batch_size: int = 512
    ) -> np.ndarray:
        parameters = self.unpack(weights)
        outputs = np.empty(len(inputs))
        for start in range(0, len(inputs), batch_size):
            x = inputs[start : start + batch_size]
            for layer, layer_params in zip(self.layers, parameters):
                x, _ = layer(x, layer_params, None)
            outputs[start : start + batch_size] = x[:, 0]
        return outputs

    def gradient(
        self,
        parameters: list[list[np.ndarray]],
        x: np.ndarray,
        labels: np.ndarray,
        rng: OptionalRng,
    ) -> np.ndarray:
        """Return the gradient of a batch's mean squared error."""
        backward_fns, gradients = [], []
        for layer, layer_params in zip(self.layers, parameters):
            x, backward = layer(x, layer_params, rng)
            backward_fns.append(backward)
        dy = (x - labels[:, None]) * (2 / len(labels))
        for backward in reversed(backward_fns):
            dy, *layer_params = backward(dy)
            gradients = layer_params + gradients
        return np.concatenate(gradients, axis=None)
