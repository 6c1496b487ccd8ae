"""A bidirectional gated recurrent unit (GRU) network that labels each byte of fixed-length windows.

A batch is a byte matrix with one column per window, padded at the end with PADDING. The gates use
hard sigmoid activations and the candidate state uses softsign. Both are much cheaper than
exponential activations, which makes CPU inference over a whole corpus practical.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
_INITIAL_LEARNING_RATE = 0.02
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Weights(NamedTuple):
    """GRU weights. Axis 0 is the direction; axis 1 of `inputs` and `recurrent` is the gate
    (update, reset, candidate).

    The `inputs` weights for PADDING stay zero, so padding leaves a zero hidden state unchanged.
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray


class _Step(NamedTuple):
    before: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def label_probabilities(weights: Weights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities indexed by (position, label, window), with zeros at padded positions."""
    logits = np.zeros(
        (len(windows), weights.output.shape[1], windows.shape[1]), np.float32
    )
    for direction, order in enumerate(_DIRECTIONS):
        for step_logits, step in zip(
            logits[order], _forward_steps(weights, direction, windows[order])
        ):
            step_logits += weights.output[direction] @ step.state.T
    return _softmax(logits, windows)


def train(
    windows: np.ndarray, labels: np.ndarray, hidden: int, steps: int, seed: int = 0
) -> Weights:
    """Train the network to predict a window's label at every position, using Adam with batch size 64."""
    rng = np.random.default_rng(seed)
    shapes = (
        (2, 3, PADDING + 1, hidden),
        (2, 3, hidden, hidden),
        (2, labels.max() + 1, hidden),
    )
    weights = Weights(
        *(rng.normal(0, 0.2, shape).astype(np.float32) for shape in shapes)
    )
    # Initialize the gates near 0.5, where the hard sigmoid has a nonzero gradient.
    weights.inputs[:, :2] += 0.5
    weights.inputs[:, :, PADDING] = 0
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = rng.integers(len(labels), size=64)
        grads = compute_gradients(weights, windows[:, batch], labels[batch])
        lr = (
            _INITIAL_LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            weights, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad * grad - second_moment)
            param -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return weights


def compute_gradients(
    weights: Weights, windows: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute gradients of the mean per-byte cross-entropy loss by backpropagation through time."""
    caches = [
        list(_forward_steps(weights, direction, windows[order]))
        for direction, order in enumerate(_DIRECTIONS)
    ]
    states = [
        np.stack([step.state for step in cache[order]])
        for cache, order in zip(caches, _DIRECTIONS)
    ]
    grad_logits = _softmax(
        sum(w_out @ state.mT for w_out, state in zip(weights.output, states)), windows
    )
    grad_logits[:, labels, np.arange(len(labels))] -= windows != PADDING
    grad_logits /= np.count_nonzero(windows != PADDING)
    grads = Weights(*map(np.zeros_like, weights))
    for direction, order in enumerate(_DIRECTIONS):
        grads.output[direction] = (grad_logits @ states[direction]).sum(axis=0)
        grad_outputs = grad_logits[order].mT @ weights.output[direction]
        grad_inputs = _backpropagate(
            caches[direction],
            grad_outputs,
            weights.recurrent[direction],
            grads,
            direction,
        )
        for gate, unit in np.ndindex(3, grad_inputs.shape[-1]):
            grad_per_position = grad_inputs[:, gate, :, unit].ravel()
            grad_per_byte = np.bincount(
                windows[order].ravel(), grad_per_position, PADDING + 1
            )
            grads.inputs[direction, gate, :PADDING, unit] = grad_per_byte[:PADDING]
    return grads


def _forward_steps(
    weights: Weights, direction: int, windows: np.ndarray
) -> Iterator[_Step]:
    inputs = weights.inputs[direction]
    recurrent = weights.recurrent[direction]
    state = np.zeros((windows.shape[1], recurrent.shape[-1]), recurrent.dtype)
    for step_bytes in windows:
        input_proj = inputs.take(step_bytes, axis=1)
        hidden_proj = state @ recurrent
        update, reset = gates = (input_proj[:2] + hidden_proj[:2]).clip(0, 1)
        candidate = _softsign(input_proj[2] + reset * hidden_proj[2])
        prev_state = state
        state = state + update * (candidate - state)
        yield _Step(prev_state, gates, hidden_proj[2], candidate, state)


def _backpropagate(
    cache: list[_Step],
    grad_outputs: np.ndarray,
    recurrent: np.ndarray,
    grads: Weights,
    direction: int,
) -> np.ndarray:
    """Accumulate one direction's recurrent gradients in `grads` and return per-position input gradients."""
    grad_inputs = np.empty((len(cache), 3, *grad_outputs.shape[1:]), grad_outputs.dtype)
    grad_state = np.zeros_like(grad_outputs[0])
    for step, grad_output, grad_input in zip(
        cache[::-1], grad_outputs[::-1], grad_inputs[::-1]
    ):
        update, reset = step.gates
        grad_state = grad_state + grad_output
        grad_input[2] = grad_state * update * (1 - np.abs(step.proposal)) ** 2
        grad_input[0], grad_input[1] = (
            grad_state * (step.proposal - step.before),
            grad_input[2] * step.recalled,
        )
        grad_input[:2] *= (step.gates > 0) & (step.gates < 1)
        grad_hidden_proj = grad_input.copy()
        grad_hidden_proj[2] *= reset
        grads.recurrent[direction] += step.before.T @ grad_hidden_proj
        grad_state = grad_state * (1 - update) + (grad_hidden_proj @ recurrent.mT).sum(
            axis=0
        )
    return grad_inputs


def _softsign(values: np.ndarray) -> np.ndarray:
    """Compute x / (1 + |x|) in place."""
    divisors = np.abs(values)
    divisors += 1
    return np.divide(values, divisors, out=values)


def _softmax(logits: np.ndarray, windows: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * ((windows != PADDING) / exp_logits.sum(axis=1))[:, np.newaxis]
