"""NumPy implementation of a GRU language model (Cho et al., 2014) that runs within a single task.

The softmax is class-factored (Goodman, 2001): the hidden state predicts a symbol class, and then a
symbol within that class. Independent symbol sequences are processed together as a batch. A
sequence's hidden state is reset to zero after the end symbol.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from brokerpulse.llm.texts import run_offsets

# Both sizes are chosen so that the arrays for one step fit in the CPU cache.
_SYMBOLS_PER_WINDOW = 1 << 14
_TARGETS_PER_SOFTMAX = 1 << 11
# Logits up to this magnitude can be exponentiated and summed in float32 without shifting.
_MAX_SAFE_LOGIT = 70


class Weights(NamedTuple):
    """Views into a flat parameter vector. The last column of each output layer is its bias."""

    embedding: np.ndarray
    input: np.ndarray
    gate_bias: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    symbols: np.ndarray


class _SoftmaxBlock(NamedTuple):
    """A softmax over ``rows`` of an output ``layer`` for one slice (``part``) of sorted targets.

    ``odds`` holds the exponentiated logits, shaped (row, target). ``answers`` holds the flat
    indices of the true labels in ``odds``.
    """

    layer: str
    rows: slice
    part: slice
    outputs: np.ndarray
    odds: np.ndarray
    answers: np.ndarray


@dataclass(frozen=True)
class Gru:
    """GRU architecture. Class ``c`` covers the symbols ``class_starts[c]:class_starts[c + 1]``."""

    class_starts: np.ndarray
    end_symbol: int
    embedding_size: int
    hidden_size: int

    @property
    def _shapes(self) -> list[tuple[int, int]]:
        n_symbols = int(self.class_starts[-1])
        n_classes = len(self.class_starts) - 1
        embed_dim = self.embedding_size
        hidden = self.hidden_size
        gates = [(3 * hidden, n_columns) for n_columns in (embed_dim, 1, hidden)]
        return [
            (n_symbols, embed_dim),
            *gates,
            (n_classes, hidden + 1),
            (n_symbols, hidden + 1),
        ]

    def view(self, parameters: np.ndarray) -> Weights:
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in self._shapes])[:-1]
        )
        return Weights(*map(np.reshape, parts, self._shapes))

    def initial_parameters(self, freqs: np.ndarray) -> np.ndarray:
        """Return parameters that predict symbols in proportion to ``freqs``, for any input."""
        parameters = np.zeros(sum(map(math.prod, self._shapes)), np.float32)
        weights = self.view(parameters)
        rng = np.random.default_rng(0)
        weights.embedding[:] = rng.normal(0, 0.1, weights.embedding.shape)
        for matrix in (weights.input, weights.recurrent):
            matrix[:] = rng.normal(0, matrix.shape[1] ** -0.5, matrix.shape)
        # Spread the update gate biases so initial memory timescales range from 2 to about 20 steps.
        weights.gate_bias[: self.hidden_size, 0] = np.linspace(0, 3, self.hidden_size)
        class_freqs = np.add.reduceat(freqs, self.class_starts[:-1])
        weights.classes[:, -1] = np.log(class_freqs / freqs.sum())
        weights.symbols[:, -1] = np.log(
            freqs / np.repeat(class_freqs, np.diff(self.class_starts))
        )
        return parameters

    def log_likelihoods(
        self,
        parameters: np.ndarray,
        symbols: np.ndarray,
        lengths: np.ndarray,
        window_symbols: int = _SYMBOLS_PER_WINDOW,
    ) -> np.ndarray:
        """Return the total log-likelihood (natural log) of each document in ``symbols``.

        Documents are batched one window at a time, with hidden states carried across windows.
        """
        weights = self.view(parameters)
        totals = np.zeros(len(lengths))
        inputs = np.roll(symbols, 1)
        starts = run_offsets(lengths)
        active, offset = np.arange(len(lengths)), 0
        state = np.zeros((self.hidden_size, len(lengths)), parameters.dtype)
        while len(active):
            stop = min(
                offset + max(window_symbols // len(active), 1), lengths[active].max()
            )
            steps = np.arange(offset, stop)[:, None]
            indices = starts[active] + np.minimum(steps, lengths[active] - 1)
            outputs, state = self._forward(weights, inputs[indices], state)
            log_probs = self._log_chances(weights, outputs, symbols[indices])
            totals[active] += (log_probs * (steps < lengths[active])).sum(
                axis=0, dtype=float
            )
            unfinished = lengths[active] > stop
            active = active[unfinished]
            state = state.compress(unfinished, axis=1)
            offset = stop
        return totals

    def gradient(
        self,
        parameters: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of a window's summed log loss, and the final hidden state.

        Backpropagation is truncated at the start of the window.
        """
        gradient, tape = np.zeros_like(parameters), []
        weights = self.view(parameters)
        grads = self.view(gradient)
        outputs, state = self._forward(weights, inputs, state, tape)
        output_grads = self._output_slopes(weights, outputs, targets, grads)
        self._backward(weights, inputs, tape, output_grads, grads)
        return gradient, state

    def _forward(
        self,
        weights: Weights,
        inputs: np.ndarray,
        state: np.ndarray,
        tape: list | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass and return the outputs and the final hidden state.

        ``inputs`` is shaped (step, batch) and ``state`` (hidden, batch). The outputs have one row
        per input: the resulting hidden state, followed by a 1 for the bias.
        """
        hidden = self.hidden_size
        state_mask = (inputs != self.end_symbol).astype(state.dtype)
        outputs = np.ones((*inputs.shape, hidden + 1), state.dtype)
        # Sigmoid is 1 / (1 + exp(-x)). Compute tanh as 2 / (1 + exp(-2x)) - 1, faster in NumPy.
        factors = np.repeat(np.array([[-1], [-1], [-2]], state.dtype), hidden, axis=0)
        w_input, bias, w_recurrent = (factors * layer for layer in weights[1:4])
        with np.errstate(over="ignore"):
            for step, embedded in enumerate(weights.embedding.take(inputs, axis=0)):
                h_prev = state * state_mask[step]
                x_proj, h_proj = w_input @ embedded.T + bias, w_recurrent @ h_prev
                gates = 1 / (1 + np.exp(x_proj[:-hidden] + h_proj[:-hidden]))
                update, reset = gates[:hidden], gates[hidden:]
                candidate = (
                    2 / (1 + np.exp(x_proj[-hidden:] + reset * h_proj[-hidden:])) - 1
                )
                state = candidate + update * (h_prev - candidate)
                outputs[step, :, :-1] = state.T
                if tape is not None:
                    recurrent_term = h_proj[-hidden:] * -0.5
                    tape.append(
                        (
                            embedded,
                            state_mask[step],
                            h_prev,
                            recurrent_term,
                            update,
                            reset,
                            candidate,
                        )
                    )
        return outputs.reshape(inputs.size, -1), state

    def _backward(
        self,
        weights: Weights,
        inputs: np.ndarray,
        tape: list[tuple],
        output_grads: np.ndarray,
        grads: Weights,
    ) -> None:
        d_embedded, d_carry = [], 0
        for activations, d_output in zip(tape[::-1], output_grads[::-1], strict=True):
            embedded, state_mask, h_prev, recurrent_term, update, reset, candidate = (
                activations
            )
            d_state = d_output.T.copy() + d_carry
            d_candidate = d_state * (1 - update)
            d_candidate_preact = d_candidate * (1 - candidate * candidate)
            d_update_preact = d_candidate * update * (h_prev - candidate)
            d_recurrent_term = d_candidate_preact * reset
            d_reset_preact = d_recurrent_term * recurrent_term * (1 - reset)
            d_x_proj = np.concatenate(
                [d_update_preact, d_reset_preact, d_candidate_preact]
            )
            d_h_proj = np.concatenate(
                [d_update_preact, d_reset_preact, d_recurrent_term]
            )
            grads.gate_bias[:, 0] += d_x_proj @ np.ones_like(state_mask)
            grads.input[:] += d_x_proj @ embedded
            grads.recurrent[:] += d_h_proj @ h_prev.T
            d_embedded.append(weights.input.T @ d_x_proj)
            d_carry = (
                d_state - d_candidate + weights.recurrent.T @ d_h_proj
            ) * state_mask
        rows = inputs[::-1].ravel().astype(np.intp)
        for column, values in zip(
            grads.embedding.T, np.hstack(d_embedded), strict=True
        ):
            column[:] = np.bincount(rows, values, len(column))

    def _log_chances(
        self, weights: Weights, outputs: np.ndarray, targets: np.ndarray
    ) -> np.ndarray:
        order = np.argsort(targets, axis=None, kind="stable")
        log_probs = np.zeros(len(order), outputs.dtype)
        for block in self._choices(weights, outputs, targets, order):
            numerator = block.odds.take(block.answers)
            denominator = block.odds.sum(axis=0)
            log_probs[block.part] += np.log(numerator) - np.log(denominator)
        return log_probs.take(_invert_permutation(order)).reshape(targets.shape)

    def _output_slopes(
        self, weights: Weights, outputs: np.ndarray, targets: np.ndarray, grads: Weights
    ) -> np.ndarray:
        """Accumulate output layer gradients into ``grads`` and return the hidden state gradients.

        The result is shaped (step, batch, hidden).
        """
        order = np.argsort(targets, axis=None, kind="stable")
        state_grads = np.zeros((len(order), self.hidden_size), outputs.dtype)
        for block in self._choices(weights, outputs, targets, order):
            layer, rows, part, block_outputs, d_logits, label_indices = block
            d_logits *= 1 / d_logits.sum(axis=0)
            d_logits.ravel()[label_indices] -= 1
            getattr(grads, layer)[rows] += d_logits @ block_outputs
            state_grads[part] += d_logits.T @ getattr(weights, layer)[rows, :-1]
        return state_grads.take(_invert_permutation(order), axis=0).reshape(
            *targets.shape, -1
        )

    def _choices(
        self,
        weights: Weights,
        outputs: np.ndarray,
        targets: np.ndarray,
        order: np.ndarray,
    ) -> Iterator[_SoftmaxBlock]:
        """Yield the class-level and within-class softmax blocks for targets sorted by ``order``."""
        targets = targets.take(order)
        outputs = outputs.take(order, axis=0)
        bounds = targets.searchsorted(self.class_starts)
        classes = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        blocks = []
        for start in range(0, len(targets), _TARGETS_PER_SOFTMAX):
            part = slice(start, start + _TARGETS_PER_SOFTMAX)
            blocks.append(("classes", slice(None), part, classes[part]))
        class_ranges = pairwise(self.class_starts.tolist())
        for (low, high), (start, stop) in zip(
            class_ranges, pairwise(bounds.tolist()), strict=True
        ):
            if start < stop and high - low > 1:
                part = slice(start, stop)
                blocks.append(("symbols", slice(low, high), part, targets[part] - low))

        # Outputs lie in [-1, 1], so each logit is bounded by the L1 norm of its weight row.
        is_safe = all(
            np.abs(layer).sum(axis=1).max() < _MAX_SAFE_LOGIT for layer in weights[-2:]
        )
        for layer, rows, part, labels in blocks:
            logits = getattr(weights, layer)[rows] @ outputs[part].T
            exp_logits = np.exp(
                logits if is_safe else _stabilize_logits(logits), out=logits
            )
            label_indices = labels * np.intp(len(labels)) + np.arange(len(labels))
            yield _SoftmaxBlock(
                layer, rows, part, outputs[part], exp_logits, label_indices
            )


class Trainer:
    """Truncated backpropagation through time with Adam, on a task-local copy of the parameters."""

    def __init__(
        self, network: Gru, parameters: np.ndarray, learning_rate: float, window: int
    ):
        self.parameters = parameters.copy()
        self._network = network
        self._rate = learning_rate
        self._window = window
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._updates = 0

    def train(self, symbols: np.ndarray, min_updates: int = 64) -> None:
        """Train one pass over whole documents. Small inputs use smaller batches for more updates."""
        max_batch_size = max(_SYMBOLS_PER_WINDOW // self._window, 1)
        batch_size = min(
            math.ceil(len(symbols) / self._window / min_updates), max_batch_size
        )
        # Pad the last sequence by wrapping around to the start of the stream.
        shape = batch_size, math.ceil(len(symbols) / batch_size)
        inputs, targets = (
            np.resize(s, shape).T.copy() for s in (np.roll(symbols, 1), symbols)
        )
        state = np.zeros((self._network.hidden_size, batch_size), self.parameters.dtype)
        for start in range(0, len(inputs), self._window):
            x_batch = inputs[start:][: self._window]
            y_batch = targets[start:][: self._window]
            gradient, state = self._network.gradient(
                self.parameters, x_batch, y_batch, state
            )
            self._update(gradient / (batch_size * self._window))

    def _update(self, gradient: np.ndarray) -> None:
        self._updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        bias_correction = math.sqrt(1 - 0.99**self._updates) / (1 - 0.9**self._updates)
        self.parameters -= (
            self._rate * bias_correction * self._mean / (np.sqrt(self._square) + 1e-6)
        )


def frequency_classes(freqs: np.ndarray) -> np.ndarray:
    """Return the boundaries of about ``sqrt(len(freqs))`` symbol classes.

    ``freqs`` must be in descending order. Frequent symbols get smaller classes.
    """
    cumulative = np.cumsum(np.sqrt(freqs))
    thresholds = np.linspace(0, cumulative[-1], math.isqrt(len(freqs)), endpoint=False)
    return np.union1d(cumulative.searchsorted(thresholds), len(freqs))


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(order)
    inverse[order] = np.arange(len(order))
    return inverse


def _stabilize_logits(logits: np.ndarray) -> np.ndarray:
    """Shift logits into the safe range, clipping any that are more than 140 below the maximum."""
    return np.maximum(logits - (logits.max(axis=0) - _MAX_SAFE_LOGIT), -_MAX_SAFE_LOGIT)
