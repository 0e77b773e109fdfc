"""A gated recurrent unit (GRU) network over symbols (Cho et al., 2014), run within one task.

The output is a class-factored softmax (Goodman, 2001): a symbol's id determines its class and its
index within that class, and each is predicted by a small softmax. Sequences are packed into
parallel lanes (the batch dimension) and processed window by window. The hidden state carries over
between windows, but gradients do not (truncated backpropagation through time).

Arrays have features on the first axis and lanes on the last, so each time step takes only a few
vectorized row operations.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Padding value that fills a lane after its last sequence.
_IDLE = -1


class Window(NamedTuple):
    """Input symbols, target symbols and the state carry-over mask, each shaped (steps, lanes)."""

    inputs: np.ndarray
    targets: np.ndarray
    carried: np.ndarray


class PackedSequences:
    """Sequences packed end to end into lanes of nearly equal length, longest first."""

    def __init__(
        self, symbols: np.ndarray, lengths: np.ndarray, num_lanes: int, bos_id: int
    ):
        self.count = num_lanes = max(min(num_lanes, len(lengths)), 1)
        lane_ends = [(0, lane) for lane in range(num_lanes)]
        lanes, starts = np.zeros((2, len(lengths)), np.int64)
        for seq_idx in np.argsort(-lengths, kind="stable").tolist():
            starts[seq_idx], lanes[seq_idx] = end, lane = lane_ends[0]
            heapq.heapreplace(lane_ends, (end + int(lengths[seq_idx]), lane))
        self.places = list(zip(map(slice, starts, starts + lengths), lanes))
        self.targets = np.full((max(lane_ends)[0], num_lanes), _IDLE, np.int32)
        for span, sequence in zip(self.places, np.split(symbols, np.cumsum(lengths))):
            self.targets[span] = sequence
        self.inputs = np.roll(np.maximum(self.targets, 0), 1, axis=0)
        self.inputs[starts, lanes] = bos_id
        self.carried = np.ones(self.targets.shape, bool)
        self.carried[starts, lanes] = False

    def windows(self, steps: int) -> Iterator[Window]:
        for start in range(0, len(self.targets), steps):
            rows = slice(start, start + steps)
            yield Window(self.inputs[rows], self.targets[rows], self.carried[rows])


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions: ``hidden`` units and a vocabulary of ``classes * class_size`` symbols."""

    hidden: int = 16
    classes: int = 32
    class_size: int = 32

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    @property
    def layers(self) -> list[tuple[int, ...]]:
        """The shapes of the ``Weights`` arrays. With ``hidden + 1`` columns, the last is a bias."""
        return [
            (self.hidden, self.symbols + 1),
            (3 * self.hidden, self.hidden + 1),
            (3 * self.hidden, self.hidden),
            (self.classes, self.hidden + 1),
            (self.classes, self.class_size, self.hidden + 1),
        ]

    @property
    def size(self) -> int:
        return sum(map(math.prod, self.layers))


class Weights(NamedTuple):
    """Views into a flat parameter vector. Gate rows are ordered update, reset, candidate."""

    embedding: np.ndarray
    from_input: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    to_member: np.ndarray

    @classmethod
    def of(cls, shape: NetworkShape, flat: np.ndarray) -> "Weights":
        parts = np.split(
            flat, np.cumsum([math.prod(layer) for layer in shape.layers[:-1]])
        )
        return cls(*(part.reshape(layer) for part, layer in zip(parts, shape.layers)))


def initial_weights(
    shape: NetworkShape, frequencies: np.ndarray, seed: int
) -> np.ndarray:
    """Return random weights whose output layers predict the unigram distribution in any context."""
    flat = (
        np.random.default_rng(seed)
        .normal(0, shape.hidden**-0.5, shape.size)
        .astype(np.float32)
    )
    weights = Weights.of(shape, flat)
    by_class = frequencies.reshape(shape.classes, -1)
    weights.to_class[:], weights.to_member[:], weights.from_input[:, -1] = 0, 0, 0
    # Initialize the update gate biases for timescales from two steps to a few dozen.
    weights.from_input[: shape.hidden, -1] = np.linspace(0, 2, shape.hidden)
    weights.to_class[:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
    weights.to_member[:, :, -1] = np.log(by_class / by_class.sum(axis=1, keepdims=True))
    return flat


def exponentiate(values: np.ndarray) -> np.ndarray:
    """Exponentiate non-positive values in place, accurate to five decimal places for float32.

    NumPy vectorizes ``exp`` only on some processors, so float32 uses plain arithmetic instead: the
    [1/3] Pade approximant evaluated at ``x / 16``, then squared four times.
    """
    if values.dtype != np.float32:
        return np.exp(values, out=values)
    denominator = 96 - values
    denominator *= values
    denominator -= 4608
    denominator *= values
    denominator += 98304
    values *= 1536
    values += 98304
    values /= denominator
    for _ in range(4):
        values *= values
    return values


def _softmax(logits: np.ndarray, targets: np.ndarray, compute_grad: bool) -> np.ndarray:
    """Return the log-probability of the target row in each column.

    With ``compute_grad``, ``logits`` is overwritten with the negative log-likelihood's gradient.
    """
    target_idx = targets * logits.shape[1] + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.ravel().take(target_idx)
    sum_exp = exponentiate(logits).sum(axis=0)
    if compute_grad:
        logits *= 1 / sum_exp
        logits.ravel()[target_idx] -= 1
    return target_logits - np.log(sum_exp)


class Network:
    """A GRU backed by the parameter vector ``flat``, which ``train`` updates in place."""

    def __init__(self, shape: NetworkShape, flat: np.ndarray):
        self.shape = shape
        self.flat = flat
        self.weights = Weights.of(shape, flat)

    def _recur(
        self, window: Window, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Run the forward pass and return the embeddings, hidden states and per-step activations.

        The embeddings and hidden states each end with a row of ones for the bias.
        """
        hidden, (steps, num_lanes) = self.shape.hidden, window.inputs.shape
        embedded, states = np.empty((2, hidden + 1, steps, num_lanes), self.flat.dtype)
        embedded[hidden] = states[hidden] = 1
        self.weights.embedding.take(
            window.inputs, axis=1, out=embedded[:hidden], mode="clip"
        )
        input_proj = self.weights.from_input @ embedded.transpose(1, 0, 2)
        all_carried = window.carried.all(axis=1)
        cache = []
        for step in range(steps):
            prev_state = state if all_carried[step] else state * window.carried[step]
            state_proj = self.weights.from_state @ prev_state
            gates = input_proj[step, : 2 * hidden]
            candidate = input_proj[step, 2 * hidden :]
            gates += state_proj[: 2 * hidden]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is the fastest form in NumPy.
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            reset_term = gates[hidden:] * state_proj[2 * hidden :]
            candidate += reset_term
            np.tanh(candidate, out=candidate)
            update_term = gates[:hidden] * (prev_state - candidate)
            state = states[:hidden, step] = candidate + update_term
            cache.append((prev_state, gates, reset_term, candidate, update_term))
        return embedded, states, cache

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, gradient: Weights | None = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return target log-probabilities (0 for padding) and, if training, the state gradients."""
        hidden = self.shape.hidden
        weights = self.weights
        is_training = gradient is not None
        classes = (targets.ravel() // self.shape.class_size).astype(np.int16)
        order = np.argsort(classes, kind="stable")[np.count_nonzero(classes < 0) :]
        classes = classes[order].astype(np.intp)
        members = targets.ravel()[order] - classes * self.shape.class_size
        offsets = np.searchsorted(classes, np.arange(self.shape.classes + 1)).tolist()
        class_slices = [slice(start, end) for start, end in zip(offsets, offsets[1:])]

        features = np.ascontiguousarray(states.reshape(hidden + 1, -1).T).take(
            order, axis=0
        )
        class_logits = weights.to_class @ features.T
        member_logits = np.empty((self.shape.class_size, len(order)), features.dtype)
        for layer, span in zip(weights.to_member, class_slices):
            np.matmul(layer, features[span].T, out=member_logits[:, span])
        log_probs = np.zeros(targets.size, features.dtype)
        log_probs[order] = _softmax(class_logits, classes, is_training)
        log_probs[order] += _softmax(member_logits, members, is_training)
        if not is_training:
            return log_probs, None

        gradient.to_class[:] = class_logits @ features
        d_features = class_logits.T @ weights.to_class[:, :hidden]
        for class_idx, span in enumerate(class_slices):
            gradient.to_member[class_idx] = member_logits[:, span] @ features[span]
            d_features[span] += (
                member_logits[:, span].T @ weights.to_member[class_idx, :, :hidden]
            )
        d_states = np.zeros((targets.size, hidden), features.dtype)
        d_states[order] = d_features
        return (
            log_probs,
            d_states.reshape(*targets.shape, hidden).transpose(0, 2, 1).copy(),
        )

    def backpropagate(
        self, window: Window, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the window's negative log-likelihood, its gradient and the final hidden state."""
        hidden = self.shape.hidden
        flat_gradient = np.zeros_like(self.flat)
        gradient = Weights.of(self.shape, flat_gradient)
        embedded, states, cache = self._recur(window, state)
        log_probs, d_states = self._predict(states, window.targets, gradient)

        d_input_proj = np.empty(
            (len(cache), 3 * hidden, state.shape[1]), flat_gradient.dtype
        )
        d_state = np.zeros_like(state)
        all_carried = window.carried.all(axis=1)
        for step in reversed(range(len(cache))):
            prev_state, gates, reset_term, candidate, update_term = cache[step]
            d_state += d_states[step]
            one_minus_gates = 1 - gates
            d_gates = d_input_proj[step]
            d_candidate = d_state * one_minus_gates[:hidden]
            np.multiply(d_candidate, update_term, out=d_gates[:hidden])
            np.multiply(
                d_candidate, 1 - candidate * candidate, out=d_gates[2 * hidden :]
            )
            np.multiply(
                d_gates[2 * hidden :] * reset_term,
                one_minus_gates[hidden:],
                out=d_gates[hidden : 2 * hidden],
            )
            d_gates[: 2 * hidden] *= 2
            d_state_proj = d_gates.copy()
            d_state_proj[2 * hidden :] *= gates[hidden:]
            gradient.from_state[:] += d_state_proj @ prev_state.T
            d_state += self.weights.from_state.T @ d_state_proj - d_candidate
            if not all_carried[step]:
                d_state *= window.carried[step]

        gradient.from_input[:] = (d_input_proj @ embedded.transpose(1, 2, 0)).sum(
            axis=0
        )
        d_embedded = self.weights.from_input[:, :hidden].T @ d_input_proj
        input_ids = window.inputs.ravel().astype(np.intp)
        for row, values in zip(gradient.embedding, d_embedded.transpose(1, 0, 2)):
            row[:] = np.bincount(input_ids, values.ravel(), len(row))
        return -float(log_probs.sum()), flat_gradient, states[:hidden, -1].copy()

    def train(
        self, symbols: np.ndarray, lengths: np.ndarray, steps: int, lr: float
    ) -> None:
        """Train for one epoch with Adam, truncating gradients after ``steps`` symbols.

        The learning rate decays linearly to zero so that the weights stabilize by the end.
        """
        packed = PackedSequences(
            symbols, lengths, _lane_count(lengths, 512, 128 * steps), self.shape.symbols
        )
        state = np.zeros((self.shape.hidden, packed.count), self.flat.dtype)
        exp_avg, exp_avg_sq = np.zeros((2, len(self.flat)), self.flat.dtype)
        num_updates = math.ceil(len(packed.targets) / steps)
        for t, window in enumerate(packed.windows(steps), 1):
            _, gradient, state = self.backpropagate(window, state)
            exp_avg += 0.1 * (gradient - exp_avg)
            exp_avg_sq += 0.01 * (gradient * gradient - exp_avg_sq)
            bias_correction = math.sqrt(1 - 0.99**t) / (1 - 0.9**t)
            # Gradients are summed over the window, so epsilon = 1 damps rarely used weights' updates.
            self.flat -= (
                lr
                * (1 - (t - 1) / num_updates)
                * bias_correction
                * exp_avg
                / (np.sqrt(exp_avg_sq) + 1)
            )

    def log_likelihoods(
        self, symbols: np.ndarray, lengths: np.ndarray, steps: int
    ) -> np.ndarray:
        """Return each sequence's natural log-likelihood. The result is independent of ``steps``."""
        packed = PackedSequences(
            symbols, lengths, _lane_count(lengths, 512, 1), self.shape.symbols
        )
        state = np.zeros((self.shape.hidden, packed.count), self.flat.dtype)
        log_probs = np.empty(packed.targets.shape, self.flat.dtype)
        for start, window in zip(
            range(0, len(log_probs), steps), packed.windows(steps)
        ):
            _, states, _ = self._recur(window, state)
            log_probs[start : start + steps].flat = self._predict(
                states, window.targets
            )[0]
            state = states[:-1, -1].copy()
        return np.array(
            [log_probs[span].sum(dtype=np.float64) for span in packed.places]
        )


def _lane_count(lengths: np.ndarray, max_lanes: int, min_lane_length: int) -> int:
    """Return the number of lanes the sequences can fill evenly, capped at ``max_lanes``."""
    return min(
        int(lengths.sum()) // max(int(lengths.max()), min_lane_length) + 1, max_lanes
    )
