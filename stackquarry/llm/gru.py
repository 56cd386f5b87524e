"""A GRU language model (Cho et al. 2014) with a class-factored softmax (Goodman 2001), in NumPy.

Token ids are assigned by descending frequency, and each class holds ``CLASS_SIZE`` consecutive ids. A token's
probability is its class probability times its probability within the class. Documents are arrays of token ids
terminated by the ``end`` token. Sequences are processed in batches; a hidden state has shape (width, batch size).
"""

import math
from itertools import pairwise

import numpy as np

from stackquarry.llm.batches import lengths_to_offsets, positions_in_runs, run_starts
from stackquarry.llm.texts import RaggedArray

CLASS_SIZE = 64
_MAX_BATCH_SIZE = 256
_MIN_UPDATES = 64
_SCORING_BATCH_SIZE = 4096
# Hidden states lie in [-1, 1], so output weights with an L1 norm up to this limit cannot overflow the softmax.
_MAX_LOGIT = 64


class Network:
    """A GRU whose parameters are views of one flat ``weights`` vector, to be averaged and optimised as a whole."""

    def __init__(
        self, n_classes: int, width: int, weights: np.ndarray | None = None
    ) -> None:
        shapes = [
            (n_classes * CLASS_SIZE, width),
            (3 * width, width),
            (3 * width, 1),
            (3 * width, width),
            (n_classes, width + 1),
            (n_classes, CLASS_SIZE, width + 1),
        ]
        offsets = lengths_to_offsets([math.prod(shape) for shape in shapes])
        self.n_classes, self.width = n_classes, width
        self.weights = np.zeros(offsets[-1], np.float32) if weights is None else weights
        views = (
            self.weights[start:stop].reshape(shape)
            for (start, stop), shape in zip(pairwise(offsets), shapes)
        )
        (
            self.embedding,
            self.from_input,
            self.gate_bias,
            self.from_state,
            self.to_class,
            self.to_member,
        ) = views

    def __reduce__(self) -> tuple:
        return Network, (self.n_classes, self.width, self.weights)

    @classmethod
    def from_frequencies(cls, counts: np.ndarray, width: int, seed: int) -> "Network":
        """Initialise an untrained network whose predictions approximate the unigram distribution of ``counts``."""
        network = cls(-(-len(counts) // CLASS_SIZE), width)
        rng = np.random.default_rng(seed)
        network.weights[:] = rng.normal(0, 0.05, len(network.weights))
        for matrix in (network.embedding, network.from_input, network.from_state):
            matrix[:] = rng.normal(0, width**-0.5, matrix.shape)
        # Spread the update gate biases so that initial memory timescales range from one token to dozens.
        network.gate_bias[width : 2 * width, 0] = np.linspace(-1, 3, width)
        probs = np.pad(
            counts / counts.sum(), (0, -len(counts) % CLASS_SIZE), constant_values=1e-12
        )
        probs = probs.reshape(-1, CLASS_SIZE)
        network.to_class[:, -1] = np.log(probs.sum(axis=1))
        network.to_member[:, :, -1] = np.log(probs / probs.sum(axis=1, keepdims=True))
        return network

    def with_weights(self, weights: np.ndarray) -> "Network":
        return Network(self.n_classes, self.width, weights)

    def log_likelihoods(self, documents: RaggedArray, end: int) -> np.ndarray:
        """Return the natural log-likelihood of each full document. Hidden states carry over between windows."""
        order = np.argsort(-documents.lengths, kind="stable")
        starts = documents.offsets[order]
        lengths = documents.lengths[order]
        # Documents are sorted longest first, so those still active at any time step form a prefix of the batch.
        n_active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        input_ids = np.concatenate([[end], documents.values[:-1]])
        state = np.zeros((self.width, len(order)), self.weights.dtype)
        totals = np.zeros(len(order))
        for start_step, stop_step in pairwise(
            [*run_starts(n_active.cumsum() // _SCORING_BATCH_SIZE), len(n_active)]
        ):
            batch_sizes = n_active[start_step:stop_step]
            batch_indices = positions_in_runs(batch_sizes)
            positions = starts[batch_indices] + np.repeat(
                np.arange(start_step, stop_step), batch_sizes
            )
            input_proj = (
                self.from_input @ self.embedding.take(input_ids[positions], axis=0).T
                + self.gate_bias
            )
            states = np.ones((len(batch_indices), self.width + 1), state.dtype)
            for start, stop in pairwise(lengths_to_offsets(batch_sizes).tolist()):
                state = self._advance(
                    input_proj[:, start:stop], state[:, : stop - start]
                )[0]
                states[start:stop, :-1] = state.T
            log_probs, _ = self._predict(states, documents.values[positions])
            totals[: batch_sizes[0]] += np.bincount(batch_indices, log_probs)
        return totals[np.argsort(order)]

    def window_gradient(
        self, input_ids: np.ndarray, targets: np.ndarray, state: np.ndarray, end: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of the summed loss over a (time steps, batch size) window, and the final hidden state.

        Backpropagation is truncated at the start of the window. Hidden states are reset at document boundaries.
        """
        grad, width, (n_steps, batch_size) = (
            self.with_weights(np.zeros_like(self.weights)),
            self.width,
            targets.shape,
        )
        embedded = self.embedding.take(input_ids, axis=0)
        carry_mask = (input_ids != end).astype(state.dtype)
        states = np.ones((n_steps, batch_size, width + 1), state.dtype)
        cache = []
        for step in range(n_steps):
            prev_state = state * carry_mask[step]
            state, *activations = self._advance(
                self.from_input @ embedded[step].T + self.gate_bias, prev_state
            )
            states[step, :, :-1] = state.T
            cache.append((prev_state, *activations))
        _, d_states = self._predict(
            states.reshape(-1, width + 1), targets.ravel(), grad
        )

        d_states = d_states.reshape(states.shape)
        d_state = np.zeros_like(state)
        d_gates = np.empty((3 * width, batch_size), state.dtype)
        d_embedded = np.empty_like(embedded)
        d_bias = np.zeros_like(d_gates)
        for step, (prev_state, reset, update, candidate_proj, candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state += d_states[step, :, :-1].T
            d_candidate = d_state * (1 - update)
            d_gates[2 * width :] = d_preactivation = d_candidate * (
                1 - candidate * candidate
            )
            d_gates[width : 2 * width] = d_candidate * update * (prev_state - candidate)
            d_gates[:width] = d_preactivation * candidate_proj * reset * (1 - reset)
            grad.from_input += d_gates @ embedded[step]
            d_bias += d_gates
            np.dot(d_gates.T, self.from_input, out=d_embedded[step])
            d_gates[2 * width :] *= reset
            grad.from_state += d_gates @ prev_state.T
            d_state = (d_state * update + self.from_state.T @ d_gates) * carry_mask[
                step
            ]
        grad.gate_bias[:, 0] = d_bias.sum(axis=1)
        np.add.at(
            grad.embedding.ravel(),
            (input_ids[..., None] * width + np.arange(width)).ravel(),
            d_embedded.ravel(),
        )
        return grad.weights, state

    def _advance(
        self, input_proj: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one GRU step. Return the next state, followed by the gates and activations for backpropagation."""
        width = self.width
        hidden_proj = self.from_state @ state
        gates = 0.5 + 0.5 * np.tanh(
            0.5 * (input_proj[: 2 * width] + hidden_proj[: 2 * width])
        )
        reset = gates[:width]
        update = gates[width:]
        candidate_proj = hidden_proj[2 * width :]
        candidate = np.tanh(input_proj[2 * width :] + reset * candidate_proj)
        return (
            candidate + update * (state - candidate),
            reset,
            update,
            candidate_proj,
            candidate,
        )

    def _predict(
        self, states: np.ndarray, targets: np.ndarray, grad: "Network | None" = None
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Return the log probability of each target and, if ``grad`` is given, the gradient for ``states``.

        The output layer gradients are written to ``grad`` in place.
        """
        classes = targets // CLASS_SIZE
        order = np.argsort(classes.astype(np.int16), kind="stable")
        class_slices = [
            slice(*bounds)
            for bounds in pairwise(lengths_to_offsets(np.bincount(classes)).tolist())
        ]
        sorted_states = states.take(order, axis=0)
        class_errors = states @ (self.to_class.T / math.log(2))
        member_errors = np.empty((len(targets), CLASS_SIZE), states.dtype)
        log_probs, class_norms = _softmax_cross_entropy(class_errors, classes)
        for weights, rows in zip(self.to_member * (1 / math.log(2)), class_slices):
            np.dot(sorted_states[rows], weights.T, out=member_errors[rows])
        member_log_probs, member_norms = _softmax_cross_entropy(
            member_errors, (targets - classes * CLASS_SIZE)[order]
        )
        log_probs[order] += member_log_probs
        if grad is None:
            return log_probs, None

        sorted_states /= member_norms
        for weights, d_weights, rows in zip(
            self.to_member, grad.to_member, class_slices
        ):
            np.dot(member_errors[rows].T, sorted_states[rows], out=d_weights)
            np.dot(member_errors[rows], weights, out=sorted_states[rows])
        grad.to_class[:] = class_errors.T @ (states / class_norms)
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        return log_probs, class_errors @ self.to_class / class_norms + (
            sorted_states / member_norms
        ).take(ranks, axis=0)


def _softmax_cross_entropy(
    logits: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's natural log probability of its target and its softmax normaliser, given base-2 logits.

    ``logits`` is overwritten with the gradient of the loss multiplied by the normaliser.
    """
    target_indices = np.arange(0, logits.size, logits.shape[1]) + targets
    target_logits = logits.take(target_indices)
    norms = np.exp2(logits, out=logits) @ np.ones(logits.shape[1], logits.dtype)
    logits.ravel()[target_indices] -= norms
    return target_logits * math.log(2) - np.log(norms), norms[:, None]


class Trainer:
    """Trains a copy of a network with Adam and backpropagation through time, truncated to ``window`` steps."""

    def __init__(self, network: Network, end: int, window: int, rate: float) -> None:
        self.network = network.with_weights(network.weights.copy())
        self._end = end
        self._window = window
        self._rate = rate
        limits = network.with_weights(np.full_like(network.weights, np.inf))
        limits.to_class[:, :-1] = limits.to_member[:, :, :-1] = (
            _MAX_LOGIT / network.width
        )
        self._lower = -limits.weights
        self._upper = limits.weights
        self._mean = np.zeros_like(network.weights)
        self._square = np.zeros_like(network.weights)
        self._n_updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Train for one pass over concatenated documents. The last sequence is padded by wrapping to the start."""
        batch_size = int(
            np.clip(len(tokens) // (self._window * _MIN_UPDATES), 1, _MAX_BATCH_SIZE)
        )
        shape = (batch_size, -(-len(tokens) // batch_size))
        input_ids, targets = (
            np.resize(stream, shape).T.copy() for stream in (np.roll(tokens, 1), tokens)
        )
        state = np.zeros((self.network.width, batch_size), np.float32)
        for start in range(0, len(targets), self._window):
            steps = slice(start, start + self._window)
            grad, state = self.network.window_gradient(
                input_ids[steps], targets[steps], state, self._end
            )
            grad *= 1 / max(self._window * batch_size, float(np.linalg.norm(grad)))
            self._update(grad)

    def _update(self, grad: np.ndarray) -> None:
        self._n_updates += 1
        # The offset keeps the moments of unused weights out of the subnormal range, where arithmetic is slow.
        grad += 1e-15
        # Both moments are decayed sums, which the rate rescales to means. The gradient buffer is reused for the step.
        self._mean *= 0.9
        self._mean += grad
        self._square *= 0.99
        self._square += np.square(grad, out=grad)
        np.sqrt(self._square, out=grad)
        grad += 1e-4
        np.divide(self._mean, grad, out=grad)
        grad *= (
            self._rate
            * math.sqrt(1 - 0.99**self._n_updates)
            / (1 - 0.9**self._n_updates)
        )
        self.network.weights -= grad
        np.minimum(self.network.weights, self._upper, out=self.network.weights)
        np.maximum(self.network.weights, self._lower, out=self.network.weights)
