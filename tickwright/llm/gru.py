"""Per-task NumPy routines for the recurrent language model: a GRU with a class-factored softmax.

Token ids (``units``) start at 0; token 0 ends a document and also starts the next. Tokens are
grouped into classes, and P(token) = P(class | state) * P(token | class, state), which replaces one
large softmax with two small ones. Class ``c`` covers the ids in ``[classes[c], classes[c + 1])``.

Activations have one column per sequence and one slice each for update, reset and candidate.
"""

from itertools import pairwise

import numpy as np

from tickwright.llm.arrays import (
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    find_run_offsets,
)

END_TOKEN_ID = 0

Weights = dict[str, np.ndarray]

_SCORING_BATCH_SIZE = 16_384
_MAX_SAFE_LOGIT = 70
_ADAM_BETAS = (0.9, 0.99)


def build_frequency_classes(prior: np.ndarray, n_classes: int) -> np.ndarray:
    """Return the offsets of up to ``n_classes`` classes, with frequent tokens in smaller classes.

    Balancing the sum of square-root frequencies minimizes the expected class size. See Zweig
    and Makarychev, "Speed Regularization and Optimality in Word Classing", ICASSP 2013.
    """
    sqrt_prior = np.sqrt(prior)
    return find_run_offsets(
        (np.cumsum(sqrt_prior) - sqrt_prior) * n_classes // sqrt_prior.sum()
    )


def initialize_weights(
    prior: np.ndarray, classes: np.ndarray, n_hidden: int, seed: int
) -> Weights:
    """Initialize the network to predict ``prior`` (positive token frequencies) in any context."""
    rng = np.random.default_rng(seed)
    class_priors = np.add.reduceat(prior, classes[:-1])
    weights = {
        "embedding": rng.normal(0, 1, (len(prior), n_hidden)),
        "input": rng.normal(0, n_hidden**-0.5, (3, n_hidden, n_hidden)),
        "recurrent": rng.normal(0, 0.5 * n_hidden**-0.5, (3, n_hidden, n_hidden)),
        "gate_bias": np.zeros((3, 1, n_hidden)),
        "classes": np.zeros((len(class_priors), n_hidden + 1)),
        "members": np.zeros((len(prior), n_hidden + 1)),
    }
    # Initialize the update gate biases for memory timescales of about 1 to 30 tokens.
    weights["gate_bias"][0, 0] = np.linspace(-2, 3.5, n_hidden)
    weights["classes"][:, -1] = np.log(class_priors / prior.sum())
    weights["members"][:, -1] = np.log(
        prior / np.repeat(class_priors, np.diff(classes))
    )
    return {name: values.astype(np.float32) for name, values in weights.items()}


class Trainer:
    """Trains a copy of the weights with Adam and truncated backpropagation through time."""

    def __init__(
        self,
        weights: Weights,
        classes: np.ndarray,
        learning_rate: float,
        window: int,
        n_lanes: int,
    ):
        self._classes = classes
        self.weights = {name: values.copy() for name, values in weights.items()}
        self._learning_rate = learning_rate
        self._window = window
        self._n_lanes = n_lanes
        self._moments = {
            n: np.zeros((2, *w.shape), w.dtype) for n, w in weights.items()
        }
        self._n_steps = 0

    def learn(self, units: np.ndarray) -> None:
        """Train for one epoch on concatenated documents, split into parallel sequences (lanes).

        The hidden state carries over between windows; gradients are truncated at window boundaries.
        """
        n_lanes = min(self._n_lanes, -(-len(units) // self._window**2))
        padding = (0, -len(units) % n_lanes)
        inputs, targets, loss_mask = (
            np.pad(values, padding).reshape(n_lanes, -1).T.copy()
            for values in (np.roll(units, 1), units, np.ones(len(units), bool))
        )
        state = np.zeros((self.weights["embedding"].shape[1], n_lanes), np.float32)
        for start in range(0, len(inputs), self._window):
            window = slice(start, start + self._window)
            grads, state = gradients(
                self.weights,
                self._classes,
                inputs[window],
                targets[window],
                loss_mask[window],
                state,
            )
            self._descend(grads)

    def _descend(self, grads: Weights) -> None:
        self._n_steps += 1
        bias_correction1, bias_correction2 = (
            1 - beta**self._n_steps for beta in _ADAM_BETAS
        )
        step_size = self._learning_rate * bias_correction2**0.5 / bias_correction1
        for name, grad in grads.items():
            exp_avg, exp_avg_sq = self._moments[name]
            exp_avg += (1 - _ADAM_BETAS[0]) * (grad - exp_avg)
            exp_avg_sq += (1 - _ADAM_BETAS[1]) * (grad * grad - exp_avg_sq)
            # Gradients are summed over tokens; the epsilon damps updates to rarely used weights.
            self.weights[name] -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 0.1)


def gradients(
    weights: Weights,
    classes: np.ndarray,
    inputs: np.ndarray,
    targets: np.ndarray,
    loss_mask: np.ndarray,
    state: np.ndarray,
) -> tuple[Weights, np.ndarray]:
    """Return the gradients of the negative log-likelihood, and the final hidden state.

    Only tokens where ``loss_mask`` is true contribute to the loss. ``inputs``, ``targets`` and
    ``loss_mask`` have one row per time step and one column per sequence.
    """
    n_hidden = len(state)
    carry_mask = (inputs != END_TOKEN_ID).astype(state.dtype)
    embedding, w_input, w_recurrent = _prepare_cell_weights(weights)
    embedded = embedding.take(inputs, axis=0)
    step_cache = []
    states = np.empty((*inputs.shape, n_hidden), state.dtype)
    for step in range(len(inputs)):
        prev_state = state * carry_mask[step]
        state, activations = _cell(w_recurrent, w_input @ embedded[step].T, prev_state)
        states[step] = state.T
        step_cache.append((prev_state, *activations))

    softmax = _HierarchicalSoftmax(
        weights, classes, states.reshape(-1, n_hidden), targets.ravel()
    )
    grads, d_output = softmax.gradients(loss_mask.ravel())
    d_output = d_output.reshape(states.shape)
    d_state = np.zeros_like(state)
    d_w_input, d_w_recurrent, d_embedded = map(
        np.zeros_like, (w_input, w_recurrent, states)
    )
    d_cell = np.empty((3 * n_hidden, state.shape[1]), state.dtype)
    d_update, d_reset, d_candidate_proj = d_cell.reshape(3, *state.shape)
    for step, (prev_state, update, reset, candidate_proj, candidate) in reversed(
        list(enumerate(step_cache))
    ):
        d_state += d_output[step].T
        d_carry = d_state * update
        d_state -= d_carry
        np.multiply(d_state * update, prev_state - candidate, out=d_update)
        d_candidate = d_state * (1 - candidate * candidate)
        np.multiply(d_candidate, reset, out=d_candidate_proj)
        np.multiply(d_candidate_proj * candidate_proj, 1 - reset, out=d_reset)
        d_w_recurrent += d_cell @ prev_state.T
        d_state = (d_carry + w_recurrent.T @ d_cell) * carry_mask[step]
        # The candidate's input projection bypasses the reset gate.
        d_candidate_proj[:] = d_candidate
        d_w_input += d_cell @ embedded[step]
        d_embedded[step] = d_cell.T @ w_input[:, :-1]

    d_w_input = d_w_input.reshape(3, n_hidden, -1).mT
    grads["input"], grads["gate_bias"] = d_w_input[:, :-1], d_w_input[:, -1:]
    grads["recurrent"] = d_w_recurrent.reshape(3, n_hidden, -1).mT
    flat_indices = (
        np.arange(weights["embedding"].size).reshape(-1, n_hidden).take(inputs, axis=0)
    )
    d_embedding = np.bincount(
        flat_indices.ravel(), d_embedded.ravel(), weights["embedding"].size
    )
    grads["embedding"] = d_embedding.reshape(-1, n_hidden).astype(state.dtype)
    return grads, state


def log_likelihoods(
    weights: Weights, classes: np.ndarray, units: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each document's natural log-probability, given concatenated tokens and ``lengths``.

    Documents are scored as packed sequences, longest first, each keeping its state to its end.
    """
    longest_first = np.argsort(-lengths, kind="stable")
    doc_starts = lengths_to_offsets(lengths)[longest_first]
    log_probs = np.zeros(len(lengths))
    n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    embedding, w_input, w_recurrent = _prepare_cell_weights(weights)
    state = np.zeros((w_recurrent.shape[1], len(lengths)), w_recurrent.dtype)
    for start_step, end_step in pairwise(
        find_run_offsets(lengths_to_offsets(n_active)[:-1] // _SCORING_BATCH_SIZE)
    ):
        batch_sizes = n_active[start_step:end_step]
        sequence_ids = concat_ranges(np.zeros_like(batch_sizes), batch_sizes)
        positions = doc_starts[sequence_ids] + np.repeat(
            np.arange(start_step, end_step), batch_sizes
        )
        embedded = embedding.take(units[positions - 1], axis=0)
        states = np.empty((len(positions), len(state)), state.dtype)
        for start, end in pairwise(lengths_to_offsets(batch_sizes).tolist()):
            state, _ = _cell(
                w_recurrent, w_input @ embedded[start:end].T, state[:, : end - start]
            )
            states[start:end] = state.T
        softmax = _HierarchicalSoftmax(weights, classes, states, units[positions])
        log_probs[longest_first[: batch_sizes[0]]] += np.bincount(
            sequence_ids, softmax.log_probabilities()
        )
    return log_probs


def _prepare_cell_weights(
    weights: Weights,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the embedding with a bias column, and the gate-stacked input and recurrent weights."""
    gate_weights = (
        np.concatenate([weights["input"], weights["gate_bias"]], axis=1),
        weights["recurrent"],
    )
    return _append_bias_column(weights["embedding"]), *(
        m.mT.reshape(-1, m.shape[1]) for m in gate_weights
    )


def _append_bias_column(matrix: np.ndarray) -> np.ndarray:
    return np.concatenate([matrix, np.ones((len(matrix), 1), matrix.dtype)], axis=1)


def _cell(
    w_recurrent: np.ndarray, input_proj: np.ndarray, state: np.ndarray
) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Return the next state and the activations for backpropagation. Overwrites ``input_proj``."""
    input_proj = input_proj.reshape(3, *state.shape)
    hidden_proj = (w_recurrent @ state).reshape(3, *state.shape)
    gates = input_proj[:2]
    update = input_proj[0]
    reset = input_proj[1]
    candidate = input_proj[2]
    gates += hidden_proj[:2]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates += 1
    gates *= 0.5
    candidate += reset * hidden_proj[2]
    np.tanh(candidate, out=candidate)
    return candidate + update * (state - candidate), (
        update,
        reset,
        hidden_proj[2],
        candidate,
    )


class _HierarchicalSoftmax:
    """Two-level softmax over a token batch, sorted so that each class needs one matrix product."""

    def __init__(
        self,
        weights: Weights,
        classes: np.ndarray,
        states: np.ndarray,
        targets: np.ndarray,
    ):
        self._weights = weights
        self._order = np.argsort(targets, kind="stable")
        self._states = _append_bias_column(states.take(self._order, axis=0))
        targets = targets[self._order].astype(np.intp)
        class_offsets = np.searchsorted(targets, classes)
        # One entry per softmax: (weight name, row slice, token slice, target row of each token).
        self._softmaxes = [
            ("classes", slice(None), slice(None), offsets_to_segment_ids(class_offsets))
        ] + [
            (
                "members",
                slice(*id_range),
                slice(start, end),
                targets[start:end] - id_range[0],
            )
            for id_range, (start, end) in zip(
                pairwise(classes.tolist()), pairwise(class_offsets.tolist())
            )
            if start < end
        ]
        # Hidden states lie in [-1, 1], so each logit is bounded by the L1 norm of its weight row.
        logit_bound = max(
            np.abs(weights[name]).sum(axis=1).max() for name in ("classes", "members")
        )
        self._may_overflow = logit_bound > _MAX_SAFE_LOGIT

    def log_probabilities(self) -> np.ndarray:
        """Return the log-probability of each target."""
        log_probs = np.zeros(len(self._order))
        columns = np.arange(len(self._order))
        for name, rows, tokens, labels in self._softmaxes:
            logits = self._logits(self._weights[name][rows], tokens)
            target_logits = logits.take(labels * len(labels) + columns[: len(labels)])
            log_probs[tokens] += target_logits - np.log(
                np.exp(logits, out=logits).sum(axis=0)
            )
        return self._unsorted(log_probs)

    def gradients(self, loss_mask: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Return the gradients with respect to the output weights and the hidden states."""
        self._states[~loss_mask[self._order]] = 0
        grads = {
            name: np.zeros_like(self._weights[name]) for name in ("classes", "members")
        }
        d_states = np.zeros_like(self._states[:, :-1])
        columns = np.arange(len(self._order))
        for name, rows, tokens, labels in self._softmaxes:
            matrix = self._weights[name][rows]
            d_logits = self._logits(matrix, tokens)
            np.exp(d_logits, out=d_logits)
            d_logits *= 1 / d_logits.sum(axis=0)
            d_logits.ravel()[labels * len(labels) + columns[: len(labels)]] -= 1
            grads[name][rows] = d_logits @ self._states[tokens]
            d_states[tokens] += d_logits.T @ matrix[:, :-1]
        d_states = self._unsorted(d_states)
        d_states[~loss_mask] = 0
        return grads, d_states

    def _logits(self, matrix: np.ndarray, tokens: slice) -> np.ndarray:
        logits = matrix @ self._states[tokens].T
        return logits - logits.max(axis=0) if self._may_overflow else logits

    def _unsorted(self, rows: np.ndarray) -> np.ndarray:
        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        return rows.take(inverse_order, axis=0)
