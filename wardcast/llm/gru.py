"""A small GRU language model with a class-factored softmax, trained and run within a single task.

Hidden states are stored feature-major, (units, batch), so that each gate is a contiguous block.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from wardcast.llm.text import sizes_to_offsets, expand_runs

WINDOW = 16
MAX_LANES = 512
MIN_UPDATES = 128
SCORED_AT_ONCE = 16_384
GRADIENT_CLIP = 1.0
ADAM_BETAS = (0.9, 0.99)


class PackedSequences(NamedTuple):
    """Concatenated documents, where ``inputs[t]`` is used to predict ``targets[t]``."""

    inputs: np.ndarray
    targets: np.ndarray
    lengths: np.ndarray


class ParameterViews(NamedTuple):
    """Named views into a flat parameter or gradient vector."""

    embedding: np.ndarray
    from_input: np.ndarray
    gate_bias: np.ndarray
    from_state: np.ndarray
    to_class: np.ndarray
    class_bias: np.ndarray
    to_word: np.ndarray
    word_bias: np.ndarray


@dataclass(frozen=True)
class Network:
    """GRU architecture. Class ``c`` spans word ids from ``class_starts[c]`` to the next start."""

    n_inputs: int
    units: int
    class_starts: np.ndarray

    @classmethod
    def for_counts(
        cls, counts: np.ndarray, n_inputs: int, units: int, classes: int
    ) -> Network:
        """Balance word classes by total sqrt frequency, so frequent words get small classes."""
        mass = np.sqrt(counts)
        bins = np.floor(classes * (np.cumsum(mass) - mass) / mass.sum())
        return cls(
            n_inputs,
            units,
            np.append(np.flatnonzero(np.diff(bins, prepend=-1)), len(bins)),
        )

    def _shapes(self) -> list[tuple[int, ...]]:
        units = self.units
        classes = len(self.class_starts) - 1
        words = self.class_starts[-1]
        gates = [(3 * units, units), (3 * units, 1), (3 * units, units)]
        return [
            (self.n_inputs, units),
            *gates,
            (classes, units),
            (classes,),
            (words, units),
            (words,),
        ]

    def layers(self, params: np.ndarray) -> ParameterViews:
        shapes = self._shapes()
        parts = np.split(params, np.cumsum([np.prod(shape) for shape in shapes[:-1]]))
        return ParameterViews(
            *(part.reshape(shape) for part, shape in zip(parts, shapes))
        )

    def initial(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Initialise the parameters so that the model predicts the unigram distribution."""
        size = sum(np.prod(shape) for shape in self._shapes())
        params = (
            np.random.default_rng(seed)
            .normal(0, self.units**-0.5, size)
            .astype(np.float32)
        )
        layers = self.layers(params)
        layers.to_class[:] = layers.to_word[:] = layers.gate_bias[:] = 0
        layers.word_bias[:] = np.log(counts)
        layers.class_bias[:] = np.log(np.add.reduceat(counts, self.class_starts[:-1]))
        return params

    def train(
        self, params: np.ndarray, sequences: PackedSequences, lr: float
    ) -> np.ndarray:
        """Return the parameters after one epoch of Adam with truncated backpropagation through time.

        The tokens are split into a batch of parallel streams (lanes). Each stream's hidden state
        carries over between windows and resets at document starts; gradients stop at window
        boundaries.
        """
        n_tokens = len(sequences.targets)
        batch_size = int(np.clip(n_tokens // (WINDOW * MIN_UPDATES), 8, MAX_LANES))
        n_updates = -(-n_tokens // (batch_size * WINDOW))
        state_mask = np.ones(n_tokens, np.float32)
        state_mask[sizes_to_offsets(sequences.lengths)[:-1]] = 0
        # Pad the last stream by wrapping around to the beginning.
        batched = [
            np.resize(values, (batch_size, n_updates, WINDOW)).transpose(1, 2, 0)
            for values in (sequences.inputs, sequences.targets, state_mask)
        ]
        params = params.copy()
        state = np.zeros((self.units, batch_size), np.float32)
        moment1, moment2, (beta1, beta2) = (
            np.zeros_like(params),
            np.zeros_like(params),
            ADAM_BETAS,
        )
        for step, window in enumerate(zip(*batched), 1):
            _, gradient, state = self.gradient(
                params, state, *map(np.ascontiguousarray, window)
            )
            # Use in-place operations, since every step updates all parameters.
            gradient *= (1 - beta1) / max(1.0, np.linalg.norm(gradient) / GRADIENT_CLIP)
            moment1 *= beta1
            moment1 += gradient
            gradient *= gradient
            gradient *= (1 - beta2) / (1 - beta1) ** 2
            moment2 *= beta2
            moment2 += gradient
            update = np.sqrt(moment2, out=gradient)
            update += 1e-5
            np.divide(moment1, update, out=update)
            update *= lr * (1 - beta2**step) ** 0.5 / (1 - beta1**step)
            params -= update
        return params

    def gradient(
        self,
        params: np.ndarray,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        state_mask: np.ndarray,
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the mean loss, its gradient and the final state for a (steps, batch) window."""
        gradient = np.zeros_like(params)
        units = self.units
        layers = self.layers(params)
        grads = self.layers(gradient)
        embedded = layers.embedding.take(inputs, axis=0)
        states, activations = np.empty_like(embedded), []
        with np.errstate(over="ignore"):
            for step, step_input in enumerate(embedded):
                prev_state = state * state_mask[step]
                state, *cache = self._step(
                    layers, prev_state, self._drive(layers, step_input)
                )
                states[step] = state.T
                activations.append((prev_state, *cache))

        log_probs, d_states = self._output(
            layers, states.reshape(-1, units), targets.ravel(), grads
        )
        d_states = d_states.reshape(states.shape)
        d_state = np.zeros_like(state)
        d_embedded = np.empty((units, *inputs.shape), params.dtype)
        d_preact = np.empty((3 * units, inputs.shape[1]), params.dtype)
        d_reset, d_update, d_candidate = np.split(d_preact, 3)
        for step in reversed(range(len(inputs))):
            prev_state, gates, recurrent, candidate, gated_delta = activations.pop()
            reset_gate = gates[:units]
            update_gate = gates[units:]
            d_state += d_states[step].T
            d_candidate_out = d_state * (1 - update_gate)
            np.multiply(d_candidate_out, gated_delta, out=d_update)
            np.multiply(d_candidate_out, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_candidate, recurrent, out=d_reset)
            d_reset *= 1 - reset_gate
            grads.from_input[:] += d_preact @ embedded[step]
            grads.gate_bias[:, 0] += _row_sums(d_preact)
            np.matmul(layers.from_input.T, d_preact, out=d_embedded[:, step])
            d_candidate *= reset_gate
            grads.from_state[:] += d_preact @ prev_state.T
            d_state *= update_gate
            d_state += layers.from_state.T @ d_preact
            d_state *= state_mask[step]
        input_ids = inputs.ravel().astype(np.intp)
        for unit, values in enumerate(d_embedded):
            grads.embedding[:, unit] = np.bincount(
                input_ids, values.ravel(), self.n_inputs
            )
        gradient *= 1 / inputs.size
        return -log_probs.mean(), gradient, state

    def log_likelihoods(
        self, params: np.ndarray, sequences: PackedSequences
    ) -> np.ndarray:
        """Return each document's log-likelihood in nats, carrying its hidden state throughout.

        Documents are batched by descending length, and each leaves the batch when it ends.
        """
        layers = self.layers(params)
        order = np.argsort(-sequences.lengths, kind="stable")
        starts = sizes_to_offsets(sequences.lengths)[order]
        lengths = sequences.lengths[order]
        state = np.zeros((self.units, len(order)), params.dtype)
        totals, offset = np.zeros(len(order)), 0
        while offset < lengths[0]:
            stop = min(offset + max(SCORED_AT_ONCE // state.shape[1], 1), lengths[0])
            batch_sizes = np.searchsorted(-lengths, -np.arange(offset, stop))
            step, seq_idx = expand_runs(batch_sizes)
            positions = starts[seq_idx] + offset + step
            input_proj = self._drive(
                layers, layers.embedding.take(sequences.inputs[positions], axis=0)
            )
            states = np.empty((len(positions), self.units), params.dtype)
            with np.errstate(over="ignore"):
                for start, end in pairwise(sizes_to_offsets(batch_sizes).tolist()):
                    state = self._step(
                        layers, state[:, : end - start], input_proj[:, start:end]
                    )[0]
                    states[start:end] = state.T
            log_probs, _ = self._output(layers, states, sequences.targets[positions])
            totals += np.bincount(order[seq_idx], log_probs, len(order))
            offset = stop
        return totals

    @staticmethod
    def _drive(layers: ParameterViews, embedded: np.ndarray) -> np.ndarray:
        input_proj = layers.from_input @ embedded.T
        input_proj += layers.gate_bias
        return input_proj

    def _step(
        self, layers: ParameterViews, state: np.ndarray, input_proj: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the next hidden state and the activations needed for the backward pass."""
        units = self.units
        state_proj = layers.from_state @ state
        gates = state_proj[: 2 * units]
        recurrent = state_proj[2 * units :]
        gates += input_proj[: 2 * units]
        _logistic(gates, 1)
        recurrent *= gates[:units]
        candidate = _logistic(input_proj[2 * units :] + recurrent, 2)
        candidate -= 1
        gated_delta = state - candidate
        gated_delta *= gates[units:]
        return candidate + gated_delta, gates, recurrent, candidate, gated_delta

    def _output(
        self,
        layers: ParameterViews,
        states: np.ndarray,
        targets: np.ndarray,
        grads: ParameterViews | None = None,
    ) -> tuple[np.ndarray, np.ndarray | None]:
        """Compute log P(class) + log P(word | class) per token, and gradients if given ``grads``."""
        order = np.argsort(targets, kind="stable")
        states = states.take(order, axis=0)
        targets = targets[order].astype(np.intp)
        bounds = np.searchsorted(targets, self.class_starts)
        log_probs, d_logits = _softmax(
            layers.to_class,
            layers.class_bias,
            states,
            expand_runs(np.diff(bounds))[0],
            bool(grads),
        )
        if grads:
            grads.to_class[:], grads.class_bias[:] = d_logits @ states, _row_sums(
                d_logits
            )
            d_states = d_logits.T @ layers.to_class
        for words, tokens in zip(
            pairwise(self.class_starts.tolist()), pairwise(bounds.tolist())
        ):
            words, tokens = slice(*words), slice(*tokens)
            if words.stop - words.start == 1 or tokens.start == tokens.stop:
                continue
            weights = layers.to_word[words]
            class_states = states[tokens]
            labels = targets[tokens] - words.start
            word_log_probs, d_logits = _softmax(
                weights, layers.word_bias[words], class_states, labels, bool(grads)
            )
            log_probs[tokens] += word_log_probs
            if grads:
                grads.to_word[words], grads.word_bias[words] = (
                    d_logits @ class_states,
                    _row_sums(d_logits),
                )
                d_states[tokens] += d_logits.T @ weights
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return log_probs[inverse_order], (
            d_states.take(inverse_order, axis=0) if grads else None
        )


def _logistic(values: np.ndarray, scale: int) -> np.ndarray:
    """Compute ``scale / (1 + exp(-scale * x))`` in place.

    This is the sigmoid for scale 1 and ``tanh(x) + 1`` for scale 2. NumPy's ``exp`` is twice as
    fast as its ``tanh``. Overflow is harmless because it gives the correct limit, zero.
    """
    values *= -scale
    np.exp(values, out=values)
    values += 1
    return np.divide(scale, values, out=values)


def _row_sums(values: np.ndarray) -> np.ndarray:
    """Sum each row by multiplying by a vector of ones, which is over twice as fast as ``sum``."""
    return values @ np.ones(values.shape[1], values.dtype)


def _softmax(
    weights: np.ndarray,
    bias: np.ndarray,
    states: np.ndarray,
    labels: np.ndarray,
    training: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each label's log-probability and, if training, the loss gradient w.r.t. the logits."""
    values = weights @ states.T
    flat_values = values.ravel()
    label_idx = labels * len(labels) + np.arange(len(labels))
    values += bias[:, None]
    values -= values.max(axis=0)
    logits = flat_values[label_idx]
    totals = np.exp(values, out=values).sum(axis=0)
    if training:
        values *= 1 / totals
        flat_values[label_idx] -= 1
    return logits - np.log(totals), values
