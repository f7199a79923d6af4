"""A small BiLSTM-CRF sequence tagger implemented in NumPy (Lample et al., 2016).

Arrays have shape (position, feature, sequence), so each time step of a batch takes only a few
operations on contiguous memory. Tag 0 means "outside any span".
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Tagger(NamedTuple):
    """Model weights. ``gates`` and ``outputs`` are indexed by direction: forward, then backward."""

    embeddings: np.ndarray
    gates: np.ndarray
    outputs: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls, symbol_classes: np.ndarray, tags: int, width: int, hidden: int, seed: int
    ) -> Tagger:
        """Initialize a model with random weights.

        Symbols in the same class share an initial embedding, giving rare ones a sensible default.
        """
        rng = np.random.default_rng(seed)
        embeddings = rng.normal(size=(width, symbol_classes.max() + 1))[
            :, symbol_classes
        ]
        gates = rng.normal(
            0, 0.8 / np.sqrt(width + hidden), (2, 4 * hidden, width + hidden + 1)
        )
        gates[:, hidden : 2 * hidden, -1] = np.linspace(0, 2, hidden)
        outputs = rng.normal(0, 0.3, (2, tags, hidden + 1))
        outputs[:, 0, -1] = 1
        weights = (embeddings, gates, outputs, np.zeros((tags, tags)))
        return cls(*(np.ascontiguousarray(param, np.float32) for param in weights))

    def trained(
        self,
        symbols: np.ndarray,
        tags: np.ndarray,
        steps: int,
        seed: int,
        batch_size: int = 96,
    ) -> Tagger:
        """Return a copy of the model after ``steps`` Adam updates on random mini-batches."""
        rng = np.random.default_rng(seed)
        model = Tagger(*(param.copy() for param in self))
        first_moments, second_moments = (
            [np.zeros_like(param) for param in self] for _ in range(2)
        )
        for step in range(1, steps + 1):
            batch = rng.integers(symbols.shape[1], size=batch_size)
            _, gradients = model.loss_and_gradients(symbols[:, batch], tags[:, batch])
            grad_norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients)
            )
            learning_rate = 0.04 * min(step / 10, 1, 2.5 * (1.02 - step / steps))
            for weights, gradient, m, v in zip(
                model, gradients, first_moments, second_moments
            ):
                gradient /= max(grad_norm / 3, 1)
                m += 0.1 * (gradient - m)
                v += 0.02 * (np.square(gradient) - v)
                weights -= learning_rate * m / (np.sqrt(v / (1 - 0.98**step)) + 1e-4)
        return model

    def emissions(self, symbols: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Score each tag at each position. ``cache`` collects activations for backpropagation."""
        (seq_len, batch_size), width, hidden = (
            symbols.shape,
            len(self.embeddings),
            self._hidden,
        )
        dtype = self.gates.dtype
        scores = np.zeros((seq_len, len(self.transitions), batch_size), dtype)
        # Each direction's input is the symbol embedding, its previous hidden state and a bias term.
        inputs = np.zeros((2, width + hidden + 1, batch_size), dtype)
        inputs[:, -1] = 1
        cell = np.zeros((2, hidden, batch_size), dtype)
        for step in range(seq_len):
            for direction, position in enumerate((step, -1 - step)):
                self.embeddings.take(
                    symbols[position], 1, inputs[direction, :width], "clip"
                )
            gates = self.gates @ inputs
            np.tanh(gates, out=gates)
            # A sigmoid is a rescaled tanh, so one tanh call covers all four gates.
            gates[:, : 3 * hidden] += 1
            gates[:, : 3 * hidden] *= 0.5
            input_gate, forget_gate, output_gate, candidate = self._split(gates)
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * candidate
            cell_tanh = np.tanh(cell)
            if cache is not None:
                cache.append((inputs.copy(), gates, prev_cell, cell_tanh))
            np.multiply(output_gate, cell_tanh, out=inputs[:, width:-1])
            forward, backward = self.outputs @ inputs[:, width:]
            scores[step] += forward
            scores[-1 - step] += backward
        return scores

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """Decode the most likely tags for each sequence with the Viterbi algorithm."""
        tags = np.zeros((len(scores), scores.shape[2]), np.int8)
        if len(candidates := np.flatnonzero(self._may_hold_spans(scores))):
            trellis = scores.take(candidates, axis=2)
            for t in range(1, len(trellis)):
                trellis[t] += (
                    trellis[t - 1, :, None] + self.transitions[:, :, None]
                ).max(axis=0)
            tags[-1, candidates] = next_tags = trellis[-1].argmax(axis=0)
            for t in range(len(trellis) - 2, -1, -1):
                next_tags = (trellis[t] + self.transitions[:, next_tags]).argmax(axis=0)
                tags[t, candidates] = next_tags
        return tags

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Tagger]:
        """Return the mean negative log-likelihood of the tags and its gradient for all weights."""
        cache, width = [], len(self.embeddings)
        loss, d_scores, d_transitions = self._crf_gradients(
            self.emissions(symbols, cache), tags
        )
        inputs, gates, prev_cell, cell_tanh = map(np.stack, zip(*cache))
        input_gate, forget_gate, output_gate, candidate = self._split(gates)

        # From here on, positions follow each direction's processing order.
        d_scores = np.stack([d_scores, d_scores[::-1]], axis=1)
        outputs = np.concatenate([output_gate * cell_tanh, inputs[:, :, -1:]], axis=2)
        d_outputs = self.outputs[:, :, :-1].swapaxes(1, 2) @ d_scores
        d_gates = np.concatenate(
            [
                2 * input_gate * (1 - input_gate) * candidate,
                2 * forget_gate * (1 - forget_gate) * prev_cell,
                2 * output_gate * (1 - output_gate) * cell_tanh,
                (1 - np.square(candidate)) * input_gate,
            ],
            axis=2,
        )
        dh_dc = output_gate * (1 - np.square(cell_tanh))
        transposed_weights = self.gates.swapaxes(1, 2)
        d_inputs = np.empty_like(inputs)
        d_cell = 0
        d_recurrent = 0
        for step in reversed(range(len(symbols))):
            d_hidden = d_outputs[step] + d_recurrent
            d_cell = d_cell + d_hidden * dh_dc[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
            np.matmul(transposed_weights, d_gates[step], out=d_inputs[step])
            d_cell = d_cell * forget_gate[step]
            d_recurrent = d_inputs[step, :, width:-1]

        d_embedded = (d_inputs[:, 0, :width] + d_inputs[::-1, 1, :width]).swapaxes(0, 1)
        vocab_size = self.embeddings.shape[1]
        return loss, Tagger(
            np.stack(
                [
                    np.bincount(symbols.ravel(), row.ravel(), vocab_size)
                    for row in d_embedded
                ]
            ),
            (d_gates @ inputs.swapaxes(2, 3)).sum(axis=0),
            (d_scores @ outputs.swapaxes(2, 3)).sum(axis=0),
            d_transitions,
        )

    def _may_hold_spans(self, scores: np.ndarray) -> np.ndarray:
        """Return False for sequences whose best path is provably all zeros (the common case).

        Transition scores between nonzero tags are bounded by an entry term plus an exit term per
        tag. The gain of any nonzero run over the all-zero path is then at most a maximum subarray
        sum.
        """
        transitions = self.transitions - self.transitions[0, 0]
        entry_bounds = np.maximum(transitions.diagonal()[1:], 0)
        exit_bounds = np.maximum((transitions[1:, 1:] - entry_bounds).max(axis=1), 0)
        start_gain = (transitions[0, 1:] - entry_bounds).max()
        end_gain = (transitions[1:, 0] - exit_bounds).max()
        tag_bounds = (entry_bounds + exit_bounds)[:, None]
        running_gain, max_gain = np.zeros((2, scores.shape[2]), scores.dtype)
        for t, step_scores in enumerate(scores):
            if t:
                np.maximum(max_gain, running_gain + end_gain, out=max_gain)
                np.maximum(running_gain, start_gain, out=running_gain)
            running_gain += (step_scores[1:] + tag_bounds).max(axis=0) - step_scores[0]
        return np.maximum(max_gain, running_gain) > 0

    def _crf_gradients(
        self, scores: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the loss and its score and transition gradients using scaled forward-backward."""
        batch_size = scores.shape[2]
        exp_transitions = np.exp(self.transitions.astype(float))
        shifted = (scores - scores.max(axis=1, keepdims=True)).astype(float)
        potentials = np.exp(shifted)
        alpha = potentials.copy()
        beta = np.ones_like(potentials)
        scales = np.empty(tags.shape)
        for t in range(len(scores)):
            if t:
                alpha[t] *= exp_transitions.T @ alpha[t - 1]
            scales[t] = alpha[t].sum(axis=0)
            alpha[t] /= scales[t]
        potentials /= scales[:, None]
        for t in range(len(scores) - 1, 0, -1):
            potentials[t] *= beta[t]
            beta[t - 1] = exp_transitions @ potentials[t]

        one_hot = (tags[:, None] == np.arange(len(exp_transitions))[:, None]).astype(
            float
        )
        expected = exp_transitions * (alpha[:-1] @ potentials[1:].swapaxes(1, 2)).sum(
            axis=0
        )
        observed = (one_hot[:-1] @ one_hot[1:].swapaxes(1, 2)).sum(axis=0)
        loss = (
            np.log(scales).sum()
            - (one_hot * shifted).sum()
            - (observed * self.transitions).sum()
        )
        d_scores = ((alpha * beta - one_hot) / batch_size).astype(scores.dtype)
        return loss / batch_size, d_scores, (expected - observed) / batch_size

    @property
    def _hidden(self) -> int:
        return self.gates.shape[1] // 4

    def _split(self, gates: np.ndarray) -> list[np.ndarray]:
        size = self._hidden
        return [gates[..., i * size : (i + 1) * size, :] for i in range(4)]
