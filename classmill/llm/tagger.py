"""Character-level BiLSTM-CRF for tagging text spans.

The architecture follows Lample et al., "Neural Architectures for Named Entity Recognition"
(2016). Tag 0 is the outside tag. Arrays are time-major with windows on the last axis, and both
directions are computed together, so each time step takes only a few vectorized operations.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from classmill.llm.batches import counts_to_offsets, concat_ranges
from classmill.llm.learning import Adam, Weights, init_weight_matrix

EMBEDDING_DIM = 8
HIDDEN_DIM = 12
TARGET_CHARS = 256
CONTEXT_CHARS = 32
WINDOWS_PER_BATCH = 512

# Characters map to their first UTF-8 byte, and all digits to "0". None maps to PAD_SYMBOL.
PAD_SYMBOL = 0x80
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def encode_symbols(text: str) -> bytes:
    """Encode text as one symbol byte per code point."""
    return text.encode().translate(_DIGITS_TO_ZERO, _CONTINUATION_BYTES)


class Tagger:
    """BiLSTM-CRF span tagger. An untrained tagger predicts no spans."""

    def __init__(self, n_tags: int, seed: int = 0):
        self._random = np.random.default_rng(seed)
        n_inputs = HIDDEN_DIM + EMBEDDING_DIM + 1
        self.weights: Weights = {
            "embedding": init_weight_matrix(self._random, (256, EMBEDDING_DIM), 1),
            "gates": init_weight_matrix(
                self._random, (2, 4 * HIDDEN_DIM, n_inputs), n_inputs
            ),
            "output": np.zeros((2, n_tags, HIDDEN_DIM), np.float32),
            "transitions": np.zeros((n_tags, n_tags), np.float32),
        }
        self.weights["gates"][:, HIDDEN_DIM : 2 * HIDDEN_DIM, -1] += 1
        self.weights["transitions"] -= 2 * (1 - np.eye(n_tags))

    def fit(
        self, symbols: np.ndarray, tags: np.ndarray, n_steps: int, batch_size: int = 48
    ) -> None:
        """Train by maximum likelihood. ``symbols`` and ``tags`` hold one window per row."""
        optimizer = Adam(self.weights)
        for step in range(n_steps if len(symbols) else 0):
            batch = self._random.integers(len(symbols), size=batch_size)
            _, gradients = self.loss_and_gradients(symbols[batch].T, tags[batch].T)
            norm = np.sqrt(
                sum(np.square(gradient).sum() for gradient in gradients.values())
            )
            clipped = {
                name: gradient / max(norm, 1) for name, gradient in gradients.items()
            }
            optimizer.step(clipped, 0.03 * (1 - step / n_steps))

    def spans(self, texts: Sequence[str]) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(text_index, start, tag, end)`` for each predicted span.

        Overlapping windows are decoded independently. Each character takes its tag from the
        window with context on both sides of it. Spans are then extracted from the full text's
        tag sequence, so a span can cross any number of windows.
        """
        encoded = [encode_symbols(text) for text in texts]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        n_windows = -(-lengths // TARGET_CHARS)
        pad = bytes([PAD_SYMBOL])
        padded_lengths = n_windows * TARGET_CHARS + CONTEXT_CHARS
        padded = (
            symbols.ljust(length, pad)
            for symbols, length in zip(encoded, padded_lengths)
        )
        stream = pad * CONTEXT_CHARS + b"".join(padded)
        if not n_windows.any():
            return
        windows = np.lib.stride_tricks.sliding_window_view(
            np.frombuffer(stream, np.uint8), TARGET_CHARS + 2 * CONTEXT_CHARS
        )[
            concat_ranges(
                counts_to_offsets(padded_lengths)[:-1], n_windows, TARGET_CHARS
            )
        ]
        batches = np.array_split(windows, -(-len(windows) // WINDOWS_PER_BATCH))
        tags = np.concatenate([self.decode(batch.T).T for batch in batches])
        tags = (tags * (windows != PAD_SYMBOL))[:, CONTEXT_CHARS:-CONTEXT_CHARS].ravel()

        offsets = counts_to_offsets(n_windows * TARGET_CHARS)
        bounds = np.union1d(np.flatnonzero(tags[1:] != tags[:-1]) + 1, offsets)
        is_span = tags[bounds[:-1]] > 0
        for start, end in zip(
            bounds[:-1][is_span].tolist(), bounds[1:][is_span].tolist()
        ):
            text_index = int(np.searchsorted(offsets, start, side="right")) - 1
            yield text_index, start - int(offsets[text_index]), int(
                tags[start]
            ), end - int(offsets[text_index])

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        """Return the most likely tag sequence for each window using Viterbi decoding."""
        transitions = self.weights["transitions"]
        scores = self.emissions(self.states(symbols))
        for position in range(1, len(scores)):
            scores[position] += (
                scores[position - 1, :, None] + transitions[:, :, None]
            ).max(axis=0)
        tags = np.zeros(symbols.shape, np.uint8)
        tags[-1] = scores[-1].argmax(axis=0)
        # Skip backtracking if the last tag and all backpointers of tag 0 are 0: there are no spans.
        outside_scores = scores[:-1] + transitions[:, :1]
        needs_backtrack = (
            outside_scores[:, 1:].max(axis=1) > outside_scores[:, 0]
        ).any(axis=0) | (tags[-1] > 0)
        scores = scores[:, :, needs_backtrack]
        path = tags[:, needs_backtrack]
        for position in range(len(scores) - 2, -1, -1):
            path[position] = (
                scores[position] + transitions[:, path[position + 1]]
            ).argmax(axis=0)
        tags[:, needs_backtrack] = path
        return tags

    def states(self, symbols: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Run the BiLSTM. Entry t holds the previous hidden state, input t and a bias input of 1.

        Gates use the sigmoid ``(1 + tanh) / 2`` so that one tanh call covers all four activations.
        """
        n_steps, n_windows = symbols.shape
        gate_weights = self.weights["gates"]
        dtype = self.weights["gates"].dtype
        states = np.empty(
            (n_steps + 1, 2, HIDDEN_DIM + EMBEDDING_DIM + 1, n_windows), dtype
        )
        states[0, :, :HIDDEN_DIM], states[:, :, -1] = 0, 1
        states[:-1, 0, HIDDEN_DIM:-1] = (
            self.weights["embedding"].take(symbols, axis=0).swapaxes(1, 2)
        )
        states[:-1, 1, HIDDEN_DIM:-1] = states[-2::-1, 0, HIDDEN_DIM:-1]
        cell = np.zeros((2, HIDDEN_DIM, n_windows), dtype)
        for step in range(n_steps):
            gates = gate_weights @ states[step]
            np.tanh(gates, out=gates)
            gates[:, : 3 * HIDDEN_DIM] += 1
            gates[:, : 3 * HIDDEN_DIM] *= 0.5
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                2, 4, HIDDEN_DIM, -1
            ).swapaxes(0, 1)
            prev_cell, cell = cell, forget_gate * cell
            cell += input_gate * candidate
            cell_tanh = np.tanh(cell)
            np.multiply(output_gate, cell_tanh, out=states[step + 1, :, :HIDDEN_DIM])
            if tape is not None:
                tape.append(
                    (
                        input_gate,
                        forget_gate,
                        output_gate,
                        candidate,
                        prev_cell,
                        cell_tanh,
                    )
                )
        return states

    def emissions(self, states: np.ndarray) -> np.ndarray:
        """Compute the emission score for each tag at each position."""
        scores = self.weights["output"] @ states[1:, :, :HIDDEN_DIM]
        return scores[:, 0] + scores[::-1, 1]

    def loss_and_gradients(
        self, symbols: np.ndarray, tags: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean negative log-likelihood per window and its backpropagated gradients."""
        tape: list = []
        states = self.states(symbols, tape)
        loss, d_emissions, d_transitions = self._crf_loss(self.emissions(states), tags)
        d_scores = np.stack([d_emissions, d_emissions[::-1]], axis=1).astype(
            states.dtype
        )
        d_outputs = self.weights["output"].mT @ d_scores

        input_gate, forget_gate, output_gate, candidate, prev_cell, cell_tanh = map(
            np.stack, zip(*tape)
        )
        d_hidden_d_cell = output_gate * (1 - cell_tanh**2)
        gate_derivatives = [
            2 * gate * (1 - gate) * factor
            for gate, factor in (
                (input_gate, candidate),
                (forget_gate, prev_cell),
                (output_gate, cell_tanh),
            )
        ]
        d_gates = np.concatenate(
            [*gate_derivatives, input_gate * (1 - candidate**2)], axis=2
        )
        d_states, d_cell = np.zeros_like(states), 0
        for step in reversed(range(len(symbols))):
            d_hidden = d_outputs[step] + d_states[step + 1, :, :HIDDEN_DIM]
            d_cell = d_cell + d_hidden * d_hidden_d_cell[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_states[step] = self.weights["gates"].mT @ d_gates[step]
            d_cell *= forget_gate[step]

        d_inputs = d_states[:-1, 0, HIDDEN_DIM:-1] + d_states[-2::-1, 1, HIDDEN_DIM:-1]
        d_embedding = [
            np.bincount(symbols.ravel(), row.ravel(), 256)
            for row in d_inputs.swapaxes(0, 1)
        ]
        return loss, {
            "embedding": np.stack(d_embedding, axis=1),
            "gates": (d_gates @ states[:-1].mT).sum(axis=0),
            "output": (d_scores @ states[1:, :, :HIDDEN_DIM].mT).sum(axis=0),
            "transitions": d_transitions,
        }

    def _crf_loss(
        self, emissions: np.ndarray, tags: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Compute the CRF loss and gradients with the scaled forward-backward algorithm.

        The gradients are the expected counts minus the observed counts.
        """
        transitions = self.weights["transitions"].astype(float)
        exp_transitions = np.exp(transitions)
        potentials = np.exp(emissions.astype(float))
        forward = potentials.copy()
        backward = np.ones_like(potentials)
        scales = np.empty((len(tags), 1, tags.shape[1]))
        for position in range(len(tags)):
            if position:
                forward[position] *= exp_transitions.T @ forward[position - 1]
            scales[position] = forward[position].sum(axis=0)
            forward[position] /= scales[position]
        potentials /= scales
        for position in range(len(tags) - 1, 0, -1):
            backward[position - 1] = exp_transitions @ (
                potentials[position] * backward[position]
            )

        observed = np.eye(len(exp_transitions))[tags].swapaxes(1, 2)
        observed_transitions = (observed[:-1] @ observed[1:].mT).sum(axis=0)
        expected_transitions = exp_transitions * (
            forward[:-1] @ (potentials * backward)[1:].mT
        ).sum(axis=0)
        gold_score = (observed * emissions).sum() + (
            observed_transitions * transitions
        ).sum()
        n_windows = tags.shape[1]
        return (
            (np.log(scales).sum() - gold_score) / n_windows,
            (forward * backward - observed) / n_windows,
            (expected_transitions - observed_transitions) / n_windows,
        )
