"""A small causal self-attention network that predicts the class of the next token.

It has one attention layer with a learned relative position bias, followed by a feed-forward layer
(Vaswani et al., "Attention Is All You Need", 2017). With a single head, the key and value
projections fold into the query and hidden weights, so embeddings serve as keys and values.

Texts are processed in sliding windows. Each window predicts ``TARGET_TOKENS`` tokens and uses the
preceding ``OVERLAP_TOKENS`` inputs only as context, so every token is predicted exactly once.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from classmill.llm.batches import counts_to_offsets, concat_ranges
from classmill.llm.learning import Weights, init_weight_matrix

EMBEDDING_DIM = 16
HIDDEN_DIM = 32
TARGET_TOKENS = 16
OVERLAP_TOKENS = 8
WINDOW_TOKENS = OVERLAP_TOKENS + TARGET_TOKENS
WINDOWS_PER_BATCH = 128

_DISTANCES = np.arange(OVERLAP_TOKENS, WINDOW_TOKENS)[:, None] - np.arange(
    WINDOW_TOKENS
)
_CAUSAL_MASK = _DISTANCES >= 0
_MAX_LOGIT = 40
_N_TILES = 8


class Windows(NamedTuple):
    """Input windows, targets for their last ``TARGET_TOKENS`` positions, and a non-padding mask."""

    inputs: np.ndarray
    targets: np.ndarray
    is_real: np.ndarray

    @classmethod
    def over(cls, tokens: np.ndarray, counts: np.ndarray, start: int) -> "Windows":
        """Build windows over concatenated texts, padding each text with the ``start`` token."""
        n_windows = -(-counts // TARGET_TOKENS)
        offsets = counts_to_offsets(n_windows * TARGET_TOKENS + OVERLAP_TOKENS + 1)
        padded_tokens = np.full(offsets[-1] + WINDOW_TOKENS + 1, start, np.int32)
        padded_tokens[concat_ranges(offsets[:-1] + OVERLAP_TOKENS + 1, counts)] = tokens
        windows = np.lib.stride_tricks.sliding_window_view(
            padded_tokens, WINDOW_TOKENS + 1
        )
        windows = windows[concat_ranges(offsets[:-1], n_windows, TARGET_TOKENS)]
        return cls(
            windows[:, :-1],
            windows[:, -TARGET_TOKENS:],
            windows[:, -TARGET_TOKENS:] != start,
        )

    def shuffled(self, rng: np.random.Generator) -> "Windows":
        """Return the windows in random order."""
        order = rng.permutation(len(self.inputs))
        return Windows(*(field.take(order, axis=0) for field in self))

    def batches(self) -> Iterator["Windows"]:
        """Yield mini-batches small enough to fit in the CPU cache."""
        for offset in range(0, len(self.inputs), WINDOWS_PER_BATCH):
            yield Windows(
                *(field[offset : offset + WINDOWS_PER_BATCH] for field in self)
            )


class _ForwardPass(NamedTuple):
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    seen: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


def init_weights(n_tokens: int, n_classes: int, seed: int = 0) -> Weights:
    """Initialize weights for uniform class probabilities and attention biased to nearby tokens."""
    rng = np.random.default_rng(seed)
    return {
        "embedding": init_weight_matrix(rng, (n_tokens, EMBEDDING_DIM), EMBEDDING_DIM),
        "query": init_weight_matrix(rng, (EMBEDDING_DIM, EMBEDDING_DIM), EMBEDDING_DIM),
        "distance": -0.5 * np.arange(WINDOW_TOKENS, dtype=np.float32),
        "hidden": init_weight_matrix(
            rng, (2 * EMBEDDING_DIM, HIDDEN_DIM), EMBEDDING_DIM
        ),
        "output": np.zeros((HIDDEN_DIM, n_classes), np.float32),
    }


def class_probabilities(
    weights: Weights, inputs: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return the probability of the given class at each target position."""
    exp_logits = _forward(weights, inputs).odds
    return (
        exp_logits.take(_flat_class_indices(classes, exp_logits))
        / _row_sums(exp_logits).ravel()
    ).reshape(classes.shape)


def compute_gradients(
    weights: Weights, inputs: np.ndarray, classes: np.ndarray, loss_mask: np.ndarray
) -> Weights:
    """Compute gradients of the cross-entropy loss summed over non-padding positions."""
    keys, queries, attention, ffn_input, hidden, d_logits = _forward(weights, inputs)
    d_logits *= loss_mask[:, :, None] / _row_sums(d_logits)
    d_logits.ravel()[_flat_class_indices(classes, d_logits)] -= loss_mask.ravel()
    d_output = _sum_outer_products(hidden, d_logits)
    d_hidden = _tiled_matmul(d_logits, weights["output"].T)
    d_hidden *= np.subtract(1, np.square(hidden, out=hidden), out=hidden)

    d_embeddings = _tiled_matmul(d_hidden, weights["hidden"][:EMBEDDING_DIM].T)
    d_context = _tiled_matmul(d_hidden, weights["hidden"][EMBEDDING_DIM:].T)
    d_scores = d_context @ keys.mT
    d_scores -= _row_sums(d_scores * attention)
    d_scores *= attention
    d_queries = d_scores @ keys
    d_embeddings += _tiled_matmul(d_queries, weights["query"].T)
    d_keys = attention.mT @ d_context
    d_keys += d_scores.mT @ queries
    d_keys[:, OVERLAP_TOKENS:] += d_embeddings
    return {
        "embedding": _sum_by_token(inputs, d_keys, len(weights["embedding"])),
        "query": _sum_outer_products(ffn_input[:, :, :EMBEDDING_DIM], d_queries),
        "distance": np.bincount(
            _DISTANCES[_CAUSAL_MASK], d_scores.sum(axis=0)[_CAUSAL_MASK]
        ),
        "hidden": _sum_outer_products(ffn_input, d_hidden),
        "output": d_output,
    }


def _forward(weights: Weights, inputs: np.ndarray) -> _ForwardPass:
    """Run the forward pass, concatenating embeddings and attention context for the hidden layer."""
    keys = weights["embedding"].take(inputs, axis=0)
    ffn_input = np.empty((len(inputs), TARGET_TOKENS, 2 * EMBEDDING_DIM), keys.dtype)
    ffn_input[:, :, :EMBEDDING_DIM] = keys[:, OVERLAP_TOKENS:]
    queries = _tiled_matmul(ffn_input[:, :, :EMBEDDING_DIM], weights["query"])
    attention = _clipped_exp(queries @ keys.mT)
    attention *= np.exp(weights["distance"])[_DISTANCES] * _CAUSAL_MASK
    attention *= 1 / _row_sums(attention)
    np.matmul(attention, keys, out=ffn_input[:, :, EMBEDDING_DIM:])
    hidden = _tiled_matmul(ffn_input, weights["hidden"])
    np.tanh(hidden, out=hidden)
    exp_logits = _clipped_exp(_tiled_matmul(hidden, weights["output"]))
    return _ForwardPass(keys, queries, attention, ffn_input, hidden, exp_logits)


def _clipped_exp(logits: np.ndarray) -> np.ndarray:
    if max(logits.max(), -logits.min()) > _MAX_LOGIT:
        logits.clip(-_MAX_LOGIT, _MAX_LOGIT, out=logits)
    return np.exp(logits, out=logits)


def _flat_class_indices(classes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return classes.ravel() + np.arange(0, scores.size, scores.shape[-1])


def _split_into_tiles(vectors: np.ndarray) -> np.ndarray:
    """Split positions into tiles small enough for BLAS to multiply without repacking."""
    return vectors.reshape(_N_TILES, -1, vectors.shape[-1])


def _tiled_matmul(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (_split_into_tiles(vectors) @ np.ascontiguousarray(matrix)).reshape(
        len(vectors), TARGET_TOKENS, -1
    )


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (_split_into_tiles(left).mT @ _split_into_tiles(right)).sum(axis=0)


def _row_sums(values: np.ndarray) -> np.ndarray:
    ones = np.ones(values.shape[-1], values.dtype)
    return (values.reshape(-1, len(ones)) @ ones).reshape(-1, TARGET_TOKENS, 1)


def _sum_by_token(tokens: np.ndarray, vectors: np.ndarray, n_tokens: int) -> np.ndarray:
    """Scatter-add vectors by token, using a complex view to add two coordinates per step."""
    pairs = vectors.view(np.result_type(vectors, np.complex64))
    sums = np.zeros((n_tokens, EMBEDDING_DIM // 2), pairs.dtype)
    flat_indices = np.arange(sums.size).reshape(sums.shape).take(tokens, axis=0)
    np.add.at(sums.ravel(), flat_indices.ravel(), pairs.ravel())
    return sums.view(vectors.dtype)
