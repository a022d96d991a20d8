"""A lattice over a SentencePiece vocabulary, whose best max-plus (Viterbi) path is the encoding.

In a unigram model, an edge's weight is its piece's score. A byte-pair encoding (BPE) model has no
such scores, but its encoding is the unique path on which all adjacent pieces are compatible:
encoding a pair on its own yields the same two pieces (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). A BPE transition therefore has weight 0 if the pieces are compatible and
negative infinity otherwise, so the same search handles both model types.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from classmill.llm.batches import (
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
)

CHAR_BITS = 21
PIECE_BITS = 24
CACHE_BITS = 20
SEPARATOR = 0x110000

# Sentinel for the start of a text or an out-of-vocabulary character. Compatible with every piece.
NO_PIECE = -1


class Edges(NamedTuple):
    """Lattice edges, one for each occurrence of a piece in a text."""

    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray


class BestPaths(NamedTuple):
    """The best path's score and last piece at each position of the concatenated texts."""

    firsts: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    pieces: np.ndarray


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class PieceLattice:
    """A tokenisation lattice built from the IDs and scores of the non-special pieces."""

    def __init__(self, ids: dict[str, int], scores: np.ndarray, is_byte_pair: bool):
        self._fit = _BpePairChecker(ids, scores) if is_byte_pair else None
        self._scores = np.append(scores, scores.min() - 10)
        self._lengths = np.ones(len(scores) + 1, np.int64)
        self._lengths[list(ids.values())] = list(map(len, ids))
        self.longest = int(self._lengths.max())

        reachable_ids = {
            piece: ids[piece] for piece in (self._fit.reachable if self._fit else ids)
        }
        prefixes = sorted(
            {piece[:end] for piece in reachable_ids for end in range(1, len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)} | {
            "": len(prefixes)
        }
        self._trie = pd.Index(
            [nodes[prefix[:-1]] << CHAR_BITS | ord(prefix[-1]) for prefix in prefixes]
        )
        self._node_pieces = np.array(
            [*(reachable_ids.get(prefix, NO_PIECE) for prefix in prefixes), NO_PIECE]
        )

        bigrams = np.array(
            [code_points(prefix[-2:]) for prefix in prefixes if len(prefix) > 1],
            np.int64,
        )
        alphabet, char_indices = np.unique(bigrams, return_inverse=True)
        self._letters = np.full(SEPARATOR + 1, len(alphabet), np.int32)
        self._letters[alphabet] = np.arange(len(alphabet))
        self._is_cut = np.ones((len(alphabet) + 1,) * 2, bool)
        self._is_cut[tuple(char_indices.reshape(-1, 2).T)] = False

    def cuts(self, chars: np.ndarray) -> np.ndarray:
        """Return the split points: positions that no piece can span, so every path passes through them."""
        indices = self._letters.take(chars)
        return (
            np.flatnonzero(
                self._is_cut.take(indices[:-1] * len(self._is_cut) + indices[1:])
            )
            + 1
        )

    def edges(self, chars: np.ndarray) -> Edges:
        """Find edges by walking the trie from every position at once. Each character is always an edge."""
        chars = np.append(chars, SEPARATOR).astype(np.int64)
        starts = np.flatnonzero(chars != SEPARATOR)
        nodes = np.full(len(starts), len(self._trie))
        matches = []
        for length in range(1, self.longest + 1):
            nodes = self._trie.get_indexer(
                nodes << CHAR_BITS | chars[starts + length - 1]
            )
            pieces = self._node_pieces[nodes]
            is_edge = (pieces != NO_PIECE) | (length == 1)
            matches.append((starts[is_edge], starts[is_edge] + length, pieces[is_edge]))
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
        return Edges(*map(np.concatenate, zip(*matches)))

    def search(
        self, texts: Sequence[str], prev_pieces: np.ndarray, limits: np.ndarray
    ) -> BestPaths:
        """Run a Viterbi search from ``prev_pieces``, using only pieces that start before ``limits``."""
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        offsets = counts_to_offsets(lengths + 1)[:-1]
        chars = np.insert(code_points("".join(texts)), np.cumsum(lengths), SEPARATOR)
        positions = concat_ranges(np.zeros_like(lengths), lengths + 1)
        starts, ends, pieces = self.edges(chars)
        steps = np.where(
            (positions < limits[counts_to_segment_ids(lengths + 1)])[starts],
            positions[ends],
            0,
        )
        order = np.argsort(
            steps.astype(np.min_scalar_type(steps.max(initial=0))), kind="stable"
        )

        scores = np.full(len(chars), -np.inf)
        last_pieces = np.full(len(chars), NO_PIECE)
        scores[offsets], last_pieces[offsets] = 0, prev_pieces
        for incoming_edges in np.split(order, np.cumsum(np.bincount(steps)))[1:-1]:
            start = starts[incoming_edges]
            end = ends[incoming_edges]
            piece = pieces[incoming_edges]
            candidate_scores = scores[start] + self._weights(last_pieces[start], piece)
            np.maximum.at(scores, end, candidate_scores)
            is_best = (candidate_scores == scores[end]) & (candidate_scores > -np.inf)
            last_pieces[end[is_best]] = piece[is_best]
        return BestPaths(offsets, lengths, scores, last_pieces)

    def best_pieces(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack each text's best path and return the flat piece IDs and the count per text."""
        paths = self.search(
            texts, np.full(len(texts), NO_PIECE), np.full(len(texts), np.inf)
        )
        on_path = np.zeros(len(paths.pieces), bool)
        starts = paths.firsts
        ends = paths.firsts + paths.lengths
        while (is_active := ends > starts).any():
            starts, ends = starts[is_active], ends[is_active]
            on_path[ends] = True
            ends = ends - self._lengths[paths.pieces[ends]]
        text_indices = counts_to_segment_ids(paths.lengths + 1)[on_path]
        return paths.pieces[on_path], np.bincount(text_indices, minlength=len(texts))

    def _weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._fit is None:
            return self._scores[pieces]
        return np.where(self._fit.holds(prev_pieces, pieces), 0, -np.inf)


class _BpePairChecker:
    """Checks whether two adjacent pieces are compatible, meaning BPE merging leaves them unchanged.

    Each piece's merges are precomputed, with its leftmost and rightmost symbols at every step. Two
    pieces are compatible if, when their merges are replayed in score order, a merge across their
    boundary never takes priority.
    """

    def __init__(self, ids: dict[str, int], scores: np.ndarray):
        shape = len(scores) + 1, max(map(len, ids))
        self._next_scores = np.full(shape, -np.inf, np.float32)
        self._lefts, self._rights = np.full((2, *shape), NO_PIECE, np.int32)
        self.reachable, merge_scores = [], {}
        piece_scores = dict(zip(ids, scores[list(ids.values())].tolist()))
        for piece, piece_id in ids.items():
            symbols = list(piece)
            for step in range(len(piece)):
                self._lefts[piece_id, step] = ids[symbols[0]]
                self._rights[piece_id, step] = ids[symbols[-1]]
                pair_scores = [
                    piece_scores.get(a + b, -np.inf)
                    for a, b in zip(symbols, symbols[1:])
                ]
                if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                    break
                self._next_scores[piece_id, step], pos = best_score, pair_scores.index(
                    best_score
                )
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            if len(symbols) == 1:
                self.reachable.append(piece)
            for pos in range(1, len(piece)):
                if piece[:pos] in ids and piece[pos:] in ids:
                    merge_scores[ids[piece[:pos]] << PIECE_BITS | ids[piece[pos:]]] = (
                        piece_scores[piece]
                    )
        self._joins = pd.Index(list(merge_scores), np.int64)
        self._join_scores = np.array([*merge_scores.values(), -np.inf], np.float32)
        self._answers: np.ndarray | None = None

    def holds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair is compatible, using a fixed-size cache of recent pairs and results."""
        if self._answers is None:
            self._answers = np.full(1 << CACHE_BITS, -1)
        pair_keys = (left + 1) << PIECE_BITS | (right + 1)
        cache_slots = pair_keys * 0x2545F4914F6CDD1D >> (64 - CACHE_BITS)
        entries = self._answers[cache_slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = pair_keys[misses] << 1 | self._replay(
                left[misses], right[misses]
            )
            self._answers[cache_slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = left * self._lefts.shape[1]
        right = right * self._lefts.shape[1]
        while len(pending):
            left_symbol = self._rights.take(left).astype(np.int64)
            right_symbol = self._lefts.take(right)
            boundary_score = self._join_scores[
                self._joins.get_indexer(left_symbol << PIECE_BITS | right_symbol)
            ]
            left_score = self._next_scores.take(left)
            right_score = self._next_scores.take(right)
            is_merged = (boundary_score > left_score) & (boundary_score >= right_score)
            is_compatible[pending[is_merged]] = False
            is_active = ~is_merged & (np.maximum(left_score, right_score) > -np.inf)
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            pending = pending[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_compatible
