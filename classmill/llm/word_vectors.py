"""Word vectors by random indexing (Sahlgren, "An Introduction to Random Indexing", 2005).

Each word has a fixed sparse index vector with a few +1/-1 entries derived from its hash. A word's
vector is the sum of its neighbors' index vectors over all occurrences. Training takes one linear
pass over the corpus, and partial sums can be merged across tasks. Words are hashed into a fixed
number of rows, so the table size is independent of the corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.llm.batches import counts_to_offsets, counts_to_segment_ids, iter_slices
from classmill.llm.frames import text_or_empty
from classmill.llm.words import splitmix64, split_words

INDEX_ENTRIES = 3
POOLED_WORDS = 4096


@dataclass(frozen=True)
class WordVectors:
    """Embedding ``table`` with a unit vector for each hash bucket seen in the corpus."""

    table: np.ndarray

    @property
    def n_pooled(self) -> int:
        """Dimension of the pooled feature vector."""
        return self.table.shape[1] + 3

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean vector, variance, mean adjacent-word cosine and log length."""
        words = split_words(texts)
        rows = (words.hashes() % np.uint64(len(self.table))).view(np.int64)
        sums = np.zeros((len(texts), self.table.shape[1]))
        cosines = np.zeros(len(texts))
        ones = np.ones(POOLED_WORDS, np.float32)
        for text_index, (start, end) in enumerate(
            pairwise(counts_to_offsets(words.counts).tolist())
        ):
            for offset in range(start, end, POOLED_WORDS):
                vectors = self.table.take(
                    rows[offset : min(offset + POOLED_WORDS + 1, end)], axis=0
                )
                sums[text_index] += ones[: len(vectors)] @ vectors[:POOLED_WORDS]
                cosines[text_index] += np.vdot(vectors[1:], vectors[:-1])
        n_words = np.maximum(words.counts, 1)
        means = sums / n_words[:, None]
        variances = (1 - np.square(means).sum(axis=1)) * (words.counts > 0)
        features = means, variances, cosines / n_words, np.log1p(words.counts)
        return np.column_stack(features).astype(np.float32)


def fit_word_vectors(
    docs: DataFrame, text: str = "text", n_rows: int = 1 << 15, n_dimensions: int = 48
) -> WordVectors:
    """Fit word vectors by summing index vectors over a context window of one word on each side."""
    dim_cols = [f"d{dimension}" for dimension in range(n_dimensions)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_rows, n_dimensions), np.int64)
        for batch in batches:
            for texts in iter_slices(batch["text"]):
                _add_contexts(sums, texts)
        nonzero_rows = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *np.ascontiguousarray(sums[nonzero_rows].T)],
            ["row", *dim_cols],
        )

    totals = (
        docs.select(text_or_empty(text).alias("text"))
        .mapInArrow(
            aggregate_partition,
            ", ".join(f"{name} bigint" for name in ["row", *dim_cols]),
        )
        .groupBy("row")
        .agg(*(F.sum(name).cast("float").alias(name) for name in dim_cols))
        .toArrow()
    )
    table = np.zeros((n_rows, n_dimensions), np.float32)
    table[totals["row"].to_numpy()] = np.column_stack(
        [totals[name].to_numpy() for name in dim_cols]
    )
    # Take the signed square root so the most frequent neighbors do not dominate the sums.
    table = np.sign(table) * np.sqrt(np.abs(table))
    return WordVectors(
        table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)
    )


def _add_contexts(sums: np.ndarray, texts: pa.Array) -> None:
    n_rows, n_dimensions = sums.shape
    words = split_words(texts)
    hashes = words.hashes()
    row_offsets = (hashes % np.uint64(n_rows)).view(np.int64) * n_dimensions
    same_text = np.diff(counts_to_segment_ids(words.counts)) == 0
    for hash_bits in (
        splitmix64(hashes)
        .view(np.uint16)
        .reshape(-1, 4)
        .T[:INDEX_ENTRIES]
        .astype(np.int64)
    ):
        dimensions = hash_bits * n_dimensions >> 16
        signs = (hash_bits & 1) * 2 - 1
        np.add.at(
            sums.ravel(), row_offsets[1:] + dimensions[:-1], signs[:-1] * same_text
        )
        np.add.at(
            sums.ravel(), row_offsets[:-1] + dimensions[1:], signs[1:] * same_text
        )
