"""Shingling, similarity sketches for LSH, and exact Jaccard comparison of bounded batches."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from classmill.llm.batches import (
    to_list_array,
    counts_to_segment_ids,
    segment_sums,
    to_struct_array,
)
from classmill.llm.words import (
    splitmix64,
    split_words,
    window_hashes,
    salt_hashes_by_segment,
)

EMPTY_BIN = np.iinfo(np.uint64).max
VALUE_BITS = np.uint64(40)
MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        percent: minimum Jaccard similarity between two shingle sets, as a percentage.
        shingle_words: words per shingle, after ASCII lowercasing. A shorter text is one shingle.
        band_rows: sketch values per LSH band. Two texts are a candidate pair if a whole band matches.
        miss_rate: false negative rate, the probability that a pair exactly at the threshold
            matches in no band.
    """

    percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6

    @property
    def n_bands(self) -> int:
        """Minimum number of LSH bands needed to meet ``miss_rate``."""
        band_miss_rate = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct 64-bit shingle hashes, and the set sizes."""
        words = split_words(pc.ascii_lower(texts))
        hashes, counts = window_hashes(words.hashes(), words.counts, self.shingle_words)
        is_first = ~pd.Index(salt_hashes_by_segment(hashes, counts)).duplicated()
        return hashes[is_first], segment_sums(is_first, counts)

    def shingle_lists(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's distinct shingle hashes as an Arrow list."""
        shingles, sizes = self.shingle_sets(texts)
        return to_list_array(shingles.view(np.int64), sizes)

    def band_keys(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_shingles`` and LSH ``buckets``, one hash per sketch band."""
        shingles, sizes = self.shingle_sets(texts)
        sketches = similarity_sketches(shingles, sizes, self.n_bands * self.band_rows)[
            sizes > 0
        ]
        keys = splitmix64(np.tile(np.arange(self.n_bands), len(sketches)))
        for band_row in sketches.reshape(-1, self.band_rows).T:
            keys = splitmix64(keys ^ band_row)
        buckets = to_list_array(keys.view(np.int64), (sizes > 0) * self.n_bands)
        return to_struct_array(n_shingles=sizes, buckets=buckets)

    def links(
        self, shingles: np.ndarray, sizes: np.ndarray, query_indices: np.ndarray
    ) -> np.ndarray:
        """Return a (queries, sets) mask of pairs whose exact Jaccard similarity meets ``percent``."""
        order = np.argsort(shingles)
        adjacent_equal = np.diff(shingles[order]) == 0
        equals_prev = np.append(False, adjacent_equal)
        equals_next = np.append(adjacent_equal, False)
        rows = counts_to_segment_ids(sizes)[order[equals_prev | equals_next]]
        columns = np.cumsum(~equals_prev[equals_prev | equals_next]) - 1

        intersection_sizes = np.zeros((len(query_indices), len(sizes)))
        n_columns = columns.max(initial=-1) + 1
        block_width = max(MATRIX_CELLS // len(sizes), 1)
        for block_start in range(0, n_columns, block_width):
            block = slice(
                *np.searchsorted(columns, [block_start, block_start + block_width])
            )
            incidence = np.zeros(
                (len(sizes), min(block_width, n_columns - block_start)), np.float32
            )
            incidence[rows[block], columns[block] - block_start] = 1
            intersection_sizes += incidence[query_indices] @ incidence.T
        return 100 * intersection_sizes >= self.percent * (
            sizes[query_indices, None] + sizes - intersection_sizes
        )


def similarity_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a similarity sketch for each set stored consecutively in ``elements``.

    Two sketches match in a given bin with probability equal to the sets' Jaccard similarity.

    Implements Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each round hashes
    every element to one bin, which keeps the minimum value from the earliest round that hit it.
    A sketch is complete once no bin is empty, which takes one round for a large set. The second
    half of the rounds targets each bin in turn, so even a single element fills them all.
    """
    sketches = np.full((len(sizes), n_bins), EMPTY_BIN, np.uint64)
    active_sets = np.flatnonzero(sizes)
    sketch_offsets = counts_to_segment_ids(sizes) * n_bins
    for round_no, seed in enumerate(splitmix64(np.arange(2 * n_bins))):
        if len(active_sets) == 0:
            break
        hashes = splitmix64(elements ^ seed)
        hashed_bins = (
            (hashes >> VALUE_BITS) * np.uint64(n_bins) >> (64 - VALUE_BITS)
        ).view(np.int64)
        bins = hashed_bins if round_no < n_bins else round_no - n_bins
        values = np.uint64(round_no) << VALUE_BITS | hashes & ~(EMPTY_BIN << VALUE_BITS)
        np.minimum.at(sketches.ravel(), sketch_offsets + bins, values)
        has_empty_bin = sketches[active_sets].max(axis=1) == EMPTY_BIN
        if not has_empty_bin.all():
            is_active = np.repeat(has_empty_bin, sizes[active_sets])
            elements = elements[is_active]
            sketch_offsets = sketch_offsets[is_active]
            active_sets = active_sets[has_empty_bin]
    return sketches


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node of a small graph with the smallest node id in its connected component."""
    roots = np.arange(n_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
