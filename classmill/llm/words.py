"""ASCII whitespace tokenization, word counts and sliding-window hashes."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.llm.batches import (
    LARGE_SLICE_BYTES,
    byte_lengths,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    segment_sums,
    iter_slices,
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts.

    Attributes:
        vocabulary: the distinct words.
        codes: the vocabulary index of each word, flattened across texts in order.
        counts: the number of words in each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word occurrence, deterministic across tasks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return hashes[self.codes]


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = byte_lengths(tokens) > 0
    encoded = pc.dictionary_encode(tokens if is_word.all() else tokens.filter(is_word))
    counts = segment_sums(is_word, token_lists.value_lengths().to_numpy())
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), counts)


def count_words(docs: DataFrame, text: Column) -> DataFrame:
    """Return each ASCII-lowercased ``word`` and its count ``n``. ``text`` must be non-null."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in iter_slices(batch["text"], LARGE_SLICE_BYTES):
                words = split_words(pc.ascii_lower(texts))
                yield pa.record_batch(
                    {"word": words.vocabulary, "n": np.bincount(words.codes)}
                )

    partial_counts = docs.select(text.alias("text")).mapInArrow(
        count_partition, "word string, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to a well-mixed 64-bit value using SplitMix64."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(
    values: np.ndarray, counts: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of each segment's sliding windows and the window count per segment.

    A segment shorter than ``window_size`` produces one window, and an empty segment produces none.
    """
    offsets = counts_to_offsets(counts + window_size)
    padded = np.zeros(offsets[-1] + window_size, np.uint64)
    padded[concat_ranges(offsets[:-1], counts)] = splitmix64(values)
    hashes = np.zeros(offsets[-1], np.uint64)
    for position in range(window_size):
        hashes ^= hashes >> np.uint64(29)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        hashes += padded[position : position + len(hashes)]
    n_windows = np.maximum(counts - window_size + 1, np.minimum(counts, 1))
    return hashes[concat_ranges(offsets[:-1], n_windows)], n_windows


def salt_hashes_by_segment(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Salt hashes by segment index so that equal hashes only match within the same segment."""
    return hashes + splitmix64(np.arange(len(counts)))[counts_to_segment_ids(counts)]
