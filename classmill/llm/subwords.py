"""Subword tokenization, with token IDs serialized as little-endian uint32 binary values."""

import json
import string

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from classmill.llm.batches import (
    LARGE_SLICE_BYTES,
    to_binary_array,
    broadcast_model,
    byte_lengths,
    flat_byte_view,
    counts_to_offsets,
    concat_ranges,
    segment_sums,
    sliced_udf,
    iter_slices,
)
from classmill.llm.words import TokenizedTexts, split_words

ID_TYPE = np.dtype("<u4")

# A "plain" word is a sequence of these letters followed by a sequence of these punctuation marks.
PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PLAIN_MARKS = '!"#$%&()*+,-./:;=?@[]_|'
MAX_PLAIN_BYTES = 64

_PROBE_TEXT = f" It's  Two\twords,\n\n3 more.\r\n{'n '.join(PLAIN_LETTERS)} {' to'.join(PLAIN_MARKS)}"


class SubwordTokenizer:
    """Tokenizer loaded from a ``tokenizers`` file, which only needs to exist on the driver.

    Token IDs always match the library's. Lowercasing BPE tokenizers that discard whitespace use a
    path that is several times faster: each distinct word is encoded once, and merges are vectorized
    for plain words (the vast majority). A probe text determines whether this fast path applies.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = self._tokenizer.get_vocab_size()
        model = json.loads(self._tokenizer.to_str())["model"]
        self._merges = _BpeMerges(model) if model.get("end_of_word_suffix") else None
        if self.encode(pa.array([_PROBE_TEXT])) != self._encode_each(
            pa.array([_PROBE_TEXT])
        ):
            self._merges = None

    def ids(self, spark: SparkSession, text: Column, eos_id: int) -> Column:
        """Encode a non-null text column without special tokens and append ``eos_id``."""
        broadcast = broadcast_model(spark, self)
        encode_udf = sliced_udf(
            lambda texts: broadcast.value.encode(texts), "binary", LARGE_SLICE_BYTES
        )
        return F.concat(encode_udf(text), F.lit(id_bytes(eos_id)))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the serialized token IDs for each text."""
        if self._merges is None:
            return self._encode_each(texts)
        words = split_words(texts)
        encoded = [
            self._encode_words(chunk)
            for chunk in iter_slices(words.vocabulary, LARGE_SLICE_BYTES)
        ]
        return assemble_token_ids(words, pa.concat_arrays(encoded))

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array([id_bytes(encoding.ids) for encoding in encodings], pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        letters = pc.ascii_rtrim(words, PLAIN_MARKS)
        sizes = byte_lengths(words)
        has_other_chars = byte_lengths(pc.utf8_ltrim(letters, PLAIN_LETTERS)) > 0
        is_plain = ~has_other_chars & (sizes <= MAX_PLAIN_BYTES)
        letter_bytes = byte_lengths(letters)[is_plain]
        segment_sizes = np.stack(
            [letter_bytes, sizes[is_plain] - letter_bytes], axis=1
        ).ravel()
        ids, counts = self._merges.apply(
            flat_byte_view(pc.utf8_lower(words.filter(is_plain))), segment_sizes
        )
        plain_ids = serialize_ids(ids, counts[::2] + counts[1::2])
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [plain_ids, self._encode_each(words.filter(~is_plain))]
        ).take(indices)


class _BpeMerges:
    """Byte-level BPE merge rules, vectorized over many byte segments."""

    def __init__(self, model: dict):
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"]
        # Non-printable bytes map to consecutive code points starting at 256.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        symbols = [
            chr(256 + unprintable.index(byte) if byte in unprintable else byte)
            for byte in range(256)
        ]
        self._inner_ids = np.array(
            [vocabulary.get(symbol, 0) for symbol in symbols], np.int32
        )
        self._last_ids = np.array(
            [vocabulary.get(symbol + suffix, 0) for symbol in symbols]
        )
        self._pairs = pd.Index(
            [vocabulary[a] << 24 | vocabulary[b] for a, b in model["merges"]]
        )
        self._merged = np.array(
            [vocabulary.get(a + b, 0) for a, b in model["merges"]], np.int32
        )

    def apply(
        self, data: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode consecutive byte segments, returning flat token IDs and per-segment counts.

        Each merge shortens a segment by one, so segments of equal current length share a matrix.
        """
        ids = self._inner_ids[data]
        counts = sizes.copy()
        offsets = counts_to_offsets(sizes)
        last_indices = offsets[1:][sizes > 0] - 1
        ids[last_indices] = self._last_ids[data[last_indices]]
        max_length = sizes.max(initial=1)
        active = np.zeros(0, np.int64)
        symbols = np.zeros((0, max_length), np.int32)
        ranks = np.zeros((0, max_length - 1), np.uint32)
        for length in range(max_length, 1, -1):
            new_segments = np.flatnonzero(sizes == length)
            new_symbols = ids[offsets[new_segments, None] + np.arange(length)]
            active = np.concatenate([active, new_segments])
            symbols = np.concatenate([symbols, new_symbols])
            ranks = np.concatenate(
                [ranks, self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])]
            )

            merge_pos = ranks.argmin(axis=1)
            best_ranks = ranks.ravel()[
                np.arange(len(active)) * (length - 1) + merge_pos
            ]
            can_merge = best_ranks < len(self._merged)
            done = np.flatnonzero(~can_merge)
            ids[offsets[active[done], None] + np.arange(length)] = symbols[done]
            counts[active[done]] = length

            symbols = _drop_cells_and_rows(symbols, merge_pos + 1, done)
            ranks = _drop_cells_and_rows(ranks, merge_pos, done)
            active = active[can_merge]
            merge_pos = merge_pos[can_merge]
            merged_ids = self._merged[best_ranks[can_merge]]
            symbols[np.arange(len(active)), merge_pos] = merged_ids
            for left in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((left >= 0) & (left < length - 2))
                flat_idx = rows * (length - 1) + left[rows]
                ranks.put(
                    flat_idx - rows,
                    self._ranks(symbols.take(flat_idx), symbols.take(flat_idx + 1)),
                )
        ids[offsets[active]], counts[active] = symbols[:, 0], 1
        return ids[concat_ranges(offsets[:-1], counts)], counts

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Pairs with no merge rule get the maximum uint32 value."""
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 24 | right).ravel())
        return ranks.astype(np.uint32).reshape(left.shape)


def _drop_cells_and_rows(
    matrix: np.ndarray, columns: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Drop the cell at ``columns[i]`` from each row ``i``, and drop ``rows`` entirely."""
    keep_mask = np.ones(matrix.shape, bool)
    keep_mask[np.arange(len(matrix)), columns] = keep_mask[rows] = False
    return matrix[keep_mask].reshape(len(matrix) - len(rows), matrix.shape[1] - 1)


def assemble_token_ids(words: TokenizedTexts, encoded_vocabulary: pa.Array) -> pa.Array:
    """Build each text's token IDs by concatenating the token IDs of its words."""
    encoded_words = encoded_vocabulary.take(words.codes)
    sizes = segment_sums(byte_lengths(encoded_words), words.counts)
    return to_binary_array(flat_byte_view(encoded_words), counts_to_offsets(sizes))


def id_bytes(ids: object) -> bytes:
    """Serialize one or more token IDs to bytes."""
    return np.asarray(ids, ID_TYPE).tobytes()


def serialize_ids(ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Serialize consecutive segments of token IDs to one binary value each."""
    return to_binary_array(
        ids.astype(ID_TYPE), counts_to_offsets(counts) * ID_TYPE.itemsize
    )


def deserialize_ids(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize binary values into flat token IDs and per-value counts."""
    return (
        flat_byte_view(values).view(ID_TYPE),
        byte_lengths(values) // ID_TYPE.itemsize,
    )
