"""Helpers for vectorized processing of text columns in size-bounded batches."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
# Larger slices contain more repeated words, which amortizes work done once per distinct word.
LARGE_SLICE_BYTES = 12 << 20
ROW_BYTES = 256


def iter_slices(
    values: pa.Array, max_bytes: int = SLICE_BYTES, row_bytes: int = ROW_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of a string or binary array, at most ``max_bytes`` plus one value."""
    cumulative_bytes = np.cumsum(byte_lengths(values) + row_bytes)
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // max_bytes)) + 1
    for start, end in pairwise([0, *boundaries.tolist(), len(values)]):
        yield values[start:end]


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to each slice of a non-null column.

    The UDF is marked non-deterministic only to stop the optimizer from duplicating the call in
    every filter and projection that uses its result.
    """

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in iter_slices(values, max_bytes)]
        )

    return F.arrow_udf(apply, return_type).asNondeterministic()


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size and its code, so each Python worker receives it once."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def to_struct_array(**fields: object) -> pa.StructArray:
    """Build a struct array with the given arrays as its fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: object, counts: np.ndarray) -> pa.ListArray:
    """Group flat values into consecutive lists with lengths given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


def byte_lengths(values: pa.Array) -> np.ndarray:
    """Return the length in bytes of each string or binary value."""
    return pc.binary_length(values).to_numpy().astype(np.int64)


def flat_byte_view(values: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Wrap ``data`` as a binary array split at the given byte offsets, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to a segment ID for each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges with the given starts, lengths and step into one array."""
    offsets = counts_to_offsets(counts) * step
    return np.repeat(starts - offsets[:-1], counts) + np.arange(0, offsets[-1], step)


def segment_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of rows, returning 0 for empty segments."""
    sums = np.zeros((len(counts), *values.shape[1:]), np.result_type(values, np.int64))
    is_nonempty = counts > 0
    sums[is_nonempty] = np.add.reduceat(
        values, counts_to_offsets(counts)[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums
