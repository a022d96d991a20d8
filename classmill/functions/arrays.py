"""Small array helpers shared by the training and scoring tasks."""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from classmill.functions.metrics import PROBABILITY_FLOOR

# A batch of rows stored as named arrays, each indexed by row along its last axis.
Block = dict[str, np.ndarray]


def arrow_to_block(table: pa.Table | pa.RecordBatch) -> Block:
    """Convert an Arrow table with flat columns to a block."""
    return {
        name: table[name].to_numpy(zero_copy_only=False) for name in table.column_names
    }


def matrix(columns: Sequence[pa.Array | pa.ChunkedArray]) -> np.ndarray:
    """Stack Arrow double columns into a (column, row) matrix, converting nulls to NaN."""
    return np.stack([column.to_numpy(zero_copy_only=False) for column in columns])


def take_rows(block: Block, indices: np.ndarray) -> Block:
    """Select rows from a block by index."""
    return {name: values.take(indices, axis=-1) for name, values in block.items()}


def filter_rows(block: Block, mask: np.ndarray) -> Block:
    """Apply a boolean row mask to every array in a block."""
    return block if mask.all() else take_rows(block, np.flatnonzero(mask))


def concat_blocks(blocks: Iterable[Block]) -> Block:
    """Concatenate the rows of one or more blocks, using the keys of the first block."""
    parts = list(blocks)
    return {
        name: np.concatenate([part[name] for part in parts], axis=-1)
        for name in parts[0]
    }


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert a (class, row) matrix of margins to probabilities."""
    probabilities = np.exp(margins - margins.max(axis=0))
    probabilities /= probabilities.sum(axis=0)
    return probabilities


def evaluate_predictions(
    probabilities: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's log loss and whether its argmax (first on ties) matches its label."""
    label_probs = probabilities[labels, np.arange(len(labels))]
    return (
        -np.log(np.maximum(label_probs, PROBABILITY_FLOOR)),
        probabilities.argmax(axis=0) == labels,
    )


def hash_sample_mask(row_hashes: np.ndarray, salt: int, fraction: float) -> np.ndarray:
    """Sample rows by multiplicatively rehashing 64-bit hashes. Use a new random salt to resample."""
    if fraction >= 1:
        return np.ones(len(row_hashes), bool)
    return row_hashes.view(np.uint64) * np.uint64(salt | 1) < np.uint64(
        fraction * 2**64
    )
