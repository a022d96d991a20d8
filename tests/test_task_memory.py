"""Check that tree-growing tasks use little memory beyond their input rows."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from classmill.functions.arrays import concat_blocks
from classmill.limits import Limits
from classmill.operators import blocks
from classmill.operators.growth import Grower
from classmill.operators.settings import BoostingSettings


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def n_bytes(input_blocks):
    return sum(values.nbytes for block in input_blocks for values in block.values())


@pytest.mark.parametrize("order", ["C", "F"])
def test_array_deserialization_is_zero_copy(order):
    values = np.arange(300_000.0).reshape((3, -1), order=order)
    (serialized,) = blocks._to_arrow_value(values, pa.binary())
    deserialized, peak_bytes = measure_peak_memory(
        lambda: blocks._from_arrow_value(serialized)
    )
    assert np.array_equal(deserialized, values) and peak_bytes < values.nbytes / 10


def test_block_readers_retain_little_memory_between_classes():
    n_rows = 5_000
    n_classes = 8
    features = tuple(map(str, range(24)))
    block = dict.fromkeys(("label", "group", "draw"), np.zeros(n_rows, np.int64)) | {
        "is_train": np.ones(n_rows, bool),
        "bins": np.ones((len(features), n_rows), np.int16),
        "margins": np.zeros((1, n_classes, n_rows)),
    }
    grower = Grower(
        BoostingSettings(), features, np.zeros((24, 1)), n_classes, Limits()
    )
    read_block = grower.roots(0, 1, n_rows).frontier().read
    input_blocks = [block] * 40

    def read_first_class():
        readers = list(map(read_block, input_blocks))
        return sum(len(next(reader)["node"]) for reader in readers)

    n_read, peak_bytes = measure_peak_memory(read_first_class)
    assert n_read == 40 * n_rows and peak_bytes < n_bytes(input_blocks) / 4
