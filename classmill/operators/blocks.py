"""Training rows stacked into blocks for iterative training.

A block is one DataFrame row whose columns each hold a few thousand values. As in MLlib's linear
models, stacking lets each pass use vectorized operations. Data that Spark aggregates is stored in
array columns. Data that only tasks read is serialized in NumPy format into binary columns, which
Spark transfers as opaque blobs.

Both model families train on sums over blocks, so the same training code handles a distributed
table and small groups colocated in a single task.
"""

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from classmill.functions.arrays import Block, arrow_to_block
from classmill.limits import MEBIBYTE, Limits
from classmill.sources.scratch import ScratchFolder

BlockAccumulator = Callable[[np.ndarray, Block], None]
BlockUpdate = Callable[[Block], Block]
PartitionTransform = Callable[[Iterator[Block]], Iterable[Block]]
Batches = Iterable[pa.RecordBatch]

MIN_PARTITION_ROWS = 4_096
PARTITION_BYTES = 128 * MEBIBYTE
UPDATES_PER_SNAPSHOT = 6

# More features would barely affect the sort order, but would enlarge the range bounds sent to tasks.
RANGE_FEATURES = 3


class BlockLayout(NamedTuple):
    """A block format: the batch-to-block converter, its array names and the bytes per row."""

    to_block: Callable[[pa.RecordBatch], Block]
    arrays: tuple[str, ...]
    row_bytes: int


class TaskBlocks:
    """Blocks local to a single task."""

    def __init__(self, blocks: Iterable[Block]):
        self._blocks = blocks

    def __iter__(self) -> Iterator[Block]:
        return iter(self._blocks)

    def total(self, accumulate: BlockAccumulator, length: int) -> np.ndarray:
        """Accumulate all blocks into a zero-initialized vector of the given length."""
        sums = np.zeros(length)
        for block in self._blocks:
            accumulate(sums, block)
        return sums

    def update(self, update_fn: BlockUpdate) -> None:
        """Replace each block with the result of ``update_fn``."""
        self._blocks = [update_fn(block) for block in self._blocks]


class ClusterBlocks:
    """A cached DataFrame of blocks. Use it as a context manager to unpersist it on exit.

    The blocks are checkpointed to shared storage every few updates, so losing an executor only
    requires recomputing its partitions from the last checkpoint.
    """

    def __init__(self, df: DataFrame, ddl: str, n_rows: int, n_partitions: int):
        self.n_rows = n_rows
        self.n_partitions = n_partitions
        self._frame, self._ddl = df, ddl
        self._collect_bytes = Limits.of(df.sparkSession).collect_bytes
        self._pending: tuple[BlockUpdate, ...] = ()
        self._n_unsaved = 0
        self._caches: list[DataFrame] = []
        self._snapshots: list[ScratchFolder] = []

    @classmethod
    def pack(cls, rows: DataFrame, layout: BlockLayout, n_rows: int) -> Self:
        """Repartition the output of ``prepare_training_rows`` evenly and stack it into blocks.

        Large tables are range-partitioned to colocate similar rows. Each partition then touches
        only a few groups, tree nodes and bins, leaving few partial sums to shuffle. The key hash
        breaks ties between otherwise equal rows.
        """
        cores = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = math.ceil(n_rows * layout.row_bytes / PARTITION_BYTES)
        if n_partitions > cores:
            range_features = rows.schema["values"].dataType.names[:RANGE_FEATURES]
            range_cols = [
                "group",
                *(f"values.{name}" for name in range_features),
                "draw",
            ]
            rows = rows.repartitionByRange(n_partitions, *range_cols)
        else:
            n_partitions = max(
                n_partitions, min(cores, n_rows // MIN_PARTITION_ROWS + 1)
            )
            rows = rows.repartition(n_partitions, "draw")
        return cls._of(rows, layout, n_rows, n_partitions)

    @classmethod
    def stack(cls, rows: DataFrame, layout: BlockLayout, n_rows: int) -> Self:
        """Stack rows for order-independent sums, shuffling only if there are too few partitions."""
        cores = rows.sparkSession.sparkContext.defaultParallelism
        n_splits = rows.rdd.getNumPartitions()
        target_splits = min(cores, n_rows // MIN_PARTITION_ROWS + 1)
        if 2 * n_splits > target_splits:
            return cls._of(rows, layout, n_rows, n_splits)
        return cls._of(
            rows.repartition(target_splits, "draw"), layout, n_rows, target_splits
        )

    @classmethod
    def _of(
        cls, rows: DataFrame, layout: BlockLayout, n_rows: int, n_partitions: int
    ) -> Self:
        ddl = ", ".join(f"{name} binary" for name in layout.arrays)
        blocks_df = _to_block_frame(rows, partial(map, layout.to_block), ddl)
        blocks = cls(blocks_df.persist(), ddl, n_rows, n_partitions)
        blocks._caches.append(blocks_df)
        return blocks

    def map(self, transform: PartitionTransform, ddl: str) -> DataFrame:
        """Apply pending updates, then ``transform``, to each partition's blocks."""
        pending_updates = self._pending

        def update_and_transform(blocks: Iterator[Block]) -> Iterable[Block]:
            for update_fn in pending_updates:
                blocks = map(update_fn, blocks)
            return transform(blocks)

        return map_blocks(self._frame, update_and_transform, ddl)

    @contextmanager
    def caching_pass(
        self, transform: PartitionTransform, ddl: str
    ) -> Iterator[DataFrame]:
        """Like :meth:`map`, but cache the updated blocks. Run the action inside the ``with``."""
        self._cache_updates()
        yield self.map(transform, ddl)
        self._release(keep=1)

    def total(self, accumulate: BlockAccumulator, length: int) -> np.ndarray:
        """Accumulate all blocks into a zero-initialized vector of the given length."""

        def sum_partition(blocks: Iterator[Block]) -> Iterator[Block]:
            sums = TaskBlocks(blocks).total(accumulate, length)
            yield {"position": np.flatnonzero(sums), "amount": sums[sums != 0]}

        with self.caching_pass(
            sum_partition, "position array<int>, amount array<double>"
        ) as sums:
            if self.n_partitions * length * 12 <= self._collect_bytes:
                partial_sums = collect_blocks(sums)
            else:
                merged_df = (
                    unstack_blocks(sums)
                    .groupBy("position")
                    .agg(F.expr("sum(amount) AS amount"))
                )
                partial_sums = [arrow_to_block(merged_df.toArrow())]
        total = np.zeros(length)
        for partial_sum in partial_sums:
            total[partial_sum["position"]] += partial_sum["amount"]
        return total

    def update(self, update_fn: BlockUpdate) -> None:
        """Queue ``update_fn`` to be applied to every block during the next pass."""
        self._pending += (update_fn,)
        self._n_unsaved += 1
        if self._n_unsaved == UPDATES_PER_SNAPSHOT:
            self._cache_updates()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._release(keep=0)

    def _cache_updates(self) -> None:
        """Apply pending updates and cache the result so later passes do not recompute them."""
        if not self._pending:
            return
        df = self.map(iter, self._ddl)
        if self._n_unsaved == UPDATES_PER_SNAPSHOT:
            df, self._n_unsaved = self._snapshot(df), 0
        self._frame, self._pending = df.persist(), ()
        self._caches.append(self._frame)

    def _snapshot(self, df: DataFrame) -> DataFrame:
        spark = df.sparkSession
        folder = ScratchFolder(spark)
        df.write.parquet(folder.path)
        self._release(keep=0)
        self._snapshots.append(folder)
        return (
            spark.read.schema(self._ddl)
            .parquet(folder.path)
            .coalesce(self.n_partitions)
        )

    def _release(self, keep: int) -> None:
        while len(self._caches) > keep:
            self._caches.pop(0).unpersist()
        while len(self._snapshots) > keep:
            self._snapshots.pop(0).discard()


Blocks = TaskBlocks | ClusterBlocks


def aggregate_blocks(
    blocks: Blocks, accumulators: Sequence[BlockAccumulator], lengths: Sequence[int]
) -> list[np.ndarray]:
    """Compute several sums in one pass, skipping accumulators whose output vector is empty."""
    offsets = np.cumsum(lengths)[:-1]

    def accumulate_all(sums: np.ndarray, block: Block) -> None:
        for accumulate, segment in zip(accumulators, np.split(sums, offsets)):
            if len(segment):
                accumulate(segment, block)

    return np.split(blocks.total(accumulate_all, sum(lengths)), offsets)


def map_blocks(df: DataFrame, transform: PartitionTransform, ddl: str) -> DataFrame:
    """Transform each partition's blocks. Columns missing from an output block are null."""
    return _to_block_frame(df, lambda batches: transform(_from_arrow(batches)), ddl)


def collect_blocks(df: DataFrame) -> list[Block]:
    """Collect all blocks to the driver. Use only on DataFrames known to be small."""
    return list(_from_arrow(df.toArrow().to_batches()))


def unstack_blocks(df: DataFrame) -> DataFrame:
    """Explode blocks into one row per array position."""
    return df.selectExpr("inline(arrays_zip(*))")


def _to_block_frame(
    df: DataFrame, to_blocks: Callable[[Batches], Iterable[Block]], ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    arrow_schema = to_arrow_schema(schema)

    def to_arrow(batches: Batches) -> Batches:
        for block in to_blocks(batches):
            values = [
                _to_arrow_value(block.get(field.name), field.type)
                for field in arrow_schema
            ]
            yield pa.record_batch(values, schema=arrow_schema)

    return df.mapInArrow(to_arrow, schema)


def _to_arrow_value(values: np.ndarray | int | None, kind: pa.DataType) -> pa.Array:
    if values is not None and pa.types.is_list(kind):
        return pa.ListArray.from_arrays([0, len(values)], values).cast(kind)
    if values is not None and pa.types.is_binary(kind):
        np.save(buffer := io.BytesIO(), values)
        return pa.array([buffer.getvalue()], kind)
    return pa.array([values], kind)


def _from_arrow(batches: Batches) -> Iterator[Block]:
    for batch in batches:
        for row in zip(*batch.columns):
            fields = zip(batch.column_names, row)
            yield {
                name: _from_arrow_value(value)
                for name, value in fields
                if value.is_valid
            }


def _from_arrow_value(value: pa.Scalar) -> np.ndarray:
    if pa.types.is_list(value.type):
        return value.values.to_numpy(zero_copy_only=False)
    return _array_from_buffer(value.as_buffer())


def _array_from_buffer(buffer: pa.Buffer) -> np.ndarray:
    """Return a read-only view of a serialized array. Copying would double the task's memory use."""
    reader = pa.BufferReader(buffer)
    np.lib.format.read_magic(reader)
    shape, is_fortran, dtype = np.lib.format.read_array_header_1_0(reader)
    values = np.frombuffer(memoryview(buffer).toreadonly(), dtype, offset=reader.tell())
    return values.reshape(shape, order="F" if is_fortran else "C")
