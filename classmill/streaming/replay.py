"""Replay a stored table through a streaming job to backfill data or test restart recovery."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from classmill.session import STREAM_SETTINGS, clone_session
from classmill.sources.scratch import ScratchFolder


def replay(
    scan: DataFrame,
    job: Callable[[DataFrame], DataStreamWriter],
    deliveries_per_start: Sequence[int] = (2, 1),
) -> None:
    """Stream all rows of a Parquet scan through a job, restarting it from its checkpoint.

    Rows are assigned to input batches round-robin by their row index in each file, so adjacent rows
    and duplicates arrive in different batches and out of order. The query uses a separate session.

    Args:
        deliveries_per_start: number of input batches to process in each run of the query.
    """
    spark = scan.sparkSession
    input_dir = ScratchFolder(spark)
    checkpoint_dir = ScratchFolder(spark)
    n_batches = sum(deliveries_per_start)
    batch_indices = iter(range(n_batches))
    # The state partition count is fixed once a query starts, so size it for the input table.
    n_partitions = 2 * min(
        scan.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    session = clone_session(
        spark, STREAM_SETTINGS | {"spark.sql.shuffle.partitions": n_partitions}
    )

    def write_next_batch() -> None:
        is_in_batch = F.col("_metadata.row_index") % n_batches == next(batch_indices)
        scan.where(is_in_batch).write.mode("append").parquet(input_dir.path)

    for n_batches_in_run in deliveries_per_start:
        write_next_batch()
        writer = job(session.readStream.schema(scan.schema).parquet(input_dir.path))
        query = writer.start(checkpointLocation=checkpoint_dir.path)
        try:
            query.processAllAvailable()
            for _ in range(n_batches_in_run - 1):
                write_next_batch()
                query.processAllAvailable()
        finally:
            query.stop()
    input_dir.discard()
