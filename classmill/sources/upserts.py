"""Upserts into plain Parquet tables, for streaming queries that update their results."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.sources.tables import BATCH_COLUMN, append_batch, last_batch_no

DELETED_COLUMN = "is_deleted"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table in which each numbered batch appends only its changed rows.

    Reads return the latest row per key. A full snapshot is written every ``snapshot_every``
    batches, so a read never merges more batches than that. Batch writes are idempotent.
    """

    name: str
    key: Sequence[str]
    snapshot_every: int = 16

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert one row per changed key, deleting keys where ``is_deleted`` is true.

        Batch IDs must be consecutive and start at 0, as in a streaming query.
        """
        if DELETED_COLUMN not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED_COLUMN, F.lit(False))
        if batch_id > 0 and batch_id % self.snapshot_every == 0:
            previous_df = self._changes_up_to(changes_df.sparkSession, batch_id - 1)
            changes_df = self._latest(
                previous_df.unionByName(
                    changes_df.withColumn(BATCH_COLUMN, F.lit(batch_id))
                )
            )
        append_batch(changes_df, self.name, batch_id)

    def read(self, spark: SparkSession, as_of_batch: int | None = None) -> DataFrame:
        """Read the table as of the given batch, defaulting to the latest."""
        if as_of_batch is None:
            as_of_batch = last_batch_no(spark, self.name)
        return self._latest(self._changes_up_to(spark, as_of_batch)).drop(
            DELETED_COLUMN
        )

    def _changes_up_to(self, spark: SparkSession, batch_id: int) -> DataFrame:
        snapshot_batch_id = batch_id - batch_id % self.snapshot_every
        return spark.table(self.name).where(
            F.col(BATCH_COLUMN).between(snapshot_batch_id, batch_id)
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        values = F.struct(
            *(
                name
                for name in changes_df.columns
                if name not in (*self.key, BATCH_COLUMN)
            )
        )
        latest_df = changes_df.groupBy(*self.key).agg(
            F.max_by(values, BATCH_COLUMN).alias("latest")
        )
        return latest_df.select(*self.key, "latest.*").where(f"NOT {DELETED_COLUMN}")
