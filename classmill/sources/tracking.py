"""Table-backed tracking store for experiments, runs, metrics, models and the model registry."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.sources.schemas import SCHEMAS
from classmill.sources.tables import (
    BATCH_COLUMN,
    append_batch,
    literal_frame,
    read_folder_table,
)

HISTORY_TABLES = (
    "experiments",
    "training_runs",
    "run_metrics",
    "eval_log",
    "tree_nodes",
    "logit_coefficients",
    "model_versions",
)


@dataclass(frozen=True)
class TrackingStore:
    """Append-only tables in a catalog schema, unioned on read with optional historical data.

    Attributes:
        schema: qualified name of the schema to write to; None for a read-only store.
        history: directory of historical Parquet tables, read in place and never modified.
    """

    spark: SparkSession
    schema: str | None = None
    history: str | None = None

    def read(self, table: str) -> DataFrame:
        """Return all historical and appended rows of a table."""
        appended_df = self._appended(table)
        if self.history is None or table not in HISTORY_TABLES:
            return (
                self._empty(table)
                if appended_df is None
                else appended_df.drop(BATCH_COLUMN)
            )
        history_df = read_folder_table(self.spark, self.history, table)
        return (
            history_df
            if appended_df is None
            else history_df.unionByName(appended_df.drop(BATCH_COLUMN))
        )

    def read_batch(self, table: str, batch_id: str) -> DataFrame:
        """Return the rows appended by one batch, so a restarted job can recover its progress."""
        appended_df = self._appended(table)
        if appended_df is None:
            return self._empty(table)
        return appended_df.where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)

    def append(self, table: str, df: DataFrame, batch_id: str) -> None:
        """Append rows. Retrying with the same ``batch_id`` creates no duplicates."""
        if self.schema is None:
            raise ValueError("This store is read-only: it has no schema to write to")
        append_batch(df, f"{self.schema}.{table}", batch_id)

    def _appended(self, table: str) -> DataFrame | None:
        name = f"{self.schema}.{table}"
        if self.schema is None or not self.spark.catalog.tableExists(name):
            return None
        return self.spark.table(name)

    def _empty(self, table: str) -> DataFrame:
        return literal_frame(self.spark, [], SCHEMAS[table])
