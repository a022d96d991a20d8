"""Checkpointing and scratch storage in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from classmill.limits import Limits
from classmill.sources.tables import literal_frame

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="classmill-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metric(df: DataFrame, metric_expr: str) -> tuple[DataFrame, Any]:
    """Checkpoint a DataFrame and compute a SQL aggregate over it in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, F.expr(f"{metric_expr} AS measure"))
    )
    return checkpointed_df, observation.get["measure"]


class ScratchFolder:
    """A uniquely named subdirectory of the shared checkpoint directory."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self.name = f"classmill_{uuid.uuid4().hex}"
        self.path = f"{shared_folder(spark).rstrip('/')}/{self.name}"

    def discard(self) -> None:
        """Recursively delete this directory."""
        path = self._spark._jvm.org.apache.hadoop.fs.Path(self.path)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)


class RowBuffer:
    """Buffers Arrow tables on the driver, spilling to a scratch directory when over capacity."""

    def __init__(self, spark: SparkSession, ddl: str):
        self._spark = spark
        self._ddl = ddl
        self._capacity = Limits.of(spark).collect_bytes // 8
        self._pieces: list[pa.Table] = []
        self._n_bytes = 0
        self._folder: ScratchFolder | None = None

    def append(self, chunk: pa.Table) -> None:
        """Append rows, first spilling the buffer if it is over capacity."""
        if self._n_bytes > self._capacity:
            self._folder = self._folder or ScratchFolder(self._spark)
            self._held().write.mode("append").parquet(self._folder.path)
            self._pieces, self._n_bytes = [], 0
        self._pieces.append(chunk)
        self._n_bytes += chunk.nbytes

    def frame(self) -> DataFrame:
        """Return all spilled and in-memory rows as a DataFrame."""
        if self._folder is None:
            return self._held()
        return (
            self._spark.read.schema(self._ddl)
            .parquet(self._folder.path)
            .union(self._held())
        )

    def _held(self) -> DataFrame:
        if not self._pieces:
            return literal_frame(self._spark, [], self._ddl)
        buffered_table = pa.concat_tables(self._pieces).combine_chunks()
        return self._spark.createDataFrame(buffered_table, self._ddl).coalesce(1)


def create_scratch_schema(spark: SparkSession) -> str:
    """Create an empty schema in a scratch directory and return its name as ``catalog.schema``."""
    folder = ScratchFolder(spark)
    schema = f"spark_catalog.{folder.name}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION {{path}}", path=folder.path)
    return schema
