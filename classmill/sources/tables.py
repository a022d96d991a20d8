"""Read and write catalog and Parquet tables."""

import json
import re
import threading
import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructType

from classmill.sources.schemas import SCHEMAS

BATCH_COLUMN = "batch_id"

# Spark's existence check and table creation are not atomic, so concurrent threads can race.
_CREATE_TABLE_LOCK = threading.Lock()


class ColumnMismatch(ValueError):
    """Raised when a DataFrame's columns do not match the target table's."""


def read_table(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read a catalog table by qualified name, or Parquet files by path."""
    if "/" in name_or_path:
        return spark.read.parquet(name_or_path)
    return spark.table(name_or_path)


def read_snapshot(spark: SparkSession, name_or_path: str) -> DataFrame:
    """Read a table, excluding batches appended later so that every pass sees the same rows."""
    df = read_table(spark, name_or_path)
    if "/" in name_or_path or _describe_table(spark, name_or_path).get(
        "partition_columns"
    ) != [BATCH_COLUMN]:
        return df
    if df.schema[BATCH_COLUMN].dataType == LongType():
        return df.where(F.col(BATCH_COLUMN) <= last_batch_no(spark, name_or_path))
    return df.where(F.col(BATCH_COLUMN).isin(batch_ids(spark, name_or_path)))


def last_batch_no(spark: SparkSession, name: str) -> int:
    """Return the highest numeric batch ID, or -1 if the table has no batches.

    The maximum is computed in Spark because a stream can produce a very large number of batches.
    """
    batch_id = F.substring_index("partition", "=", -1).cast("bigint")
    return (
        spark.sql(f"SHOW PARTITIONS {name}")
        .agg(F.coalesce(F.max(batch_id), F.lit(-1)))
        .first()[0]
    )


def batch_ids(spark: SparkSession, name: str) -> list[str]:
    """Return the batch IDs registered as partitions of a catalog table."""
    partitions = spark.sql(f"SHOW PARTITIONS {name}").collect()
    return [partition.removeprefix(f"{BATCH_COLUMN}=") for (partition,) in partitions]


def folder_table_path(folder: str, table: str) -> str:
    """Return the path of a Parquet table in ``folder``."""
    return f"{folder}/{table}.parquet"


def read_folder_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from ``folder``, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    return reader.parquet(folder_table_path(folder, table))


def mount_folder_table(
    spark: SparkSession, folder: str, table: str, schema: str
) -> str:
    """Register a Parquet table in ``folder`` as an external table and return its qualified name."""
    name = f"{schema}.{table}"
    table_schema = read_folder_table(spark, folder, table).schema
    spark.catalog.createTable(
        name, folder_table_path(folder, table), "parquet", table_schema
    )
    return name


def literal_frame(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so reading it needs no Python task."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def overwrite_table(df: DataFrame, name: str) -> None:
    """Create or replace a table. Dots in column names become underscores."""
    renamed_df = df.toDF(*(column.replace(".", "_") for column in df.columns))
    renamed_df.write.mode("overwrite").saveAsTable(name)


def append_table(df: DataFrame, name: str) -> None:
    """Append rows by column name, creating the table if it does not exist."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        _require_columns(df, name, spark.table(name).columns)
    df.write.mode("append").saveAsTable(name)


def append_batch(df: DataFrame, name: str, batch_id: str | int) -> None:
    """Atomically append rows by column name. Retrying a ``batch_id`` creates no duplicates.

    Each attempt writes to a new directory, then registers it as the batch's partition location.
    This allows concurrent appends to one table and never deletes files. Always read the table by
    name rather than by path, as its directory may contain orphaned files from other attempts.
    """
    if not re.fullmatch(r"[A-Za-z0-9_-]+", str(batch_id)):
        raise ValueError(
            f"A batch id holds only letters, digits, '_' and '-': {batch_id!r}"
        )
    spark = df.sparkSession
    batch_type = "bigint" if isinstance(batch_id, int) else "string"
    columns_ddl = f"{df.schema.toNullable().toDDL()}, {BATCH_COLUMN} {batch_type}"
    storage_ddl = f"USING parquet PARTITIONED BY ({BATCH_COLUMN})"
    with _CREATE_TABLE_LOCK:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns_ddl}) {storage_ddl}")
    table_schema = spark.table(name).drop(BATCH_COLUMN).schema
    _require_columns(df, name, table_schema.names)

    attempt_path = f"{_describe_table(spark, name)['location']}/batch-{batch_id}-{uuid.uuid4().hex}"
    df.to(table_schema).write.parquet(attempt_path)
    partition = f"PARTITION ({BATCH_COLUMN} = '{batch_id}')"
    spark.sql(
        f"ALTER TABLE {name} ADD IF NOT EXISTS {partition} LOCATION {{path}}",
        path=attempt_path,
    )
    spark.sql(
        f"ALTER TABLE {name} {partition} SET LOCATION {{path}}", path=attempt_path
    )


def evolve_and_align_schema(df: DataFrame, name: str) -> DataFrame:
    """Add new columns in ``df`` to a batch table and return ``df`` with missing columns as nulls."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(name):
        return df
    table_schema = spark.table(name).drop(BATCH_COLUMN).schema
    new_fields = StructType(
        [field for field in df.schema if field.name not in table_schema.names]
    )
    if new_fields:
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new_fields.toNullable().toDDL()})")
    missing_fields = [field for field in table_schema if field.name not in df.columns]
    return df.select(
        "*",
        *(
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ),
    )


def _describe_table(spark: SparkSession, name: str) -> dict:
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0])


def _require_columns(df: DataFrame, name: str, expected_columns: Sequence[str]) -> None:
    mismatched_columns = set(df.columns) ^ set(expected_columns)
    if mismatched_columns:
        raise ColumnMismatch(
            f"{name} and the appended rows differ in {sorted(mismatched_columns)}"
        )
