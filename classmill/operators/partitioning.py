"""Helpers for partitioning rows evenly across tasks and unioning DataFrames."""

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from classmill.functions.columns import column
from classmill.limits import MEBIBYTE, Limits

SHUFFLE_PARTITION_BYTES = 512 * MEBIBYTE


def row_hash(df: DataFrame) -> Column:
    """Hash the atomic columns into a salt that, unlike a random one, is stable on task retry."""
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return F.xxhash64(*map(column, atomic_cols))


def group_by_bucket(
    df: DataFrame, bucket_key: Column, n_buckets: int, row_bytes: int
) -> GroupedData:
    """Group rows by ``bucket_key`` modulo ``n_buckets``, packing buckets to fill each partition."""
    spark = df.sparkSession
    n_partitions = math.ceil(
        n_buckets * Limits.of(spark).task_rows * row_bytes / SHUFFLE_PARTITION_BYTES
    )
    n_tasks = min(max(n_partitions, spark.sparkContext.defaultParallelism), n_buckets)
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(bucket_key, F.lit(n_buckets)).cast("int")
    )
    return bucketed_df.repartitionById(n_tasks, "_bucket").groupBy("_bucket")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the input has too few partitions."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df if 2 * df.rdd.getNumPartitions() > n_cores else df.repartition(n_cores)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
