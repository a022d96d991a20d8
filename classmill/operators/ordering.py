"""Running aggregates and ranks that stay distributed when group sizes are heavily skewed."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.columns import column
from classmill.limits import Limits
from classmill.sources.scratch import checkpoint, checkpoint_with_metric

# Range bounds are collected and broadcast, so the partition count is capped. Beyond the cap,
# partitions grow larger and spill to disk.
MAX_SLICES = 200_000

NamedColumns = Mapping[str, Column]
Order = Sequence[Column | str]


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Order,
    *,
    sums: NamedColumns | None = None,
    maxima: NamedColumns | None = None,
    totals: NamedColumns | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group.

    ``order_cols`` must be unique within a group. ``sums`` start at 0 and ``maxima`` at null, and
    both exclude the current row; ``totals`` are sums over the whole group.

    A plain window would sort each group in a single task. Large DataFrames are instead range
    partitioned and each partition is aggregated independently. Groups that span several
    partitions are then adjusted with offsets from the preceding partitions.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    spark = df.sparkSession
    df, n_rows = checkpoint_with_metric(df, "count(1)")
    n_partitions = math.ceil(n_rows / Limits.of(spark).task_rows)
    if n_partitions <= 1:
        return _with_window_aggregates(df, group_cols, order_cols, sums, maxima, totals)

    n_partitions = min(
        max(n_partitions, spark.sparkContext.defaultParallelism), MAX_SLICES
    )
    keys = [column(name) for name in group_cols]
    # Range bounds are sampled, so checkpoint to ensure both reads below see the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(n_partitions, *keys, *order_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    # Only a partition's first and last groups can span partitions, which bounds the broadcast size.
    offsets_df = F.broadcast(
        _compute_slice_offsets(partitioned_df, group_cols, sums, maxima, totals)
    )
    offset = F.col("_carry")
    join_condition = [
        column(name).eqNullSafe(offset[name]) for name in [*group_cols, "_slice"]
    ]
    return (
        _with_window_aggregates(
            partitioned_df, [*group_cols, "_slice"], order_cols, sums, maxima, totals
        )
        .join(offsets_df, join_condition, "left")
        .withColumns(
            {name: F.col(name) + F.zeroifnull(offset[name]) for name in sums}
            | {name: F.greatest(name, offset[name]) for name in maxima}
            | {name: F.coalesce(offset[name], name) for name in totals}
        )
        .drop("_slice", "_carry")
    )


def with_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Order,
    rank_col: str,
    first: int = 1,
) -> DataFrame:
    """Add consecutive row numbers per group. ``order_cols`` must be unique within a group."""
    ranked_df = with_running_aggregates(
        df, group_cols, order_cols, sums={rank_col: F.lit(1)}
    )
    return ranked_df.withColumn(rank_col, F.col(rank_col) + first)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group, with their rank in ``place``.

    Spark applies the per-group limit before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("place", rank).where(F.col("place") <= k)


def _with_window_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Order,
    sums: NamedColumns,
    maxima: NamedColumns,
    totals: NamedColumns,
) -> DataFrame:
    window = Window.partitionBy(*map(column, group_cols)).orderBy(*order_cols)
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns(
        {
            name: F.coalesce(F.sum(value).over(preceding), F.lit(0))
            for name, value in sums.items()
        }
        | {name: F.max(value).over(preceding) for name, value in maxima.items()}
        | {name: F.sum(value).over(unbounded) for name, value in totals.items()}
    )


def _compute_slice_offsets(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    sums: NamedColumns,
    maxima: NamedColumns,
    totals: NamedColumns,
) -> DataFrame:
    """Return a ``_carry`` offset struct per partition and group, for multi-partition groups."""
    partial_aggs = partitioned_df.groupBy(*map(column, group_cols), "_slice").agg(
        *(F.sum(value).alias(name) for name, value in {**sums, **totals}.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    offsets_df = _with_window_aggregates(
        partial_aggs,
        group_cols,
        ["_slice"],
        sums={name: F.col(name) for name in sums},
        maxima={name: F.col(name) for name in maxima},
        totals={name: F.col(name) for name in totals} | {"_n_slices": F.lit(1)},
    )
    return offsets_df.where("_n_slices > 1").select(F.struct("*").alias("_carry"))
