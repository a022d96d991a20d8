"""DataFrame helpers shared by the text operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import column
from classmill.sources.scratch import ScratchFolder

N_SALTS = 64


def text_or_empty(col_name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(column(col_name).cast("string"), F.lit(""))


def select_id_and_text(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text`` column."""
    return docs.select(column(key).alias("doc_id"), text_or_empty(text).alias("text"))


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return F.struct("*").alias("row")


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write Parquet to shared scratch storage and read it back, so later passes prune columns."""
    path = ScratchFolder(df.sparkSession).path
    df.write.partitionBy(*partition_by).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_expr: str,
    agg_exprs: Sequence[str],
    having: str = "true",
) -> DataFrame:
    """Add per-key SQL aggregates to each row with a non-null key, like a window aggregation.

    A window sends all rows for a key to one task. To avoid that skew, aggregates are combined
    before the shuffle and replicated to each salt the key uses, so hot keys stay spread across
    tasks. Keys whose aggregates fail ``having`` are dropped.
    """
    salted_df = df.withColumn(
        "_salt", F.expr(f"int(pmod(xxhash64({salt_expr}), {N_SALTS}))")
    )
    salts_in_use = (
        f"filter(sequence(0, {N_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    aggregates_df = (
        salted_df.groupBy(key)
        .agg(F.expr("bit_or(shiftleft(1L, _salt)) AS _salts"), *map(F.expr, agg_exprs))
        .where(having)
        .withColumn("_salt", F.explode(F.expr(salts_in_use)))
    )
    return salted_df.join(aggregates_df, [key, "_salt"]).drop("_salt", "_salts")


def unit_hash(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)
