"""Sort-based exact deduplication. No Python runs on the executors.

Texts are range-partitioned by data size using sampled bounds. Each partition is sorted, spilling
if needed, and each text is compared in full with the previous one, so hash collisions cannot cause
false matches.

The range key concatenates a text prefix, a text hash and a row hash used as a salt. It has a fixed
width regardless of text length, avoids skew from texts with a common header, and lets a large
duplicate group span partitions. Such a group produces one head row per partition, and a second
sort over only those head rows merges them.
"""

import math
from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions.columns import column
from classmill.llm.frames import select_id_and_text, row_struct
from classmill.operators.partitioning import row_hash
from classmill.sources.scratch import checkpoint

PREFIX_BYTES = 16
CONTENT_BYTES = PREFIX_BYTES + 8
KEY_BYTES = CONTENT_BYTES + 8

RANGE_BYTES = 128 << 20
ROW_BYTES = 1024
SAMPLES_PER_RANGE = 100
ROWS_PER_SAMPLE = 500
MAX_SAMPLES = 1_000_000

Normaliser = Callable[[Column], Column]
KeepStrategy = Literal["smallest", "largest"]


def unchanged(text: Column) -> Column:
    """Return the text unchanged, for byte-for-byte comparison."""
    return text


def fold_case_and_space(text: Column) -> Column:
    """Lowercase the text, then collapse and trim whitespace."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def mark_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    normalise: Normaliser = unchanged,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Among rows with the same normalized text, the one with the smallest or largest key is kept.
    Exactly one row per group is kept, even if rows are identical, and non-null keys are preferred.
    Null and empty texts form one group. Other columns are ignored. Empty input gives empty output.
    """
    sorted_df = _sort_duplicate_groups(
        select_id_and_text(docs, key, text), "doc_id", "text", normalise, keep
    )
    range_window = Window.partitionBy("range").orderBy("position")
    run_window = Window.partitionBy("range", "run")
    keep_agg = F.min if keep == "smallest" else F.max
    marked_df = checkpoint(
        sorted_df.select(
            "doc_id",
            "range",
            "position",
            "is_head",
            F.sha2("content", 256).alias("text_sha256"),
            F.expr("if(is_head AND at_splitter, content, NULL) AS content"),
        )
        .withColumn("run", F.max(F.expr("if(is_head, position, 0)")).over(range_window))
        .withColumns(
            {
                "keep_id": keep_agg("doc_id").over(run_window),
                "size": F.count("*").over(run_window),
            }
        )
    )
    content_window = Window.partitionBy("content")
    # Only texts at a partition's two bounds are included, which limits the broadcast size.
    boundary_df = marked_df.where("content IS NOT NULL").select(
        "range",
        "run",
        keep_agg("doc_id").over(content_window).alias("joint_keep_id"),
        F.sum("size").over(content_window).alias("joint_size"),
        F.row_number()
        .over(content_window.orderBy(_keep_order(keep), "range"))
        .alias("place"),
    )
    return marked_df.join(
        F.broadcast(boundary_df), ["range", "run"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(joint_keep_id, keep_id) AS keep_id",
        "coalesce(joint_size, size) AS group_size",
        "is_head AND coalesce(place, 1) = 1 AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    normalise: Normaliser = unchanged,
    keep: KeepStrategy = "smallest",
) -> DataFrame:
    """Return the original rows that :func:`mark_exact_duplicates` keeps, using one full shuffle."""
    heads_df = _sort_duplicate_groups(docs, key, text, normalise, keep).where("is_head")
    rank = F.row_number().over(
        Window.partitionBy("content").orderBy(_keep_order(keep), "salt")
    )
    boundary_df = (
        heads_df.where("at_splitter").withColumn("place", rank).where("place = 1")
    )
    return (
        heads_df.where("NOT at_splitter")
        .select("row.*")
        .union(boundary_df.select("row.*"))
    )


def _sort_duplicate_groups(
    docs: DataFrame, key: str, text: str, normalise: Normaliser, keep: KeepStrategy
) -> DataFrame:
    """Range-partition and sort rows. ``is_head`` flags the preferred row of each duplicate run."""
    salted_df = docs.select(
        row_struct(), column(key).alias("doc_id"), row_hash(docs).alias("salt")
    )
    content = normalise(F.coalesce(F.col("row")[text].cast("string"), F.lit("")))
    keyed_df = salted_df.withColumn("content", content).withColumn("key", _range_key())
    bounds = _sample_range_bounds(keyed_df)
    range_window = Window.partitionBy("range").orderBy(
        "content", _keep_order(keep), "salt"
    )
    return (
        _assign_ranges(keyed_df, bounds)
        .drop("content", "key")
        .repartitionById(len(bounds) + 1, "range")
        # Normalizing again is cheaper than shuffling both the raw and the normalized text.
        .withColumn("content", content)
        .withColumns(
            {
                "is_head": ~F.col("content").eqNullSafe(
                    F.lag("content").over(range_window)
                ),
                "position": F.row_number().over(range_window),
            }
        )
    )


def _keep_order(keep: KeepStrategy) -> Column:
    return {"smallest": F.asc_nulls_last, "largest": F.desc_nulls_last}[keep]("doc_id")


def _range_key() -> Column:
    return F.expr(
        f"concat(rpad(binary(left(content, {PREFIX_BYTES})), {PREFIX_BYTES}, X'00'),"
        " unhex(lpad(hex(xxhash64(content)), 16, '0')), unhex(lpad(hex(salt), 16, '0')))"
    )


def _sample_range_bounds(keyed_df: DataFrame) -> list[bytes]:
    """Sample sorted range bounds that split the rows into partitions of similar data size."""
    n_rows = keyed_df.count()
    if n_rows == 0:
        return []
    min_partitions = int(keyed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_samples = min(
        max(min_partitions * SAMPLES_PER_RANGE, n_rows // ROWS_PER_SAMPLE), MAX_SAMPLES
    )
    fraction = min(1.0, n_samples / n_rows)
    sample = sorted(
        keyed_df.selectExpr("key", f"octet_length(content) + {ROW_BYTES}L")
        .sample(fraction, seed=0)
        .collect()
    )
    sample_bytes = sum(size for _, size in sample)
    target_bytes = sample_bytes / max(
        min_partitions, math.ceil(sample_bytes / fraction / RANGE_BYTES)
    )
    bounds, current_bytes = [], 0
    for key, size in sample:
        if current_bytes >= target_bytes:
            bounds.append(bytes(key))
            current_bytes = 0
        current_bytes += size
    return sorted(set(bounds))


def _assign_ranges(keyed_df: DataFrame, bounds: list[bytes]) -> DataFrame:
    """Assign ``range`` by binary search, and flag rows whose duplicates may span partitions."""
    packed_bounds = F.lit(b"".join(bounds))
    key = F.col("key")
    range_id = F.col("range")

    def get_bound(position: Column, n_bytes: int) -> Column:
        bound = F.substring(packed_bounds, (position - 1) * KEY_BYTES + 1, n_bytes)
        return F.when(position.between(1, len(bounds)), bound)

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(
            get_bound(index + step, KEY_BYTES) <= key, index + step
        ).otherwise(index)

    steps = F.lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])
    content_key = F.substring(key, 1, CONTENT_BYTES)
    return keyed_df.withColumn(
        "range", F.aggregate(steps, F.lit(0), advance_search)
    ).withColumn(
        "at_splitter",
        F.exists(
            F.array(range_id, range_id + 1),
            lambda i: content_key.eqNullSafe(get_bound(i, CONTENT_BYTES)),
        ),
    )
