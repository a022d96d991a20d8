"""Pack tokenised documents into training sequences with little padding and few splits.

Each document is split into full-length sequences and one shorter remainder. Only the histogram of
piece lengths is collected to the driver, where :mod:`classmill.llm.cutting_stock` turns it into
packing patterns. Pieces are then ranked by length, and the rank determines each piece's pattern
and sequence.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classmill.llm.batches import counts_to_offsets
from classmill.llm.cutting_stock import cutting_plan, build_size_classes
from classmill.llm.frames import select_id_and_text, materialize
from classmill.llm.subwords import ID_TYPE, SubwordTokenizer, id_bytes
from classmill.operators.partitioning import ensure_parallelism
from classmill.sources.scratch import checkpoint
from classmill.sources.tables import literal_frame

ID_BYTES = ID_TYPE.itemsize


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and assign every token to exactly one sequence.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, ``sequence_id``, its ``offset`` in that sequence, and the binary ``ids``.

    A null or empty text yields only ``end_id``, and a very long text yields many pieces. Duplicate
    rows and rows with a null key are all packed; pieces of equal length are interchangeable. Other
    columns are ignored, and empty input produces empty output.
    """
    token_ids = SubwordTokenizer(tokenizer_path).ids(
        docs.sparkSession, F.col("text"), end_id
    )
    tokens = materialize(
        ensure_parallelism(select_id_and_text(docs, key, text))
        .select("doc_id", token_ids.alias("ids"))
        .selectExpr(
            "*",
            f"length(ids) DIV {ID_BYTES} AS doc_tokens",
            "monotonically_increasing_id() AS item",
        )
    )
    return tokens.join(
        assign_to_sequences(tokens.select("item", "doc_tokens"), capacity), "item"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "sequence_id",
        "offset",
        f"substring(ids, int(start * {ID_BYTES} + 1), int(length * {ID_BYTES})) AS ids",
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per sequence with ``n_tokens``, padded ``ids``, ``doc_ids`` and their ``offsets``.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    pad_count_sql = f"if(bit_count(n_tokens) = 1, 0, int({capacity} - n_tokens))"
    padding_sql = f"unhex(repeat('{id_bytes(pad_id).hex()}', {pad_count_sql}))"
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.expr("sum(length) AS n_tokens"),
            F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS parts"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"aggregate(parts.ids, X'', (done, part) -> done || part) || {padding_sql} AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def assign_to_sequences(
    items: DataFrame, capacity: int, max_classes: int = 512, max_padding: float = 0.01
) -> DataFrame:
    """Assign items to sequences. Each row needs a unique ``item`` and ``doc_tokens`` of at least 1.

    Returns ``item``, ``start``, ``length``, ``sequence_id`` and ``offset`` per piece.

    Args:
        max_classes: maximum number of size classes (rows of the linear program). If there are more
            distinct lengths, they are rounded up into this many classes.
        max_padding: maximum fraction of a sequence that a pattern may leave empty. Pieces from
            patterns that exceed it (e.g. when all pieces are just over half a sequence) are
            concatenated and split again at sequence boundaries.
    """
    pieces = items.selectExpr(
        "item",
        "doc_tokens",
        f"explode(sequence(0L, doc_tokens - 1, {capacity}L)) AS start",
    ).selectExpr("item", "start", f"least(doc_tokens - start, {capacity}) AS length")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count

    sizes, demand = build_size_classes(histogram, max_classes)
    slot_ranges = []
    n_slots = [0] * len(sizes)
    n_sequences = 0
    for pattern, n_repeats in cutting_plan(sizes, demand, capacity):
        if pattern @ sizes < capacity * (1 - max_padding):
            continue
        for size_class in np.flatnonzero(pattern).tolist():
            first_slot = n_slots[size_class]
            slots_per_sequence = int(pattern[size_class])
            n_slots[size_class] += slots_per_sequence * n_repeats
            slot_ranges.append(
                (
                    size_class,
                    first_slot,
                    n_slots[size_class],
                    slots_per_sequence,
                    n_sequences,
                )
            )
        n_sequences += n_repeats

    # Both tables are safe to broadcast: their sizes are bounded by the capacity and the class count.
    spark = items.sparkSession
    slot_table = literal_frame(
        spark,
        slot_ranges,
        "slot_class int, first_slot bigint, end_slot bigint, each bigint, first_sequence bigint",
    )
    length_table = literal_frame(
        spark,
        _allocate_slots_by_length(
            histogram,
            sizes,
            demand,
            np.array(n_slots, np.int64),
            n_sequences * capacity,
        ),
        "length bigint, size_class int, slot_base bigint, n_slotted bigint, loose_base bigint",
    )
    ranked = checkpoint(_rank_within_length(pieces)).join(
        F.broadcast(length_table), "length"
    )
    return _pack_by_pattern(ranked.where("rank < n_slotted"), slot_table).unionByName(
        _pack_contiguously(ranked.where("rank >= n_slotted"), capacity)
    )


def _allocate_slots_by_length(
    histogram: np.ndarray,
    sizes: np.ndarray,
    demand: np.ndarray,
    n_slots: np.ndarray,
    overflow_start: int,
) -> list[tuple]:
    """Return each length with its size class, first slot, slotted piece count and overflow offset."""
    lengths = np.flatnonzero(histogram)
    counts = histogram[lengths]
    size_classes = np.searchsorted(sizes, lengths)
    slot_bases = (
        counts_to_offsets(counts)[:-1] - counts_to_offsets(demand)[size_classes]
    )
    n_slotted = np.clip(n_slots[size_classes] - slot_bases, 0, counts)
    overflow_offsets = (
        overflow_start + counts_to_offsets((counts - n_slotted) * lengths)[:-1]
    )
    columns = lengths, size_classes, slot_bases, n_slotted, overflow_offsets
    return list(zip(*(values.tolist() for values in columns)))


def _rank_within_length(pieces: DataFrame) -> DataFrame:
    """Rank the pieces of each length from 0, salting to avoid skew when one length dominates."""
    n_salts = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.withColumn(
        "salt", F.expr(f"pmod(xxhash64(item, start), {n_salts})")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "salt").count().withColumn("earlier", preceding_count)
    )
    rank_in_salt = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("item", "start")
    )
    return salted.join(salt_offsets, ["length", "salt"]).select(
        "item", "start", "length", (F.col("earlier") + rank_in_salt - 1).alias("rank")
    )


def _pack_by_pattern(pieces: DataFrame, slot_table: DataFrame) -> DataFrame:
    join_condition = F.expr(
        "size_class = slot_class AND slot >= first_slot AND slot < end_slot"
    )
    sequence_window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "item", "start"
    )
    return (
        pieces.withColumn("slot", F.expr("slot_base + rank"))
        .join(F.broadcast(slot_table), join_condition)
        .withColumn(
            "sequence_id", F.expr("first_sequence + (slot - first_slot) DIV each")
        )
        .select("item", "start", "length", "sequence_id")
        .withColumn("offset", F.sum("length").over(sequence_window) - F.col("length"))
    )


def _pack_contiguously(pieces: DataFrame, capacity: int) -> DataFrame:
    sequence_ids_sql = (
        f"sequence(first DIV {capacity}, (first + length - 1) DIV {capacity})"
    )
    return (
        pieces.withColumn("first", F.expr("loose_base + (rank - n_slotted) * length"))
        .withColumn("sequence_id", F.explode(F.expr(sequence_ids_sql)))
        .withColumn("begin", F.expr(f"greatest(first, sequence_id * {capacity})"))
        .selectExpr(
            "item",
            "start + begin - first AS start",
            f"least(first + length, (sequence_id + 1) * {capacity}) - begin AS length",
            "sequence_id",
            f"begin - sequence_id * {capacity} AS offset",
        )
    )
