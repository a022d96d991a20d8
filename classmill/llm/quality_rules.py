"""Rule-based quality filtering: two fixed thresholds and robust per-group outlier detection.

Counts are computed for each text and converted to a feature vector of transformed ratios. A
document is an outlier if its Mahalanobis distance from the minimum covariance determinant (MCD)
estimate for its language and source is too large. The estimate is reliable as long as low-quality
documents make up less than half of a group.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import column
from classmill.llm.batches import (
    byte_lengths,
    flat_byte_view,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    segment_sums,
    sliced_udf,
    to_struct_array,
)
from classmill.llm.frames import text_or_empty, row_struct
from classmill.llm.robust_covariance import fit_mcd, squared_mahalanobis
from classmill.llm.words import (
    TokenizedTexts,
    split_words,
    window_hashes,
    salt_hashes_by_segment,
)
from classmill.operators.lookups import LookupTable
from classmill.operators.partitioning import ensure_parallelism
from classmill.sources.scratch import checkpoint

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\v\f\r"
REPEAT_NGRAM_SIZE = 5

# Byte values included in each count. Every UTF-8 code point has exactly one byte outside 128-191.
_COUNTED_BYTES = {
    "word_chars": [
        byte for byte in range(256) if byte not in WHITE_SPACE and byte >> 6 != 2
    ],
    "n_symbols": list(SYMBOLS),
    "n_capitals": list(range(ord("A"), ord("Z") + 1)),
    "n_marks": [byte for byte in range(33, 127) if not chr(byte).isalnum()],
}
COUNT_COLUMNS = ("n_words", *_COUNTED_BYTES, "n_lines", "n_dup_lines", "n_repeat_words")

# Maps each feature expression to its resolution, the spread considered negligible. The additive
# smoothing constants keep random variation in short texts from inflating their distance.
STATISTICS = {
    "ln((word_chars + 200) / (n_words + 40))": 0.04,
    "ln(0.02 + n_symbols / (word_chars + 200))": 0.1,
    "ln(0.05 + n_capitals / (word_chars + 200))": 0.2,
    "ln(0.05 + n_marks / (word_chars + 200))": 0.1,
    "n_dup_lines / (n_lines + 10)": 0.08,
    "n_repeat_words / (n_words + 40)": 0.06,
}


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and grouping settings for quality filtering.

    Attributes:
        min_words: minimum word count for a text to pass.
        max_repeat_percent: maximum percentage of words that may be covered by repeated 5-grams.
        max_distance: Mahalanobis distance above which an otherwise passing text is an outlier.
        peers: grouping columns for outlier detection; null is treated as a regular value.
        min_peers: minimum number of texts in a group that pass the fixed thresholds. Smaller
            groups fall back to the parent group formed by dropping the last grouping column. If
            the whole corpus is below the minimum, no outliers are flagged.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_distance: float = 7.0
    peers: tuple[str, ...] = ("lang", "source")
    min_peers: int = 50


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, :data:`COUNT_COLUMNS`, ``base_failed``, ``distance`` and ``kept`` per row.

    Null or empty texts have no words and fail; long texts are not truncated. Duplicate rows are all
    counted and get the same result. Rows exactly at ``max_distance`` are kept, and ``distance`` is
    null when there are too few peers. Other columns are ignored, and empty input returns an empty
    DataFrame.
    """
    stats = checkpoint(
        _compute_quality_stats(docs, column(key).alias("doc_id"), rules, text)
    )
    evaluated = _apply_quality_rules(stats, _fit(stats, rules), rules)
    return evaluated.select("doc_id", *COUNT_COLUMNS, "base_failed", "distance", "kept")


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`. Reads texts twice to avoid a shuffle."""
    stats = _compute_quality_stats(docs, row_struct(), rules, text)
    estimates = _fit(checkpoint(stats.select("groups", "x", "base_failed")), rules)
    return _apply_quality_rules(stats, estimates, rules).where("kept").select("row.*")


def _compute_quality_stats(
    docs: DataFrame, passthrough_col: Column, rules: QualityRules, text: str
) -> DataFrame:
    """Compute counts, feature vector ``x`` and ``groups`` keys, from most specific to global."""
    group_values = F.array(*(column(name).cast("string") for name in rules.peers)).cast(
        "array<string>"
    )
    group_keys = [
        F.to_json(F.slice(group_values, 1, depth))
        for depth in range(len(rules.peers), -1, -1)
    ]
    counts_udf = sliced_udf(
        text_counts, ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    )
    return (
        ensure_parallelism(docs)
        .select(
            passthrough_col,
            F.array(*group_keys).alias("groups"),
            counts_udf(text_or_empty(text)).alias("counts"),
        )
        .selectExpr("* EXCEPT (counts)", "counts.*")
        .selectExpr(
            "*",
            f"array({', '.join(STATISTICS)}) AS x",
            f"n_words < {rules.min_words}"
            f" OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
        )
    )


def _fit(stats: DataFrame, rules: QualityRules) -> LookupTable:
    points = stats.where("NOT base_failed").selectExpr("explode(groups) AS group", "x")
    return fit_mcd(points, list(STATISTICS.values()), rules.min_peers)


def _apply_quality_rules(
    stats: DataFrame, estimates: LookupTable, rules: QualityRules
) -> DataFrame:
    scored = stats.withColumn("distance", F.lit(None).cast("double"))
    distance = F.coalesce("distance", F.sqrt(squared_mahalanobis(len(STATISTICS))))
    for level in range(len(rules.peers) + 1):
        joined = estimates.attach(scored.withColumn("group", F.col("groups")[level]))
        scored = joined.select(*stats.columns, distance.alias("distance"))
    return scored.withColumn(
        "kept",
        F.expr(f"NOT base_failed AND coalesce(distance <= {rules.max_distance}, true)"),
    )


def text_counts(texts: pa.Array) -> pa.StructArray:
    """Compute :data:`COUNT_COLUMNS` for each text."""
    words = split_words(texts)
    text_bytes = flat_byte_view(texts)
    lengths = byte_lengths(texts)
    byte_counts = {
        name: segment_sums(np.isin(np.arange(256), byte_values)[text_bytes], lengths)
        for name, byte_values in _COUNTED_BYTES.items()
    }
    return to_struct_array(
        n_words=words.counts,
        **byte_counts,
        **_count_lines(texts),
        n_repeat_words=_count_repeated_words(words),
    )


def _count_lines(texts: pa.Array) -> dict[str, np.ndarray]:
    """Count each text's non-blank lines and how many duplicate an earlier line in that text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    counts = lines_per_text.value_lengths().to_numpy()
    is_non_blank = byte_lengths(pc.ascii_ltrim_whitespace(lines)) > 0
    line_keys = (
        counts_to_segment_ids(counts) * len(lines)
        + pc.dictionary_encode(lines).indices.to_numpy()
    )
    is_duplicate = is_non_blank & pd.Index(line_keys).duplicated()
    return {
        "n_lines": segment_sums(is_non_blank, counts),
        "n_dup_lines": segment_sums(is_duplicate, counts),
    }


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words covered by an n-gram that occurs more than once in the same text."""
    hashes, n_windows = window_hashes(words.codes, words.counts, REPEAT_NGRAM_SIZE)
    is_repeated = pd.Index(salt_hashes_by_segment(hashes, n_windows)).duplicated(
        keep=False
    )
    starts = concat_ranges(counts_to_offsets(words.counts)[:-1], n_windows)[is_repeated]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_NGRAM_SIZE)] = True
    return segment_sums(is_covered, words.counts)
