"""Smoothed unigram language model with exact counts over a vocabulary of any size.

Each text is tokenized into ASCII-lowercased words plus an EOS token. The most frequent words cover
most of the text and are looked up map-side in a broadcast table. Only the remaining words are
shuffled to join with their counts, and none of them is frequent enough to skew the join.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.llm.batches import (
    LARGE_SLICE_BYTES,
    broadcast_model,
    to_list_array,
    segment_sums,
    sliced_udf,
    to_struct_array,
)
from classmill.llm.frames import select_id_and_text, text_or_empty
from classmill.llm.words import split_words, count_words
from classmill.operators.partitioning import ensure_parallelism
from classmill.sources.scratch import checkpoint, checkpoint_with_metric

SMOOTHING = 0.5
ENTRY_BYTES = 12


@dataclass(frozen=True)
class UnigramModel:
    """Fitted unigram model holding per-``word`` training ``counts`` and corpus totals."""

    counts: DataFrame
    n_words: int
    n_distinct: int
    n_texts: int

    @property
    def n_tokens(self) -> int:
        """Total number of training tokens, including EOS tokens."""
        return self.n_words + self.n_texts

    def score(
        self,
        docs: DataFrame,
        key: str = "doc_id",
        text: str = "text",
        frequent_bytes: int = 8 << 20,
    ) -> DataFrame:
        """Return ``doc_id``, ``text_hash``, ``n_tokens``, ``n_known`` and log10 ``score`` per row.

        Null or empty text is scored as a single EOS token, and long text is not truncated. Rows are
        scored independently, even if keys repeat. Other columns are ignored, and empty input gives
        empty output. ``frequent_bytes`` caps the broadcast size and does not affect results.
        """
        min_count = self._least_frequent(frequent_bytes)
        frequent_counts = (
            self.counts.where(F.col("n") >= min_count).toArrow().combine_chunks()
        )
        broadcast = broadcast_model(docs.sparkSession, frequent_counts)
        score_udf = sliced_udf(
            lambda texts: _score_frequent_words(texts, broadcast.value),
            "n_words bigint, n_known bigint, gain double, others array<string>",
            LARGE_SLICE_BYTES,
        )
        partial_scores = checkpoint(
            ensure_parallelism(select_id_and_text(docs, key, text))
            .select(
                "doc_id",
                F.xxhash64("text").alias("text_hash"),
                score_udf("text").alias("part"),
            )
            .selectExpr(
                "monotonically_increasing_id() AS row", "doc_id", "text_hash", "part.*"
            )
        )
        rare_scores = (
            partial_scores.selectExpr("row", "explode(others) AS word")
            .join(self.counts.where(F.col("n") < min_count), "word")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.expr(f"sum(log10(1 + n / {SMOOTHING}D)) AS rare_gain"),
            )
        )
        has_eos = min(self.n_texts, 1)
        vocab_size = self.n_distinct + has_eos + 1
        oov_log_prob = math.log10(SMOOTHING / (self.n_tokens + SMOOTHING * vocab_size))
        gain = (
            F.col("gain")
            + F.zeroifnull("rare_gain")
            + math.log10(1 + self.n_texts / SMOOTHING)
        )
        return partial_scores.join(rare_scores, "row", "left").select(
            "doc_id",
            "text_hash",
            (F.col("n_words") + 1).alias("n_tokens"),
            (F.col("n_known") + F.zeroifnull("n_rare") + has_eos).alias("n_known"),
            (gain + (F.col("n_words") + 1) * oov_log_prob).alias("score"),
        )

    def _least_frequent(self, max_bytes: int) -> int:
        """Return a count threshold such that all words at or above it fit in ``max_bytes``."""
        buckets = self.counts.groupBy(F.floor(4 * F.log2("n"))).agg(
            F.max("n").alias("most"),
            F.sum(F.octet_length("word") + ENTRY_BYTES).alias("n_bytes"),
        )
        for max_count, n_bytes in sorted(
            buckets.select("most", "n_bytes").collect(), reverse=True
        ):
            max_bytes -= n_bytes
            if max_bytes < 0:
                return max_count + 1
        return 1


def fit_unigram(docs: DataFrame, text: str = "text") -> UnigramModel:
    """Fit a unigram model. Rows are not deduplicated, and empty input gives empty counts."""
    counts, (n_words, n_distinct) = checkpoint_with_metric(
        count_words(ensure_parallelism(docs), text_or_empty(text)),
        "struct(coalesce(sum(n), 0), count(1))",
    )
    return UnigramModel(counts, n_words, n_distinct, docs.count())


def _score_frequent_words(texts: pa.Array, frequent_counts: pa.Table) -> pa.StructArray:
    """Sum the log10 gain of each text's frequent words over unseen words, and list the rest."""
    words = split_words(pc.ascii_lower(texts))
    indices = pc.index_in(words.vocabulary, value_set=frequent_counts["word"])
    counts = frequent_counts["n"].take(indices).fill_null(0).to_numpy()
    gains = np.log10(1 + counts / SMOOTHING)[words.codes]
    n_known = segment_sums(gains > 0, words.counts)
    return to_struct_array(
        n_words=words.counts,
        n_known=n_known,
        gain=segment_sums(gains, words.counts),
        others=to_list_array(
            words.vocabulary.take(words.codes[gains == 0]), words.counts - n_known
        ),
    )
