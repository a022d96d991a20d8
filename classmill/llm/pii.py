"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Regex patterns match the standard formats. A character-level tagger scans every text in full and
adds what they miss, such as ``name [at] host dot org`` or a phone number without its country code.
It is trained on labelled spans; if there are none, :func:`build_weak_labels` derives them from the
corpus. A tagged span is kept only if it passes validation for its kind, e.g. Luhn for cards.
"""

import random
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import column
from classmill.llm.batches import broadcast_model, flat_byte_view, sliced_udf
from classmill.llm.frames import select_id_and_text, text_or_empty, unit_hash
from classmill.llm.pii_patterns import (
    KINDS,
    Span,
    is_plausible,
    find_pattern_spans,
    redacted,
    obfuscate,
)
from classmill.llm.tagger import PAD_SYMBOL, Tagger, encode_symbols
from classmill.operators.partitioning import ensure_parallelism
from classmill.sources.scratch import checkpoint

TRAINING_CHARS = 80
TRAINING_STEPS = 400
MAX_WORD_EXTENSION_CHARS = 32

_SPAN_DDL = "kind: string, start: bigint, end: bigint"
_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_DIGIT = re.compile("[0-9]")
_REST_OF_WORD = re.compile(f"[A-Za-z0-9]{{,{MAX_WORD_EXTENSION_CHARS}}}")


def find_pii(
    docs: DataFrame, tagger: Tagger, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``by_pattern``).

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind.
    Pattern spans may overlap each other; tagger spans never overlap any span. Null or empty texts
    have no spans, and long texts are not truncated. Rows are processed independently, regardless
    of key. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)

    def detect_batch(texts: pa.Array) -> pa.Array:
        spans_per_text = [
            [
                (KINDS[span[1]], span[0], span[2], span not in tagger_spans)
                for span in sorted([*pattern_spans, *tagger_spans])
            ]
            for pattern_spans, tagger_spans in _detect_spans(
                texts, broadcast_tagger.value
            )
        ]
        return pa.array(
            spans_per_text,
            pa.list_(pa.struct([*_SPAN_FIELDS, ("by_pattern", pa.bool_())])),
        )

    spans = sliced_udf(
        detect_batch, f"array<struct<{_SPAN_DDL}, by_pattern: boolean>>"
    )("text")
    return ensure_parallelism(select_id_and_text(docs, key, text)).select(
        "doc_id", spans.alias("spans")
    )


def redact_pii(docs: DataFrame, tagger: Tagger, text: str = "text") -> DataFrame:
    """Replace :func:`find_pii` spans with placeholders such as ``[EMAIL]``. Nulls are preserved."""
    broadcast_tagger = broadcast_model(docs.sparkSession, tagger)

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans = (
            sorted([*matched, *tagged])
            for matched, tagged in _detect_spans(texts, broadcast_tagger.value)
        )
        return pa.array(map(redacted, texts.to_pylist(), spans), pa.string())

    redacted_text = sliced_udf(redact_batch, "string")(text_or_empty(text))
    return ensure_parallelism(docs).withColumn(
        text, F.when(column(text).isNotNull(), redacted_text)
    )


def fit_tagger(
    labelled_docs: DataFrame, max_windows: int = 6000, n_steps: int = TRAINING_STEPS
) -> Tagger:
    """Train a tagger on rows of ``text`` and labelled ``spans`` (``kind``, ``start``, ``end``).

    Rows are deduplicated and split into windows, of which at most ``max_windows`` are sampled by
    hash. The sample is stratified equally across each PII kind, span-free windows with digits and
    span-free windows without digits. Null spans and unknown kinds are ignored. If there are no
    usable spans, the returned tagger detects nothing.
    """

    def split_into_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"stratum": pa.int32(), "symbols": pa.binary(), "tags": pa.binary()}
        )
        for batch in batches:
            windows = [
                window
                for row in batch.to_pylist()
                for window in _training_windows(**row)
            ]
            yield pa.RecordBatch.from_pylist(windows, schema)

    windows = checkpoint(
        labelled_docs.select(text_or_empty("text").alias("text"), "spans")
        .distinct()
        .mapInArrow(split_into_windows, "stratum int, symbols binary, tags binary")
    )
    tagger = Tagger(len(KINDS) + 1)
    stratum_sizes = dict(windows.groupBy("stratum").count().collect())
    if max(stratum_sizes, default=0) <= 0:
        return tagger
    stratum_size = F.map_from_arrays(
        F.lit(list(stratum_sizes)), F.lit(list(stratum_sizes.values()))
    )[F.col("stratum")]
    sample = (
        windows.withColumn("place", unit_hash("symbols", "tags") * stratum_size)
        .where(F.col("place") < max_windows / len(stratum_sizes))
        .orderBy("place")
        .limit(max_windows)
        .toArrow()
    )
    symbols, tags = (
        flat_byte_view(sample[name].combine_chunks()).reshape(-1, TRAINING_CHARS)
        for name in ("symbols", "tags")
    )
    tagger.fit(symbols, tags, n_steps)
    return tagger


def build_weak_labels(docs: DataFrame, text: str = "text") -> DataFrame:
    """Build weakly labelled training excerpts for :func:`fit_tagger` from pattern matches.

    Each match produces one original and one obfuscated excerpt. Each text also contributes an
    excerpt from its start or end, one at a random offset, and one near a digit if it has any.
    """

    def label_batch(texts: pa.Array) -> pa.Array:
        excerpt_type = pa.struct(
            [("text", pa.string()), ("spans", pa.list_(pa.struct(_SPAN_FIELDS)))]
        )
        return pa.array(
            map(_build_training_excerpts, texts.to_pylist(), _may_match(texts)),
            pa.list_(excerpt_type),
        )

    excerpts_udf = sliced_udf(
        label_batch, f"array<struct<text: string, spans: array<struct<{_SPAN_DDL}>>>>"
    )
    texts = ensure_parallelism(docs.select(text_or_empty(text).alias("text")))
    return texts.select(excerpts_udf("text").alias("excerpts")).selectExpr(
        "inline(excerpts)"
    )


def _may_match(texts: pa.Array) -> list[bool]:
    """Flag texts that contain a digit or ``@``, since no pattern can match without one."""
    return pc.match_substring_regex(texts, "[0-9@]").to_pylist()


def _detect_spans(
    texts: pa.Array, tagger: Tagger
) -> Iterator[tuple[list[Span], set[Span]]]:
    """Yield each text's pattern spans and the valid tagger spans that do not overlap them."""
    strings = texts.to_pylist()
    tagger_spans: list[list[Span]] = [[] for _ in strings]
    for row, start, tag, end in tagger.spans(strings):
        start, end = _snap_to_word_boundaries(strings[row], start, end)
        is_disjoint = not tagger_spans[row] or tagger_spans[row][-1][2] <= start
        if is_disjoint and is_plausible(KINDS[tag - 1], strings[row][start:end]):
            tagger_spans[row].append((start, tag - 1, end))
    for text, may_match, candidates in zip(strings, _may_match(texts), tagger_spans):
        pattern_spans = find_pattern_spans(text) if may_match else []
        running_max_end = [0, *accumulate((end for _, _, end in pattern_spans), max)]
        yield pattern_spans, {
            span
            for span in candidates
            if running_max_end[bisect_left(pattern_spans, span[2:])] <= span[0]
        }


def _snap_to_word_boundaries(text: str, start: int, end: int) -> tuple[int, int]:
    """Trim whitespace from a span, then extend it over any partially covered words."""
    value = text[start:end]
    start, end = end - len(value.lstrip()), start + len(value.rstrip())
    prefix_match = _REST_OF_WORD.match(
        text[max(start - MAX_WORD_EXTENSION_CHARS, 0) : start][::-1]
    )
    return start - prefix_match.end(), _REST_OF_WORD.match(text, end).end()


def _build_training_excerpts(text: str, may_match: bool) -> list[tuple]:
    if not text:
        return []
    rng = random.Random(text[-64:])
    spans = find_pattern_spans(text) if may_match else []
    offsets = [rng.choice((0, len(text))), rng.randrange(len(text))]
    if may_match and (
        digit_match := _DIGIT.search(text, offsets[1]) or _DIGIT.search(text)
    ):
        offsets.append(digit_match.start())
    excerpts = [
        _extract_excerpt(text, spans, offset, offset, rng) for offset in offsets
    ]
    for start, kind, end in spans:
        excerpts.append(_extract_excerpt(text, spans, start, end, rng))
        obfuscated = obfuscate(KINDS[kind], text[start:end], rng)
        excerpts.append(_extract_excerpt(text, spans, start, end, rng, obfuscated))
    return excerpts


def _extract_excerpt(
    text: str,
    spans: list[Span],
    start: int,
    end: int,
    rng: random.Random,
    replacement: str = "",
) -> tuple[str, list[tuple]]:
    """Return a labelled window around ``text[start:end]``, substituting ``replacement`` if given."""
    span_text = replacement or text[start:end]
    context_chars = max(TRAINING_CHARS - len(span_text), 0)
    window_start = max(start - rng.randint(0, context_chars), 0)
    window_end = min(end + context_chars - (start - window_start), len(text))

    def to_excerpt_offset(offset: int) -> int:
        return max(offset - window_start, 0) + (
            len(span_text) - (end - start) if offset > start else 0
        )

    nearby_spans = spans[
        max(bisect_left(spans, (window_start,)) - 1, 0) : bisect_left(
            spans, (window_end,)
        )
    ]
    labels = [
        (KINDS[kind], to_excerpt_offset(begin), to_excerpt_offset(stop))
        for begin, kind, stop in nearby_spans
        if stop > window_start
    ]
    return text[window_start:start] + span_text + text[end:window_end], labels


def _training_windows(text: str, spans: list[dict] | None) -> Iterator[dict]:
    """Split a labelled text into padded, fixed-length training windows.

    A window's stratum is its highest tag. Untagged windows get 0 if they contain a digit, else -1.
    """
    symbols = encode_symbols(text)
    tags = np.zeros(len(text), np.uint8)
    for span in spans or []:
        if span and span["kind"] in KINDS and None not in (span["start"], span["end"]):
            tags[span["start"] : span["end"]] = KINDS.index(span["kind"]) + 1
    for start in range(0, len(text), TRAINING_CHARS):
        window = slice(start, start + TRAINING_CHARS)
        yield {
            "stratum": int(tags[window].max())
            or (0 if b"0" in symbols[window] else -1),
            "symbols": symbols[window].ljust(TRAINING_CHARS, bytes([PAD_SYMBOL])),
            "tags": tags[window].tobytes().ljust(TRAINING_CHARS, b"\0"),
        }
