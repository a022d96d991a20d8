"""Predefined queries over a folder with the Parquet tables ``documents``, ``labels`` and ``pages``.

Each query takes ``(spark, folder)`` and applies one operator to a whole table. Tokenizer files are
loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.llm.exact_dedup import mark_exact_duplicates
from classmill.llm.language_model import fit_language_model, tokenize_corpus
from classmill.llm.licenses import scan_licenses
from classmill.llm.near_dedup import mark_near_duplicates
from classmill.llm.packing import pack_documents
from classmill.llm.piece_codec import PieceCodec
from classmill.llm.pii import find_pii, fit_tagger, build_weak_labels
from classmill.llm.pii_patterns import KINDS
from classmill.llm.quality_classifier import fit_quality_classifier
from classmill.llm.quality_rules import evaluate_quality
from classmill.llm.sketches import SimilarityConfig
from classmill.llm.unigram import fit_unigram
from classmill.llm.url_filter import classify_urls, build_page_lexicon
from classmill.sources.tables import literal_frame, read_folder_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
SEQUENCE_TOKENS = 4096

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# DuckDB SQL equivalent of exact_duplicates.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       row_number() OVER (same_text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""


def tokenizer_file(name: str) -> str:
    """Return the path of a tokenizer file under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by identical text and mark the largest id in each group as kept."""
    return mark_exact_duplicates(_read_documents(spark, folder), keep="largest")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(
        _read_documents(spark, folder),
        tokenizer_file(WORD_TOKENIZER),
        END_ID,
        SEQUENCE_TOKENS,
    )
    return with_checksums(chunks).drop("ids")


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 of each packed chunk's token ids so a data loader can verify them."""
    verification_cols = "doc_id", "start", "length", "crc32(ids) AS ids_crc32"
    return chunks.selectExpr(
        *verification_cols, "doc_tokens", "sequence_id", "offset", "ids"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out 20% of the labels."""
    docs = _read_documents(spark, folder)
    is_held_out = _in_fold(0)
    classifier = fit_quality_classifier(
        docs, read_folder_table(spark, folder, "labels").where(~is_held_out)
    )
    return classifier.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.3D) AS predicted"),
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under the attention model and a unigram baseline.

    Both models are trained on all documents except a 20% holdout.
    """
    docs = _read_documents(spark, folder)
    is_held_out = _in_fold(1)
    baseline = fit_unigram(docs.where(~is_held_out))
    corpus = tokenize_corpus(docs, tokenizer_file(WORD_TOKENIZER))
    scores = fit_language_model(corpus.where(~is_held_out)).score(corpus)
    join_key = F.struct("doc_id", "text_hash").alias("document")
    doc_scores = scores.groupBy(join_key, "n_subwords").agg(
        F.max("score").alias("score")
    )
    return (
        baseline.score(docs)
        .select(
            join_key,
            "doc_id",
            "n_tokens",
            "n_known",
            F.col("score").alias("base_score"),
        )
        .join(doc_scores, "document")
        .select(
            "doc_id",
            is_held_out.alias("held_out"),
            "n_tokens",
            "n_known",
            F.lit(baseline.n_tokens).cast("bigint").alias("train_tokens"),
            "base_score",
            "score",
            "n_subwords",
        )
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page as allowed or blocked by rule, falling back to the words in its URL."""
    pages = read_folder_table(spark, folder, "pages")
    rules = literal_frame(spark, URL_RULES, "host string, path string, verdict string")
    return classify_urls(pages, rules, build_page_lexicon(pages))


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    codec = PieceCodec(spark, tokenizer_file(PIECE_MODEL))
    return codec.encode(_read_documents(spark, folder), verify=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "ids",
        "decoded_sha256",
        "decoded_sha256 = text_sha256 AS round_trips",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the known licences declared in each document."""
    return scan_licenses(_read_documents(spark, folder))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents into connected components at 85% Jaccard similarity of 5-word shingles."""
    marked = mark_near_duplicates(
        _read_documents(spark, folder), SimilarityConfig(percent=85)
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a hash of pattern matches, plus all detected spans."""
    docs = _read_documents(spark, folder)

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return (
        find_pii(docs, fit_tagger(build_weak_labels(docs)))
        .withColumn("base", F.expr("filter(spans, s -> s.by_pattern)"))
        .selectExpr(
            "doc_id",
            *(
                f"bigint(size(filter(base, s -> s.kind = '{kind}'))) AS n_{kind}"
                for kind in KINDS
            ),
            f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
            f"{format_spans_sql('spans')} AS spans",
        )
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text counts and whether it passes the threshold and outlier checks."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = evaluate_quality(_read_documents(spark, folder))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_folder_table(spark, folder, "documents")


def _in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold out of five. Null ids are in no fold."""
    return F.expr(f"crc32(string(doc_id)) % 5 <=> {fold}")
