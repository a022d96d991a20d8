"""Pipeline that transforms raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, folder)``. Its output is written to the session's shared
checkpoint directory and read back as the next stage's ``docs``, so executor loss never causes an
earlier stage to be recomputed. All stages except the last preserve the ``documents`` columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.llm.exact_dedup import drop_exact_duplicates
from classmill.llm.frames import materialize
from classmill.llm.near_dedup import drop_near_duplicates
from classmill.llm.packing import assemble_sequences, pack_documents
from classmill.llm.pii import fit_tagger, build_weak_labels, redact_pii
from classmill.llm.quality_rules import drop_low_quality
from classmill.llm.queries import (
    END_ID,
    SEQUENCE_TOKENS,
    WORD_TOKENIZER,
    tokenizer_file,
    with_checksums,
)
from classmill.session import session_builder
from classmill.sources.tables import read_folder_table


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers within their peer group."""
    return drop_low_quality(docs)


def remove_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop exact duplicates by text, keeping the document with the smallest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest ID per cluster."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``."""
    redacted_df = redact_pii(docs, fit_tagger(build_weak_labels(docs)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token IDs and sequence position."""
    chunks_df = pack_documents(
        docs, tokenizer_file(WORD_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )
    return with_checksums(chunks_df)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``folder`` and return the packed chunks."""
    docs = read_folder_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs


def main() -> None:
    """Run the pipeline, and write its sequences padded with the end id."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument("folder", help="holds documents.parquet")
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    chunks_df = run(session_builder("corpus-pipeline").getOrCreate(), args.folder)
    assemble_sequences(chunks_df, END_ID, SEQUENCE_TOKENS).write.parquet(args.output)


if __name__ == "__main__":
    main()
