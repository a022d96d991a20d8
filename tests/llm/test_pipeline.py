"""Tests that run each pipeline stage on the previous stage's output. All rows are synthetic."""

import random

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from classmill.llm import queries
from classmill.llm.frames import materialize
from tests.llm.corpus import (
    documents,
    write_corpus_folder,
    edge_case_texts,
    generate_text,
)


def test_every_stage_takes_effect_and_preserves_clean_documents(spark):
    rng = random.Random(6)
    clean_texts = {doc_id: generate_text(rng, 120) for doc_id in range(100, 160)}
    dirty_texts = {
        200: generate_text(rng, 120).replace(" ", "### "),
        201: clean_texts[100],
        202: clean_texts[101] + " more",
        203: f"{generate_text(rng, 60)} kim@example.org {generate_text(rng, 60)}",
    }
    docs_df = documents(
        spark, [*edge_case_texts(), *clean_texts.items(), *dirty_texts.items()]
    )
    *cleaning_stages, (_, pack_stage) = corpus_pipeline.STAGES
    expected_dtypes = docs_df.dtypes
    other_ids_by_stage = []
    for _, stage in cleaning_stages:
        docs_df = materialize(stage(spark, docs_df, ""))
        rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes
        assert {
            row.doc_id: row.text for row in rows if row.doc_id in clean_texts
        } == clean_texts
        other_ids_by_stage.append(
            sorted(row.doc_id or 0 for row in rows if row.doc_id not in clean_texts)
        )
    assert other_ids_by_stage == [
        [0, 0, 4, 4, 5, 6, 201, 202, 203],
        [0, 4, 6, 202, 203],
        [0, 4, 6, 203],
        [0, 4, 6, 203],
    ]
    assert all(row.n_chars == len(row.text) for row in rows)

    (piece,) = pack_stage(spark, docs_df, "").where("doc_id = 203").collect()
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER))
    expected = tokenizer.encode(
        dirty_texts[203].replace("kim@example.org", "[EMAIL]")
    ).ids
    assert list(np.frombuffer(piece.ids, "<u4")) == [*expected, queries.END_ID]


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_corpus_folder(documents(spark, []), tmp_path)
    ).isEmpty()
