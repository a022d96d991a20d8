"""Tests that whole-text and chunked encodings match the SentencePiece library and round-trip."""

from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from classmill.llm import queries
from classmill.llm.piece_codec import (
    OVERHANG_RADIX,
    PieceCodec,
    PieceModel,
    boundary_states,
    transfer_matrices,
)
from classmill.sources.tables import literal_frame
from tests.llm.corpus import documents, edge_case_texts
from tests.support import assert_same_rows, read_pandas

MODEL_PATH = queries.tokenizer_file(queries.PIECE_MODEL)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)

tricky_texts = (
    st.text() | st.text("a ", max_size=80) | st.text("theration-=\n", max_size=80)
)


@pytest.fixture(scope="module")
def model():
    return PieceModel(MODEL_PATH)


@pytest.fixture(scope="module")
def unigram(tmp_path_factory):
    """Load the same pieces and scores as a unigram model by appending a model type field."""
    path = tmp_path_factory.mktemp("unigram") / "unigram.model"
    path.write_bytes(Path(MODEL_PATH).read_bytes() + b"\x12\x02\x18\x01")
    return PieceModel(str(path)), SentencePieceProcessor(model_file=str(path))


def encode_in_chunks(model: PieceModel, text: str, chunk_size: int) -> list[int]:
    bounds = [*range(0, max(len(text), 1), chunk_size), len(text)]
    chunks = [
        (text[:start][-16:], text[start:end], text[end:][:16])
        for start, end in pairwise(bounds)
    ]
    states = boundary_states(transfer_matrices(model.lattice, chunks))
    token_bounds = [
        bound + state % OVERHANG_RADIX
        for bound, state in zip(bounds, states, strict=True)
    ]
    return (
        model.encode([text[start:end] for start, end in pairwise(token_bounds)])
        .flatten()
        .to_pylist()
    )


@settings(deadline=None, max_examples=150)
@given(tricky_texts, st.integers(1, 20))
def test_bpe_ids_match_reference_for_any_chunk_size(model, text, chunk_size):
    (normalised,) = model.normalised(pa.array([text]))
    assert model.encode([normalised]).to_pylist() == [REFERENCE_TOKENIZER.encode(text)]
    assert encode_in_chunks(
        model, normalised, chunk_size
    ) == REFERENCE_TOKENIZER.encode(text)


@settings(deadline=None, max_examples=60)
@given(st.text("theration", max_size=60), st.integers(1, 20))
def test_unigram_segmentation_score_matches_reference(unigram, text, chunk_size):
    model, reference = unigram
    ids = encode_in_chunks(model, model.normalised(pa.array([text]))[0], chunk_size)
    assert reference.decode(ids) == text
    assert sum(map(reference.get_score, ids)) == sum(
        map(reference.get_score, reference.encode(text))
    )


def test_encodes_edge_case_and_oversized_rows_and_decodes_arbitrary_ids(spark):
    codec = PieceCodec(spark, MODEL_PATH, giant_bytes=100, chunk_chars=97)
    encoded_df = codec.encode(documents(spark, edge_case_texts()))
    result_df = encoded_df.select("doc_id", "ids", codec.decode(F.col("ids")))
    expected = [
        (doc_id, REFERENCE_TOKENIZER.encode(text or ""), text or "")
        for doc_id, text in edge_case_texts()
    ]
    assert_same_rows(result_df.collect(), expected)
    assert codec.encode(documents(spark, [])).isEmpty()

    id_rows = [
        (None,),
        ([1, *REFERENCE_TOKENIZER.encode("hi"), 2],),
        ([3 + 0xC3],),
        ([28706, None, -1, 10**6],),
    ]
    decoded_df = literal_frame(spark, id_rows, "ids array<int>").select(
        codec.decode(F.col("ids"))
    )
    assert [text for (text,) in decoded_df.collect()] == [
        None,
        "hi",
        "\ufffd",
        "e" + 3 * " \u2047 ",
    ]


def test_every_document_round_trips(spark, small_folder):
    result_pdf = queries.piece_round_trips(spark, small_folder).toPandas()
    joined_pdf = result_pdf.merge(read_pandas(small_folder, "documents"))
    assert len(joined_pdf) == 200 and joined_pdf.round_trips.all()
    assert list(map(list, joined_pdf.ids)) == REFERENCE_TOKENIZER.encode(
        list(joined_pdf.text), num_threads=1
    )
