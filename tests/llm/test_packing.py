"""Tests for batch tokenization, the cutting-stock solver and sequence packing round trips."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from classmill.llm import cutting_stock, queries
from classmill.llm.packing import (
    assemble_sequences,
    assign_to_sequences,
    pack_documents,
)
from classmill.llm.subwords import (
    PLAIN_LETTERS,
    PLAIN_MARKS,
    SubwordTokenizer,
    id_bytes,
)
from classmill.sources.tables import literal_frame
from tests.llm.corpus import documents, edge_case_texts
from tests.support import read_pandas

TOKENIZER_PATH = queries.tokenizer_file(queries.WORD_TOKENIZER)
LIBRARY = Tokenizer.from_file(TOKENIZER_PATH)
BULK = SubwordTokenizer(TOKENIZER_PATH)

plain_texts = st.text(PLAIN_LETTERS + PLAIN_MARKS + 10 * " eet")


def reference_token_ids(text: str | None, tokenizer: Tokenizer = LIBRARY) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(pieces_pdf, group_col: str, offset_col: str) -> None:
    sorted_pdf = pieces_pdf.sort_values(offset_col)
    assert (
        sorted_pdf.groupby(group_col).length.cumsum() - sorted_pdf.length
        == sorted_pdf[offset_col]
    ).all()


@settings(deadline=None)
@given(st.lists(plain_texts | st.text() | st.text("aA!", max_size=80)))
def test_batch_token_ids_match_reference_tokenizer(texts):
    actual = BULK.encode(pa.array(texts, pa.string())).to_pylist()
    assert actual == [id_bytes(reference_token_ids(text)) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_unsplit_texts():
    path = queries.tokenizer_file("byte_bpe_50k.json")
    texts = ["Two  words\n", ""]
    expected = [
        id_bytes(reference_token_ids(text, Tokenizer.from_file(path))) for text in texts
    ]
    assert SubwordTokenizer(path).encode(pa.array(texts)).to_pylist() == expected


def test_column_generation_reaches_a_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demand = np.array([211, 395, 610, 97])
    patterns, pattern_counts = cutting_stock.solve_lp_relaxation(sizes, demand, 100)
    assert pattern_counts.sum() == pytest.approx(
        452.25
    ) and pattern_counts @ patterns == pytest.approx(demand)


def test_rounded_plan_uses_fewer_sequences_than_greedy_plan():
    sizes = np.array([19, 34, 35, 40])
    demand = np.array([500, 700, 400, 100])
    rounded_total, greedy_total = (
        sum(count for _, count in planner(sizes, demand, 100))
        for planner in (cutting_stock.cutting_plan, cutting_stock._build_greedy_plan)
    )
    assert rounded_total < 0.97 * greedy_total


@settings(deadline=None, max_examples=40)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 10**9), min_size=1))
def test_plan_meets_demand_exactly(length_counts):
    histogram = np.array([length_counts.get(length, 0) for length in range(65)])
    sizes, demand = cutting_stock.build_size_classes(histogram, 8)
    plan = cutting_stock.cutting_plan(sizes, demand, 64)
    assert demand.sum() == histogram.sum() and all(
        pattern @ sizes <= 64 for pattern, _ in plan
    )
    assert (sum(count * pattern for pattern, count in plan) == demand).all()


def test_packs_each_token_once_with_little_padding_and_few_splits(spark, small_folder):
    pieces_pdf = queries.packed_pieces(spark, small_folder).toPandas()
    texts = read_pandas(small_folder, "documents").set_index("doc_id").text
    token_ids = {
        doc_id: [*reference_token_ids(text), 2] for doc_id, text in texts.items()
    }
    for piece in pieces_pdf.itertuples():
        expected_ids = token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(id_bytes(expected_ids))
        assert piece.doc_tokens == len(token_ids[piece.doc_id])
    assert pieces_pdf.groupby("doc_id").length.sum().to_dict() == {
        doc_id: len(token_ids[doc_id]) for doc_id in token_ids
    }
    assert_contiguous(pieces_pdf, "doc_id", "start")
    assert_contiguous(pieces_pdf, "sequence_id", "offset")
    sequence_lengths = pieces_pdf.groupby("sequence_id").length.sum()
    assert (
        sequence_lengths.max() <= 4096
        and len(sequence_lengths) <= sequence_lengths.sum() / 4096 + 1.2
    )
    assert len(pieces_pdf) < 1.1 * len(token_ids)


@pytest.mark.parametrize("lengths", [[33], [1], [1, 7, 40, 64, 65, 500]], ids=str)
def test_splits_poorly_fitting_documents_instead_of_padding(spark, lengths):
    items = list(enumerate(random.Random(0).choices(lengths, k=300)))
    pieces_pdf = assign_to_sequences(
        literal_frame(spark, items, "item bigint, doc_tokens bigint"), 64
    ).toPandas()
    assert pieces_pdf.groupby("item").length.sum().to_dict() == dict(items)
    assert_contiguous(pieces_pdf, "item", "start")
    assert_contiguous(pieces_pdf, "sequence_id", "offset")
    assert (pieces_pdf.groupby("sequence_id").length.sum() != 64).sum() <= 1


def test_packing_preserves_tokens_of_edge_case_rows(spark):
    pieces_df = pack_documents(
        documents(spark, edge_case_texts()), TOKENIZER_PATH, end_id=2, capacity=100
    )
    token_counts = Counter()
    for row in assemble_sequences(pieces_df, pad_id=9, capacity=100).collect():
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == (row.n_tokens if row.n_tokens.bit_count() == 1 else 100)
        assert set(ids[row.n_tokens :]) <= {9}
        for doc_id, piece_tokens in zip(
            row.doc_ids, np.split(ids[: row.n_tokens], row.offsets[1:])
        ):
            token_counts.update((doc_id, token) for token in piece_tokens.tolist())
    assert token_counts == Counter(
        (doc_id, token)
        for doc_id, text in edge_case_texts()
        for token in [*reference_token_ids(text), 2]
    )


def test_empty_input(spark):
    assert pack_documents(documents(spark, []), TOKENIZER_PATH, end_id=2).isEmpty()
