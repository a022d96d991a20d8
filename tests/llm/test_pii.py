"""Tests for PII patterns against reference regexes, and the tagger's numerics and generalisation.

All addresses and numbers in these tests are fictional.
"""

import hashlib
import os
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from classmill.llm import queries
from classmill.llm.pii import find_pii, fit_tagger, build_weak_labels, redact_pii
from classmill.llm.pii_patterns import KINDS, find_pattern_spans
from classmill.llm.tagger import TARGET_CHARS, Tagger
from classmill.sources.tables import read_folder_table
from tests.llm.corpus import documents, write_corpus_folder, edge_case_texts
from tests.support import assert_same_rows, read_pandas

CARD = "4111111111111111"
REFERENCE_PATTERNS = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)
FRAGMENTS = [*"a@.-_+ (é", "1.", "25", "256", "007.", "b@c.d", "+1 555", CARD, "4111 "]


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(char) for char in reversed(value) if char.isdigit()]
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def reference_spans(text: str) -> list[tuple]:
    return sorted(
        (match.start(), kind, match.end())
        for kind, pattern in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text)
        if is_valid_match(KINDS[kind], match[0])
    )


@pytest.fixture(scope="module")
def trained(spark, medium_folder):
    return fit_tagger(
        build_weak_labels(read_folder_table(spark, medium_folder, "documents"))
    )


@pytest.fixture
def random_tagger():
    tagger, rng = Tagger(3), np.random.default_rng(0)
    tagger.weights = {
        name: rng.normal(0, 0.6, value.shape) for name, value in tagger.weights.items()
    }
    return tagger


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


def test_long_character_runs_take_linear_time():
    assert find_pattern_spans("a" * 1_000_000 + " @ " + "7" * 200_000 + ".1.1.1") == []


def test_reports_spans_and_digests_for_edge_case_rows(spark, tmp_path):
    rows = [
        *edge_case_texts(),
        *2 * [(9, f"😀 a@10.0.0.1, +1 (555) 010-2030; {CARD} or {CARD[:-1]}2")],
    ]
    actual = queries.personal_data(
        spark, write_corpus_folder(documents(spark, rows), tmp_path)
    ).collect()

    def build_expected_row(doc_id, text):
        spans = reference_spans(text or "")
        formatted_spans = ",".join(
            f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans
        )
        counts = [sum(span[1] == kind for span in spans) for kind in range(4)]
        return (
            doc_id,
            *counts,
            hashlib.sha256(formatted_spans.encode()).hexdigest(),
            formatted_spans,
        )

    assert_same_rows(actual, [build_expected_row(*row) for row in rows])


def test_tagger_recalls_pattern_matches_in_unseen_texts(trained, medium_folder):
    large_corpus_pdf = read_pandas(
        os.path.join(os.path.dirname(medium_folder), "sf0.1"), "documents"
    )
    texts = [
        text for text in large_corpus_pdf.text[2_000:5_000] if find_pattern_spans(text)
    ]
    expected = {
        (row, *span)
        for row, text in enumerate(texts)
        for span in find_pattern_spans(text)
    }
    actual = {
        (row, start, tag - 1, end) for row, start, tag, end in trained.spans(texts)
    }
    assert len(actual & expected) >= 0.85 * len(expected) > 100


def test_redacts_alternate_formats_within_and_across_windows(
    spark, trained, small_folder
):
    filler = re.sub("[0-9@]", "", read_pandas(small_folder, "documents").text[2])
    pii_variants = {
        "jo.bloggs [at] example [dot] org": "EMAIL",
        "kim(at)mail3.example.com": "EMAIL",
        "(202) 555-0143": "PHONE",
        "202-555-0178": "PHONE",
        "192[.]0[.]2[.]44": "IP",
        "4111.1111.1111.1111": "CARD",
    }
    cases = list(
        product(pii_variants.items(), (40, TARGET_CHARS - 8, 3 * TARGET_CHARS + 100))
    )
    texts = [
        f"{filler[:offset]} {value} {filler[offset:]}" for (value, _), offset in cases
    ]
    actual = (
        redact_pii(documents(spark, list(enumerate(texts))), trained)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        f"{filler[:offset]} [{label}] {filler[offset:]}" for (_, label), offset in cases
    ]
    assert np.mean([row.text == text for row, text in zip(actual, expected)]) >= 0.8


def test_redaction_leaves_clean_and_edge_case_rows_unchanged(spark, trained):
    clean_text = f"Version 2.0 of 2024-01-15 is at home. Order {CARD[:-1]}2 costs 1.250.000 coins."
    docs_df = documents(spark, [*edge_case_texts(), (9, clean_text)])
    assert_same_rows(redact_pii(docs_df, trained).collect(), docs_df.collect())


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert find_pii(docs_df, fit_tagger(build_weak_labels(docs_df))).isEmpty()


def test_decoding_and_loss_match_brute_force(random_tagger):
    symbols = np.random.default_rng(1).integers(256, size=(5, 20))
    emissions = random_tagger.emissions(random_tagger.states(symbols))
    paths = np.array(list(product(range(3), repeat=5)))
    transition_scores = random_tagger.weights["transitions"][
        paths[:, :-1], paths[:, 1:]
    ].sum(axis=1)
    scores = emissions[np.arange(5), paths].sum(axis=1) + transition_scores[:, None]
    best_paths = paths[scores.argmax(axis=0)].T
    assert (random_tagger.decode(symbols) == best_paths).all()
    loss = np.logaddexp.reduce(scores) - scores.max(axis=0)
    assert random_tagger.loss_and_gradients(symbols, best_paths)[0] == pytest.approx(
        loss.mean()
    )


def test_gradients_match_finite_differences(random_tagger):
    rng = np.random.default_rng(2)
    weights = random_tagger.weights
    batch = rng.integers(256, size=(7, 4)), rng.integers(3, size=(7, 4))
    for name, gradient in random_tagger.loss_and_gradients(*batch)[1].items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        losses = []
        for perturbed in (weights[name] + step, weights[name] - step):
            random_tagger.weights = weights | {name: perturbed}
            losses.append(random_tagger.loss_and_gradients(*batch)[0])
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name
