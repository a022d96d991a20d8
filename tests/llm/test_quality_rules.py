"""Tests for text counts against a reference, and robust covariance with injected outliers."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from classmill.llm import queries
from classmill.llm.quality_rules import drop_low_quality, evaluate_quality, text_counts
from classmill.llm.robust_covariance import fit_mcd
from classmill.sources.tables import literal_frame
from tests.llm.corpus import documents, edge_case_texts, generate_text, split_words
from tests.support import assert_same_rows, read_pandas

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def plain_counts(text: str | None) -> list[int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text("ab  \n", max_size=200) | st.text("é#\r\v\x1c\x85\xa0 \n")
    )
)
def test_text_counts_match_reference(texts):
    actual = text_counts(pa.array(["padding", *texts], pa.string())[1:]).to_pylist()
    assert [[row[name] for name in BASE_COLUMNS] for row in actual] == list(
        map(plain_counts, texts)
    )


def test_rejects_low_quality_texts_without_flagging_clean_texts_as_outliers(
    spark, medium_folder
):
    result_pdf = queries.quality_verdicts(spark, medium_folder).toPandas()
    labelled_pdf = result_pdf.merge(read_pandas(medium_folder, "labels"))
    assert (
        len(result_pdf) == 1_000
        and not (result_pdf.kept & result_pdf.base_failed).any()
    )
    assert labelled_pdf.kept[
        (labelled_pdf.quality == 1) & ~labelled_pdf.base_failed
    ].all()
    assert labelled_pdf.kept[labelled_pdf.quality == 0].mean() < 0.05


def test_detects_outliers_per_group_and_filter_matches_evaluation(spark):
    rng = random.Random(4)
    rows = [(*row, None, None) for row in edge_case_texts()]
    rows += [(100 + n, generate_text(rng, 150), "en", "quiet") for n in range(120)]
    rows += [
        (300 + n, generate_text(rng, 150).upper(), "en", "loud") for n in range(60)
    ]
    rows += [
        (400, generate_text(rng, 150).upper(), "en", "quiet"),
        (401, generate_text(rng, 150), "en", "loud"),
    ]
    rows += [
        (402, generate_text(rng, 150).upper(), "en", "rare"),
        (403, generate_text(rng, 150), "en", "rare"),
    ]
    docs_df = documents(spark, rows)
    actual = evaluate_quality(docs_df).collect()

    expected = [(doc_id, *plain_counts(text)) for doc_id, text, *_ in rows]
    assert_same_rows(
        [(row.doc_id, *(row[name] for name in BASE_COLUMNS)) for row in actual],
        expected,
    )
    assert {row.doc_id for row in actual if row.base_failed} == {1, 2, 3, 7, -8}
    assert {row.doc_id for row in actual if not (row.kept or row.base_failed)} == {
        400,
        401,
        402,
    }
    filtered_df = drop_low_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id").collect(), [row[:1] for row in actual if row.kept]
    )


def test_mcd_is_robust_when_one_third_of_points_are_identical_outliers(spark):
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    inliers = (
        np.random.default_rng(0)
        .multivariate_normal([5, -1], covariance, 2_000)
        .tolist()
    )
    rows = [("large", x) for x in inliers + 1_000 * [[5.0, 9.0]]] + [
        ("small", [0.0, 0.0])
    ]
    points_df = literal_frame(spark, rows, "group string, x array<double>").repartition(
        3
    )
    (estimate,) = fit_mcd(points_df, [1e-3, 1e-3], min_points=2).frame.collect()
    whitening = np.reshape(estimate.whitening, (2, 2))
    np.testing.assert_allclose(estimate.centre, [5, -1], atol=0.1)
    np.testing.assert_allclose(
        np.linalg.inv(whitening.T @ whitening), covariance, rtol=0.15
    )


def test_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).isEmpty()
