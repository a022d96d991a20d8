"""Tests for the quality classifier: held-out accuracy, calibration and label leakage."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from classmill.llm import queries, word_vectors
from classmill.llm.quality_classifier import CalibratedMLP, fit_quality_classifier
from classmill.sources.tables import literal_frame
from tests.llm.corpus import documents, write_corpus_folder, edge_case_texts
from tests.support import read_pandas

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_predicts_held_out_labels(spark, medium_folder):
    scores_pdf = queries.quality_scores(spark, medium_folder).toPandas()
    assert list(scores_pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores_pdf.doc_id
    ]
    assert (
        len(scores_pdf) == 1_000
        and ((scores_pdf.score >= 0.3) == scores_pdf.predicted).all()
    )
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_pandas(medium_folder, "labels")
    )
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() >= 0.95


def test_training_excludes_held_out_and_invalid_labels(spark, tmp_path):
    held_out_id = next(
        doc_id for doc_id in range(100, 200) if zlib.crc32(b"%d" % doc_id) % 5 == 0
    )
    labels_df = literal_frame(
        spark, [(held_out_id, 1), (None, 1), (4, None), (999, 0)], LABELS_SCHEMA
    )
    folder = write_corpus_folder(
        documents(spark, [*edge_case_texts(), (held_out_id, "held out")]),
        tmp_path,
        labels=labels_df,
    )
    assert [
        row.score for row in queries.quality_scores(spark, folder).collect()
    ] == 13 * [0.5]


def test_edge_case_row_scores_depend_only_on_text(spark):
    docs_df = documents(spark, edge_case_texts())
    labels_df = literal_frame(
        spark, [(1, 0), (4, 1), (4, 1), (6, 1), (7, 0), (7, 1)], LABELS_SCHEMA
    )
    rows = fit_quality_classifier(docs_df, labels_df).score(docs_df).collect()
    scores = dict(rows)
    assert len(rows) == len(edge_case_texts()) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert scores[1] == pytest.approx(scores[3]) and scores[4] == pytest.approx(
        scores[5]
    )
    assert scores[1] < 0.5 < scores[4]


def test_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        fit_quality_classifier(docs_df, literal_frame(spark, [], LABELS_SCHEMA))
        .score(docs_df)
        .isEmpty()
    )


def test_words_in_the_same_contexts_get_the_same_vector(spark, monkeypatch):
    docs_df = documents(
        spark, list(enumerate(["the cat sat", "the dog sat", "a fish swam"]))
    )
    vectors = word_vectors.fit_word_vectors(docs_df)
    texts = pa.array(["cat", "dog", "fish", "cat cat dog fish the"])
    pooled = vectors.pooled(texts)
    cat, dog, fish, _ = pooled[:, : vectors.table.shape[1]]
    assert cat @ dog == pytest.approx(1) and abs(cat @ fish) < 0.5
    monkeypatch.setattr(word_vectors, "POOLED_WORDS", 2)
    np.testing.assert_allclose(vectors.pooled(texts), pooled, atol=1e-6)


def test_temperature_scaling_calibrates_overfitted_network():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(2_500, 30))
    targets = (inputs[:, 0] + rng.normal(size=2_500) > 0).astype(float)
    network = CalibratedMLP(30)
    network.fit(inputs[:500], targets[:500])

    def log_loss() -> float:
        return -np.log(
            np.abs(1 - targets[500:] - network.probabilities(inputs[500:]))
        ).mean()

    calibrated_loss, temperature, network.temperature = (
        log_loss(),
        network.temperature,
        1.0,
    )
    assert temperature > 2 and calibrated_loss < 0.8 * log_loss()
