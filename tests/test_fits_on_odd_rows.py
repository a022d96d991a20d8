"""Test the training queries on small tables with missing values and edge-case class names."""

import math

import numpy as np
import pandas as pd
import pytest
from classmill.operators.sampling import split
from classmill.queries import logit
from classmill.queries.flora import specimens
from classmill.sources.schemas import MEASUREMENTS
from tests.support import read_pandas

COLUMNS = list(MEASUREMENTS)


def holdout_accuracy(scored_pdf: pd.DataFrame) -> float:
    holdout_pdf = scored_pdf[~scored_pdf.is_train].dropna(
        subset=["label", "prediction"]
    )
    return (holdout_pdf.label == holdout_pdf.prediction).mean()


def test_wide_logit_handles_constant_feature_and_separable_classes(
    spark, learnable_folder
):
    (row,) = logit.fit_logit_wide(spark, learnable_folder).collect()
    assert row[:3] == (len(read_pandas(learnable_folder, "leaf_scans").dropna()), 4, 15)
    assert row.aic == pytest.approx(30)


def test_logit_scores_only_rows_with_complete_features(spark, learnable_folder):
    predictions_pdf = logit.logit_holdout_predictions(
        spark, learnable_folder
    ).toPandas()
    scored_pdf = read_pandas(learnable_folder, "specimens").merge(predictions_pdf)
    assert (
        scored_pdf.confidence.isna() == scored_pdf[COLUMNS].isna().any(axis=1)
    ).all()
    assert len(scored_pdf) == 400 and holdout_accuracy(scored_pdf) >= 0.95


def test_cross_validation_scores_each_complete_labelled_row_once(
    spark, learnable_folder
):
    complete_pdf = read_pandas(learnable_folder, "specimens").dropna(
        subset=[*COLUMNS, "species"]
    )
    predictions_pdf = logit.logit_cross_validation(spark, learnable_folder).toPandas()
    assert sorted(predictions_pdf.specimen_id) == sorted(complete_pdf.specimen_id)
    assert (predictions_pdf.prediction == predictions_pdf.label).groupby(
        predictions_pdf.fold
    ).mean().min() >= 0.95


def test_predicts_language_for_all_documents_with_non_null_text(
    spark, learnable_folder
):
    predictions_pdf = logit.document_language_logit(spark, learnable_folder).toPandas()
    scored_pdf = read_pandas(learnable_folder, "documents").merge(predictions_pdf)
    assert (scored_pdf.confidence.isna() == scored_pdf.text.isna()).all()
    assert scored_pdf.is_train.sum() == 301 and holdout_accuracy(scored_pdf) >= 0.95
