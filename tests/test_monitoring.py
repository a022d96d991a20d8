"""Test model monitoring against the baseline table written when the model is promoted."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from classmill.functions.probabilities import class_array
from classmill.operators.predictions import prediction_frame, class_probabilities


def brute_force_ks_distance(sample_a: pd.Series, sample_b: pd.Series) -> float:
    """Compute the Kolmogorov-Smirnov distance by comparing empirical CDFs at every value."""
    return max(
        abs((sample_a <= x).mean() - (sample_b <= x).mean())
        for x in {*sample_a, *sample_b}
    )


def test_class_probabilities_round_trip_with_column_name_collisions(spark):
    classes = ["Fern", "fern", "label", "id", "", "a.b", "é"]
    scored_df = spark.range(1).selectExpr(
        "id", "sequence(1, 7) AS probabilities", "'' AS prediction"
    )
    predictions_df = prediction_frame(scored_df, classes, ["id"], F.lit("fern"))
    probabilities_col = class_probabilities(
        class_array([*classes[::-1], "moss"]), predictions_df.columns, ["id"]
    )
    assert predictions_df.select(probabilities_col).first()[0] == [
        7,
        6,
        5,
        4,
        3,
        2,
        1,
        None,
    ]
