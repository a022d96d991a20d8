"""Test label encoding, class weights and the conversion of margins to predicted labels."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from classmill.functions.probabilities import class_array
from classmill.operators import labels
from classmill.operators.features import Roles
from classmill.operators.predictions import (
    MAX_UNROLLED_CLASSES,
    argmax_class,
    class_columns,
    predict_from_margins,
)
from classmill.sources.tables import literal_frame
from tests import brute_force
from tests.support import assert_same_rows


def make_labels_df(spark, *class_names):
    return literal_frame(spark, [(name,) for name in class_names], "`the.class` string")


def test_label_encoding_uses_code_point_order_and_round_trips(spark):
    df = make_labels_df(spark, "b", "b", "é", "Z", "", None)
    levels_df = labels.class_levels(df, "the.class")
    assert_same_rows(
        levels_df.collect(), [("", 0, 1), ("Z", 1, 1), ("b", 2, 2), ("é", 3, 1)]
    )

    encoded_df = labels.encode_label(
        make_labels_df(spark, "Z", "new", None), "the.class", levels_df, base=1
    )
    decoded_df = labels.decode_codes(encoded_df, "label_code", levels_df, base=1)
    assert_same_rows(
        decoded_df.collect(), [(2, "Z", "Z"), (None, "new", None), (None, None, None)]
    )


def test_class_weights_are_balanced(spark):
    weighted_df = labels.class_weights(
        make_labels_df(spark, "a", "a", "a", "b", None), "the.class"
    )
    assert_same_rows(
        weighted_df.collect(), [*3 * [("a", 2 / 3)], ("b", 2.0), (None, None)]
    )


def test_normalizes_labels_to_most_frequent_spelling(spark):
    df = make_labels_df(spark, "Élan", "Élan", "ÉLAN", "Élan ", "b", None)
    normalized_df = labels.normalize_labels(df, "the.class")
    assert_same_rows(normalized_df.collect(), [*4 * [("Élan",)], ("b",), (None,)])


def test_training_rejects_single_class_and_supports_high_cardinality(spark):
    with pytest.raises(labels.TooFewClasses):
        labels.training_classes(make_labels_df(spark, "a", "a", None), "the.class")
    assert list(labels.training_classes(spark.range(3_000), "id")) == sorted(
        map(str, range(3_000))
    )


def test_infers_features_from_schema(spark):
    df = literal_frame(spark, [], "z int, id int, kind string, a boolean, note string")
    assert Roles.from_schema(df.drop("note"), ["id"], "kind").features == ("z", "a")
    with pytest.raises(ValueError, match="note"):
        Roles.from_schema(df, ["id"], "kind")


def test_argmax_picks_first_maximum_and_ignores_missing_values(spark):
    probabilities = [
        [0.2, 0.4, 0.4],
        [math.nan, None, 0.1],
        [0.1, 0.1, 0.1, 0.7],
        [],
        None,
    ]
    df = literal_frame(
        spark, [(values,) for values in probabilities], "probabilities array<double>"
    )
    predictions_df = argmax_class(df, class_array("abc")).select(
        "prediction", "confidence"
    )
    assert predictions_df.collect() == [
        ("b", 0.4),
        ("c", 0.1),
        (None, 0.7),
        (None, None),
        (None, None),
    ]


@pytest.mark.parametrize("n_classes", [3, MAX_UNROLLED_CLASSES + 1])
def test_softmax_is_numerically_stable_and_preserves_array_length(spark, n_classes):
    margins = [
        [float(class_code % 2) for class_code in range(n_classes)],
        [-1e5, 1e5],
        None,
    ]
    df = literal_frame(
        spark, [(values,) for values in margins], "margins array<double>"
    )
    classes = F.sequence(F.lit(0), F.lit(n_classes - 1))
    typical_row, extreme_row, null_row = predict_from_margins(
        df, classes, n_classes
    ).collect()

    expected = brute_force.softmax(np.array(margins[:1]))[0]
    assert typical_row.probabilities == pytest.approx(expected)
    assert (typical_row.prediction, typical_row.confidence) == (
        1,
        pytest.approx(expected.max()),
    )
    assert extreme_row.probabilities == [0.0, 1.0]
    assert (null_row.probabilities, null_row.prediction, null_row.confidence) == (
        None,
        None,
        None,
    )


def test_class_column_names_are_unique_and_order_independent():
    classes = ["alba", "ALBA", "Label", "", "id", "orvic.dwarf"]
    column_names = class_columns(classes, ["id"])
    assert column_names[-1] == "orvic.dwarf"
    assert (
        len({name.lower() for name in [*column_names, "id", "label", ""]})
        == len(classes) + 3
    )
    assert class_columns(classes[::-1], ["id"]) == column_names[::-1]
