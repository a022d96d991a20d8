"""Convert margins and probabilities to class predictions."""

import hashlib
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import column
from classmill.functions.probabilities import (
    encode_label,
    confidence,
    decode_label,
    argmax_code,
)
from classmill.sources.tables import BATCH_COLUMN

# Unroll the softmax for up to this many classes, because higher-order functions are interpreted.
MAX_UNROLLED_CLASSES = 12

FRAME_COLUMNS = ("prediction", "label", "model_version", BATCH_COLUMN)
SUFFIX_DIGITS = 8


def predict_from_margins(df: DataFrame, classes: Column, max_classes: int) -> DataFrame:
    """Add the softmax ``probabilities`` of ``margins``, with ``prediction`` and ``confidence``.

    The results stay finite for extreme margins and are null where the margins are null. Each
    intermediate value has its own column so that it is computed once per row, not once per class.
    """
    if max_classes <= MAX_UNROLLED_CLASSES:
        codes = range(max_classes)
        odds_sql = (
            f"array({', '.join(f'exp(get(margins, {code}) - _top)' for code in codes)})"
        )
        total_sql = " + ".join(f"coalesce(get(_odds, {code}), 0D)" for code in codes)
        padded_sql = ", ".join(f"get(_odds, {code}) * confidence" for code in codes)
        probs_sql = f"slice(array({padded_sql}), 1, array_size(margins))"
    else:
        # A column referenced only once would be inlined into the lambda.
        odds_sql = (
            "IF(_top IS NULL, NULL, transform(margins, _margin -> exp(_margin - _top)))"
        )
        total_sql = "aggregate(_odds, 0D, (_sum, _odd) -> _sum + _odd)"
        probs_sql = (
            "IF(confidence IS NULL, NULL, transform(_odds, _odd -> _odd * confidence))"
        )
    return (
        df.withColumn("_top", F.array_max("margins"))
        .withColumn("_odds", F.expr(odds_sql))
        .withColumn("confidence", F.expr(f"try_divide(1, {total_sql})"))
        .withColumn("probabilities", F.expr(probs_sql))
        .withColumn(
            "prediction",
            decode_label(F.expr("int(array_position(_odds, 1D))"), classes, base=1),
        )
        .drop("_top", "_odds")
    )


def argmax_class(df: DataFrame, classes: Column) -> DataFrame:
    """Add ``prediction`` and ``confidence`` from ``probabilities``, allowing missing entries."""
    return df.withColumns(
        {
            "prediction": decode_label(argmax_code("probabilities"), classes),
            "confidence": confidence("probabilities"),
        }
    )


def label_probability(label: Column, classes: Column) -> Column:
    """Return the predicted probability of a row's label, or null if the model lacks that class."""
    return F.get("probabilities", encode_label(label, classes))


def class_columns(classes: Sequence[str], key: Sequence[str] = ()) -> list[str]:
    """Return the probability column name for each class, normally the class name itself.

    Spark column names are case-insensitive. A class name that is empty, or that collides with
    another class or column, gets a hash suffix derived only from its exact name.
    """
    name_counts = Counter(
        name.casefold() for name in (*classes, *key, *FRAME_COLUMNS, "")
    )
    digests = (
        hashlib.sha256(name.encode()).hexdigest()[:SUFFIX_DIGITS] for name in classes
    )
    return [
        name if name_counts[name.casefold()] == 1 else f"{name}_{digest}"
        for name, digest in zip(classes, digests)
    ]


def prediction_frame(
    scored_df: DataFrame, classes: Sequence[str], key: Sequence[str], label: Column
) -> DataFrame:
    """Select the key columns, one probability column per class, ``prediction`` and ``label``."""
    prob_cols = [
        F.get("probabilities", code).alias(name)
        for code, name in enumerate(class_columns(classes, key))
    ]
    return scored_df.select(
        *map(column, key), *prob_cols, "prediction", label.alias("label")
    )


def class_probabilities(
    classes: Column, column_names: Sequence[str], key: Sequence[str]
) -> Column:
    """Look up the probabilities of each row's ``classes`` in :func:`prediction_frame` columns."""
    prob_cols = [name for name in column_names if name not in (*key, *FRAME_COLUMNS)]
    probs_by_column = F.map_from_arrays(
        F.lit(prob_cols), F.array(*map(column, prob_cols))
    )

    def get_probability(name: Column) -> Column:
        suffixed_name = F.concat_ws(
            "_", name, F.sha2(name, 256).substr(1, SUFFIX_DIGITS)
        )
        return F.coalesce(probs_by_column[suffixed_name], probs_by_column[name])

    return F.transform(classes, get_probability)


def with_probability_list(
    df: DataFrame, classes: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Pack the class columns of a :func:`prediction_frame` back into a ``probabilities`` array."""
    prob_cols = class_columns(classes, key)
    other_cols = [column(name) for name in df.columns if name not in prob_cols]
    return df.select(
        *other_cols, F.array(*map(column, prob_cols)).alias("probabilities")
    )
