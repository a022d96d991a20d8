"""Label encoding and class weights. Codes follow the code point order of the class names."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import column
from classmill.limits import Limits
from classmill.operators.lookups import join_lookup
from classmill.operators.ordering import with_running_aggregates, with_rank


class TooFewClasses(ValueError):
    """Raised when the label column has too few distinct classes for training."""


def class_levels(df: DataFrame, label: str) -> DataFrame:
    """Return each distinct non-null ``label`` with its zero-based ``code`` and row count ``n``."""
    ranked_df = with_rank(_label_counts(df, label), [], ["label"], "code", first=0)
    return ranked_df.selectExpr("label", "int(code) AS code", "n")


def encode_label(
    df: DataFrame,
    label: str,
    levels: DataFrame,
    base: int = 0,
    name: str = "label_code",
) -> DataFrame:
    """Add each row's class code, starting at ``base``. Null or unseen labels get a null code."""
    codes_df = levels.select(
        F.col("label").alias(label), (F.col("code") + base).alias(name)
    )
    return join_lookup(df, codes_df, [label])


def decode_codes(
    df: DataFrame, code_col: str, levels: DataFrame, base: int = 0, name: str = "label"
) -> DataFrame:
    """Add the class label for each row's code; the inverse of :func:`encode_label`."""
    labels_df = levels.select(
        (F.col("code") + base).alias(code_col), F.col("label").alias(name)
    )
    return join_lookup(df, labels_df, [code_col])


def class_weights(df: DataFrame, label: str, name: str = "weight") -> DataFrame:
    """Add balanced weights ``n / (K * n_class)``, giving all K classes equal total weight."""
    totals = {"n_rows": F.col("n"), "n_classes": F.lit(1)}
    counts_df = with_running_aggregates(
        _label_counts(df, label), [], ["label"], totals=totals
    )
    weights_df = counts_df.select(
        F.col("label").alias(label), F.expr("n_rows / n_classes / n").alias(name)
    )
    return join_lookup(df, weights_df, [label])


def normalize_labels(df: DataFrame, label: str) -> DataFrame:
    """Replace labels that differ only in case or padding with their most frequent spelling."""
    canonical_df = (
        _label_counts(df, label)
        .groupBy(F.expr("lower(trim(label)) AS _folded"))
        .agg(F.expr("max_by(label, struct(n, label)) AS _usual"))
    )
    joined_df = join_lookup(
        df.withColumn("_folded", F.lower(F.trim(column(label)))),
        canonical_df,
        ["_folded"],
    )
    return joined_df.withColumn(label, F.col("_usual")).drop("_folded", "_usual")


def training_classes(df: DataFrame, label: str, at_least: int = 2) -> dict[str, int]:
    """Collect the training classes and their row counts, in class code order.

    There is no fixed limit on the number of classes. They are fetched one partition at a time.

    Raises:
        TooFewClasses: if there are fewer than ``at_least`` classes.
        MemoryError: if the class names alone exceed ``collect_bytes``, e.g. for a key column.
    """
    counts_df = _label_counts(df, label).selectExpr("string(label) AS label", "n")
    class_sizes = {}
    bytes_left = max(Limits.of(df.sparkSession).collect_bytes, Limits.collect_bytes)
    for name, size in counts_df.toLocalIterator():
        class_sizes[name], bytes_left = size, bytes_left - sys.getsizeof(name)
        if bytes_left < 0:
            raise MemoryError(f"The values of {label} exceed the collect_bytes limit")
    if len(class_sizes) < at_least:
        raise TooFewClasses(
            f"Training needs at least {at_least} classes, and {label} has {len(class_sizes)}"
        )
    return dict(sorted(class_sizes.items()))


def classes_per_group(df: DataFrame, group: str, label: str) -> DataFrame:
    """Return one row per group with its distinct ``_classes``, in class code order."""
    pairs = df.select(
        column(group), column(label).cast("string").alias("_class")
    ).distinct()
    return pairs.groupBy(column(group)).agg(
        F.expr("sort_array(collect_list(_class)) AS _classes")
    )


def _label_counts(df: DataFrame, label: str) -> DataFrame:
    labels_df = df.select(column(label).alias("label")).where("label IS NOT NULL")
    return labels_df.groupBy("label").agg(F.expr("count(1) AS n"))
