"""Column expressions for arrays of per-class margins or probabilities."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def class_array(classes: Sequence[str]) -> Column:
    """Return a model's class names as an array literal."""
    return F.lit(list(classes)).cast("array<string>")


def encode_label(label: Column, classes: Column) -> Column:
    """Return a label's zero-based index in ``classes``, or null for a null or unknown label."""
    return (F.nullifzero(F.array_position(classes, label)) - 1).cast("int")


def decode_label(code: Column, classes: Column, base: int = 0) -> Column:
    """Return the class name for a code, or null if the code is null or out of range."""
    return F.get(classes, code - base)


def confidence(probability_col: str) -> Column:
    """Return the maximum probability, ignoring null and NaN entries."""
    return F.expr(f"array_max(array_remove({probability_col}, double('NaN')))")


def argmax_code(probability_col: str) -> Column:
    """Return the zero-based index of the maximum probability, taking the first on ties."""
    return (F.array_position(probability_col, confidence(probability_col)) - 1).cast(
        "int"
    )


def has_no_missing_values(probability_col: str) -> Column:
    """Return whether an array has no null or NaN entries. A null array returns false."""
    # array_contains returns null rather than false when the array is null or contains a null.
    return F.expr(f"array_contains({probability_col}, double('NaN')) <=> false")
