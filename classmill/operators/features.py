"""Column roles (key, label and features) and feature assembly."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, NumericType

from classmill.functions.columns import column, is_complete, numeric_sql
from classmill.functions.probabilities import class_array, encode_label
from classmill.sources.tables import BATCH_COLUMN


@dataclass(frozen=True)
class Roles:
    """The key, label and feature columns of a table.

    The key must be unique and non-null because all random sampling is based on its hash.
    """

    key: tuple[str, ...]
    label: str
    features: tuple[str, ...]

    @classmethod
    def from_schema(cls, df: DataFrame, key: Sequence[str], label: str) -> "Roles":
        """Use all columns except the key, label and batch id as features, in schema order."""
        features = [
            field
            for field in df.schema
            if field.name not in (*key, label, BATCH_COLUMN)
        ]
        non_numeric = [
            field.name for field in features if not is_numeric(field.dataType)
        ]
        if non_numeric:
            raise ValueError(
                f"Features must be numbers or booleans, unlike {non_numeric}"
            )
        return cls(tuple(key), label, tuple(field.name for field in features))

    @property
    def class_name(self) -> Column:
        """The label column cast to string."""
        return column(self.label).cast("string")

    @property
    def is_labelled(self) -> Column:
        """True for rows with a non-null label, as required to train boosted trees."""
        return column(self.label).isNotNull()

    @property
    def is_labelled_and_complete(self) -> Column:
        """True for labelled rows with no missing features, as required by logistic regression."""
        return self.is_labelled & is_complete(self.features)


def is_numeric(data_type: DataType) -> bool:
    """Return whether the type is numeric or boolean, and so can be cast to double."""
    return isinstance(data_type, NumericType | BooleanType)


def assemble_features(df: DataFrame, roles: Roles) -> DataFrame:
    """Keep the key and label, and assemble a feature array with nulls for missing values."""
    values = [numeric_sql(name) for name in roles.features]
    return df.select(
        *map(column, (*roles.key, roles.label)),
        F.expr(f"array({', '.join(values)})").alias("features"),
        F.expr(" + ".join(f"int({value} IS NULL)" for value in values)).alias(
            "n_missing"
        ),
    )


def feature_struct(features: Sequence[str]) -> Column:
    """Return the features as a struct of doubles, the format passed to tasks."""
    return F.expr(f"struct({', '.join(map(numeric_sql, features))})")


def prepare_training_rows(
    df: DataFrame,
    roles: Roles,
    classes: Sequence[str] | Column,
    *extra_cols: Column,
    group: Column | None = None,
) -> DataFrame:
    """Select feature ``values``, encoded ``label``, key hash (``draw``) and ``group`` for training.

    Pass ``classes`` as a column if the classes vary by row.
    """
    classes = classes if isinstance(classes, Column) else class_array(classes)
    return df.select(
        feature_struct(roles.features).alias("values"),
        encode_label(roles.class_name, classes).alias("label"),
        F.xxhash64(*map(column, roles.key)).alias("draw"),
        (F.lit(0) if group is None else group).cast("bigint").alias("group"),
        *extra_cols,
    )
