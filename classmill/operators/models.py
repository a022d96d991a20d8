"""Fitted models that score any DataFrame containing their feature columns."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import ClassVar, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import (
    conjunction_without_codegen,
    is_complete,
    numeric_sql,
)
from classmill.functions.probabilities import class_array
from classmill.functions.signatures import DOUBLE, signature_json
from classmill.operators.predictions import predict_from_margins
from classmill.operators.tree_scoring import TreeScorer
from classmill.sources.schemas import INTERCEPT

# Placeholder run id used to match rows to trees when scoring a single model.
SINGLE_RUN_ID = ""

# Logit models with more parameters than this compute their margins in a separate projection.
MAX_INLINED_PARAMS = 30


@dataclass(frozen=True)
class Model(ABC):
    """A classifier that produces one margin per class for each row.

    ``input_types`` maps features to their data types in the training table, where known.
    """

    model_type: ClassVar[str]
    features: tuple[str, ...]
    classes: tuple[str, ...]
    input_types: Mapping[str, str] = field(default_factory=dict, kw_only=True)

    def signature(self) -> str:
        """Return the model's input and output signature as JSON."""
        inputs = {name: self.input_types.get(name, DOUBLE) for name in self.features}
        return signature_json(inputs, self.classes)

    @abstractmethod
    def with_margins(self, df: DataFrame) -> DataFrame:
        """Add the ``margins`` array column, in the order of ``classes``."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``margins``, ``probabilities``, ``prediction`` and ``confidence``."""
        classes = class_array(self.classes)
        return predict_from_margins(self.with_margins(df), classes, len(self.classes))


@dataclass(frozen=True)
class BoostedModel(Model):
    """Boosted trees in a DataFrame with the ``tree_nodes`` schema. Supports missing values."""

    model_type: ClassVar[str] = "boosted"
    nodes: DataFrame

    def up_to(self, round_no: int) -> "BoostedModel":
        """Return the model truncated to the rounds up to and including ``round_no``."""
        return replace(self, nodes=self.nodes.where(F.col("round_no") <= round_no))

    def with_rounds(self, nodes: DataFrame) -> "BoostedModel":
        """Return the model with the trees from additional rounds appended."""
        return replace(self, nodes=self.nodes.unionByName(nodes))

    def last_round(self) -> int:
        """Return the number of the last boosting round."""
        return self.nodes.agg(F.max("round_no")).first()[0]

    def scorer(self) -> TreeScorer:
        """Build a scorer for the model's trees, keyed by ``SINGLE_RUN_ID``."""
        return TreeScorer(
            self.nodes.withColumn("run_id", F.lit(SINGLE_RUN_ID)), self.features
        )

    def with_zero_margins(self, df: DataFrame) -> DataFrame:
        """Initialize ``margins`` to zero, their value before the first round."""
        return df.withColumn("margins", F.array_repeat(F.lit(0.0), len(self.classes)))

    def with_margins(self, df: DataFrame) -> DataFrame:
        return self.scorer().add_leaves(
            self.with_zero_margins(df), F.lit(SINGLE_RUN_ID)
        )


class Coefficient(NamedTuple):
    """A row of ``logit_coefficients`` without the run id."""

    class_name: str
    term: str
    estimate: float


@dataclass(frozen=True)
class LogitModel(Model):
    """A multinomial logit with the last class as reference. Rows missing a feature score null.

    ``estimates`` has one row per non-reference class: the intercept, then one slope per feature.
    """

    model_type: ClassVar[str] = "logit"
    estimates: np.ndarray

    @classmethod
    def from_coefficients(
        cls, classes: Sequence[str], rows: Iterable[Coefficient]
    ) -> "LogitModel":
        """Build a model from coefficient rows; the inverse of :meth:`coefficients`."""
        coefs = {(class_name, term): value for class_name, term, value in rows}
        features = sorted({term for _, term in coefs} - {INTERCEPT})
        matrix = [
            [coefs[name, term] for term in (INTERCEPT, *features)]
            for name in classes[:-1]
        ]
        return cls(tuple(features), tuple(classes), np.array(matrix))

    @property
    def n_params(self) -> int:
        """The number of coefficients, including intercepts."""
        return self.estimates.size

    def coefficients(self) -> list[Coefficient]:
        """Return one coefficient per non-reference class and term."""
        return [
            Coefficient(class_name, term, value)
            for class_name, class_coefs in zip(self.classes, self.estimates.tolist())
            for term, value in zip((INTERCEPT, *self.features), class_coefs)
        ]

    def with_margins(self, df: DataFrame) -> DataFrame:
        terms = ["1", *map(numeric_sql, self.features)]
        log_odds = [
            " + ".join(
                f"({value!r}D) * {term}" for value, term in zip(class_coefs, terms)
            )
            for class_coefs in self.estimates.tolist()
        ]
        margins = F.expr(f"array({', '.join([*log_odds, '0D'])})")
        has_inputs = is_complete(self.features)
        if self.n_params > MAX_INLINED_PARAMS:
            has_inputs = F.expr(
                conjunction_without_codegen(f"{term} IS NOT NULL" for term in terms)
            )
        return df.withColumn("margins", F.when(has_inputs, margins))
