"""Document quality classifier: a calibrated two-layer MLP over pooled word vectors.

Word vectors are trained unsupervised on all texts. The network is fitted on a bounded sample of
the labelled texts, with a calibration split held out for temperature scaling (Guo et al., "On
Calibration of Modern Neural Networks", 2017). A document's score depends only on its text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import column
from classmill.llm.batches import broadcast_model, to_list_array, sliced_udf
from classmill.llm.frames import select_id_and_text, unit_hash
from classmill.llm.learning import Adam, Weights, init_weight_matrix
from classmill.llm.word_vectors import WordVectors, fit_word_vectors
from classmill.operators.partitioning import ensure_parallelism
from classmill.sources.scratch import checkpoint_with_metric

HIDDEN_DIM = 48
TRAINING_STEPS = 1500
BATCH_ROWS = 128
WEIGHT_DECAY = 1e-3
CALIBRATION_FRACTION = 0.2
TEMPERATURES = np.geomspace(0.25, 8, 101)


class CalibratedMLP:
    """MLP with standardised inputs, one hidden layer and temperature scaling.

    Predicts 0.5 for every input until fitted.
    """

    def __init__(self, n_features: int, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self._centre = np.zeros(n_features)
        self._scale = np.ones(n_features)
        self.temperature = 1.0
        self._weights: Weights = {
            "hidden": init_weight_matrix(
                self._random, (n_features, HIDDEN_DIM), n_features
            ),
            "hidden_bias": np.zeros(HIDDEN_DIM),
            "output": np.zeros(HIDDEN_DIM),
            "output_bias": np.zeros(1),
        }

    def fit(self, inputs: np.ndarray, targets: np.ndarray) -> None:
        """Fit on pre-shuffled rows, holding out the leading rows to calibrate the temperature."""
        if len(inputs) == 0:
            return
        n_calibration = int(len(inputs) * CALIBRATION_FRACTION)
        self._centre, self._scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-3
        optimiser = Adam(self._weights)
        for step in range(TRAINING_STEPS):
            batch_indices = self._random.integers(
                n_calibration, len(inputs), size=BATCH_ROWS
            )
            gradients = self._gradients(inputs[batch_indices], targets[batch_indices])
            optimiser.step(gradients, 0.01 * (1 - step / TRAINING_STEPS))

        logits = self._layers(inputs[:n_calibration])[-1] / TEMPERATURES[:, None]
        losses = (np.logaddexp(0, logits) - targets[:n_calibration] * logits).sum(
            axis=1
        )
        # The prior keeps the temperature near 1 when the calibration split is small.
        self.temperature = float(
            TEMPERATURES[np.argmin(losses + np.log(TEMPERATURES) ** 2)]
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1 for each row."""
        return _sigmoid(self._layers(inputs)[-1] / self.temperature)

    def _layers(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = self._weights
        standardised = (inputs - self._centre) / self._scale
        hidden = np.maximum(
            standardised @ weights["hidden"] + weights["hidden_bias"], 0
        )
        return standardised, hidden, hidden @ weights["output"] + weights["output_bias"]

    def _gradients(self, inputs: np.ndarray, targets: np.ndarray) -> Weights:
        standardised, hidden, logits = self._layers(inputs)
        d_logits = (_sigmoid(logits) - targets) / len(targets)
        d_hidden = np.outer(d_logits, self._weights["output"]) * (hidden > 0)
        return {
            "hidden": standardised.T @ d_hidden
            + WEIGHT_DECAY * self._weights["hidden"],
            "hidden_bias": d_hidden.sum(axis=0),
            "output": d_logits @ hidden + WEIGHT_DECAY * self._weights["output"],
            "output_bias": d_logits.sum(keepdims=True),
        }


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class QualityClassifier:
    """Word vectors and the network that scores each document's pooled vector."""

    vectors: WordVectors
    network: CalibratedMLP

    def score(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's ``doc_id`` and ``score``, the probability of label 1.

        Null or empty texts are scored as having no words, and long texts are not truncated.
        Identical texts get identical scores. Other columns are ignored, and empty input returns
        an empty DataFrame.
        """
        broadcast_classifier = broadcast_model(docs.sparkSession, self)

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_classifier.value.network.probabilities(
                    broadcast_classifier.value.vectors.pooled(texts)
                )
            )

        score = sliced_udf(score_batch, "double")("text")
        return ensure_parallelism(select_id_and_text(docs, key, text)).select(
            "doc_id", score.alias("score")
        )


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    max_examples: int = 20_000,
) -> QualityClassifier:
    """Fit word vectors on all of ``docs``, and the network on at most ``max_examples`` of them.

    ``labels`` maps keys to a ``label`` of 0 or 1. Null labels and null or unmatched keys are
    ignored. For duplicate keys, labels are averaged and the first text in code point order is
    used. If there are no usable labels, every score is 0.5.
    """
    texts = select_id_and_text(docs, key, text)
    vectors = fit_word_vectors(ensure_parallelism(texts))
    targets, n_targets = checkpoint_with_metric(
        labels.select(
            column(key).alias("doc_id"), column(label).cast("double").alias("target")
        )
        .where("doc_id IS NOT NULL AND target BETWEEN 0 AND 1")
        .groupBy("doc_id")
        .agg(F.avg("target").alias("target"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", unit_hash("doc_id")),
        "count(1)",
    )
    is_sampled = F.col("draw") * n_targets < max_examples
    sampled_targets = targets.where(is_sampled).orderBy("draw").limit(max_examples)

    broadcast_vectors = broadcast_model(docs.sparkSession, vectors)
    n_features = vectors.n_pooled

    def pool_batch(batch: pa.Array) -> pa.Array:
        return to_list_array(
            broadcast_vectors.value.pooled(batch).ravel(),
            np.full(len(batch), n_features),
        )

    examples = (
        texts.join(F.broadcast(sampled_targets), "doc_id")
        .groupBy("doc_id", "draw", "target")
        .agg(F.min("text").alias("text"))
        .select(
            "draw",
            "target",
            sliced_udf(pool_batch, "array<float>")("text").alias("inputs"),
        )
        .toArrow()
        .sort_by("draw")
    )
    network = CalibratedMLP(n_features)
    inputs = (
        examples["inputs"].combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    )
    network.fit(inputs, examples["target"].to_numpy())
    return QualityClassifier(vectors, network)
