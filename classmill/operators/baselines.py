"""Evaluation reports over raw holdout scores (run ID, probability array and label code per row).

A model version's baseline is the holdout scores of its training run. Scores are deduplicated, and
each probability array is reduced to a few scalars before the deduplication shuffle.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions import metrics
from classmill.functions.probabilities import (
    confidence,
    decode_label,
    has_no_missing_values,
    argmax_code,
)
from classmill.operators.lookups import join_lookup
from classmill.operators.profiles import summarize_approx
from classmill.operators.registry import latest_versions
from classmill.sources.tracking import TrackingStore


def baseline_key(scores: DataFrame) -> list[str]:
    """Return the baseline key columns: ``run_id``, plus ``model_version`` if present."""
    return [name for name in ("run_id", "model_version") if name in scores.columns]


def with_predicted_codes(scores: DataFrame) -> DataFrame:
    """Derive ``predicted_code`` and ``confidence``, ignoring missing entries, and deduplicate."""
    return scores.select(
        "score_id",
        *baseline_key(scores),
        "label_code",
        argmax_code("probabilities").alias("predicted_code"),
        confidence("probabilities").alias("confidence"),
    ).distinct()


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Return deduplicated scores with ``is_right``, ``label_probability`` and ``confidence``.

    These columns are null for invalid scores. A score is valid if its probability array has no
    missing values and its label code is an in-bounds index.
    """
    label_prob = F.when(
        has_no_missing_values("probabilities"),
        F.get("probabilities", F.col("label_code")),
    )
    is_valid = label_prob.isNotNull()
    return scores.select(
        "score_id",
        *baseline_key(scores),
        F.when(is_valid, argmax_code("probabilities") == F.col("label_code")).alias(
            "is_right"
        ),
        label_prob.alias("label_probability"),
        F.when(is_valid, F.array_max("probabilities")).alias("confidence"),
    ).distinct()


def with_class_names(df: DataFrame) -> DataFrame:
    """Add ``prediction`` and ``label`` by looking up their codes in each row's ``classes``."""
    return df.withColumns(
        {
            "prediction": decode_label(F.col("predicted_code"), F.col("classes")),
            "label": decode_label(F.col("label_code"), F.col("classes")),
        }
    )


def named_predictions(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Decode each score's prediction and label using its run's class names."""
    predictions = join_lookup(
        with_predicted_codes(scores), runs.select("run_id", "classes"), ["run_id"]
    )
    return with_class_names(predictions).select(
        "score_id", "run_id", "prediction", "confidence", "label"
    )


def accuracy_by_run(scores: DataFrame) -> DataFrame:
    """Compute each baseline's accuracy as a percentage of its valid scores."""
    return (
        evaluate_scores(scores)
        .groupBy(*baseline_key(scores))
        .agg(
            F.expr("count(is_right) AS n"),
            F.expr("count_if(is_right IS NULL) AS n_skipped"),
            F.expr("count_if(is_right) AS n_right"),
            metrics.accuracy(F.col("is_right")).alias("accuracy"),
        )
    )


def logloss_by_run(scores: DataFrame) -> DataFrame:
    """Compute each run's log loss over valid scores and count probabilities clipped to the floor."""
    label_prob = F.col("label_probability")
    return (
        evaluate_scores(scores)
        .groupBy("run_id")
        .agg(
            F.count(label_prob).alias("n"),
            F.count_if(label_prob < metrics.PROBABILITY_FLOOR).alias("n_clipped"),
            metrics.multiclass_logloss(label_prob).alias("mlogloss"),
        )
    )


def confidence_profile(scores: DataFrame, rank_error: float) -> DataFrame:
    """Summarize each run's confidence separately for correct and incorrect predictions."""
    valid_scores = evaluate_scores(scores).where("is_right IS NOT NULL")
    profile = summarize_approx(
        valid_scores, ["confidence"], ["run_id", "is_right"], rank_error
    )
    return profile.drop("column_name", "n_missing")


def confusion_matrices(store: TrackingStore, scores: DataFrame) -> DataFrame:
    """Compute the baseline confusion matrix for each model version, omitting empty cells."""
    runs = store.read("training_runs").select("run_id", "classes")
    cells = _count_confusion_cells(scores, runs)
    # A label has at most one cell per class, so these window partitions are small.
    share = F.col("n") / F.sum("n").over(Window.partitionBy("run_id", "label"))
    normalized = cells.select(
        "run_id", "label", "prediction", "n", share.alias("share_of_label")
    )
    return join_lookup(
        store.read("model_versions"), normalized, ["run_id"], "inner"
    ).select(
        "registered_name", "model_version", "label", "prediction", "n", "share_of_label"
    )


def class_report(store: TrackingStore, scores: DataFrame) -> DataFrame:
    """Compute per-class baseline precision, recall and F1 for each model's latest version."""
    runs = store.read("training_runs").select("run_id", "classes")
    # Each cell contributes to both its label and its prediction. The union zero-fills all classes.
    class_counts = _count_confusion_cells(scores, runs).selectExpr(
        "run_id",
        """stack(2, label, n, 0L, IF(label = prediction, n, 0), prediction, 0L, n, 0L)
           AS (class_name, n_label, n_predicted, n_right)""",
    )
    report = (
        class_counts.union(
            runs.selectExpr("run_id", "explode(classes)", "0L", "0L", "0L")
        )
        .groupBy("run_id", "class_name")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_label", "n_predicted", "n_right"))
        )
    )
    latest = latest_versions(store.read("model_versions")).select(
        "registered_name", "run_id"
    )
    return (
        join_lookup(latest, report, ["run_id"], "inner")
        .drop("run_id")
        .selectExpr(
            "*",
            "try_divide(n_right, n_predicted) AS class_precision",
            "try_divide(n_right, n_label) AS class_recall",
            "try_divide(2 * n_right, n_label + n_predicted) AS f1",
        )
    )


def _count_confusion_cells(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Count scores by run, label code and predicted code, then decode the codes to class names."""
    group_cols = ("run_id", "label_code", "predicted_code")
    counts = (
        with_predicted_codes(scores).groupBy(*group_cols).agg(F.expr("count(1) AS n"))
    )
    decoded = with_class_names(counts.join(runs, "run_id"))
    return decoded.where("label IS NOT NULL AND prediction IS NOT NULL")
