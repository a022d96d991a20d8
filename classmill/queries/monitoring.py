"""Queries for model baselines and drift monitoring of live requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classmill.functions.probabilities import class_array
from classmill.operators import baselines, drift
from classmill.operators.predictions import with_probability_list
from classmill.plans.baselines import (
    append_monitored_baselines,
    append_version_baselines,
)
from classmill.queries.flora import (
    MAIN_EXPERIMENT,
    history,
    holdout_scores,
    requests,
    specimens,
)
from classmill.sources.schemas import MEASUREMENTS
from classmill.sources.scratch import create_scratch_schema
from classmill.sources.tables import literal_frame, read_table


def append_baseline_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the main model's baseline table from its versions; return a row per score and class."""
    table = f"{create_scratch_schema(spark)}.baseline"
    classes, _ = append_version_baselines(
        history(spark, folder),
        holdout_scores(spark, folder),
        MAIN_EXPERIMENT.registered_name,
        table,
    )
    if not classes:
        return literal_frame(
            spark,
            [],
            "model_version bigint, score_id bigint, class_name string, probability double, "
            "prediction string, label string",
        )
    return (
        with_probability_list(read_table(spark, table), classes, ["score_id"])
        .select("*", F.posexplode(class_array(classes)).alias("code", "class_name"))
        .selectExpr(
            "model_version",
            "score_id",
            "class_name",
            "probabilities[code] AS probability",
            "prediction",
            "label",
        )
    )


def baselines_for_monitored_experiments(spark: SparkSession, folder: str) -> DataFrame:
    """Append and return the baseline of every monitored experiment's latest version."""
    table = f"{create_scratch_schema(spark)}.baselines"
    append_monitored_baselines(
        history(spark, folder), holdout_scores(spark, folder), table
    )
    return read_table(spark, table).drop("classes", "probabilities")


def prediction_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Decode raw probability arrays and label codes into predicted and true class names."""
    runs = history(spark, folder).read("training_runs")
    return baselines.named_predictions(holdout_scores(spark, folder), runs)


def accuracy_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's accuracy, as a percentage, from its raw holdout probabilities."""
    return baselines.accuracy_by_run(holdout_scores(spark, folder))


def logloss_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each run's multiclass log loss from its raw holdout probabilities."""
    return baselines.logloss_by_run(holdout_scores(spark, folder))


def baseline_confidence_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each run's confidence for correct and incorrect predictions.

    Quartiles are approximate, with a rank error of at most 1%.
    """
    return baselines.confidence_profile(holdout_scores(spark, folder), rank_error=0.01)


def baseline_confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix for each model version's baseline."""
    return baselines.confusion_matrices(
        history(spark, folder), holdout_scores(spark, folder)
    )


def baseline_class_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-class precision, recall and F1 on the baseline of each model's latest version."""
    return baselines.class_report(history(spark, folder), holdout_scores(spark, folder))


def prediction_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift of the predicted class distribution from the baseline, per model and month."""
    return drift.prediction_drift(
        history(spark, folder),
        requests(spark, folder),
        holdout_scores(spark, folder),
        MEASUREMENTS,
    )


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure drift between the requests and the training table, per month and feature."""
    return drift.feature_drift(
        requests(spark, folder), specimens(spark, folder), MEASUREMENTS
    )


def live_accuracy_vs_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each version's accuracy on the requests it served with its baseline accuracy."""
    return drift.live_accuracy_vs_baseline(
        history(spark, folder),
        requests(spark, folder),
        holdout_scores(spark, folder),
        MEASUREMENTS,
    )


def request_profile_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Profile request features per model and month, with approximate quartiles (1% rank error)."""
    return drift.profile_requests(
        requests(spark, folder), MEASUREMENTS, rank_error=0.01
    )
