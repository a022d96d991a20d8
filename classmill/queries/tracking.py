"""Reports on runs, stored models and the model registry."""

from pyspark.sql import DataFrame, SparkSession

from classmill.operators import early_stopping, importance, registry, runs
from classmill.queries.flora import history


def search_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return all runs with their parameters and latest metrics, ranked within each experiment."""
    store = history(spark, folder)
    return runs.search_runs(store.read("training_runs"), store.read("run_metrics"))


def best_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return each experiment's best and worst runs by accuracy, with the best run's model URI."""
    store = history(spark, folder)
    runs_df = store.read("training_runs").select(
        "run_id", "experiment_id", "artifact_uri"
    )
    return (
        runs.best_runs(runs.with_accuracy(runs_df, store.read("run_metrics")))
        .join(store.read("experiments"), "experiment_id")
        .selectExpr(
            "experiment_id",
            "n_competing",
            "run_id",
            "accuracy",
            "concat(artifact_uri, '/', model_name) AS model_uri",
            "worst_run_id",
        )
    )


def best_logit_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three logit runs with the lowest AIC in each experiment."""
    store = history(spark, folder)
    return runs.best_logit_runs(
        store.read("training_runs"), store.read("run_metrics"), k=3
    )


def hyperparameter_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize accuracy and win counts by boosting hyperparameters across all experiments."""
    store = history(spark, folder)
    return runs.hyperparameter_summary(
        store.read("training_runs"), store.read("run_metrics")
    )


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest version of each registered model and its source run."""
    return registry.latest_versions(history(spark, folder).read("model_versions"))


def registry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each model version to its run, flagging unloadable or already outperformed versions."""
    return registry.audit_registry(history(spark, folder))


def early_stopping_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Find each logged run's early stopping round (patience 10) and best round."""
    losses = early_stopping.get_logged_losses(history(spark, folder).read("eval_log"))
    return early_stopping.find_stopping_rounds(losses)


def overfitting_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gap between holdout and training loss at each logged run's best round."""
    return early_stopping.compute_overfitting_gap(
        history(spark, folder).read("eval_log")
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each stored boosted model's features by their share of total gain."""
    return importance.feature_importance(history(spark, folder).read("tree_nodes"))


def importance_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in feature importance between consecutive boosted versions of a model."""
    store = history(spark, folder)
    return importance.compute_importance_shift(
        store.read("model_versions"), store.read("tree_nodes")
    )
