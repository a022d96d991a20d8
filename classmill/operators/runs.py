"""Searching and ranking training runs by their parameters and metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import numeric_feature
from classmill.operators.ordering import top_per_group, with_rank

# Logged metric names.
ACCURACY = "accuracy"
AIC = "AIC"
RES_SS = "ResSS"
LOG_LOSS = "mlogloss"
BEST_ROUND = "best_round"
HAS_CONVERGED = "has_converged"

TUNED_PARAMS = ("eta", "max_depth", "gamma")
WEIGHTING_PARAM = "sample_weighting"

UNSIGNED_NUMBER = r"\A[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def current_metrics(metrics: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Pivot metrics to one row per run. ``columns`` maps output column names to metric names.

    Uses the latest logged entry. If its value is null or NaN the column is null, so a retracted
    metric never falls back to an earlier value.
    """
    entry = F.struct(
        "logged_at", "entry_id", numeric_feature("metric_value").alias("value")
    )
    latest = [
        F.max(F.when(F.col("metric") == metric, entry))["value"].alias(name)
        for name, metric in columns.items()
    ]
    return (
        metrics.where(F.col("metric").isin(*columns.values()))
        .groupBy("run_id")
        .agg(*latest)
    )


def with_accuracy(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Add each run's current ``accuracy``."""
    return runs.join(current_metrics(metrics, {"accuracy": ACCURACY}), "run_id", "left")


def param(name: str) -> Column:
    """Return the logged value of a run parameter, or null if it is missing."""
    entries = F.filter("params", lambda entry: entry["param_name"] == name)
    return F.get(entries, 0)["param_value"]


def numeric_param(name: str) -> Column:
    """Return a run parameter as a double, or null if it is missing or not an unsigned number."""
    return F.when(param(name).rlike(UNSIGNED_NUMBER), param(name)).cast("double")


def search_runs(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """List runs with their parameters, metrics and accuracy rank (``place``) per experiment."""
    latest = current_metrics(
        metrics, {"accuracy": ACCURACY, "aic": AIC, "res_ss": RES_SS}
    )
    param_cols = [param(name).alias(name) for name in (*TUNED_PARAMS, WEIGHTING_PARAM)]
    run_params = runs.select("run_id", "experiment_id", "status", *param_cols)
    order = [F.desc_nulls_last("accuracy"), "run_id"]
    return with_rank(
        run_params.join(latest, "run_id", "left"), ["experiment_id"], order, "place"
    )


def best_runs(
    runs: DataFrame, metric: str = "accuracy", ascending: bool = False
) -> DataFrame:
    """Return each experiment's run with the highest ``metric``, or the lowest if ``ascending``.

    Runs with a null or NaN metric are excluded, and ties go to the lowest run id. The result keeps
    all input columns and adds ``n_competing`` and ``worst_run_id``, the top run when the metric
    order is reversed.
    """
    sort_key = F.col(metric) if ascending else -F.col(metric)
    run_struct = F.struct(*(name for name in runs.columns if name != "experiment_id"))
    return (
        runs.where(F.col(metric).isNotNull() & ~F.isnan(metric))
        .groupBy("experiment_id")
        .agg(
            F.expr("count(1) AS n_competing"),
            F.min_by(run_struct, F.struct(sort_key, "run_id")).alias("best"),
            F.min_by("run_id", F.struct(-sort_key, "run_id")).alias("worst_run_id"),
        )
        .select("experiment_id", "n_competing", "best.*", "worst_run_id")
    )


def best_logit_runs(runs: DataFrame, metrics: DataFrame, k: int) -> DataFrame:
    """Return each experiment's ``k`` logit runs with the lowest AIC."""
    logit_runs = (
        runs.where("model_type = 'logit'")
        .join(current_metrics(metrics, {"aic": AIC, "res_ss": RES_SS}), "run_id")
        .where("aic IS NOT NULL")
    )
    top_runs = top_per_group(logit_runs, ["experiment_id"], ["aic", "run_id"], k)
    return top_runs.select("experiment_id", "place", "run_id", "aic", "res_ss")


def hyperparameter_summary(runs: DataFrame, metrics: DataFrame) -> DataFrame:
    """Aggregate run count, accuracy and best-run count by numeric boosting hyperparameters."""
    param_cols = [numeric_param(name).alias(name) for name in TUNED_PARAMS]
    runs_with_accuracy = with_accuracy(
        runs.select("run_id", "experiment_id", "model_type", *param_cols), metrics
    )
    # Union in each experiment's best run as an extra flagged row to avoid a join back to the runs.
    top_runs = best_runs(runs_with_accuracy).select(
        *runs_with_accuracy.columns, F.lit(True)
    )
    flagged_runs = runs_with_accuracy.withColumn("is_win", F.lit(False)).union(top_runs)
    return (
        flagged_runs.where("model_type = 'boosted'")
        .groupBy(*TUNED_PARAMS)
        .agg(
            F.expr("count_if(NOT is_win) AS n_runs"),
            F.expr("count(accuracy) FILTER (WHERE NOT is_win) AS n_measured"),
            F.expr("avg(accuracy) FILTER (WHERE NOT is_win) AS mean_accuracy"),
            F.expr("max(accuracy) AS max_accuracy"),
            F.expr("count_if(is_win) AS n_wins"),
        )
    )
