"""Drift metrics comparing live requests with the training data and model baselines."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classmill.functions import metrics
from classmill.functions.columns import format_month, numeric_sql
from classmill.operators.baselines import (
    accuracy_by_run,
    baseline_key,
    with_predicted_codes,
)
from classmill.operators.lookups import LookupTable
from classmill.operators.ordering import with_running_aggregates
from classmill.operators.profiles import summarize_approx
from classmill.operators.serving import LatestVersionScorer, predict_as_of
from classmill.session import run_concurrently
from classmill.sources.tracking import TrackingStore


def feature_drift(
    requests: DataFrame, training: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the training data per month and feature.

    Between a month's consecutive values, its empirical CDF is constant and the training CDF is
    non-decreasing, so the maximum difference occurs at or just below one of the month's values.
    This avoids replicating the training values for every month.
    """
    values = F.expr(
        f"posexplode(array({', '.join(map(numeric_sql, features))})) AS (index, value)"
    )
    request_values = requests.select(
        format_month("requested_at").alias("request_month"), values
    )
    month_count_sql = "IF(request_month IS NULL, NULL, struct(request_month, n))"
    counts = (
        request_values.unionByName(training.select(values), allowMissingColumns=True)
        .groupBy("index", "value", "request_month")
        .agg(F.expr("count(value) AS n"))
        .groupBy("index", "value")
        .agg(
            F.expr("sum(IF(request_month IS NULL, n, 0)) AS training_at"),
            F.expr(f"collect_list({month_count_sql}) AS months"),
        )
    )
    training_count = F.col("training_at")
    request_count = F.col("n")
    training_cumulative = with_running_aggregates(
        counts,
        ["index"],
        ["value"],
        sums={"training_below": training_count},
        totals={"n_training": training_count},
    )
    monthly_cumulative = with_running_aggregates(
        training_cumulative.selectExpr("*", "inline(months)").drop("months"),
        ["request_month", "index"],
        ["value"],
        sums={"below": request_count},
        totals={"n_requests": request_count},
    )
    gap = "abs(try_divide({}, n_requests) - try_divide({}, n_training))".format
    gaps = f"{gap('below', 'training_below')}, {gap('below + n', 'training_below + training_at')}"
    feature = F.get(F.lit(list(features)), F.col("index")).alias("feature")
    return monthly_cumulative.groupBy(
        "request_month", feature, "n_requests", "n_training"
    ).agg(F.expr(f"max(greatest({gaps})) AS distance"))


def prediction_drift(
    store: TrackingStore,
    requests: DataFrame,
    scores: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Compute the total variation distance between predicted and baseline class distributions.

    Returns one row per registered model and month.
    """
    join_key = baseline_key(scores)
    baselines = (
        with_predicted_codes(scores)
        .groupBy(*join_key, "predicted_code")
        .count()
        .join(store.read("training_runs"), "run_id")
        .where("predicted_code < array_size(classes)")
        .groupBy(*join_key)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(classes[predicted_code], count))) AS baseline"
            ),
            F.expr("sum(count) AS n_baseline"),
        )
    )
    scorer, baseline_lookup = run_concurrently(
        store.spark,
        [
            partial(LatestVersionScorer, store, features),
            partial(LookupTable, baselines, join_key),
        ],
    )
    prediction_counts = (
        scorer.predict(
            requests.withColumn("request_month", format_month("requested_at"))
        )
        .where("prediction IS NOT NULL")
        .groupBy("registered_name", *join_key, "request_month", "prediction")
        .agg(F.expr("count(1) AS n"))
    )
    month_window = Window.partitionBy("registered_name", "request_month")
    # Both distributions sum to 1, so half their L1 distance is the sum of the positive differences.
    excess = "n / n_requests - coalesce(baseline[prediction], 0) / n_baseline"
    return (
        baseline_lookup.attach(prediction_counts)
        .withColumn("n_requests", F.sum("n").over(month_window))
        .groupBy("registered_name", "request_month", "n_requests")
        .agg(
            F.expr("coalesce(max(n_baseline), 0) AS n_baseline"),
            F.expr(
                f"IF(max(n_baseline) > 0, least(sum(greatest({excess}, 0)), 1), NULL) AS distance"
            ),
        )
    )


def live_accuracy_vs_baseline(
    store: TrackingStore,
    requests: DataFrame,
    scores: DataFrame,
    features: Sequence[str],
) -> DataFrame:
    """Compare each model version's accuracy on labelled requests it served with its baseline."""
    join_key = baseline_key(scores)
    baseline = accuracy_by_run(scores).selectExpr(
        *join_key, "n AS n_baseline", "accuracy AS baseline_accuracy"
    )
    labelled = requests.where("confirmed_species IS NOT NULL")
    scored, baseline_lookup = run_concurrently(
        store.spark,
        [
            partial(predict_as_of, store, labelled, features),
            partial(LookupTable, baseline, join_key),
        ],
    )
    is_correct = F.expr("prediction = confirmed_species")
    live_metrics = scored.groupBy("registered_name", "model_version").agg(
        F.count(is_correct).alias("n_live"),
        metrics.accuracy(is_correct).alias("live_accuracy"),
    )
    return (
        baseline_lookup.attach(store.read("model_versions"))
        .join(live_metrics, ["registered_name", "model_version"], "left")
        .select(*live_metrics.columns, "n_baseline", "baseline_accuracy")
        .fillna(0, ["n_live", "n_baseline"])
    )


def profile_requests(
    requests: DataFrame, features: Sequence[str], rank_error: float
) -> DataFrame:
    """Profile requests per registered model, month and feature.

    Returns counts, min and max, approximate quartiles and an approximate distinct count of sites.
    """
    model_requests = requests.where("registered_name IS NOT NULL")
    profile = summarize_approx(
        model_requests.withColumn("request_month", format_month("requested_at")),
        features,
        ["registered_name", "request_month"],
        rank_error,
        distinct_of="site_id",
    )
    column_renames = {"column_name": "feature", "n_distinct": "n_sites"}
    return profile.withColumnsRenamed(column_renames).drop("mean")
