"""Monitoring a model's live requests against the baseline table populated by its promotions."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import column
from classmill.functions.probabilities import encode_label
from classmill.operators.drift import (
    feature_drift,
    live_accuracy_vs_baseline,
    prediction_drift,
)
from classmill.operators.features import Roles
from classmill.operators.lookups import join_lookup
from classmill.operators.predictions import class_probabilities
from classmill.operators.registry import versions_with_classes
from classmill.operators.serving import deduplicate_requests
from classmill.plans.experiments import Experiment
from classmill.session import run_concurrently
from classmill.sources.scratch import checkpoint
from classmill.sources.tables import overwrite_table, read_snapshot
from classmill.sources.tracking import TrackingStore


def monitor(
    store: TrackingStore,
    experiment: Experiment,
    training_df: DataFrame,
    roles: Roles,
    requests: DataFrame,
    report_schema: str,
) -> None:
    """Create or replace three monitoring reports on the requests for an experiment's model.

    ``feature_drift`` compares monthly inputs with the training table, ``prediction_drift`` compares
    monthly predictions with the latest version's baseline, and ``live_accuracy`` compares each
    version's live accuracy with its baseline accuracy.
    """
    model_filter = F.col("registered_name") == experiment.registered_name
    model_requests = checkpoint(deduplicate_requests(requests.where(model_filter)))
    inputs = (
        store,
        model_requests,
        baseline_scores(store, experiment, roles.key),
        roles.features,
    )
    report_builders = {
        "feature_drift": lambda: feature_drift(
            model_requests, training_df, roles.features
        ),
        "prediction_drift": lambda: prediction_drift(*inputs),
        "live_accuracy": lambda: live_accuracy_vs_baseline(*inputs).where(model_filter),
    }

    def write_report(name: str, build_report: Callable[[], DataFrame]) -> None:
        overwrite_table(build_report(), f"{report_schema}.{name}")

    run_concurrently(
        store.spark, [partial(write_report, *item) for item in report_builders.items()]
    )


def baseline_scores(
    store: TrackingStore, experiment: Experiment, key: Sequence[str]
) -> DataFrame:
    """Read an experiment's baseline table in the raw holdout score schema that reports expect."""
    baseline = read_snapshot(store.spark, experiment.qualified_baseline_table)
    versions = versions_with_classes(store, experiment.registered_name).selectExpr(
        "model_version", "run_id AS _run_id", "classes AS _classes"
    )
    return join_lookup(baseline, versions, ["model_version"], "inner").select(
        F.struct(*map(column, key)).alias("score_id"),
        F.col("_run_id").alias("run_id"),
        "model_version",
        class_probabilities(F.col("_classes"), baseline.columns, key).alias(
            "probabilities"
        ),
        encode_label(F.col("label"), F.col("_classes")).alias("label_code"),
    )
