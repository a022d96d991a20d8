"""Retrain every served boosted model on its own labelled requests in a single job."""

import time
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.functions.columns import column
from classmill.functions.metrics import accuracy
from classmill.functions.signatures import input_types, signature_column
from classmill.operators.boosting import fit_boosted_with_group_settings
from classmill.operators.features import Roles
from classmill.operators.labels import classes_per_group
from classmill.operators.lookups import LookupTable, join_lookup
from classmill.operators.model_sets import ModelSet
from classmill.operators.models import BoostedModel
from classmill.operators.ordering import with_rank
from classmill.operators.registry import latest_versions
from classmill.operators.runs import ACCURACY, TUNED_PARAMS, numeric_param
from classmill.operators.sampling import split_per_group
from classmill.operators.settings import MAX_DEPTH, BoostingSettings
from classmill.plans.experiments import new_execution_id
from classmill.plans.recording import utc_now
from classmill.sources.scratch import checkpoint
from classmill.sources.tables import BATCH_COLUMN, append_batch
from classmill.sources.tracking import TrackingStore

NAME_COLUMN = "registered_name"

# Logged hyperparameters may be invalid for training, so clamp them to the supported range.
_SETTINGS_EXPR = (
    f"struct(greatest(eta, 1e-300) AS eta, int(least(greatest(max_depth, 1), {MAX_DEPTH})) "
    "AS max_depth, least(gamma, 1e300) AS gamma, rounds)"
)


def retrain_served_models(
    store: TrackingStore,
    requests: DataFrame,
    roles: Roles,
    thresholds: Sequence[float],
    baseline_table: str,
    execution_id: str | None = None,
) -> DataFrame:
    """Train and register a new version of each model whose latest is a stored boosted model.

    Each model is trained on an exact train/holdout split of its own labelled requests, which must
    be deduplicated and contain at least two classes. Its logged hyperparameters and number of
    rounds are reused. The new models are saved, reloaded to score their holdout sets for the
    baseline table, and registered last, so a restart with the same ``execution_id`` is idempotent.

    Returns the requests used, each with ``is_train``, the new ``model_version`` and the parameters.
    """
    batch_id = execution_id or new_execution_id()
    started_at = _now()
    input_cols = map(column, (*roles.key, NAME_COLUMN, roles.label, *roles.features))
    labelled_df = checkpoint(requests.where(roles.is_labelled).select(*input_cols))
    plans = LookupTable(
        _build_retraining_plans(store, labelled_df, roles, batch_id), [NAME_COLUMN]
    )
    split_df = split_per_group(
        plans.attach(labelled_df, "left_semi"), NAME_COLUMN, roles.key
    )
    input_df = checkpoint(plans.attach(split_df, like=labelled_df))

    models = fit_boosted_with_group_settings(
        input_df.where("is_train"),
        roles,
        "run_id",
        F.col("_classes"),
        F.expr(_SETTINGS_EXPR),
        thresholds,
    )
    store.append("tree_nodes", models.select("run_id", F.inline("nodes")), batch_id)
    signature = signature_column(
        input_types(requests.schema, roles.features), F.col("_classes")
    )
    store.append(
        "training_runs", _runs(store, plans.frame, signature, started_at), batch_id
    )

    reloaded_models = ModelSet.of_runs(
        replace(store, history=None), plans.frame, roles.features
    )
    baselines = reloaded_models.predict(
        input_df.where("NOT is_train"), F.col("run_id")
    ).select(
        *map(column, roles.key),
        NAME_COLUMN,
        "model_version",
        "run_id",
        "prediction",
        "confidence",
        roles.class_name.alias("label"),
        "classes",
        "probabilities",
    )
    append_batch(baselines.sortWithinPartitions(NAME_COLUMN), baseline_table, batch_id)

    batch_baselines = store.spark.table(baseline_table).where(
        F.col(BATCH_COLUMN) == batch_id
    )
    store.append("run_metrics", _build_accuracy_metrics(batch_baselines), batch_id)
    versions = plans.frame.select(
        NAME_COLUMN, "model_version", "run_id", _now().alias("registered_at")
    )
    store.append("model_versions", versions, batch_id)
    return input_df.drop("_classes")


def _build_retraining_plans(
    store: TrackingStore, labelled_df: DataFrame, roles: Roles, batch_id: str
) -> DataFrame:
    """Return the new run ID, version, parameters, rounds and ``_classes`` per model to retrain."""
    new_run_id = F.md5(F.concat_ws("/", F.lit(batch_id), NAME_COLUMN))
    prior_versions = store.read("model_versions").where(
        ~F.col("run_id").eqNullSafe(new_run_id)
    )
    rounds = (
        store.read("tree_nodes")
        .groupBy("run_id")
        .agg(F.max("round_no").alias("rounds"))
    )
    params = [
        F.coalesce(numeric_param(name), F.lit(getattr(BoostingSettings, name))).alias(
            name
        )
        for name in TUNED_PARAMS
    ]
    boosted_runs = (
        store.read("training_runs")
        .where(f"model_type = '{BoostedModel.model_type}' AND classes IS NOT NULL")
        .select("run_id", "experiment_id", *params)
        .join(rounds, "run_id")
    )
    return (
        join_lookup(
            latest_versions(prior_versions).drop("n_versions"),
            boosted_runs,
            ["run_id"],
            "inner",
        )
        .join(
            classes_per_group(labelled_df, NAME_COLUMN, roles.label).where(
                "size(_classes) > 1"
            ),
            NAME_COLUMN,
        )
        .withColumns(
            {"run_id": new_run_id, "model_version": F.col("model_version") + 1}
        )
    )


def _runs(
    store: TrackingStore, plans: DataFrame, signature: Column, started_at: Column
) -> DataFrame:
    params_sql = ", ".join(
        f"struct('{name}' AS param_name, string(used.{name}) AS param_value)"
        for name in (*TUNED_PARAMS, "rounds")
    )
    return plans.withColumn("used", F.expr(_SETTINGS_EXPR)).select(
        "run_id",
        "experiment_id",
        F.lit(BoostedModel.model_type).alias("model_type"),
        F.lit("FINISHED").alias("status"),
        started_at.alias("started_at"),
        _now().alias("ended_at"),
        F.concat(F.lit(f"tables:/{store.schema}/"), "run_id").alias("artifact_uri"),
        F.expr(f"array({params_sql}) AS params"),
        F.col("_classes").alias("classes"),
        signature.alias("signature"),
    )


def _build_accuracy_metrics(baselines: DataFrame) -> DataFrame:
    """Build per-run accuracy rows for ``run_metrics``, with the usual timestamp-based entry IDs."""
    accuracy_df = baselines.groupBy("run_id").agg(
        accuracy(F.expr("prediction = label")).alias("metric_value")
    )
    return with_rank(
        accuracy_df, [], ["run_id"], "entry_id", first=time.time_ns()
    ).withColumns({"metric": F.lit(ACCURACY), "logged_at": _now()})


def _now() -> Column:
    return F.lit(utc_now().isoformat()).cast("timestamp_ntz")
