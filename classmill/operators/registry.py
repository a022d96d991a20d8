"""Queries on the model registry, a table of model names, versions and their source runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classmill.operators.lookups import LookupTable, greatest_as_of, join_lookup
from classmill.operators.ordering import with_rank
from classmill.operators.runs import best_runs, with_accuracy
from classmill.operators.stored_models import stored_runs
from classmill.sources.tracking import TrackingStore


def qualify_experiment_name(name_col: str) -> Column:
    """Qualify an experiment's model or table name with its catalog and schema."""
    return F.concat_ws(".", "catalog_name", "schema_name", name_col)


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return each registered model's highest version, that version's run, and its version count.

    Supports both batch and streaming DataFrames.
    """
    return versions.groupBy("registered_name").agg(
        F.expr("max(model_version) AS model_version"),
        F.expr("max_by(run_id, model_version) AS run_id"),
        F.expr("count(1) AS n_versions"),
    )


def with_run_columns(
    store: TrackingStore, versions: DataFrame, *columns: Column | str
) -> DataFrame:
    """Add columns from each version's run, or nulls for unknown runs. Versions may share a run."""
    return join_lookup(
        versions, store.read("training_runs").select("run_id", *columns), ["run_id"]
    )


def latest_runs(store: TrackingStore, *columns: Column | str) -> DataFrame:
    """Return each registered model's latest version with the given columns from its run."""
    latest = latest_versions(store.read("model_versions")).drop("n_versions")
    return with_run_columns(store, latest, *columns)


def versions_with_classes(store: TrackingStore, registered_name: str) -> DataFrame:
    """Return ``run_id``, ``model_version`` and ``classes`` for a model's versions with classes."""
    versions = store.read("model_versions").where(
        F.col("registered_name") == registered_name
    )
    with_classes = with_run_columns(
        store, versions.select("run_id", "model_version"), "classes"
    )
    return with_classes.where("classes IS NOT NULL")


def next_versions(store: TrackingStore) -> DataFrame:
    """Build the registry rows that would register each experiment's most accurate run.

    Experiments that share a registered name get consecutive versions, ordered by experiment id.
    """
    runs = store.read("training_runs").select("run_id", "experiment_id")
    candidates = (
        best_runs(with_accuracy(runs, store.read("run_metrics")))
        .join(store.read("experiments"), "experiment_id")
        .select(
            qualify_experiment_name("model_name").alias("registered_name"),
            "experiment_id",
            "run_id",
        )
    )
    ranked = with_rank(candidates, ["registered_name"], ["experiment_id"], "place")
    latest = latest_versions(store.read("model_versions")).drop("run_id", "n_versions")
    return join_lookup(ranked, latest, ["registered_name"]).selectExpr(
        "registered_name",
        "coalesce(model_version, 0) + place AS model_version",
        "run_id",
    )


def audit_registry(store: TrackingStore) -> DataFrame:
    """Flag versions that cannot be loaded, or whose run was not the best at registration time."""
    runs = store.read("training_runs").select(
        "run_id", "experiment_id", "status", "ended_at"
    )
    runs_with_accuracy = with_accuracy(runs, store.read("run_metrics"))
    stored = stored_runs(store).selectExpr("run_id", "true AS is_stored")
    run_lookup = LookupTable(
        runs_with_accuracy.join(stored, "run_id", "left"), ["run_id"]
    )
    enriched_versions = greatest_as_of(
        run_lookup.attach(store.read("model_versions")),
        run_lookup.frame.withColumnRenamed("accuracy", "best_accuracy"),
        key="experiment_id",
        row_time="registered_at",
        event_time="ended_at",
        value="best_accuracy",
    )
    return enriched_versions.selectExpr(
        "registered_name",
        "model_version",
        "experiment_id",
        "accuracy",
        "best_accuracy",
        """CASE WHEN experiment_id IS NULL THEN 'unknown_run'
                WHEN status <> 'FINISHED' THEN 'unfinished'
                WHEN is_stored IS NULL THEN 'no_stored_model'
                WHEN accuracy < best_accuracy THEN 'not_best'
                ELSE 'ok' END AS finding""",
    )
