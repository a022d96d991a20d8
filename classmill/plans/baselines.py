"""Populating baseline tables from the raw holdout scores of training runs."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classmill.functions.probabilities import class_array, encode_label, decode_label
from classmill.operators.lookups import LookupTable
from classmill.operators.predictions import argmax_class, class_columns
from classmill.operators.registry import (
    qualify_experiment_name,
    latest_runs,
    versions_with_classes,
)
from classmill.plans.experiments import MONITORING_ENABLED
from classmill.sources.scratch import checkpoint
from classmill.sources.tables import append_table
from classmill.sources.tracking import TrackingStore


class AppendedBaselines(NamedTuple):
    """The classes in a baseline table's schema, and the versions that were rejected.

    ``refused`` holds each rejected version's ``run_id``, ``model_version`` and ``classes``.
    """

    classes: list[str]
    refused: DataFrame


def append_version_baselines(
    store: TrackingStore, scores: DataFrame, registered_name: str, baseline_table: str
) -> AppendedBaselines:
    """Append the baseline of every version of a model, with one probability column per class.

    The earliest version with classes defines the schema. Later versions are aligned by class name
    and appended in one batch. Versions with different classes are rejected entirely.
    """
    versions = checkpoint(versions_with_classes(store, registered_name))
    earliest = versions.orderBy("model_version").first()
    if earliest is None:
        return AppendedBaselines([], versions)

    def append_baselines(version_batch: DataFrame) -> None:
        df = _with_class_columns(
            _scores_with_class_names(scores, version_batch), earliest.classes
        )
        append_table(df, baseline_table)

    append_baselines(versions.where(F.col("model_version") == earliest.model_version))
    later_versions = versions.where(F.col("model_version") > earliest.model_version)
    has_same_classes = F.sort_array("classes") == class_array(sorted(earliest.classes))
    append_baselines(later_versions.where(has_same_classes))
    return AppendedBaselines(earliest.classes, later_versions.where(~has_same_classes))


def append_monitored_baselines(
    store: TrackingStore, scores: DataFrame, shared_table: str
) -> None:
    """Append the baseline of every monitored experiment's latest version to one shared table.

    Rows are tagged with and sorted by ``target_table``, so a monitor reads only its own rows, and
    the file count does not grow with the number of experiments.
    """
    monitored = (
        store.read("experiments")
        .where(F.lower("monitoring_mode") == MONITORING_ENABLED)
        .select(
            "experiment_id",
            qualify_experiment_name("model_name").alias("registered_name"),
            qualify_experiment_name("baseline_table").alias("target_table"),
        )
    )
    latest = latest_runs(store, "classes")
    baselines = _scores_with_class_names(
        scores, monitored.join(latest, "registered_name")
    ).select(
        "experiment_id",
        "score_id",
        "target_table",
        "model_version",
        "prediction",
        "confidence",
        "label",
        "classes",
        "probabilities",
    )
    append_table(baselines.sortWithinPartitions("target_table"), shared_table)


def _with_class_columns(scores: DataFrame, classes: Sequence[str]) -> DataFrame:
    """Expand ``probabilities`` into one column per class, indexed by each row's ``classes``."""
    probs = (
        F.get("probabilities", encode_label(F.lit(name), F.col("classes")))
        for name in classes
    )
    prob_cols = [
        F.nanvl(prob, F.lit(None)).alias(name)
        for prob, name in zip(probs, class_columns(classes, ["score_id"]))
    ]
    return scores.select("score_id", *prob_cols, "prediction", "label", "model_version")


def _scores_with_class_names(scores: DataFrame, versions: DataFrame) -> DataFrame:
    """Return each version's deduplicated scores, with predictions and labels as class names."""
    version_lookup = LookupTable(versions, ["run_id"])
    classes = F.col("classes")
    deduplicated = version_lookup.attach(scores, "left_semi").dropDuplicates(
        ["score_id"]
    )
    predictions = argmax_class(version_lookup.attach(deduplicated, "inner"), classes)
    return predictions.withColumn("label", decode_label(F.col("label_code"), classes))
